-- Every job's chain of managers, or the loop that it runs into.
-- uses: manager_walks
WITH ends AS (
    SELECT *, list_position(visited, here.manager) AS loop_start
    FROM manager_walks
    QUALIFY steps = max(steps) OVER (PARTITION BY origin.id)
)
SELECT origin.id AS assignment_id, if(loop_start IS NULL, here.id, NULL) AS top_assignment_id,
       if(loop_start IS NULL, steps, NULL) AS depth,
       if(loop_start IS NULL, visited[2:], NULL) AS chain,
       list_min(visited[loop_start:]) AS loop_id, coalesce(loop_start = 1, false) AS in_loop
FROM ends
