-- Every job in force with each job on its way up, itself at step 0, until the way ends or repeats.
WITH RECURSIVE nodes AS (
    SELECT assignment_id AS id, manager_assignment_id AS manager, person_id, assignment_type,
           assignment_status_type = 'ACTIVE' AS active,
           list_max([m.value FOR m IN work_measures IF m.unit = 'FTE']) AS fte
    FROM assignments
    WHERE effective_latest_change = 'Y'
      AND DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
    QUALIFY row_number() OVER (PARTITION BY assignment_id
                               ORDER BY effective_start_date DESC, effective_sequence DESC) = 1
), walks AS (
    SELECT n AS origin, n AS here, 0 AS steps, [id] AS visited FROM nodes n
    UNION ALL
    SELECT origin, n, steps + 1, list_append(visited, n.id)
    FROM walks JOIN nodes n ON n.id = here.manager
    WHERE NOT list_contains(visited, n.id)
)
SELECT * FROM walks
