-- The active employees below each job.
-- uses: manager_walks
SELECT here.id AS assignment_id, count(*) FILTER (steps = 1) AS direct_reports,
       count(*) AS total_reports, coalesce(sum(origin.fte), 0)::DECIMAL(17, 4) AS total_fte,
       max(steps) AS levels_below
FROM manager_walks
WHERE steps > 0 AND origin.active AND origin.assignment_type = 'E'
GROUP BY ALL
