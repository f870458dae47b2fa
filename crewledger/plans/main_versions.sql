-- The latest-change versions of chief jobs. The one with the greatest priority is the post.
SELECT *,
       (effective_start_date, effective_sequence, assignment_id) AS priority,
       assignment_type = 'E' AND assignment_status_type = 'ACTIVE' AS active_employee,
       list_max([m.value FOR m IN work_measures IF m.unit = 'FTE']) AS fte
FROM assignments
WHERE primary_flag = 'Y' AND effective_latest_change = 'Y'
