-- Units whose name on the run date is not the one they had when a job in the census began.
WITH employees AS (
    SELECT person_id FROM (SELECT *, unnest(person_types) AS kind FROM people)
    WHERE kind.system_person_type IN ('EMP', 'EX_EMP')
      AND DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
      AND DATE '2025-08-28' BETWEEN kind.effective_start_date AND kind.effective_end_date
), employers AS (
    SELECT unit_id FROM org_units
    WHERE name IN ('Quorvane UK', 'Quorvane Ireland')
      AND DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
), used AS (
    SELECT person_id, effective_start_date AS began,
           actual_termination_date - DATE '2025-08-28' AS days_left,
           unnest(['JobTitle', 'Company', 'Location']) AS census_column,
           unnest([position_id, organization_id, location_id]) AS unit_id
    FROM assignments LEFT JOIN service_periods USING (period_of_service_id, person_id)
    WHERE effective_latest_change = 'Y' AND assignment_type = 'E' AND primary_assignment_flag = 'Y'
      AND DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
      AND person_id IN (FROM employees) AND legal_entity_id IN (FROM employers)
      AND list_contains([measure.unit FOR measure IN work_measures], 'FTE')
      AND if(assignment_status_type = 'ACTIVE', coalesce(days_left, 0) <= 180,
             days_left BETWEEN -30 AND 180)
), with_names AS (
    SELECT *,
           (SELECT arg_max(name, effective_start_date) FROM org_units u
            WHERE u.unit_id = used.unit_id AND language = 'US'
              AND began BETWEEN effective_start_date AND effective_end_date) AS shown_name,
           (SELECT arg_max(name, effective_start_date) FROM org_units u
            WHERE u.unit_id = used.unit_id AND language = 'US'
              AND DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date)
               AS current_name
    FROM used
)
SELECT census_column, unit_id, shown_name, current_name, count(DISTINCT person_id) AS people
FROM with_names
WHERE shown_name IS DISTINCT FROM current_name
GROUP BY ALL
