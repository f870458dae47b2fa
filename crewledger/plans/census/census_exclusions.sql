-- The first test of the census that drops each person.
WITH versions AS (
    SELECT * FROM people WHERE DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
), employees AS (
    SELECT person_id FROM (SELECT person_id, unnest(person_types) AS kind FROM versions)
    WHERE kind.system_person_type IN ('EMP', 'EX_EMP')
      AND DATE '2025-08-28' BETWEEN kind.effective_start_date AND kind.effective_end_date
), jobs AS (
    SELECT * FROM assignments
    WHERE DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
      AND effective_latest_change = 'Y' AND assignment_type = 'E' AND primary_assignment_flag = 'Y'
), measured AS (
    SELECT * FROM jobs WHERE list_contains([m.unit FOR m IN work_measures], 'FTE')
), ours AS (
    SELECT * FROM measured
    WHERE legal_entity_id IN (
        SELECT unit_id FROM org_units
        WHERE name IN ('Quorvane UK', 'Quorvane Ireland')
          AND DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date)
), included AS (
    SELECT person_id, actual_termination_date - DATE '2025-08-28' AS days_left
    FROM ours LEFT JOIN service_periods USING (period_of_service_id, person_id)
    WHERE if(assignment_status_type = 'ACTIVE', coalesce(days_left, 0) <= 180,
             days_left BETWEEN -30 AND 180)
)
SELECT DISTINCT person_id,
       CASE WHEN person_id NOT IN (SELECT person_id FROM versions) THEN 'no_person_version'
            WHEN person_id NOT IN (SELECT person_id FROM employees) THEN 'not_employee'
            WHEN person_id NOT IN (SELECT person_id FROM jobs) THEN 'no_assignment'
            WHEN person_id NOT IN (SELECT person_id FROM measured) THEN 'no_fte'
            WHEN person_id NOT IN (SELECT person_id FROM ours) THEN 'other_employer'
            WHEN person_id NOT IN (SELECT person_id FROM included) THEN 'leaver_window'
            ELSE 'included' END AS reason
FROM people
