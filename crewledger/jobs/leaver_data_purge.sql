-- What a purge of long-gone leavers keeps, removes and clears in each table.
WITH expired AS (
    SELECT person_id FROM service_periods
    EXCEPT SELECT person_id FROM service_periods
           WHERE actual_termination_date IS NULL OR actual_termination_date >= DATE '2025-03-01'
    EXCEPT SELECT person_id FROM pay_actions WHERE creation_date >= DATE '2025-03-01'
), gone_jobs AS (
    SELECT assignment_id FROM assignments GROUP BY ALL HAVING bool_and(person_id IN (FROM expired))
), all_rows AS (
    SELECT 'people' AS table_name, person_id, contact_person_id IN (FROM expired) AS dangling
    FROM people
    UNION ALL
    SELECT 'assignments', person_id, manager_assignment_id IN (FROM gone_jobs) FROM assignments
    UNION ALL SELECT 'addresses', person_id, false FROM addresses
    UNION ALL SELECT 'service_periods', person_id, false FROM service_periods
    UNION ALL SELECT 'salaries', person_id, false FROM salaries
    UNION ALL SELECT 'element_entries', person_id, false FROM element_entries
    UNION ALL SELECT 'pay_actions', person_id, false FROM pay_actions
    UNION ALL
    SELECT 'pay_results', person_id, false
    FROM pay_results LEFT JOIN pay_actions USING (payroll_rel_action_id)
), judged AS (
    SELECT *, coalesce(person_id IN (FROM expired), false) AS goes FROM all_rows
)
SELECT table_name,
       count(*) FILTER (NOT goes) AS rows_kept,
       count(*) FILTER (goes) AS rows_removed,
       count(*) FILTER (dangling AND NOT goes) AS references_cleared
FROM unnest(['people', 'addresses', 'service_periods', 'assignments', 'salaries',
             'element_entries', 'pay_actions', 'pay_results']) names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
