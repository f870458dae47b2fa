-- Per link between tables, the ids that find no row.
WITH used AS (
    SELECT 'assignments.' || name AS link, id
    FROM assignments UNPIVOT INCLUDE NULLS (id FOR name IN (
        person_id, legal_entity_id, organization_id, position_id, location_id,
        period_of_service_id, manager_assignment_id))
    UNION ALL SELECT 'salaries.person_id', person_id FROM salaries
    UNION ALL SELECT 'element_entries.person_id', person_id FROM element_entries
    UNION ALL SELECT 'pay_actions.person_id', person_id FROM pay_actions
    UNION ALL SELECT 'pay_actions.earn_time_period_id', earn_time_period_id FROM pay_actions
    UNION ALL SELECT 'pay_results.payroll_rel_action_id', payroll_rel_action_id FROM pay_results
    UNION ALL SELECT 'pay_results.input_value_id', input_value_id FROM pay_results
), links(link, target) AS (
    VALUES ('assignments.person_id', 'people'), ('salaries.person_id', 'people'),
           ('element_entries.person_id', 'people'), ('pay_actions.person_id', 'people'),
           ('assignments.legal_entity_id', 'units'), ('assignments.organization_id', 'units'),
           ('assignments.position_id', 'units'), ('assignments.location_id', 'units'),
           ('assignments.period_of_service_id', 'service'),
           ('assignments.manager_assignment_id', 'jobs'),
           ('pay_actions.earn_time_period_id', 'periods'),
           ('pay_results.payroll_rel_action_id', 'actions'),
           ('pay_results.input_value_id', 'inputs')
), known(target, known_id) AS (
    SELECT 'people', person_id FROM people
    UNION SELECT 'units', unit_id FROM org_units
    UNION SELECT 'service', period_of_service_id FROM service_periods
    UNION SELECT 'jobs', assignment_id FROM assignments
    UNION SELECT 'periods', time_period_id FROM pay_periods
    UNION SELECT 'actions', payroll_rel_action_id FROM pay_actions
    UNION SELECT 'inputs', input_value_id FROM pay_inputs
)
SELECT links.link, count(used.link) AS total_rows, count(used.link) - count(id) AS null_rows,
       count(id) FILTER (known_id IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (known_id IS NULL) AS orphan_ids
FROM links
LEFT JOIN used ON used.link = links.link
LEFT JOIN known ON known.target = links.target AND known_id = id
GROUP BY links.link
