-- This month's benefit deductions that fail a test of the cost report, with the last test reached.
-- uses: earnings_amounts, main_versions
WITH groups AS (
    SELECT input_value_id, unnest(element_groups).group_name AS name FROM pay_inputs
), inputs AS (
    SELECT input_value_id, bool_or(lookup_code IS NOT NULL) AS known_benefit
    FROM groups
    LEFT JOIN (FROM lookup_values WHERE lookup_type = 'BENEFIT_ITEM')
           ON lookup_code = replace(name, 'Benefit_', '')
    WHERE lookup_code IS NOT NULL OR starts_with(name, 'Benefit_')
    GROUP BY ALL
), tested AS (
    SELECT run_result_id, input_value_id, r.person_id, period_name, element_name, amount,
           CASE WHEN NOT known_benefit THEN 1
                WHEN process_sub_date NOT BETWEEN r.effective_start_date AND r.effective_end_date
                    THEN 2
                WHEN v.person_id IS NULL THEN 3
                WHEN v.person_id NOT IN (SELECT person_id FROM people) THEN 4
                WHEN s.person_id IS NULL THEN 5
                WHEN last_day(actual_termination_date) <> last_day(start_date) THEN 6
                WHEN e.person_id IS NULL THEN 7
                ELSE 8 END AS reached
    FROM earnings_amounts r
    JOIN inputs USING (input_value_id)
    LEFT JOIN main_versions v
           ON v.payroll_relationship_id = r.payroll_relationship_id
          AND v.payroll_assignment_id = coalesce(r.payroll_assignment_id, v.payroll_assignment_id)
          AND v.payroll_term_id = coalesce(r.payroll_term_id, v.payroll_term_id)
          AND process_sub_date BETWEEN v.effective_start_date AND v.effective_end_date
    LEFT JOIN service_periods s
           ON s.period_of_service_id = v.period_of_service_id AND s.person_id = v.person_id
    LEFT JOIN element_entries e
           ON e.person_id = v.person_id AND e.element_type_id = r.element_type_id
          AND process_sub_date BETWEEN e.effective_start_date AND e.effective_end_date
    WHERE input_name = 'Pay Value' AND last_day(process_sub_date) = DATE '2025-08-31'
)
SELECT * EXCLUDE (reached),
       ['unknown_benefit', 'input_not_valid', 'no_main_job', 'unknown_person', 'no_service_period',
        'leaver', 'not_enrolled'][max(reached)] AS reason
FROM tested
GROUP BY ALL
HAVING max(reached) < 8
