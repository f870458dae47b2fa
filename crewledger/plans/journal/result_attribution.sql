-- Amounts by the number of jobs and of main versions that they belong to.
-- uses: earnings_amounts
WITH matched AS (
    SELECT run_result_id, input_value_id, period_name, amount,
           CASE WHEN r.payroll_assignment_id IS NOT NULL THEN 'assignment'
                WHEN r.payroll_term_id IS NOT NULL THEN 'term'
                ELSE 'relationship' END AS id_level,
           count(DISTINCT v.assignment_id) AS assignment_matches,
           count(*) FILTER (v.primary_flag = 'Y') AS main_matches
    FROM earnings_amounts r
    LEFT JOIN (FROM assignments WHERE effective_latest_change = 'Y') v
           ON v.payroll_relationship_id = r.payroll_relationship_id
          AND v.payroll_assignment_id = coalesce(r.payroll_assignment_id, v.payroll_assignment_id)
          AND v.payroll_term_id = coalesce(r.payroll_term_id, v.payroll_term_id)
          AND process_sub_date BETWEEN v.effective_start_date AND v.effective_end_date
    GROUP BY ALL
)
SELECT period_name, id_level, assignment_matches, main_matches, count(*) AS results,
       sum(amount)::DECIMAL(28, 4) AS amount_total
FROM matched
GROUP BY ALL
