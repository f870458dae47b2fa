-- The payroll results by period and by the outcome of their validation.
-- uses: result_amounts
WITH checked AS (
    SELECT p.time_period_id, amount,
           CASE WHEN a.payroll_rel_action_id IS NULL THEN 'no_action'
                WHEN p.time_period_id IS NULL THEN 'no_period'
                WHEN i.input_value_id IS NULL THEN 'no_input'
                WHEN input_name NOT IN ('Pay Value', 'Contribution Amount', 'Amount Deducted',
                                        'Net Pay') THEN 'text'
                WHEN coalesce(trim(result_value, ' '), '') = '' THEN 'missing'
                WHEN amount IS NULL THEN 'bad_amount'
                ELSE 'amount' END AS outcome
    FROM result_amounts r
    LEFT JOIN pay_actions a ON a.payroll_rel_action_id = r.payroll_rel_action_id
    LEFT JOIN pay_periods p ON p.time_period_id = a.earn_time_period_id
    LEFT JOIN pay_inputs i ON i.input_value_id = r.input_value_id
)
SELECT time_period_id, outcome, count(*) AS results,
       (sum(amount) FILTER (outcome = 'amount'))::DECIMAL(28, 4) AS amount_total
FROM checked
GROUP BY time_period_id, outcome
