-- Each payroll relationship's balances per fiscal year.
-- uses: result_amounts, earnings_actions
SELECT payroll_relationship_id, (year(end_date) - (month(end_date) < 8)::INT)::INT AS fiscal_year,
       balance_name, sum(amount::DECIMAL(28, 4) * scale)::DECIMAL(28, 4) AS balance_value,
       max(action_sequence) AS last_action_sequence
FROM result_amounts
JOIN earnings_actions USING (payroll_rel_action_id)
JOIN (SELECT input_value_id, unnest(balance_feeds, recursive := true) FROM pay_inputs)
     USING (input_value_id)
WHERE action_status = 'C' AND amount IS NOT NULL AND balance_name IS NOT NULL AND scale IS NOT NULL
GROUP BY ALL
