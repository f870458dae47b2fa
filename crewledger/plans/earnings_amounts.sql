-- The amounts of money inputs in earnings periods, with their input, action and period.
-- uses: result_amounts, earnings_actions
SELECT r.* EXCLUDE (creation_date),
       i.* EXCLUDE (input_value_id, element_type_id),
       a.* EXCLUDE (payroll_rel_action_id)
FROM result_amounts r
JOIN pay_inputs i ON i.input_value_id = r.input_value_id
JOIN earnings_actions a ON a.payroll_rel_action_id = r.payroll_rel_action_id
WHERE r.amount IS NOT NULL
  AND i.input_name IN ('Pay Value', 'Contribution Amount', 'Amount Deducted', 'Net Pay')
