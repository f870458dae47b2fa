-- Completed actions without a net pay amount within an hour.
-- uses: result_amounts
WITH net_pay AS (
    SELECT * FROM result_amounts JOIN pay_inputs USING (input_value_id)
    WHERE input_name = 'Net Pay' AND amount IS NOT NULL
)
SELECT a.payroll_rel_action_id, payroll_action_id, person_id,
       a.creation_date + INTERVAL 1 HOUR AS deadline
FROM pay_actions a
ANTI JOIN net_pay r
  ON r.payroll_rel_action_id = a.payroll_rel_action_id
 AND r.creation_date BETWEEN a.creation_date AND a.creation_date + INTERVAL 1 HOUR
WHERE action_status = 'C'
