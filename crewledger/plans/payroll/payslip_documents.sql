-- A nested pay statement per person and period.
-- uses: paid_amounts, earnings_actions
WITH per_action AS (
    SELECT payroll_rel_action_id,
           list(struct_pack(classification, element_name, amount)
                ORDER BY classification, element_name, amount) AS lines,
           sum(amount) FILTER (classification = 'Payments') AS net
    FROM paid_amounts
    GROUP BY ALL
)
SELECT person_id, time_period_id, period_name, coalesce(sum(net), 0)::DECIMAL(28, 4) AS net_pay,
       list({payroll_rel_action_id: payroll_rel_action_id,
             retroactive: retro_component_id IS NOT NULL,
             lines: coalesce(lines, [])} ORDER BY action_sequence, payroll_rel_action_id) AS actions
FROM earnings_actions LEFT JOIN per_action USING (payroll_rel_action_id)
WHERE action_status = 'C'
GROUP BY ALL
