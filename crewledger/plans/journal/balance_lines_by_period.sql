-- The journal's balance lines of all earnings periods, as posted and deduplicated.
-- uses: earnings_actions, main_versions, ledger_mappings, accumulated_balances
WITH qualifying AS (
    SELECT a.*
    FROM earnings_actions a
    JOIN people p
      ON p.person_id = a.person_id
     AND DATE '2025-08-28' BETWEEN p.effective_start_date AND p.effective_end_date
    JOIN main_versions v ON v.person_id = a.person_id
        AND active_employee AND legislation_code = 'GB'
    SEMI JOIN people known
      ON known.person_id = a.person_id
     AND a.end_date BETWEEN known.effective_start_date AND known.effective_end_date
    WHERE action_status = 'C'
      AND list_bool_or([day BETWEEN v.effective_start_date AND v.effective_end_date
                        FOR day IN [a.start_date, a.end_date]])
      AND payroll_rel_action_id IN (
          SELECT payroll_rel_action_id FROM pay_results JOIN pay_inputs USING (input_value_id)
          WHERE lower(base_name) = 'amount')
), posted AS (
    SELECT *, false AS deduped FROM qualifying
    UNION ALL
    SELECT *, true FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY payroll_relationship_id, time_period_id
                               ORDER BY action_sequence DESC, payroll_rel_action_id DESC) = 1
), mappings AS (
    SELECT second.*, false AS deduped
    FROM ledger_mappings first JOIN ledger_mappings second USING (meaning, of_balance)
    WHERE of_balance
    UNION ALL
    SELECT *, true FROM ledger_mappings WHERE of_balance
)
SELECT period_name, deduped, a.payroll_rel_action_id, end_date AS period_end, account,
       account_internal_id, meaning AS header_memo,
       round(nullif(ptd_value, 0), 2)::DECIMAL(26, 2) AS balance,
       if(sign(balance) = direction, abs(balance), NULL) AS debit,
       if(sign(balance) = -direction, abs(balance), NULL) AS credit
FROM posted a
JOIN mappings USING (deduped)
LEFT JOIN accumulated_balances b
       ON b.payroll_rel_action_id = a.payroll_rel_action_id AND b.balance_name = meaning
