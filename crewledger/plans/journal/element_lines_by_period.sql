-- The journal's element lines of all earnings periods.
-- uses: earnings_amounts, main_versions, ledger_mappings
SELECT period_name, run_result_id, input_value_id, end_date AS period_end, account,
       account_internal_id, meaning AS header_memo,
       if(sign(amount) = direction, abs(amount), NULL) AS debit,
       if(sign(amount) = -direction, abs(amount), NULL) AS credit
FROM earnings_amounts r
JOIN ledger_mappings m ON NOT of_balance AND meaning = element_name
JOIN main_versions v
  ON v.payroll_relationship_id = r.payroll_relationship_id
 AND v.payroll_assignment_id = coalesce(r.payroll_assignment_id, v.payroll_assignment_id)
 AND v.payroll_term_id = coalesce(r.payroll_term_id, v.payroll_term_id)
JOIN people p ON p.person_id = v.person_id
WHERE retro_component_id IS NULL
  AND process_sub_date
      BETWEEN greatest(r.effective_start_date, v.effective_start_date, p.effective_start_date)
          AND least(r.effective_end_date, v.effective_end_date, p.effective_end_date)
