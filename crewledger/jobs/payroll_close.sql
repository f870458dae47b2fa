-- Each line of the posted journal beside what payroll really paid for it.
-- uses: payroll_journal, balance_dimensions, earnings_actions, paid_amounts, ledger_mappings
WITH mappings AS (
    SELECT DISTINCT m.of_balance, m.meaning, l.description, account, account_internal_id, direction
    FROM ledger_mappings m
    JOIN (FROM lookup_values WHERE lookup_type = 'LEDGER') l USING (lookup_code, language)
    WHERE direction IS NOT NULL
), paid AS (
    SELECT period_name, end_date, false AS of_balance, element_name AS meaning, amount
    FROM paid_amounts
    UNION ALL
    SELECT period_name, end_date, true, balance_name, balance_value
    FROM balance_dimensions JOIN earnings_actions USING (payroll_rel_action_id)
    WHERE dimension = '_REL_RUN' AND action_status = 'C'
), figures AS (
    SELECT end_date AS period_end, account, account_internal_id, meaning AS header_memo,
           0 AS posted, amount * direction AS due
    FROM paid JOIN mappings USING (of_balance, meaning)
    WHERE period_name IN ('2025-07', '2025-08')
    UNION ALL
    SELECT strptime("Date", '%d/%m/%Y')::DATE, Account, Account_Internal_ID, Header_Memo,
           coalesce(Debit::DECIMAL(26, 2), 0) - coalesce(Credit::DECIMAL(26, 2), 0), 0
    FROM payroll_journal
)
SELECT period_end, account, account_internal_id, header_memo,
       sum(figures.posted) AS posted, round(sum(figures.due), 2) AS due,
       sum(figures.posted) - round(sum(figures.due), 2) AS difference
FROM figures
GROUP BY ALL
