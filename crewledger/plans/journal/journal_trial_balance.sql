-- The journal's net per date and memo, beside that of the deduplicated journal.
-- uses: journal_variants
WITH sides AS (
    SELECT strptime("Date", '%d/%m/%Y')::DATE AS period_end, Header_Memo AS memo, deduped,
           coalesce(Debit::DECIMAL(26, 2), 0) AS dr, coalesce(Credit::DECIMAL(26, 2), 0) AS cr
    FROM journal_variants
    WHERE period_name IS NULL
)
SELECT period_end, memo AS header_memo, grouping(memo) = 1 AS is_total,
       sum(if(deduped, 0, dr))::DECIMAL(26, 2) AS debit,
       sum(if(deduped, 0, cr))::DECIMAL(26, 2) AS credit,
       sum(if(deduped, 0, dr - cr))::DECIMAL(26, 2) AS net,
       sum(if(deduped, dr - cr, 0))::DECIMAL(26, 2) AS deduped_net,
       sum(if(deduped, cr - dr, dr - cr))::DECIMAL(26, 2) AS overcount
FROM sides
GROUP BY period_end, ROLLUP (memo)
