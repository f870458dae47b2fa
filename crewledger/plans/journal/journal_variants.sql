-- The journal of each period name alone, and of the chosen periods together (period_name null),
-- both as posted and deduplicated.
-- uses: element_lines_by_period, balance_lines_by_period
WITH lines AS (
    SELECT *, unnest([false, true]) AS deduped FROM element_lines_by_period
    UNION ALL BY NAME
    SELECT * FROM balance_lines_by_period
), selections AS (
    SELECT * FROM lines
    UNION ALL
    SELECT * REPLACE (NULL AS period_name) FROM lines
    WHERE lines.period_name IN ('2025-07', '2025-08')
)
SELECT period_name, deduped,
       strftime(period_end - INTERVAL 7 MONTH, '%m%Y99') AS External_Id, '2' AS Subsidiary,
       strftime(period_end, '%d/%m/%Y') AS "Date", 'GBP' AS Currency,
       account AS Account, account_internal_id AS Account_Internal_ID,
       ' ' AS Sales_Organisation, ' ' AS Item_Class, ' ' AS Item_class_Internal_id,
       ' ' AS Location, ' ' AS Business_Line,
       round(sum(debit), 2)::VARCHAR AS Debit, round(sum(credit), 2)::VARCHAR AS Credit,
       header_memo AS Header_Memo, strftime(period_end, '%b %y UK Payroll') AS Line_Memo
FROM selections
GROUP BY period_name, deduped, period_end, account, account_internal_id, header_memo
