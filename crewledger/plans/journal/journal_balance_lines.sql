-- The journal's balance lines of the chosen periods.
-- uses: balance_lines_by_period
SELECT * EXCLUDE (period_name, deduped)
FROM balance_lines_by_period
WHERE period_name IN ('2025-07', '2025-08') AND NOT deduped
