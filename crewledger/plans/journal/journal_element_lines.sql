-- The journal's element lines of the chosen periods.
-- uses: element_lines_by_period
SELECT * EXCLUDE (period_name)
FROM element_lines_by_period
WHERE period_name IN ('2025-07', '2025-08')
