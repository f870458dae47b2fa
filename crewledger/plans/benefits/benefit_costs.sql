-- This month's cost per employee and benefit.
-- uses: benefit_costs_by_run
SELECT * EXCLUDE (run_date, deduped)
FROM benefit_costs_by_run
WHERE run_date = DATE '2025-08-28' AND NOT deduped
