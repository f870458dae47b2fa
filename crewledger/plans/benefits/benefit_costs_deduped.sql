-- This month's cost per employee and benefit, not multiplied by repeated source rows.
-- uses: benefit_costs_by_run
SELECT * EXCLUDE (run_date, deduped) FROM benefit_costs_by_run WHERE deduped
