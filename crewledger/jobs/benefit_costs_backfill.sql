-- The benefit costs of every past month.
-- uses: benefit_costs_by_run
SELECT date_trunc('month', run_date)::DATE AS report_month, * EXCLUDE (run_date, deduped)
FROM benefit_costs_by_run
WHERE run_date = last_day(run_date)
