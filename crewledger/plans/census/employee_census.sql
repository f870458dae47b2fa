-- The census on the run date.
-- uses: census_by_day
SELECT * EXCLUDE (run_date, one_language, person_id)
FROM census_by_day
WHERE run_date = DATE '2025-08-28'
