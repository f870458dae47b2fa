-- The census on the run date, with one row per person.
-- uses: first_census_rows
SELECT * EXCLUDE (run_date, one_language) FROM first_census_rows WHERE run_date = DATE '2025-08-28'
