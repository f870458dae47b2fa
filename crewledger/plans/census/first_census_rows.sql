-- Per run date and person, the census row that sorts first. Structs sort with nulls last.
-- uses: census_by_day
SELECT unnest(min(c)) FROM census_by_day c WHERE one_language GROUP BY run_date, person_id
