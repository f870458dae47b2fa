-- The share of each year's hires still in service on each anniversary.
WITH hires AS (
    SELECT *, unnest(range(1, 2026 - year(date_start)))::INT AS years_after
    FROM service_periods
    WHERE coalesce(actual_termination_date >= date_start, true)
)
SELECT year(date_start)::INT AS hire_year, years_after, count(*) AS observed,
       count(*) FILTER (
           coalesce(actual_termination_date >= date_start + to_years(years_after), true))
           AS retained,
       retained / observed AS retention
FROM hires
WHERE date_start + to_years(years_after) <= DATE '2025-08-28'
GROUP BY hire_year, years_after
