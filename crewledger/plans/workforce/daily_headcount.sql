-- People in active jobs at each location on every day.
WITH versions AS (
    SELECT * FROM assignments
    WHERE effective_latest_change = 'Y' AND assignment_status_type = 'ACTIVE'
      AND assignment_type IN ('E', 'C') AND location_id IS NOT NULL
), present AS (
    SELECT location_id, person_id,
           unnest(generate_series(greatest(effective_start_date, DATE '2005-01-01'),
                                  least(effective_end_date, DATE '2025-08-28'),
                                  INTERVAL 1 DAY))::DATE AS calendar_day
    FROM versions
), grid AS (
    SELECT location_id,
           unnest(generate_series(DATE '2005-01-01', DATE '2025-08-28', INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM (SELECT DISTINCT location_id FROM versions)
)
SELECT location_id, calendar_day, count(DISTINCT person_id) AS headcount,
       headcount - lag(headcount) OVER (PARTITION BY location_id ORDER BY calendar_day)
           AS net_change
FROM grid LEFT JOIN present USING (location_id, calendar_day)
GROUP BY location_id, calendar_day
