-- The Kaplan-Meier estimate of staying in service.
WITH tenures AS (
    SELECT coalesce(actual_termination_date <= DATE '2025-08-28', false) AS ended,
           if(ended, actual_termination_date, DATE '2025-08-28') - date_start + 1 AS days
    FROM service_periods
    WHERE date_start <= DATE '2025-08-28' AND coalesce(actual_termination_date >= date_start, true)
), steps AS (
    SELECT days::INT AS tenure_days,
           (SELECT count(*) FROM tenures longer WHERE longer.days >= t.days) AS at_risk,
           count(*) AS leavers
    FROM tenures t
    WHERE ended
    GROUP BY days
)
SELECT *, product(1 - leavers / at_risk) OVER (ORDER BY tenure_days) AS survival FROM steps
