-- Each employee's full-time salary against that of their position.
-- uses: salaried_employees
WITH scaled AS (
    SELECT person_id, position_id,
           ((((salary * 100)::HUGEINT * 3750 // (round(normal_hours, 1) * 10)::HUGEINT + 5) // 10)
               ::BIGINT * 0.01)::DECIMAL(18, 2) AS fte_salary
    FROM salaried_employees
    WHERE position_id IS NOT NULL AND round(normal_hours, 1) > 0
)
SELECT *, count(*) OVER same_job AS peers, median(fte_salary::DOUBLE) OVER same_job AS peer_median,
       fte_salary / nullif(peer_median, 0) AS compa_ratio,
       rank() OVER (same_job ORDER BY fte_salary DESC) AS pay_rank
FROM scaled
WINDOW same_job AS (PARTITION BY position_id)
