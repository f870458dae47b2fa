-- Equal earnings paid more than once in a period and not reversed.
-- uses: paid_amounts
WITH signed AS (
    SELECT * REPLACE (abs(amount) AS amount), sign(amount) AS direction
    FROM paid_amounts
    WHERE classification = 'Earnings'
)
SELECT person_id, time_period_id, element_type_id, amount,
       count(*) FILTER (direction > 0) AS payments, count(*) FILTER (direction < 0) AS reversals,
       (amount::DECIMAL(28, 4) * (payments - reversals - 1))::DECIMAL(28, 4) AS excess,
       list_sort(list(DISTINCT payroll_rel_action_id) FILTER (direction > 0)) AS action_ids
FROM signed
GROUP BY person_id, time_period_id, element_type_id, amount
HAVING sum(direction) >= 2
