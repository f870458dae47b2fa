-- People whose gross pay moved by more than a fifth since the month before.
-- uses: paid_amounts
WITH monthly AS (
    SELECT person_id, date_trunc('month', process_sub_date)::DATE AS pay_month, element_name,
           sum(amount) AS amount
    FROM paid_amounts
    WHERE classification = 'Earnings'
    GROUP BY ALL
), compared AS (
    SELECT person_id, pay_month, element_name,
           coalesce(this.amount, 0) AS now, coalesce(earlier.amount, 0) AS before
    FROM monthly this
    FULL JOIN (SELECT * REPLACE ((pay_month + INTERVAL 1 MONTH)::DATE AS pay_month) FROM monthly)
         earlier USING (person_id, pay_month, element_name)
)
SELECT person_id, pay_month, sum(before)::DECIMAL(28, 4) AS previous_gross,
       sum(now)::DECIMAL(28, 4) AS gross,
       first(element_name ORDER BY abs(now - before) DESC, element_name) AS main_element,
       first(now - before ORDER BY abs(now - before) DESC, element_name)::DECIMAL(28, 4)
           AS main_change
FROM compared
WHERE pay_month BETWEEN DATE '2024-09-01' AND DATE '2025-08-01'
GROUP BY ALL
HAVING abs(gross - previous_gross) * 5 > abs(previous_gross)
