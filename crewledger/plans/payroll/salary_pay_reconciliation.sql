-- Basic pay that differs from the salary on record, summed over every single day.
-- uses: paid_amounts, earnings_actions
WITH days AS (
    SELECT DISTINCT person_id, time_period_id,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM earnings_actions
    WHERE action_status = 'C'
), daily AS (
    SELECT d.*, coalesce(arg_max(salary_amount, (date_from, salary_amount)), 0) AS salary
    FROM days d
    LEFT JOIN (FROM salaries WHERE salary_amount > 0) s
           ON s.person_id = d.person_id AND day BETWEEN date_from AND date_to
    GROUP BY ALL
), due AS (
    SELECT person_id, time_period_id, (sum(salary) * 100)::HUGEINT AS cents,
           count(*) * if(count(*) = 7, 52, 12) AS divisor
    FROM daily
    GROUP BY ALL
), basic AS (
    SELECT person_id, time_period_id, sum(amount) AS amount
    FROM paid_amounts
    WHERE element_name = 'Basic Salary'
    GROUP BY ALL
)
SELECT person_id, time_period_id,
       (((2 * cents + divisor) // (2 * divisor))::BIGINT * 0.01)::DECIMAL(18, 2) AS expected,
       coalesce(amount, 0)::DECIMAL(28, 4) AS paid, (paid - expected)::DECIMAL(28, 4) AS difference
FROM due LEFT JOIN basic USING (person_id, time_period_id)
WHERE abs(difference) > 1
