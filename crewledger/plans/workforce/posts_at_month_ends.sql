-- Everyone's post and salary at every month end of the history.
-- uses: main_versions
WITH posts AS (
    SELECT last_day(month) AS month_end, v.*
    FROM generate_series(DATE '2005-01-01', DATE '2025-08-01', INTERVAL 1 MONTH) t(month)
    JOIN main_versions v ON last_day(month) BETWEEN effective_start_date AND effective_end_date
    QUALIFY row_number() OVER (PARTITION BY month, person_id ORDER BY priority DESC) = 1
)
SELECT *,
       (SELECT arg_max(salary_amount, (date_from, salary_amount)) FROM salaries s
        WHERE s.person_id = p.person_id AND s.salary_amount > 0
          AND month_end BETWEEN date_from AND date_to) AS salary_amount
FROM posts p
