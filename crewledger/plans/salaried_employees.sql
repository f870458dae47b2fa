-- Active employees with hours and a salary on the run date.
-- uses: main_versions
WITH posts AS (
    SELECT * FROM main_versions
    WHERE DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY priority DESC) = 1
), pay AS (
    SELECT person_id, arg_max(salary_amount, (date_from, salary_amount)) AS salary
    FROM salaries
    WHERE salary_amount > 0 AND DATE '2025-08-28' BETWEEN date_from AND date_to
    GROUP BY person_id
)
SELECT * FROM posts JOIN pay USING (person_id) WHERE active_employee AND normal_hours > 0
