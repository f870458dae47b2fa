-- Hours and pay rates of every job version.
-- uses: rate_table
WITH versions AS (
    SELECT DISTINCT a.*,
           (SELECT arg_max(salary_amount, (date_from, salary_amount)) FROM salaries s
            WHERE s.person_id = a.person_id AND s.salary_amount IS NOT NULL
              AND a.effective_start_date BETWEEN s.date_from AND s.date_to) AS SalaryAmount
    FROM assignments a
    WHERE effective_latest_change = 'Y'
)
SELECT assignment_id, effective_start_date, effective_sequence, SalaryAmount, r.* EXCLUDE (terms)
FROM versions
JOIN rate_table r
  ON r.terms IS NOT DISTINCT FROM
      (full_part_time, normal_hours, ass_attribute_number1, SalaryAmount)
