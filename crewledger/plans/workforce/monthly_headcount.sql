-- Headcount, FTE and salary bill per department and month end.
-- uses: posts_at_month_ends
SELECT month_end, organization_id,
       (SELECT arg_max(name, u.effective_start_date) FROM org_units u
        WHERE unit_id = organization_id AND language = 'US'
          AND month_end BETWEEN u.effective_start_date AND u.effective_end_date) AS department_name,
       count(*) AS headcount, coalesce(sum(fte), 0)::DECIMAL(17, 4) AS fte,
       coalesce(sum(salary_amount), 0)::DECIMAL(24, 2) AS salary_bill,
       count(*) - count(salary_amount) AS without_salary
FROM posts_at_month_ends
WHERE active_employee
GROUP BY month_end, organization_id
