-- Everyone's job and salary at the month ends of the payroll history.
-- uses: posts_at_month_ends
SELECT month_end, person_id, assignment_id, assignment_type, assignment_status_type,
       organization_id, position_id, location_id, fte, salary_amount
FROM posts_at_month_ends
WHERE month_end >= DATE '2024-08-31'
