-- Runs of days with the same job and salary, from the state on every day on which anything changes.
-- uses: main_versions
WITH cuts AS (
    SELECT person_id, unnest([effective_start_date, effective_end_date + 1]) AS day FROM assignments
    UNION
    SELECT person_id, unnest([date_from, date_to + 1]) FROM salaries WHERE date_to IS NOT NULL
), states AS (
    SELECT *,
           (SELECT arg_max(struct_pack(assignment_id, assignment_status_type, organization_id,
                                       position_id), priority)
            FROM main_versions v
            WHERE v.person_id = c.person_id
              AND day BETWEEN effective_start_date AND effective_end_date) AS post,
           (SELECT arg_max(salary_amount, (date_from, salary_amount)) FROM salaries s
            WHERE s.person_id = c.person_id AND salary_amount > 0
              AND day BETWEEN date_from AND date_to) AS salary
    FROM cuts c
), changes AS (
    SELECT * FROM states
    QUALIFY (post, salary)
        IS DISTINCT FROM lag((post, salary)) OVER (PARTITION BY person_id ORDER BY day)
), runs AS (
    SELECT *, lead(day) OVER (PARTITION BY person_id ORDER BY day) - 1 AS valid_to FROM changes
)
SELECT person_id, day AS valid_from, valid_to, post.*, salary AS salary_amount
FROM runs
WHERE post IS NOT NULL
