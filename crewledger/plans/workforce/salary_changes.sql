-- Every rise or cut in salary, and what changed with it.
-- uses: main_versions
WITH steps AS (
    SELECT person_id, date_from,
           lag(max(salary_amount)) OVER (PARTITION BY person_id ORDER BY date_from) AS old_amount,
           max(salary_amount) AS new_amount
    FROM salaries
    WHERE salary_amount > 0
    GROUP BY person_id, date_from
), posts AS (
    SELECT d.person_id, day, arg_max(struct_pack(position_id, normal_hours), priority) AS post
    FROM (SELECT DISTINCT person_id, unnest([date_from, date_from - 1]) AS day FROM steps) d
    JOIN main_versions v
      ON v.person_id = d.person_id AND day BETWEEN effective_start_date AND effective_end_date
    GROUP BY ALL
)
SELECT s.*, new_amount / old_amount - 1 AS change_ratio,
       CASE WHEN earlier.post IS NULL OR later.post IS NULL THEN 'unknown'
            WHEN earlier.post.position_id IS DISTINCT FROM later.post.position_id THEN 'position'
            WHEN earlier.post.normal_hours IS DISTINCT FROM later.post.normal_hours THEN 'hours'
            ELSE 'review' END AS cause
FROM steps s
LEFT JOIN posts earlier ON earlier.person_id = s.person_id AND earlier.day = date_from - 1
LEFT JOIN posts later ON later.person_id = s.person_id AND later.day = date_from
WHERE old_amount <> new_amount
