-- People with several census rows, and the rows that each of their records gives.
-- uses: census_by_day
WITH repeated AS (
    SELECT person_id, run_date, count(*) AS census_rows
    FROM census_by_day
    WHERE run_date = DATE '2025-08-28'
    GROUP BY ALL
    HAVING count(*) > 1
), factors AS (
    SELECT r.*,
           (SELECT sum(greatest(len([e FOR e IN emails IF e.email_type = 'W1']), 1))::BIGINT
            FROM (SELECT *, unnest(person_types) AS kind FROM people) p
            WHERE p.person_id = r.person_id AND kind.system_person_type IN ('EMP', 'EX_EMP')
              AND run_date BETWEEN p.effective_start_date AND p.effective_end_date
              AND run_date BETWEEN kind.effective_start_date AND kind.effective_end_date)
               AS person_rows,
           (SELECT greatest(count(*), 1) FROM salaries s
            WHERE s.person_id = r.person_id AND run_date BETWEEN date_from AND date_to)
               AS salary_rows,
           (SELECT greatest(count(*), 1) FROM addresses a
            WHERE a.person_id = r.person_id
              AND run_date BETWEEN effective_start_date AND effective_end_date) AS address_rows
    FROM repeated r
)
SELECT person_id, person_rows,
       census_rows // (person_rows * salary_rows * address_rows) AS job_rows,
       salary_rows, address_rows, census_rows
FROM factors
