-- Who differs between the one-row-per-person censuses of two days, and in which columns.
-- uses: first_census_rows
WITH census AS (
    SELECT run_date, person_id, EmployeeNumber, to_json(c) AS cells FROM first_census_rows c
), compared AS (
    SELECT person_id,
           if(today.cells IS NULL, before.EmployeeNumber, today.EmployeeNumber) AS EmployeeNumber,
           CASE WHEN before.cells IS NULL THEN 'added'
                WHEN today.cells IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           coalesce([name FOR name IN json_keys(today.cells)
                     IF name <> 'run_date'
                        AND json_extract(today.cells, name) <> json_extract(before.cells, name)],
                    []) AS changed_columns
    FROM (FROM census WHERE run_date = DATE '2025-08-01') today
    FULL JOIN (FROM census WHERE run_date = DATE '2025-07-31') before USING (person_id)
)
SELECT * FROM compared WHERE change_type <> 'changed' OR changed_columns <> []
