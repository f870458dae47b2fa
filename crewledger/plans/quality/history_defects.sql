-- Repeats, bad dates, gaps and overlaps, from the rows valid between neighbouring boundaries.
WITH distinct_rows AS (
    SELECT 'people' AS source, person_id AS entity_id, effective_start_date AS first_day,
           effective_end_date AS final_day, copies
    FROM (SELECT *, count(*) AS copies FROM people GROUP BY ALL)
    UNION ALL
    SELECT 'assignments', assignment_id, effective_start_date, effective_end_date, copies
    FROM (SELECT *, count(*) AS copies FROM assignments GROUP BY ALL)
    WHERE effective_latest_change = 'Y'
    UNION ALL
    SELECT 'salaries', person_id, date_from, date_to, copies
    FROM (SELECT *, count(*) AS copies FROM salaries GROUP BY ALL)
    UNION ALL
    SELECT 'addresses', person_id, effective_start_date, effective_end_date, copies
    FROM (SELECT *, count(*) AS copies FROM addresses GROUP BY ALL)
    WHERE address_type = 'HOME'
), cuts AS (
    SELECT DISTINCT source, entity_id, unnest([first_day, final_day + 1]) AS day
    FROM distinct_rows
    WHERE first_day <= final_day
), stretches AS (
    SELECT source, entity_id,
           lead(least(day, DATE '2025-08-29')) OVER (PARTITION BY source, entity_id ORDER BY day)
               - least(day, DATE '2025-08-29') AS days,
           (SELECT count(*) FROM distinct_rows r
            WHERE r.source = c.source AND r.entity_id = c.entity_id
              AND day BETWEEN first_day AND final_day) AS depth
    FROM cuts c
), in_days AS (
    SELECT source, entity_id, sum(days) FILTER (depth = 0) AS gaps,
           sum(days) FILTER (depth > 1) AS doubled
    FROM stretches
    GROUP BY ALL
)
SELECT source, entity_id, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (final_day IS NULL OR final_day < first_day) AS bad_rows,
       coalesce(gaps, 0)::BIGINT AS gap_days, coalesce(doubled, 0)::BIGINT AS overlap_days
FROM distinct_rows LEFT JOIN in_days USING (source, entity_id)
GROUP BY source, entity_id, gaps, doubled
HAVING repeated_rows + bad_rows + gap_days + overlap_days > 0
