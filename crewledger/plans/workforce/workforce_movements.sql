-- The monthly bridge from opening to closing headcount per department.
-- uses: posts_at_month_ends
WITH active AS (
    SELECT month_end, person_id, organization_id, true AS present
    FROM posts_at_month_ends
    WHERE active_employee
), compared AS (
    SELECT month_end, earlier.organization_id AS was_in, later.organization_id AS is_in,
           earlier.present AS was_present, later.present AS is_present
    FROM active later
    FULL JOIN (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM active) earlier
         USING (month_end, person_id)
    WHERE month_end BETWEEN DATE '2015-01-31' AND DATE '2025-08-31'
), sides AS (
    SELECT *, was_in AS organization_id, true AS opens FROM compared WHERE was_present
    UNION ALL
    SELECT *, is_in, false FROM compared WHERE is_present
), bridge AS (
    SELECT month_end, organization_id,
           count(*) FILTER (opens) AS opening,
           count(*) FILTER (was_present IS NULL) AS joiners,
           count(*) FILTER (NOT opens AND was_present AND was_in IS DISTINCT FROM is_in)
               AS moved_in,
           count(*) FILTER (opens AND is_present AND was_in IS DISTINCT FROM is_in) AS moved_out,
           count(*) FILTER (is_present IS NULL) AS leavers,
           count(*) FILTER (NOT opens) AS closing
    FROM sides
    GROUP BY ALL
)
SELECT *, 12 * sum(leavers) OVER one_year / nullif(sum(opening) OVER one_year, 0) AS turnover_12m
FROM bridge
WINDOW one_year AS (PARTITION BY organization_id ORDER BY year(month_end) * 12 + month(month_end)
                    RANGE 11 PRECEDING)
