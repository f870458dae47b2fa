-- Each person's bursts of edits, with no pause of more than 30 minutes.
WITH marked AS (
    SELECT person_id, creation_date, effective_start_date,
           coalesce(creation_date > lag(creation_date) OVER (
               PARTITION BY person_id ORDER BY creation_date) + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM assignments)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY person_id ORDER BY creation_date) AS burst
    FROM marked
)
SELECT person_id, min(creation_date) AS first_edit, max(creation_date) AS last_edit,
       count(*) AS edits, min(effective_start_date) AS earliest_effective
FROM numbered
GROUP BY person_id, burst
