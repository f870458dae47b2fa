-- Every sex and country code in use, and how it decodes.
WITH used AS (
    SELECT 'SEX' AS lookup_type, sex AS lookup_code, person_id FROM people
    UNION ALL
    SELECT 'COUNTRY', country, person_id FROM addresses
), matches AS (
    SELECT lookup_type, lookup_code,
           coalesce(list(meaning) FILTER (enabled_flag = 'Y'), []) AS meanings
    FROM lookup_values
    GROUP BY ALL
)
SELECT lookup_type, lookup_code,
       CASE WHEN lookup_code IS NULL THEN 'no_code'
            WHEN meanings IS NULL THEN 'unknown'
            WHEN len(meanings) = 0 THEN 'disabled'
            WHEN len(meanings) > 1 THEN 'ambiguous'
            ELSE 'decoded' END AS outcome,
       if(len(meanings) = 1, meanings[1], NULL) AS meaning,
       count(*) AS source_rows, count(DISTINCT person_id) AS people
FROM used LEFT JOIN matches USING (lookup_type, lookup_code)
GROUP BY ALL
