-- Clusters of people who appear to be the same human, by comparing them pair by pair.
WITH RECURSIVE latest AS (
    SELECT person_id, date_of_birth, emails,
           nullif(lower(trim(first_name, ' ')), '') AS given,
           nullif(lower(trim(last_name, ' ')), '') AS surname
    FROM people
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY effective_start_date DESC) = 1
), home_emails AS (
    SELECT person_id, lower(trim(email.email_address, ' ')) AS address
    FROM (SELECT person_id, unnest(emails) AS email FROM latest)
    WHERE email.email_type = 'H1' AND address NOT IN ('', 'none@unknown.example')
), links AS (
    SELECT a.person_id AS one, b.person_id AS other
    FROM latest a JOIN latest b USING (date_of_birth, given)
    WHERE list_bool_or([
        a.surname[:i - 1] = b.surname[:i - 1]
        AND (a.surname[i + 1:] IN (b.surname[i + 1:], b.surname[i:])
             OR a.surname[i:] = b.surname[i + 1:])
        FOR i IN range(1, length(a.surname) + 2)])
    UNION
    SELECT a.person_id, b.person_id FROM home_emails a JOIN home_emails b USING (address)
), reachable AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT one AS person_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY one
HAVING count(*) > 1
