-- The nearest active job up the line that someone else holds.
-- uses: manager_walks
WITH nearest AS (
    SELECT origin.id, origin.manager,
           min({steps: steps, id: here.id, person_id: here.person_id})
               FILTER (here.active AND here.person_id <> origin.person_id) AS acting
    FROM manager_walks
    WHERE origin.active
    GROUP BY ALL
)
SELECT id AS assignment_id, manager AS manager_assignment_id, acting.id AS acting_assignment_id,
       acting.person_id AS acting_person_id, acting.steps AS steps_up
FROM nearest
