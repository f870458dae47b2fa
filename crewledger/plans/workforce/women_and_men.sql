-- Salaried employees whose current person version has sex F or M.
-- uses: salaried_employees
WITH sexes AS (
    SELECT person_id, sex FROM people
    WHERE DATE '2025-08-28' BETWEEN effective_start_date AND effective_end_date
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY effective_start_date DESC) = 1
)
SELECT legal_entity_id, position_id, location_id, sex, salary / 52 / normal_hours AS hourly
FROM salaried_employees JOIN sexes USING (person_id)
WHERE sex IN ('F', 'M')
