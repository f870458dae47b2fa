-- The job history with one row per start, each running until the next.
WITH winners AS (
    SELECT * FROM assignments
    QUALIFY row_number() OVER (PARTITION BY assignment_id, effective_start_date
                               ORDER BY effective_sequence DESC) = 1
)
SELECT assignment_id, effective_start_date, effective_sequence,
       coalesce(lead(effective_start_date) OVER history - 1, DATE '4712-12-31') AS valid_to,
       lead(effective_start_date) OVER history IS NULL AS is_last, person_id,
       assignment_status_type, organization_id, position_id, location_id, manager_assignment_id
FROM winners
WINDOW history AS (PARTITION BY assignment_id ORDER BY effective_start_date)
