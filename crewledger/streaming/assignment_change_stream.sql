-- Each job's newest version.
SELECT assignment_id, effective_start_date, effective_sequence, person_id, assignment_status_type,
       organization_id, position_id, location_id, manager_assignment_id
FROM assignments
QUALIFY row_number() OVER (PARTITION BY assignment_id
                           ORDER BY effective_start_date DESC, effective_sequence DESC) = 1
