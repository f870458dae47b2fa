-- Which fields each job version changed.
WITH fields AS (
    SELECT DISTINCT assignment_id, effective_start_date, effective_sequence, creation_date,
           unnest(['assignment_status_type', 'organization_id', 'position_id', 'location_id',
                   'manager_assignment_id', 'full_part_time', 'normal_hours', 'ass_attribute1'])
               AS field_name,
           unnest([assignment_status_type, organization_id::VARCHAR, position_id::VARCHAR,
                   location_id::VARCHAR, manager_assignment_id::VARCHAR, full_part_time,
                   normal_hours::VARCHAR, ass_attribute1]) AS new_value
    FROM assignments
)
SELECT assignment_id, effective_start_date, effective_sequence, field_name,
       lag(new_value) OVER history AS old_value, new_value,
       creation_date::DATE > effective_start_date AS backdated
FROM fields
WINDOW history AS (PARTITION BY assignment_id, field_name
                   ORDER BY effective_start_date, effective_sequence)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
