-- Latest-change job versions, with their codes as labels.
SELECT *,
       array_to_string(
           [upper(piece[1]) || lower(piece[2:])
            FOR piece IN regexp_extract_all(replace(full_part_time, '_', ' '),
                                            '[\pL\pN]+|[^\pL\pN]')], '') AS EmploymentType,
       if(assignment_status_type = 'ACTIVE', 'Active', 'Inactive') AS EmployeeStatus,
       MAP {'Y': 'TRUE', 'N': 'FALSE'}[ass_attribute5] AS PMIBenefitsDay1,
       MAP {'Y': 'TRUE', 'N': 'FALSE'}[ass_attribute6] AS DentalBenefitsDay1
FROM assignments
WHERE effective_latest_change = 'Y'
