-- Every job version with its labels and the names its units had when it began.
-- uses: labelled_versions
WITH names AS (
    SELECT u.unit_id, d.day, arg_max(u.name, u.effective_start_date) AS name
    FROM (SELECT DISTINCT effective_start_date AS day FROM assignments) d
    JOIN org_units u ON d.day BETWEEN u.effective_start_date AND u.effective_end_date
    WHERE u.language = 'US'
    GROUP BY ALL
)
SELECT DISTINCT assignment_id, effective_start_date, effective_sequence,
       post.name AS JobTitle, department.name AS Company, place.name AS Location,
       EmploymentType, EmployeeStatus,
       CASE place.name = 'Dublin' WHEN true THEN 'IRL' WHEN false THEN 'GBR' END
           AS CountryIdentifier,
       PMIBenefitsDay1, DentalBenefitsDay1
FROM labelled_versions v
LEFT JOIN names post ON post.unit_id = position_id AND post.day = effective_start_date
LEFT JOIN names department
       ON department.unit_id = organization_id AND department.day = effective_start_date
LEFT JOIN names place ON place.unit_id = location_id AND place.day = effective_start_date
