-- The census on three run dates. one_language marks rows whose units are all named in US English.
-- uses: labelled_versions, rate_table
WITH days AS (
    SELECT unnest([DATE '2025-07-31', DATE '2025-08-01', DATE '2025-08-28']) AS run_date
), meanings AS (
    SELECT * FROM lookup_values WHERE enabled_flag = 'Y' AND language = 'US'
), employees AS (
    SELECT run_date, p.*,
           unnest(coalesce(nullif([e.email_address FOR e IN emails IF e.email_type = 'W1'], []),
                           [NULL])) AS work_email
    FROM (SELECT *, unnest(person_types) AS kind FROM people) p
    JOIN days ON run_date BETWEEN p.effective_start_date AND p.effective_end_date
    WHERE kind.system_person_type IN ('EMP', 'EX_EMP')
      AND run_date BETWEEN kind.effective_start_date AND kind.effective_end_date
), jobs AS (
    SELECT run_date, v.*, employer.language, s.date_start, s.actual_termination_date AS leaves
    FROM (SELECT *, unnest(work_measures) AS measure FROM labelled_versions) v
    JOIN days ON run_date BETWEEN v.effective_start_date AND v.effective_end_date
    JOIN org_units employer
      ON employer.unit_id = v.legal_entity_id
     AND run_date BETWEEN employer.effective_start_date AND employer.effective_end_date
    LEFT JOIN service_periods s USING (period_of_service_id, person_id)
    WHERE assignment_type = 'E' AND primary_assignment_flag = 'Y' AND measure.unit = 'FTE'
      AND employer.name IN ('Quorvane UK', 'Quorvane Ireland')
      AND if(EmployeeStatus = 'Active', coalesce(leaves - run_date, 0) <= 180,
             leaves - run_date BETWEEN -30 AND 180)
)
SELECT p.run_date,
       list_distinct([j.language, post.language, department.language, place.language]) = ['US']
           AS one_language,
       p.person_id,
       person_number AS EmployeeNumber, title AS Title, first_name AS FirstName,
       last_name AS Surname, nam_information15 AS PreferredName, work_email AS Email,
       sex.meaning AS Gender,
       strftime(date_of_birth, '%d/%m/%Y') AS Birthdate,
       strftime(date_start, '%d/%m/%Y') AS GroupStartDate,
       strftime(j.effective_start_date, '%d/%m/%Y') AS StartDate,
       post.name AS JobTitle, department.name AS Company, place.name AS Location,
       ass_attribute1 AS Department, EmploymentType, EmployeeStatus,
       salary_amount AS SalaryAmount, r.* EXCLUDE (terms),
       address_line_1 AS Address1, address_line_2 AS Address2, town_or_city AS City,
       region_2 AS County, nation.meaning AS Country, postal_code AS Postcode,
       CASE place.name = 'Dublin' WHEN true THEN 'IRL' WHEN false THEN 'GBR' END
           AS CountryIdentifier,
       PMIBenefitsDay1, DentalBenefitsDay1,
       strftime(leaves, '%d/%m/%Y') AS LeaveDate, measure.value AS FTE
FROM employees p
JOIN jobs j ON j.person_id = p.person_id AND j.run_date = p.run_date
LEFT JOIN salaries s ON s.person_id = p.person_id AND p.run_date BETWEEN s.date_from AND s.date_to
LEFT JOIN addresses a
       ON a.person_id = p.person_id
      AND p.run_date BETWEEN a.effective_start_date AND a.effective_end_date
LEFT JOIN org_units post
       ON post.unit_id = position_id
      AND j.effective_start_date BETWEEN post.effective_start_date AND post.effective_end_date
LEFT JOIN org_units department
       ON department.unit_id = organization_id
      AND j.effective_start_date
          BETWEEN department.effective_start_date AND department.effective_end_date
LEFT JOIN org_units place
       ON place.unit_id = location_id
      AND j.effective_start_date BETWEEN place.effective_start_date AND place.effective_end_date
LEFT JOIN meanings sex ON sex.lookup_type = 'SEX' AND sex.lookup_code = p.sex
LEFT JOIN meanings nation ON nation.lookup_type = 'COUNTRY' AND nation.lookup_code = a.country
JOIN rate_table r
  ON r.terms IS NOT DISTINCT FROM
      (full_part_time, normal_hours, ass_attribute_number1, salary_amount)
