-- Employee numbers on which the census, the benefit costs and the person extract disagree.
-- uses: employee_census, benefit_costs, person_extract
WITH census AS (
    SELECT EmployeeNumber,
           [list(Surname), list(Email), list(Postcode), list(JobTitle), list(Company),
            list(Location)] AS sent
    FROM employee_census GROUP BY ALL
), documents AS (
    SELECT Person_Number,
           [list(Last_Name), flatten(list(Email)), flatten(list(Postal)),
            flatten(list([unit.Position_Name for unit in Asg_Units])),
            flatten(list([unit.Department_Name for unit in Asg_Units])),
            flatten(list([unit.Location_Name for unit in Asg_Units]))] AS extracted
    FROM person_extract GROUP BY ALL
), compared AS (
    SELECT EmployeeNumber,
           unnest(['Surname', 'Email', 'Postcode', 'JobTitle', 'Company', 'Location']) AS finding,
           list_sort(list_distinct(unnest(sent))) AS census_values,
           list_sort(list_distinct(unnest(extracted))) AS extract_values
    FROM census JOIN documents ON EmployeeNumber IS NOT DISTINCT FROM Person_Number
)
FROM compared WHERE census_values <> extract_values
UNION ALL
SELECT *, 'cost_without_census', NULL, NULL
FROM (SELECT EmployeeNumber FROM benefit_costs WHERE EmployeeCost::DECIMAL(28, 2) <> 0
      EXCEPT SELECT EmployeeNumber FROM census)
UNION ALL
SELECT *, 'census_without_costs', NULL, NULL
FROM (SELECT EmployeeNumber FROM census EXCEPT SELECT EmployeeNumber FROM benefit_costs)
UNION ALL
SELECT *, 'census_without_extract', NULL, NULL
FROM (SELECT EmployeeNumber FROM census EXCEPT SELECT Person_Number FROM documents)
