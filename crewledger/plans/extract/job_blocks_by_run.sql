-- The job block of every run of the extract.
-- uses: extract_days
WITH versions AS (
    SELECT DISTINCT * FROM assignments JOIN extract_days ON creation_date::DATE <= entered_by
    WHERE effective_latest_change = 'Y'
), jobs AS (
    SELECT *, greatest(as_of, effective_start_date) AS day
    FROM versions
    WHERE primary_flag = 'Y'
    QUALIFY rank() OVER (PARTITION BY run, person_id ORDER BY effective_start_date DESC) = 1
), with_manager AS (
    SELECT j.*,
           (SELECT arg_max(m, (m.effective_start_date, m.effective_sequence)) FROM versions m
            WHERE m.run = j.run AND m.assignment_id = j.manager_assignment_id
              AND j.day BETWEEN m.effective_start_date AND m.effective_end_date) AS manager_job
    FROM jobs j
    WHERE assignment_type IN ('E', 'C', 'P') AND effective_end_date >= as_of
), with_person AS (
    SELECT j.*,
           (SELECT arg_max(p, p.effective_start_date) FROM people p
            WHERE p.person_id = j.manager_job.person_id AND p.creation_date::DATE <= j.entered_by
              AND j.day BETWEEN p.effective_start_date AND p.effective_end_date) AS manager
    FROM with_manager j
), names AS (
    SELECT u.unit_id, d.day, arg_max(u.name, u.effective_start_date) AS name
    FROM (SELECT DISTINCT day FROM jobs) d
    JOIN org_units u ON d.day BETWEEN u.effective_start_date AND u.effective_end_date
    WHERE u.language = 'US'
    GROUP BY ALL
)
SELECT run, j.person_id, assignment_id, effective_sequence,
       ass_attribute1 AS Business_Function, post.name AS Position_Name,
       department.name AS Department_Name, organization_id AS Department_ID,
       place.name AS Location_Name, position_id AS Position_ID, location_id AS Location_ID,
       list_min([e.email_address FOR e IN manager.emails IF e.email_type = 'W1'])
           AS Manager_Email_Address,
       coalesce(manager.first_name || ' ' || manager.last_name, manager.first_name,
                manager.last_name) AS Manager_Name,
       manager.person_number AS Manager_Number, assignment_number AS Person_Assignment_Number,
       s.attribute1 AS Contact_Following_End_of_Employment,
       effective_start_date AS Effective_Start_Date,
       manager_job.assignment_number AS Manager_Assignment_Number,
       s.date_start AS Hire_Date, s.actual_termination_date AS Termination_Date,
       s.last_working_date AS Last_day_in_the_office
FROM with_person j
LEFT JOIN service_periods s USING (period_of_service_id)
LEFT JOIN names post ON post.unit_id = position_id AND post.day = j.day
LEFT JOIN names department ON department.unit_id = organization_id AND department.day = j.day
LEFT JOIN names place ON place.unit_id = location_id AND place.day = j.day
