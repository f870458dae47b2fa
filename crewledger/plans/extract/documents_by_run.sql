-- The person documents of every run of the extract.
-- uses: extract_days, job_blocks_by_run
WITH versions AS (
    SELECT *,
           [t FOR t IN person_types IF t.system_person_type IN ('EMP', 'CWK', 'PWK', 'EX_EMP')]
               AS worker_types
    FROM people JOIN extract_days ON creation_date::DATE <= entered_by
), roots AS (
    SELECT * FROM versions
    WHERE effective_end_date >= as_of
    QUALIFY row_number() OVER (PARTITION BY run, person_id ORDER BY effective_start_date) = 1
), jobs AS (
    SELECT run, person_id,
           list_sort(list(struct_pack(*COLUMNS(
               * EXCLUDE (run, person_id, assignment_id, effective_sequence)))),
               'ASC', 'NULLS FIRST')
               AS items
    FROM job_blocks_by_run
    GROUP BY run, person_id
), homes AS (
    SELECT run, person_id, postal_code
    FROM addresses JOIN extract_days ON creation_date::DATE <= entered_by
    WHERE address_type = 'HOME'
    QUALIFY rank() OVER (PARTITION BY run, person_id ORDER BY creation_date DESC) = 1
), nested AS (
    SELECT r.*, coalesce(items, []) AS job_list, coalesce(codes, []) AS postal_codes
    FROM roots r
    LEFT JOIN jobs USING (run, person_id)
    LEFT JOIN (SELECT run, person_id, list(postal_code) AS codes FROM homes GROUP BY ALL)
         USING (run, person_id)
    ANTI JOIN versions naming ON naming.run = r.run AND naming.contact_person_id = r.person_id
    WHERE len(r.worker_types) > 0
)
SELECT run, person_number AS Person_Number, title AS Title, first_name AS First_Name,
       last_name AS Last_Name, middle_name AS Middle_Name, person_id AS Person_Id,
       nam_information15 AS Preferred_First_Name, nam_information16 AS Preferred_Surname,
       [{business_function: j.Business_Function,
         person_assignment_number: j.Person_Assignment_Number,
         contact_following_end_of_employment: j.Contact_Following_End_of_Employment,
         effective_start_date: j.Effective_Start_Date} FOR j IN job_list] AS Asg,
       [{position_name: j.Position_Name, department_name: j.Department_Name,
         department_id: j.Department_ID, location_name: j.Location_Name,
         position_id: j.Position_ID, location_id: j.Location_ID} FOR j IN job_list] AS Asg_Units,
       [{manager_email_address: j.Manager_Email_Address, manager_name: j.Manager_Name,
         manager_number: j.Manager_Number, manager_assignment_number: j.Manager_Assignment_Number}
        FOR j IN job_list] AS Asg_Manager,
       [{hire: if(j.Hire_Date IS NULL, [],
                  [{hire_date: j.Hire_Date, termination_date: j.Termination_Date,
                    last_day_in_the_office: j.Last_day_in_the_office}])}
        FOR j IN job_list] AS Asg_Hire,
       list_sort(postal_codes, 'ASC', 'NULLS FIRST') AS Postal,
       list_sort([e.email_address FOR e IN coalesce(emails, []) IF e.email_type = 'W1'],
                 'ASC', 'NULLS FIRST') AS Email,
       list_sort([t.system_person_type FOR t IN worker_types
                  IF as_of BETWEEN t.effective_start_date AND t.effective_end_date]) AS Person_type
FROM nested
