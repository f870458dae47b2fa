-- The extract as flat rows, with null for empty text.
-- uses: person_extract, extract_assignment_block
WITH postal AS (SELECT Person_Id, unnest(Postal) AS Personal_Postal_Code FROM person_extract),
     email AS (SELECT Person_Id, unnest(Email) AS Work_Email_Address FROM person_extract),
     kind AS (SELECT Person_Id, unnest(Person_type) AS Person_Type FROM person_extract),
     person AS (SELECT * EXCLUDE (Person_type) FROM person_extract)
SELECT nullif(COLUMNS('^(Person_Number|Title|First_Name|Last_Name|Middle_Name)$'), ''),
       person.Person_Id,
       nullif(COLUMNS('^(Preferred_.*|Business_Function|Position_Name|Department_Name)$'), ''),
       Department_ID, nullif(Location_Name, '') AS Location_Name, Position_ID, Location_ID,
       nullif(COLUMNS('^(Manager_(Email_Address|Name|Number)|Person_Assignment_.*|Contact_.*)$'),
              ''),
       Effective_Start_Date, nullif(Manager_Assignment_Number, '') AS Manager_Assignment_Number,
       Hire_Date, Termination_Date, Last_day_in_the_office,
       nullif(COLUMNS('^(Personal_Postal_Code|Work_Email_Address|Person_Type)$'), '')
FROM person
LEFT JOIN extract_assignment_block USING (Person_Id)
LEFT JOIN postal USING (Person_Id)
LEFT JOIN email USING (Person_Id)
LEFT JOIN kind USING (Person_Id)
