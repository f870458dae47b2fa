"""Person document schemas, with the field names and order expected by downstream consumers."""

from pyspark.sql.types import ArrayType, StructType

from crewledger.sources.schemas import DAY, ID, TEXT, make_struct

PERSON_ID = "Person_Id"

PERSON_SCHEMA = make_struct(
    Person_Number=TEXT,
    Title=TEXT,
    First_Name=TEXT,
    Last_Name=TEXT,
    Middle_Name=TEXT,
    Person_Id=ID,
    Preferred_First_Name=TEXT,
    Preferred_Surname=TEXT,
)

JOB_SCHEMA = make_struct(
    Business_Function=TEXT,
    Position_Name=TEXT,
    Department_Name=TEXT,
    Department_ID=ID,
    Location_Name=TEXT,
    Position_ID=ID,
    Location_ID=ID,
    Manager_Email_Address=TEXT,
    Manager_Name=TEXT,
    Manager_Number=TEXT,
    Person_Assignment_Number=TEXT,
    Contact_Following_End_of_Employment=TEXT,
    Effective_Start_Date=DAY,
    Manager_Assignment_Number=TEXT,
)

HIRE_SCHEMA = make_struct(
    Hire_Date=DAY, Termination_Date=DAY, Last_day_in_the_office=DAY
)

# Maps each block that is an array of scalars to the field name used for its elements.
VALUE_BLOCKS = {
    "Postal": "Personal_Postal_Code",
    "Email": "Work_Email_Address",
    "Person_type": "Person_Type",
}

DOCUMENT_SCHEMA = StructType(
    [
        *PERSON_SCHEMA,
        *make_struct(
            Asg=ArrayType(
                StructType([*JOB_SCHEMA, *make_struct(Hire=ArrayType(HIRE_SCHEMA))])
            )
        ),
        *make_struct(**dict.fromkeys(VALUE_BLOCKS, ArrayType(TEXT))),
    ]
)
