"""Declared schemas for the workforce and payroll system exports."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_VALIDITY_FIELDS = {"effective_start_date": DAY, "effective_end_date": DAY}

SCHEMAS = {
    "people": make_struct(
        person_id=ID,
        person_number=TEXT,
        **_VALIDITY_FIELDS,
        date_of_birth=DAY,
        sex=TEXT,
        title=TEXT,
        first_name=TEXT,
        middle_name=TEXT,
        last_name=TEXT,
        nam_information15=TEXT,
        nam_information16=TEXT,
        person_types=ArrayType(
            make_struct(system_person_type=TEXT, **_VALIDITY_FIELDS)
        ),
        emails=ArrayType(make_struct(email_type=TEXT, email_address=TEXT)),
        contact_person_id=ID,
        creation_date=TIME,
    ),
    "addresses": make_struct(
        person_id=ID,
        address_type=TEXT,
        address_line_1=TEXT,
        address_line_2=TEXT,
        town_or_city=TEXT,
        region_2=TEXT,
        country=TEXT,
        postal_code=TEXT,
        **_VALIDITY_FIELDS,
        creation_date=TIME,
    ),
    "service_periods": make_struct(
        period_of_service_id=ID,
        person_id=ID,
        date_start=DAY,
        actual_termination_date=DAY,
        last_working_date=DAY,
        attribute1=TEXT,
    ),
    "assignments": make_struct(
        assignment_id=ID,
        **_VALIDITY_FIELDS,
        effective_sequence=IntegerType(),
        effective_latest_change=TEXT,
        assignment_number=TEXT,
        person_id=ID,
        period_of_service_id=ID,
        assignment_type=TEXT,
        assignment_status_type=TEXT,
        primary_flag=TEXT,
        primary_assignment_flag=TEXT,
        legislation_code=TEXT,
        legal_entity_id=ID,
        organization_id=ID,
        position_id=ID,
        location_id=ID,
        manager_assignment_id=ID,
        full_part_time=TEXT,
        normal_hours=DecimalType(7, 3),
        ass_attribute_number1=DecimalType(5, 2),
        ass_attribute1=TEXT,
        ass_attribute5=TEXT,
        ass_attribute6=TEXT,
        work_measures=ArrayType(make_struct(unit=TEXT, value=DecimalType(7, 4))),
        payroll_relationship_id=ID,
        payroll_assignment_id=ID,
        payroll_term_id=ID,
        creation_date=TIME,
    ),
    "salaries": make_struct(
        person_id=ID, salary_amount=DecimalType(14, 2), date_from=DAY, date_to=DAY
    ),
    "element_entries": make_struct(
        person_id=ID, element_type_id=ID, **_VALIDITY_FIELDS
    ),
    "pay_actions": make_struct(
        payroll_rel_action_id=ID,
        payroll_action_id=ID,
        earn_time_period_id=ID,
        payroll_relationship_id=ID,
        person_id=ID,
        action_status=TEXT,
        retro_component_id=ID,
        action_sequence=LongType(),
        creation_date=TIME,
    ),
    "pay_results": make_struct(
        run_result_id=ID,
        input_value_id=ID,
        payroll_rel_action_id=ID,
        element_type_id=ID,
        payroll_assignment_id=ID,
        payroll_term_id=ID,
        result_value=TEXT,
        creation_date=TIME,
    ),
    "pay_periods": make_struct(
        time_period_id=ID,
        payroll_id=ID,
        period_name=TEXT,
        period_category=TEXT,
        start_date=DAY,
        end_date=DAY,
        process_sub_date=DAY,
    ),
    "pay_inputs": make_struct(
        input_value_id=ID,
        input_name=TEXT,
        base_name=TEXT,
        element_type_id=ID,
        element_name=TEXT,
        classification=TEXT,
        **_VALIDITY_FIELDS,
        element_groups=ArrayType(make_struct(group_name=TEXT, description=TEXT)),
        balance_feeds=ArrayType(make_struct(balance_name=TEXT, scale=IntegerType())),
    ),
    "org_units": make_struct(
        unit_id=ID, unit_type=TEXT, name=TEXT, language=TEXT, **_VALIDITY_FIELDS
    ),
    "lookup_values": make_struct(
        lookup_type=TEXT,
        lookup_code=TEXT,
        meaning=TEXT,
        description=TEXT,
        tag=TEXT,
        enabled_flag=TEXT,
        language=TEXT,
        source_lang=TEXT,
    ),
}

# Reference tables that hold system configuration. They do not grow with headcount.
SETUP_TABLES = frozenset({"pay_periods", "pay_inputs", "org_units", "lookup_values"})


def select_schema(table: str, columns: Sequence[str]) -> StructType:
    """Return the declared schema for the given columns of a source table."""
    return StructType([SCHEMAS[table][column] for column in columns])
