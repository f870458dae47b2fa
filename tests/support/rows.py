"""Source row builders with sensible defaults, so tests specify only the relevant fields.

Together the defaults describe one synthetic employee who is paid in August 2025.
"""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from crewledger.settings import OPEN_END
from crewledger.sources.schemas import SCHEMAS

HIRE_DATE = date(2020, 1, 1)
CREATION_TIME = datetime(2020, 1, 1, 9)
PAYMENT_TIME = datetime(2025, 8, 25, 9)
EMPLOYER = 900


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to a folder. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the source table's schema. Missing columns are null."""
    assert all(set(row) <= set(SCHEMAS[table_name].names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def effective_dates(
    start: date | None = HIRE_DATE, end: date | None = OPEN_END
) -> dict:
    return {"effective_start_date": start, "effective_end_date": end}


def person_type(code="EMP", start=HIRE_DATE, end=OPEN_END) -> dict:
    return {"system_person_type": code, **effective_dates(start, end)}


def email(address, email_type="W1") -> dict:
    return {"email_type": email_type, "email_address": address}


def person(person_id=1, start=HIRE_DATE, end=OPEN_END, **others) -> dict:
    return {
        "person_id": person_id,
        "person_number": str(person_id),
        **effective_dates(start, end),
        "first_name": f"First{person_id}",
        "last_name": f"Last{person_id}",
        "person_types": [person_type()],
        "creation_date": CREATION_TIME,
        **others,
    }


def address(person_id=1, start=HIRE_DATE, end=OPEN_END, **others) -> dict:
    return {
        "person_id": person_id,
        "address_type": "HOME",
        **effective_dates(start, end),
        "creation_date": CREATION_TIME,
        **others,
    }


def service(person_id=1, start=HIRE_DATE, leaves=None, **others) -> dict:
    return {
        "period_of_service_id": person_id,
        "person_id": person_id,
        "date_start": start,
        "actual_termination_date": leaves,
        **others,
    }


def job(person_id=1, start=HIRE_DATE, end=OPEN_END, **others) -> dict:
    return {
        "assignment_id": person_id,
        **effective_dates(start, end),
        "effective_sequence": 1,
        "effective_latest_change": "Y",
        "assignment_number": f"E{person_id}",
        "person_id": person_id,
        "period_of_service_id": person_id,
        "assignment_type": "E",
        "assignment_status_type": "ACTIVE",
        "primary_flag": "Y",
        "primary_assignment_flag": "Y",
        "legislation_code": "GB",
        "legal_entity_id": EMPLOYER,
        "full_part_time": "FULL_TIME",
        "normal_hours": Decimal("37.5"),
        "work_measures": [{"unit": "FTE", "value": Decimal(1)}],
        "payroll_relationship_id": person_id,
        "payroll_assignment_id": person_id,
        "payroll_term_id": person_id,
        "creation_date": CREATION_TIME,
        **others,
    }


def salary(person_id=1, amount="30000", start=HIRE_DATE, end=OPEN_END) -> dict:
    value = None if amount is None else Decimal(amount)
    return {
        "person_id": person_id,
        "salary_amount": value,
        "date_from": start,
        "date_to": end,
    }


def element_entry(person_id=1, element_id=1, start=HIRE_DATE, end=OPEN_END) -> dict:
    return {
        "person_id": person_id,
        "element_type_id": element_id,
        **effective_dates(start, end),
    }


def period(month=8, **others) -> dict:
    next_month_start = date(2025 + month // 12, month % 12 + 1, 1)
    return {
        "time_period_id": month,
        "payroll_id": 1,
        "period_name": f"2025-{month:02d}",
        "period_category": "E",
        "start_date": date(2025, month, 1),
        "end_date": date.fromordinal(next_month_start.toordinal() - 1),
        "process_sub_date": date(2025, month, 25),
        **others,
    }


def action(action_id=1, person_id=1, month=8, **others) -> dict:
    return {
        "payroll_rel_action_id": action_id,
        "payroll_action_id": month,
        "earn_time_period_id": month,
        "payroll_relationship_id": person_id,
        "person_id": person_id,
        "action_status": "C",
        "action_sequence": action_id,
        "creation_date": PAYMENT_TIME,
        **others,
    }


def pay_input(
    input_id=1, element_name="Basic Salary", groups=(), feeds=(), **others
) -> dict:
    return {
        "input_value_id": input_id,
        "input_name": "Pay Value",
        "base_name": "Amount",
        "element_type_id": input_id,
        "element_name": element_name,
        "classification": "Earnings",
        **effective_dates(),
        "element_groups": [
            {"group_name": name, "description": "Deduction"} for name in groups
        ],
        "balance_feeds": [{"balance_name": name, "scale": 1} for name in feeds],
        **others,
    }


def result(result_id=1, value="10", action_id=1, input_id=1, **others) -> dict:
    return {
        "run_result_id": result_id,
        "input_value_id": input_id,
        "payroll_rel_action_id": action_id,
        "element_type_id": input_id,
        "result_value": value,
        "creation_date": PAYMENT_TIME,
        **others,
    }


def unit(
    unit_id=EMPLOYER, name="Quorvane UK", start=HIRE_DATE, end=OPEN_END, **others
) -> dict:
    return {
        "unit_id": unit_id,
        "unit_type": "EMPLOYER" if unit_id >= EMPLOYER else "DEPARTMENT",
        "name": name,
        "language": "US",
        **effective_dates(start, end),
        **others,
    }


def lookup(lookup_type, code, meaning, **others) -> dict:
    return {
        "lookup_type": lookup_type,
        "lookup_code": code,
        "meaning": meaning,
        "enabled_flag": "Y",
        "language": "US",
        "source_lang": "US",
        **others,
    }
