"""Shared report definitions for assignment versions, posts, salaries and active employees."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, get, sort_array, struct

from crewledger.functions import ColumnOrName
from crewledger.operators.lookups import in_language
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.temporal import (
    END,
    START,
    as_of_snapshot,
    to_spans,
    is_valid_on,
)
from crewledger.operators.timelines import resolve_overlaps
from crewledger.sources.tables import Tables

# Identifies an assignment version. Rows that share this key are duplicates.
VERSION_KEY = ("assignment_id", "effective_start_date", "effective_sequence")
# An assignment's holder and organisational placement, as persisted in assignment histories.
PLACEMENT_COLUMNS = (
    "person_id",
    "assignment_status_type",
    "organization_id",
    "position_id",
    "location_id",
    "manager_assignment_id",
)
SERVICE_KEY = ("period_of_service_id", "person_id")
LEAVE_DATE = "actual_termination_date"

# When primary assignment versions overlap, the greatest by POST_ORDER is the person's post.
_POST_TIE_BREAK = ("effective_sequence", "assignment_id")
POST_ORDER = (START, *_POST_TIE_BREAK)


def latest_changes(assignments: DataFrame) -> DataFrame:
    """Return the assignment versions that were not superseded on their start date."""
    return assignments.where(col("effective_latest_change") == "Y")


def main_versions(assignments: DataFrame) -> DataFrame:
    """Return the latest-change versions of each person's primary assignment."""
    return latest_changes(assignments).where(col("primary_flag") == "Y")


def is_active() -> Column:
    """Check whether an assignment version is active (neither suspended nor ended)."""
    return col("assignment_status_type") == "ACTIVE"


def is_active_employee() -> Column:
    """Check whether an assignment version is active and held by an employee."""
    return (col("assignment_type") == "E") & is_active()


def fte_measures() -> Column:
    """Return an array of an assignment version's full-time equivalent (FTE) values."""
    return F.filter("work_measures", lambda measure: measure["unit"] == "FTE")["value"]


def highest_fte() -> Column:
    """Return an assignment version's maximum FTE value, or null if it has none."""
    return array_max(fte_measures())


def email_addresses(email_type: str) -> Column:
    """Return a person version's email addresses of one type: W1 for work, H1 for home."""
    return F.filter("emails", lambda email: email["email_type"] == email_type)[
        "email_address"
    ]


def person_types(allowed_types: tuple[str, ...], day: date | None = None) -> Column:
    """Return a person version's types in ``allowed_types`` that are valid on ``day``, if given."""

    def is_match(item: Column) -> Column:
        is_allowed = item["system_person_type"].isin(*allowed_types)
        return (
            is_allowed
            if day is None
            else is_allowed & is_valid_on(day, item[START], item[END])
        )

    return F.filter("person_types", is_match)["system_person_type"]


def people_as_of(people: DataFrame, day: date) -> DataFrame:
    """Return each person's version as of ``day``, resolving overlaps by latest start date."""
    return greatest_per_key(as_of_snapshot(people, day), ["person_id"], [START])


def posts_as_of(assignments: DataFrame, day: date) -> DataFrame:
    """Return each person's post: their latest primary assignment version valid on ``day``."""
    versions = as_of_snapshot(main_versions(assignments), day)
    return greatest_per_key(versions, ["person_id"], POST_ORDER)


def post_timeline(assignments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Build the timeline equivalent of ``posts_as_of``, with ``assignment_id`` and ``columns``."""
    spans = to_spans(
        main_versions(assignments), "person_id", *_POST_TIE_BREAK, *columns
    )
    return resolve_overlaps(spans, ["person_id"], _POST_TIE_BREAK).drop(
        "effective_sequence"
    )


def positive_salaries(salaries: DataFrame) -> DataFrame:
    """Filter to positive salaries. Null, zero and negative amounts are data entry errors."""
    return salaries.where(col("salary_amount") > 0)


def salaries_as_of(salaries: DataFrame, day: date) -> DataFrame:
    """Return each person's salary as of ``day``.

    Overlaps are resolved by latest start date, then by highest amount.
    """
    snapshot = as_of_snapshot(salaries, day, "date_from", "date_to")
    latest_salaries = greatest_per_key(
        snapshot, ["person_id"], ["date_from", "salary_amount"]
    )
    return latest_salaries.select("person_id", "salary_amount")


def salary_timeline(salaries: DataFrame) -> DataFrame:
    """Build the timeline equivalent of ``salaries_as_of``."""
    spans = to_spans(
        salaries, "person_id", "salary_amount", start="date_from", end="date_to"
    )
    return resolve_overlaps(spans, ["person_id"], ["salary_amount"])


def salaried_employees(tables: Tables, day: date) -> DataFrame:
    """Return posts and salaries as of ``day`` for active employees with positive hours and pay."""
    posts = posts_as_of(tables.assignments, day)
    active_posts = posts.where(is_active_employee() & (col("normal_hours") > 0))
    return active_posts.join(
        salaries_as_of(positive_salaries(tables.salaries), day), "person_id"
    )


def with_unit_names(
    rows: DataFrame, org_units: DataFrame, day: str, language: str, **id_columns: str
) -> DataFrame:
    """Add org unit names as of each row's ``day``, e.g. ``JobTitle="position_id"`` adds JobTitle.

    If several names are valid, the one with the latest start date is used, so input rows are never
    duplicated or dropped.
    """
    newest_first = sort_array(collect_list(struct(START, END, "name")), asc=False)
    names = (
        org_units.where(in_language(language))
        .groupBy("unit_id")
        .agg(newest_first.alias("_names"))
    )
    valid_names = F.filter(
        "_names", lambda name: is_valid_on(day, name[START], name[END])
    )
    for output_column, id_column in id_columns.items():
        rows = rows.join(
            names.withColumnRenamed("unit_id", id_column), id_column, "left"
        )
        rows = rows.withColumn(output_column, get(valid_names, 0)["name"]).drop(
            "_names"
        )
    return rows
