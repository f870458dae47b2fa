"""Reconcile employee records across the outbound feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    explode,
    explode_outer,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from crewledger.functions import alias_columns
from crewledger.operators.joins import union_all
from crewledger.plans.benefits.costs import benefit_costs
from crewledger.plans.census.report import employee_census
from crewledger.plans.extract.documents import person_documents
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, open_tables

# Maps each census column to the array field in the person document that it should match.
_COMPARED_FIELDS = {
    "Surname": "Last_Names",
    "Email": "Email",
    "Postcode": "Postal",
    "JobTitle": "Asg.Position_Name",
    "Company": "Asg.Department_Name",
    "Location": "Asg.Location_Name",
}


def feed_reconciliation(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Report employee numbers that are missing from a feed or have mismatched values.

    A ``finding`` named after a census column includes the sorted values from both feeds. People who
    share an employee number are treated as one, as they are by downstream consumers. People with
    no employee number are also grouped together.
    """
    tables = open_tables(spark, source)
    census = employee_census(spark, tables, run_date)
    documents = person_documents(tables, run_date).withColumns(
        {"EmployeeNumber": col("Person_Number"), "Last_Names": array("Last_Name")}
    )
    costs = (
        benefit_costs(spark, tables, run_date)
        .groupBy("EmployeeNumber")
        .agg(bool_or(col("EmployeeCost") != "0").alias("charged"))
        .withColumn("feed", lit("costs"))
    )
    feed_dfs = [
        _unpivot_feed(
            census, "census", {name: array(name) for name in _COMPARED_FIELDS}
        ),
        _unpivot_feed(
            documents,
            "extract",
            {name: col(path) for name, path in _COMPARED_FIELDS.items()},
        ),
        costs,
    ]

    def is_in_feed(feed: str) -> Column:
        return bool_or(col("feed") == feed)

    def collect_values(feed: str, field: str) -> Column:
        is_match = (col("feed") == feed) & (col("field") == field)
        return sort_array(collect_set(when(is_match, col("value"))))

    in_census = is_in_feed("census")
    in_extract = is_in_feed("extract")
    findings = [
        _build_finding("cost_without_census", bool_or("charged") & ~in_census),
        _build_finding("census_without_costs", in_census & ~is_in_feed("costs")),
        _build_finding("census_without_extract", in_census & ~in_extract),
    ]
    for field in _COMPARED_FIELDS:
        census_values = collect_values("census", field)
        extract_values = collect_values("extract", field)
        is_mismatch = in_census & in_extract & (census_values != extract_values)
        findings.append(
            _build_finding(field, is_mismatch, census_values, extract_values)
        )
    return (
        union_all(feed_dfs)
        .groupBy("EmployeeNumber")
        .agg(array_compact(array(findings)).alias("findings"))
        .select("EmployeeNumber", inline("findings"))
    )


def _unpivot_feed(
    df: DataFrame, feed: str, field_arrays: dict[str, Column]
) -> DataFrame:
    """Unpivot to one row per ``field`` and array ``value``. Empty arrays yield a null value."""
    by_field = map_from_arrays(lit(list(field_arrays)), array(*field_arrays.values()))
    return df.select(
        "EmployeeNumber", explode(by_field).alias("field", "values")
    ).select(
        "EmployeeNumber",
        "field",
        *alias_columns(feed=lit(feed), value=explode_outer("values"))
    )


def _build_finding(
    name: str,
    condition: Column,
    census: Column | None = None,
    extract: Column | None = None,
) -> Column:
    census, extract = (
        lit(values).cast("array<string>") for values in (census, extract)
    )
    columns = alias_columns(
        finding=lit(name), census_values=census, extract_values=extract
    )
    return when(condition, struct(*columns))
