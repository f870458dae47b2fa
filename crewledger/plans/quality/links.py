"""Referential integrity checks for foreign keys and lookup codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from crewledger.functions import alias_columns
from crewledger.operators.joins import union_all
from crewledger.operators.lookups import is_enabled
from crewledger.sources.tables import Source, Tables, open_tables

# Each table's foreign key columns, mapped to the tables they reference.
FOREIGN_KEYS = {
    "assignments": {
        "person_id": "people",
        "legal_entity_id": "org_units",
        "organization_id": "org_units",
        "position_id": "org_units",
        "location_id": "org_units",
        "period_of_service_id": "service_periods",
        "manager_assignment_id": "assignments",
    },
    "salaries": {"person_id": "people"},
    "element_entries": {"person_id": "people"},
    "pay_actions": {"person_id": "people", "earn_time_period_id": "pay_periods"},
    "pay_results": {
        "payroll_rel_action_id": "pay_actions",
        "input_value_id": "pay_inputs",
    },
}

# The key column that foreign keys reference in each target table.
ID_COLUMNS = {
    "people": "person_id",
    "org_units": "unit_id",
    "service_periods": "period_of_service_id",
    "assignments": "assignment_id",
    "pay_periods": "time_period_id",
    "pay_actions": "payroll_rel_action_id",
    "pay_inputs": "input_value_id",
}


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with a null or orphaned value for each foreign key.

    Each table is scanned once for all its foreign keys, and only distinct IDs are joined.
    """
    tables = open_tables(spark, source)
    target_ids = union_all(
        tables[table].select(
            *alias_columns(target=lit(table), id=column, known=lit(True))
        )
        for table, column in ID_COLUMNS.items()
    )
    referenced_ids = union_all(
        _get_referenced_ids(tables, table) for table in FOREIGN_KEYS
    )
    reference_counts = (
        referenced_ids.groupBy("link", "target", "id")
        .count()
        .join(target_ids.distinct(), ["target", "id"], "left")
    )
    # Report every foreign key, even if its table is empty.
    fk_names = [
        f"{table}.{column}"
        for table, fk_columns in FOREIGN_KEYS.items()
        for column in fk_columns
    ]
    all_foreign_keys = spark.range(1).select(explode(lit(fk_names)).alias("link"))

    row_count = zeroifnull("count")
    is_null_id = col("id").isNull()
    is_orphan = ~is_null_id & col("known").isNull()
    return (
        union_all([reference_counts, all_foreign_keys])
        .groupBy("link")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(is_null_id, row_count).otherwise(0)).alias("null_rows"),
            F.sum(when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def _get_referenced_ids(tables: Tables, table: str) -> DataFrame:
    references = [
        struct(
            *alias_columns(link=lit(f"{table}.{column}"), target=lit(target), id=column)
        )
        for column, target in FOREIGN_KEYS[table].items()
    ]
    return tables[table].select(inline(array(*references)))


def lookup_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sex and country code in use, with its meaning or the reason decoding failed."""
    tables = open_tables(spark, source)
    lookup_key = ["lookup_type", "lookup_code"]
    coded_columns = {
        tables.site.sex_lookup: ("people", "sex"),
        tables.site.country_lookup: ("addresses", "country"),
    }
    used_codes = union_all(
        tables[table].select(
            "person_id",
            *alias_columns(lookup_type=lit(lookup_type), lookup_code=column),
        )
        for lookup_type, (table, column) in coded_columns.items()
    )
    usage_counts = used_codes.groupBy(*lookup_key).agg(
        count("*").alias("source_rows"), count_distinct("person_id").alias("people")
    )
    meanings = tables.lookup_values.groupBy(*lookup_key).agg(
        count_if(is_enabled()).alias("enabled"),
        F.max(when(is_enabled(), col("meaning"))).alias("meaning"),
    )
    enabled_count = col("enabled")
    outcome = (
        when(col("lookup_code").isNull(), "no_code")
        .when(enabled_count.isNull(), "unknown")
        .when(enabled_count == 0, "disabled")
        .when(enabled_count > 1, "ambiguous")
        .otherwise("decoded")
    )
    decoded_columns = alias_columns(
        outcome=outcome, meaning=when(enabled_count == 1, col("meaning"))
    )
    return usage_counts.join(meanings, lookup_key, "left").select(
        *lookup_key, *decoded_columns, "source_rows", "people"
    )
