"""Mappings between pay elements, element groups and benefits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    exists,
    explode,
    sort_array,
    to_json,
)

from crewledger.functions import alias_columns
from crewledger.functions.text import replace_text
from crewledger.operators.lookups import lookup_rows
from crewledger.sources.tables import Tables

# Name of the pay input that holds the employee's cost for a benefit.
COST_INPUT = "Pay Value"


def benefit_items(tables: Tables) -> DataFrame:
    """Return the benefit lookup rows in all languages, including disabled rows."""
    return lookup_rows(tables.lookup_values, tables.site.benefit_lookup)


def input_groups(tables: Tables) -> DataFrame:
    """Return one row per pay input and group, with a ``lookup_code`` derived from the group name.

    Groups have no ID, so ``group_key`` is built from the name and description.
    """
    groups = tables.pay_inputs.withColumn(
        "group", explode(array_distinct("element_groups"))
    )
    return groups.where(col("group.group_name").isNotNull()).select(
        "input_value_id",
        "element_type_id",
        *alias_columns(
            group_key=to_json("group"),
            group_description="group.description",
            lookup_code=replace_text("group.group_name", tables.site.group_marker),
        ),
    )


def has_group_prefix(prefix: str) -> Column:
    """Check whether a pay input has a group whose name starts with ``prefix``."""
    return exists(
        "element_groups", lambda group: group["group_name"].startswith(prefix)
    )


def benefit_elements(tables: Tables) -> DataFrame:
    """Return the ``element_type_id`` of each pay input in a benefit group, for use in semi joins."""
    is_benefit = has_group_prefix(tables.site.group_marker)
    return tables.pay_inputs.where(is_benefit).select("element_type_id")


def benefit_baskets(entries: DataFrame, tables: Tables) -> DataFrame:
    """Collect each person's distinct benefit elements into a sorted ``basket`` array."""
    benefit_entries = entries.join(benefit_elements(tables), "element_type_id", "semi")
    basket = sort_array(collect_set("element_type_id"))
    return benefit_entries.groupBy("person_id").agg(basket.alias("basket"))
