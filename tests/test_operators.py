"""Tests for ranking, wildcard joins, lookups, nesting, change detection and size checks."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, nullifzero

from crewledger import Tables
from crewledger.operators import changes, joins, lookups, nesting, ranking, sizing
from tests.support.compare import values
from tests.support.plans import get_physical_plan
from tests.support.rows import lookup


def test_latest_rows_keep_ties_and_are_filtered_after_ranking(spark):
    rows = [
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 1, "a"),
        (2, 2, "b"),
        (2, 1, "a"),
        (3, None, "a"),
    ]
    df = spark.createDataFrame(rows, "key int, time int, kind string")
    latest_df = ranking.latest_per_key(df, ["key"], "time")
    filtered_df = ranking.latest_then_filter(df, ["key"], "time", col("kind") == "a")
    assert values(latest_df) == [(1, 2, "a"), (1, 2, "b"), (2, 2, "b")]
    assert values(filtered_df) == [(1, 2, "a")]


def test_null_fact_key_is_wildcard_for_targets_with_non_null_keys(spark):
    targets = [(1, 1, "x"), (2, 1, "y"), (1, None, "incomplete")]
    facts = [(None, None, "any"), (1, None, "job"), (None, 1, "term"), (2, 2, "none")]
    patterns_df = joins.expand_wildcard_keys(
        spark.createDataFrame(targets, "a int, b int, t string"), "ab"
    )
    joined_df = joins.null_safe_join(
        spark.createDataFrame(facts, "a int, b int, f string"), patterns_df, "ab"
    )
    expected = [("any", "x"), ("any", "y"), ("job", "x"), ("term", "x"), ("term", "y")]
    assert values(joined_df, "f", "t") == expected


def test_rows_are_repeated_across_block_boundaries(spark):
    counts_df = spark.range(1, 10).withColumn("times", col("id"))
    repeated_df = joins.repeat_rows(counts_df, "times", block=4)
    assert values(repeated_df.groupBy("id").count()) == [(n, n) for n in range(1, 10)]


def test_lookup_returns_null_on_no_match_and_raises_on_multiple_matches(spark, source):
    lookup_rows = [
        lookup("COUNTRY", "NL", "Netherlands"),
        lookup("COUNTRY", "NL", "Pays-Bas", language="F"),
        lookup("COUNTRY", "XX", "Not Stated", enabled_flag="N"),
        lookup("SEX", "nl", "Other type"),
    ]
    lookup_df = Tables.from_folder(
        spark, source(lookup_values=lookup_rows)
    ).lookup_values
    codes_df = spark.createDataFrame(
        [("NL",), ("XX",), ("nl",), (None,)], "code string"
    )

    english_df = codes_df.select(
        "code", lookups.decoded("code", lookup_df, "COUNTRY", "US").alias("meaning")
    )
    assert values(english_df) == [
        (None, None),
        ("NL", "Netherlands"),
        ("XX", None),
        ("nl", None),
    ]
    with pytest.raises(PySparkException, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        codes_df.select(lookups.decoded("code", lookup_df, "COUNTRY", None)).collect()


def test_nested_arrays_preserve_nulls_and_duplicates(spark):
    children_df = spark.createDataFrame(
        [(0, "b"), (0, None), (0, "b"), (0, "a")], "id long, v string"
    )
    nested_df = nesting.nest_children(spark.range(2), children_df, ["id"], "v", "items")
    assert values(nested_df) == [(0, (None, "a", "b", "b")), (1, ())]


def test_change_detection_distinguishes_nulls_empty_strings_and_swapped_values(spark):
    schema = "id int, a string, b string"
    old = [(1, None, None), (2, "x", None), (3, None, "y"), (4, "gone", None)]
    new = [(1, None, None), (2, None, "x"), (3, "", "y"), (5, None, None)]
    diff_df = changes.changes_only(
        *[spark.createDataFrame(r, schema) for r in (new, old)], ["id"]
    )
    assert values(
        diff_df.select("id", "change_type", "a", changes.changed_columns(["a", "b"]))
    ) == [
        (2, "changed", None, ("a", "b")),
        (3, "changed", "", ("a",)),
        (4, "removed", "gone", ()),
        (5, "added", None, ()),
    ]


def test_only_small_tables_are_broadcast(many_partitions):
    facts_df = many_partitions.range(100)
    small_df = many_partitions.range(10)
    assert "Broadcast" in get_physical_plan(
        facts_df.join(sizing.broadcast_if_small(small_df, max_rows=10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        facts_df.join(sizing.broadcast_if_small(small_df, max_rows=9), "id")
    )


def test_has_large_group_detects_groups_above_max_rows(spark):
    df = spark.range(10).select((col("id") % 3).alias("key"))
    assert sizing.has_large_group(df, ["key"], max_rows=3)
    assert not sizing.has_large_group(df, ["key"], max_rows=4)


def test_distinct_value_lists_are_not_truncated(spark):
    df = spark.range(40_000).select(nullifzero(col("id") % 20_000).alias("key"))
    assert sizing.collect_partition_values(df, "key") == list(range(1, 20_000))
    [distinct_keys] = (
        spark.range(1).select(sizing.distinct_values_array(df, "key")).first()
    )
    assert distinct_keys == list(range(1, 20_000))
