"""Tests that operators splitting skewed groups across partitions match the unsplit result."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from crewledger.operators import ordered
from tests.support.compare import assert_same_rows, values


@pytest.fixture(scope="module")
def rows():
    """Return skewed data where key 0 and the null key each have about a third of the rows."""
    rng = random.Random(0)
    keys = (rng.choice([0, None, rng.randrange(1, 150)]) for _ in range(1500))
    return [(key, position, rng.randint(-20, 20)) for position, key in enumerate(keys)]


@pytest.fixture(scope="module")
def table(many_partitions, rows):
    return many_partitions.createDataFrame(rows, "key int, position int, value int")


@pytest.mark.parametrize("split", [True, False])
def test_running_totals_and_maxima(table, rows, split):
    totals_df = ordered.running_totals(
        table, ["key"], ["position"], {"total": "value"}, split
    )
    result_df = ordered.running_maxima(
        totals_df, ["key"], ["position"], {"peak": "total"}, split
    )
    expected = []
    for key in {row[0] for row in rows}:
        positions, amounts = zip(*[row[1:] for row in rows if row[0] == key])
        totals = list(accumulate(amounts))
        expected += zip(positions, totals, accumulate(totals, max))
    assert values(result_df, "position", "total", "peak") == sorted(expected)


def test_running_totals_include_ties_in_descending_order(table):
    results = [
        ordered.running_totals(table, ["key"], [desc("value")], {"n": lit(1)}, split)
        for split in (True, False)
    ]
    assert_same_rows(*results)


def test_skewed_group_is_split_across_partitions(table):
    totals_df = ordered.running_totals(table, ["key"], ["position"], {"total": "value"})
    rows_with_partition_id = totals_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == 0}) > 2


def test_previous_row_is_found_across_partition_boundaries(table):
    results = [
        ordered.with_previous(
            table, ["key"], ["position"], ["position", "value"], split
        )
        for split in (True, False)
    ]
    assert_same_rows(*results)


def test_exact_medians(table, rows):
    positions_df = ordered.value_positions(
        table.groupBy("key", "value").count(), ["key"], "value"
    )
    groups = {
        row[0]: [value for key, _, value in rows if key == row[0]] for row in rows
    }
    expected = {
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    }
    assert (
        set(values(ordered.exact_medians(positions_df, ["key"], "value"))) == expected
    )
