"""Data skew tests: without broadcast joins, a key with a third of all rows is split over tasks."""

import pytest
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id, when

from crewledger import Tables
from crewledger.operators import components
from crewledger.operators.skew import salted_join, with_group_aggregates
from crewledger.plans.extract.job_block import with_manager_details
from crewledger.plans.models.payslips import with_peer_expectations
from crewledger.plans.workforce.history import current_and_future
from crewledger.settings import RUN_DATE
from tests.support.compare import values
from tests.support.rows import job, person

ROW_COUNT = 30_000


@pytest.fixture
def skewed(many_partitions):
    key = when(col("id") % 3 == 0, 0).otherwise(floor(col("id") / 3) + 1)
    return many_partitions.range(ROW_COUNT).withColumn("key", key)


def assert_hot_key_distributed(df):
    """Assert that every final-stage partition has fewer than half as many rows as the hot key."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) >= 0.9 * ROW_COUNT
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < ROW_COUNT / 3 / 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.createDataFrame(
        list(enumerate([1, 1, 1, 2, 3, None] * 3)), "id int, key int"
    )
    dim_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, v string"
    )
    assert values(salted_join(df, dim_df, ["key"], ["id"], how)) == values(
        df.join(dim_df, "key", how)
    )


def test_group_aggregates_distribute_hot_key(skewed):
    aggregated_df = with_group_aggregates(skewed, ["key"], {"size": count("*")}, ["id"])
    assert values(aggregated_df.select("size").distinct(), "size") == [2, ROW_COUNT / 3]
    assert_hot_key_distributed(aggregated_df)


def test_group_edges_and_large_star_distribute_hot_key(skewed):
    assert_hot_key_distributed(components.build_group_edges(skewed, ["key"], "id"))
    assert_hot_key_distributed(components._large_star(skewed.toDF("node", "other")))


@pytest.mark.parametrize("hot_manager", [1, None])
def test_manager_join_distributes_hot_or_null_key(many_partitions, source, hot_manager):
    jobs = [
        job(n, manager_assignment_id=n + 1 if n % 3 else hot_manager)
        for n in range(ROW_COUNT)
    ]
    tables = Tables.from_folder(
        many_partitions, source(assignments=jobs, people=[person()])
    )
    assignments_df = tables.assignments.withColumn("day", lit(RUN_DATE))
    assert_hot_key_distributed(with_manager_details(assignments_df, tables, RUN_DATE))


def test_current_and_future_distributes_hot_person_id(many_partitions, source):
    jobs = [job(n if n % 3 else 0, assignment_id=n) for n in range(ROW_COUNT)]
    assert_hot_key_distributed(
        current_and_future(many_partitions, source(assignments=jobs))
    )


def test_peer_expectations_distribute_hot_key_with_null_position(many_partitions):
    key_ddl = "payroll_id long, position_id long, element_name string"
    lines_df = many_partitions.createDataFrame(
        [(1, n if n % 3 else None, "Tax", n) for n in range(ROW_COUNT)],
        f"{key_ddl}, person_id long",
    )
    profiles_df = many_partitions.createDataFrame(
        [
            (1, None, "Tax", False, 2, 200.0, 20_200.0),
            (1, None, None, False, 2, 1000.0, 500_000.0),
        ],
        f"{key_ddl}, is_current boolean, count long, sum double, squares double",
    )
    enriched_df = with_peer_expectations(lines_df, profiles_df)
    [actual] = enriched_df.groupBy("expected", "spread", "size").count().collect()
    assert tuple(actual) == pytest.approx((100, 10, 500, ROW_COUNT))
    assert_hot_key_distributed(enriched_df)
