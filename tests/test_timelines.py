"""Test temporal joins and timeline operators against a brute-force, day-by-day reference."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit

from crewledger.operators import temporal, timelines
from tests.support.compare import values

INTERVAL_SCHEMA = "key int, valid_from int, valid_to int, value int"


@pytest.fixture(scope="module")
def spans():
    """Generate nested, tied and duplicate spans, skewed so that about a third have key 0."""
    rng, rows = random.Random(0), []
    for _ in range(900):
        key = rng.choice([0, rng.randrange(80), rng.randrange(80)])
        start = rng.randrange(1500 if key == 0 else 40)
        rows.append(
            (key, start, start + rng.choice([0, 1, 3, 10, 30]), rng.randrange(4))
        )
    return rows + rows[:50]


def expand_to_daily_rows(rows):
    return [
        (key, day, *rest)
        for key, start, end, *rest in rows
        for day in range(start, end + 1)
    ]


def resolve_daily_values(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[3]))
    return {(key, day): value for key, day, value in expand_to_daily_rows(sorted_rows)}


def build_timeline(spark, rows, value_column="value"):
    resolved_df = timelines.resolve_overlaps(
        spark.createDataFrame(rows, INTERVAL_SCHEMA), ["key"], ["value"]
    )
    return resolved_df.withColumnRenamed("value", value_column)


def test_resolve_overlaps_selects_latest_start_per_day(spark, spans):
    actual = expand_to_daily_rows(build_timeline(spark, spans).collect())
    assert sorted(actual) == sorted(
        (*key_day, value) for key_day, value in resolve_daily_values(spans).items()
    )


def test_enclosing_spans_resume_in_reverse_start_order(spark):
    nested_spans = [(1, 1, 30, 1), (1, 2, 20, 2), (1, 3, 10, 3)]
    expected = [(1, 1, 1), (2, 2, 2), (3, 10, 3), (11, 20, 2), (21, 30, 1)]
    assert values(build_timeline(spark, nested_spans).drop("key")) == expected


def test_resolve_overlaps_scales_linearly_on_alternating_open_and_short_spans(
    spark, monkeypatch
):
    entry_counts = []
    original_fn = timelines._showing_again

    def record_entry_count(entries_df, keys):
        entry_counts.append(entries_df.count())
        return original_fn(entries_df, keys)

    monkeypatch.setattr(timelines, "_showing_again", record_entry_count)
    for size in (2000, 8000):
        rows = [(1, 3 * n - 99, 3 * n - 99 if n % 2 else 10**6, n) for n in range(size)]
        assert build_timeline(spark, rows).count() == 1.5 * size
    assert entry_counts[1] < 4.2 * entry_counts[0]


def test_merge_spans_preserves_coverage_and_leaves_no_adjacent_spans(spark, spans):
    merged_df = timelines.merge_spans(
        spark.createDataFrame(spans, INTERVAL_SCHEMA), ["key"], {"value": F.sum}
    )
    rows = merged_df.collect()
    covered_days = {daily_row[:2] for daily_row in expand_to_daily_rows(spans)}
    assert sorted(daily_row[:2] for daily_row in expand_to_daily_rows(rows)) == sorted(
        covered_days
    )
    assert not any((row.key, row.valid_to + 1) in covered_days for row in rows)
    assert sum(row.value for row in rows) == sum(row[3] for row in spans)


def test_sum_overlapping_spans_matches_daily_counts(spark, spans):
    counts_df = timelines.sum_overlapping_spans(
        spark.createDataFrame(spans, INTERVAL_SCHEMA), ["key"], {"n": lit(1)}
    )
    daily_counts = expand_to_daily_rows(
        counts_df.select("key", "valid_from", "valid_to", "n").collect()
    )
    assert {(key, day): n for key, day, n in daily_counts if n} == Counter(
        daily_row[:2] for daily_row in expand_to_daily_rows(spans)
    )
    assert any(n == 0 for *_, n in daily_counts)


def test_overlay_preserves_base_timeline_coverage(spark, spans):
    base_spans, other_spans = spans[::2], spans[1::2]
    overlaid_df = timelines.overlay_timelines(
        build_timeline(spark, base_spans),
        build_timeline(spark, other_spans, "other"),
        ["key"],
    )
    other_values = resolve_daily_values(other_spans)
    expected = [
        (*key_day, value, other_values.get(key_day))
        for key_day, value in resolve_daily_values(base_spans).items()
    ]
    assert Counter(expand_to_daily_rows(overlaid_df.collect())) == Counter(expected)


def test_as_of_join_preserves_all_fact_rows(spark, spans):
    facts = [
        (key, day) for key in (0, 0, 1, 999, None) for day in [*range(-1, 80), None]
    ]
    joined_df = timelines.as_of_join(
        spark.createDataFrame(facts, "key int, day int"),
        build_timeline(spark, spans),
        ["key"],
        "day",
    )
    daily_values = resolve_daily_values(spans)
    assert Counter(values(joined_df)) == Counter(
        (*fact, daily_values.get(fact)) for fact in facts
    )


def test_snapshot_includes_endpoints_and_excludes_null_or_reversed_bounds(spark):
    day = date(2025, 8, 28)
    before = date(2025, 8, 27)
    after = date(2025, 8, 29)
    rows = [
        (1, day, after),
        (2, before, day),
        (3, before, before),
        (4, before, None),
        (5, after, before),
    ]
    history_df = spark.createDataFrame(
        rows, "id int, effective_start_date date, effective_end_date date"
    )
    assert values(temporal.as_of_snapshot(history_df, day), "id") == [1, 2]
    assert values(temporal.filter_unexpired(history_df, after), "id") == [1]


def test_duplicate_spans_are_counted_and_exploded_by_month(spark):
    long_span = (date(1960, 1, 1), date(4712, 12, 31))
    short_span = (date(1970, 2, 28), date(1970, 3, 1))
    rows = [
        (1, *long_span),
        (1, *long_span),
        (2, *short_span),
        (3, *short_span[::-1]),
        (4, long_span[0], date(1970, 1, 9)),
    ]
    history_df = spark.createDataFrame(
        rows, f"id int, {temporal.START} date, {temporal.END} date"
    )
    counted_df = temporal.to_counted_spans(history_df, "id")
    monthly_df = timelines.explode_by_month(
        counted_df, date(1970, 1, 10), date(1970, 3, 1), "month"
    )
    expected = [(1, 2, 0), (1, 2, 1), (1, 2, 2), (2, 1, 1), (2, 1, 2)]
    assert values(monthly_df, "id", "copies", "month") == expected
    assert timelines.explode_by_month(counted_df, None, None, "month").isEmpty()


def test_endpoint_and_overlap_joins_differ_on_span_inside_period(spark):
    periods_df = spark.createDataFrame(
        [(1, 10, 20), (2, 10, 20)], "key int, first int, last int"
    )
    rows = [(1, 0, 10, 1), (1, 12, 15, 2), (1, 0, 99, 3), (1, 21, 30, 4)]
    date_columns = {
        name: date_from_unix_date(name) for name in ("valid_from", "valid_to")
    }
    history_df = spark.createDataFrame(rows, INTERVAL_SCHEMA).withColumns(date_columns)
    periods_df = periods_df.withColumns(
        {name: date_from_unix_date(name) for name in ("first", "last")}
    )

    endpoint_df = temporal.period_endpoint_join(
        periods_df, history_df, ["key"], "first", "last"
    )
    overlap_df = temporal.overlap_join(
        periods_df, history_df, ["key"], "first", "last", "left"
    )
    assert values(endpoint_df, "value") == [1, 3]
    assert values(overlap_df, "value", "shared_days") == [
        (None, 0),
        (1, 1),
        (2, 4),
        (3, 11),
    ]
