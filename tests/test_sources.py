"""Tests for source schema validation and file formats."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from crewledger import SchemaMismatch, Tables
from crewledger.jobs.journal import post_journal
from crewledger.plans.workforce.service import continuous_service
from crewledger.sources import formats, tables
from crewledger.sources.schemas import SCHEMAS
from tests.support.compare import assert_same_rows, values
from tests.support.plans import get_physical_plan
from tests.support.rows import period, result, service, write_rows

# Synthetic strings that commonly break file format serialization.
EDGE_CASE_STRINGS = [
    " ",
    " x ",
    "a,b",
    '"',
    'a"b""',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "#",
    "é😀",
    "<&]]>",
    "null",
]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda t: t.drop_columns("date_start"),
            "date_start should be date but is missing",
        ),
        (
            lambda t: t.set_column(1, "person_id", t[1].cast("string")),
            "bigint but is string",
        ),
    ],
)
def test_report_fails_on_schema_mismatch(spark, source, damage, message):
    folder = source(service_periods=[service()])
    continuous_service(spark, folder)
    path = f"{folder}/service_periods.parquet"
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(SchemaMismatch, match=message):
        continuous_service(spark, folder)


@pytest.mark.parametrize(
    "damage",
    [
        lambda table: table.rename_columns({"result_value": "value"}),
        lambda table: table.set_column(
            0, "run_result_id", table["run_result_id"].cast("int32")
        ),
    ],
    ids=["renamed", "retyped"],
)
def test_schema_mismatch_in_one_part_file_fails_job_before_publishing(
    spark, tmp_path, output, damage
):
    exports = tmp_path / "exports"
    for name in SCHEMAS.keys() - {"pay_results"}:
        write_rows(exports / f"{name}.parquet", name, [])
    for number in range(20):
        path = exports / "pay_results.parquet" / f"{number:02d}.parquet"
        write_rows(path, "pay_results", [result(number)])
    assert Tables.from_folder(spark, exports).pay_results.count() == 20
    pq.write_table(damage(pq.read_table(path)), path)
    with pytest.raises(SchemaMismatch, match="19.parquet"):
        post_journal(spark, exports, output)
    assert not output.exists()


def test_report_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="service_periods"):
        continuous_service(spark, tmp_path)


def test_loads_tables_from_catalog(spark, source):
    folder = source(service_periods=[service(1), service(2)])
    df = spark.read.parquet(f"{folder}/service_periods.parquet")
    df.withColumn("further", df.person_id).createOrReplaceGlobalTempView(
        "service_periods"
    )
    actual_df = continuous_service(spark, Tables.from_catalog(spark, "global_temp"))
    assert_same_rows(actual_df, continuous_service(spark, folder))


def test_reference_table_is_broadcast_only_within_size_limit(
    many_partitions, source, monkeypatch
):
    folder = source(pay_periods=[period()])

    def get_join_plan():
        periods_df = Tables.from_folder(many_partitions, folder).pay_periods
        return get_physical_plan(
            many_partitions.range(9)
            .toDF("time_period_id")
            .join(periods_df, "time_period_id")
        )

    assert "Broadcast" in get_join_plan()
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize(
    ("file_format", "empty_text"),
    [
        (formats.CSV, None),
        (formats.CSV_PRESERVING_EMPTY_STRINGS, ""),
        (formats.xml_format("R", "P"), ""),
    ],
    ids=["csv", "csv keeping empty text", "xml"],
)
def test_file_format_round_trips_values(spark, output, file_format, empty_text):
    def make_df(strings):
        timestamp = datetime(2025, 3, 30, 1, 30, 0, 123456)
        rows = [
            (text, n, date(4712, 12, 31), timestamp) for n, text in enumerate(strings)
        ]
        return spark.createDataFrame(
            rows, "text string, n int, day date, time timestamp_ntz"
        )

    input_df = make_df([*EDGE_CASE_STRINGS, None, ""])
    file_format.writer(input_df).save(str(output))
    actual_df = file_format.reader(spark, input_df.schema).load(str(output))
    assert values(actual_df) == values(make_df([*EDGE_CASE_STRINGS, None, empty_text]))
