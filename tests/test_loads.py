"""Tests for loading raw exports and merging batches into a history table."""

import random
import re
from datetime import date

import pytest

from crewledger import Tables
from crewledger.jobs import loads
from crewledger.jobs.history import assignment_history, merge_job_changes
from crewledger.plans.journal.report import payroll_journal
from crewledger.plans.payroll.registers import gross_to_net
from crewledger.sources.schemas import SCHEMAS
from crewledger.sql_definitions import sql_definition
from crewledger.storage.versioned import SnapshotTable
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.failures import stopped_at
from tests.support.messy import generate_messy_tables
from tests.support.plans import get_physical_plan
from tests.support.rows import action, pay_input, period, result


def test_every_result_is_loaded_or_quarantined_exactly_once(spark, source, output):
    source_dir = source(
        pay_periods=[period()],
        pay_actions=[action(1), action(2, earn_time_period_id=None)],
        pay_inputs=[pay_input(1), pay_input(2, input_name="Note")],
        # Synthetic results with deliberate data quality issues.
        pay_results=[
            result(1, " +1.5"),
            result(2, "n/a", input_id=2),
            result(3, "  "),
            result(4, "1,250.00"),
            result(5, input_id=9),
            result(6, action_id=2),
            result(7, action_id=9, input_id=9),
        ],
    )
    assert (
        values(loads.load_pay_results(spark, source_dir, output), "results") == [1] * 7
    )
    loads.load_pay_results(spark, source_dir, output)
    stored_df = spark.read.parquet(str(output))
    assert values(
        stored_df, "run_result_id", "destination", "outcome", "result_value", "amount"
    ) == [
        (1, "loaded", "amount", " +1.5", 1.5),
        (2, "loaded", "text", "n/a", None),
        (3, "loaded", "missing", "  ", None),
        (4, "quarantine", "bad_amount", "1,250.00", None),
        (5, "quarantine", "no_input", "10", None),
        (6, "quarantine", "no_period", "10", None),
        (7, "quarantine", "no_action", "10", None),
    ]


def test_journal_uses_dynamic_partition_pruning_on_loaded_results(spark, messy, output):
    loads.load_pay_results(spark, messy, output)
    journal_df = payroll_journal(
        spark, loads.with_loaded_results(Tables.from_folder(spark, messy), output)
    )
    assert re.search(
        r"PartitionFilters: .*dynamicpruningexpression\(time_per",
        get_physical_plan(journal_df),
    )
    assert_same_rows(journal_df, run_sql(messy, sql_definition("payroll_journal")))


def test_colocated_results_join_actions_without_shuffle(many_partitions, messy, output):
    tables = Tables.from_folder(many_partitions, messy)
    register_df = gross_to_net(
        many_partitions, loads.with_colocated_payroll(tables, output, 4)
    )
    action_shuffle = "hashpartitioning(payroll_rel_action_id"
    assert action_shuffle in get_physical_plan(gross_to_net(many_partitions, tables))
    assert action_shuffle not in get_physical_plan(register_df)
    assert_same_rows(register_df, run_sql(messy, sql_definition("gross_to_net")))


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, output):
    # Synthetic addresses. The second has an invalid date and the third is truncated.
    valid = '1,HOME, 1 Road ,"",Town,,GB,A1,2020-01-01,4712-12-31,2020-01-01T09:00:00'
    bad_date = '2,HOME,"Flat ""B"",\n2 Road",,Town,,,B2,31/02/2025,4712-12-31,2020-01-01T09:00:00'
    truncated = "3,HOME"
    csv_path = tmp_path / "addresses.csv"
    csv_path.write_text(
        "\n".join(
            [",".join(SCHEMAS["addresses"].names), valid, bad_date, truncated, ""]
        )
    )

    records_df = loads.load_delimited_files(spark, csv_path, output)
    columns = (
        "person_id",
        "address_line_1",
        "address_line_2",
        "effective_start_date",
        "outcome",
    )
    assert values(records_df, *columns) == [
        (1, " 1 Road ", None, date(2020, 1, 1), "loaded"),
        (2, 'Flat "B",\n2 Road', None, None, "rejected"),
        (3, None, None, None, "rejected"),
    ]
    quarantine_path = output / "destination=quarantine"
    raw_records = values(spark.read.parquet(str(quarantine_path)), "raw_record")
    assert [text.rstrip("\n") for text in raw_records] == [bad_date, truncated]


def test_load_fails_when_csv_header_does_not_match_schema(spark, tmp_path, output):
    csv_path = tmp_path / "salaries.csv"
    csv_path.write_text(
        "person_id,salary_amount,date_to,date_from\n1,10,2020-01-01,2021-01-01\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        loads.load_delimited_files(spark, csv_path, output, table="salaries")
    assert not SnapshotTable(output).exists()


def test_history_merge_is_atomic_idempotent_and_independent_of_batching(
    spark, source, output
):
    rows = generate_messy_tables(seed=2)["assignments"]
    random.Random(0).shuffle(rows)
    first_batch_df, second_batch_df = (
        Tables.from_folder(spark, source(assignments=rows[n::2])).assignments
        for n in (0, 1)
    )
    history = assignment_history(output)
    sql = sql_definition("assignment_history_merge")

    merge_job_changes(history, first_batch_df)
    with stopped_at("00000001.json"):
        merge_job_changes(history, second_batch_df)
    assert_same_rows(history.read(), run_sql(source(assignments=rows[::2]), sql))
    merge_job_changes(history, second_batch_df)
    merge_job_changes(history, first_batch_df)
    assert_same_rows(history.read(), run_sql(source(assignments=rows), sql))
