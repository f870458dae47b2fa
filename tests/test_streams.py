"""Streams fed one batch at a time, with late rows, repeats and stops in between."""

import itertools
import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from crewledger import Tables
from crewledger.settings import RUN_DATE
from crewledger.sources.schemas import SCHEMAS
from crewledger.sql_definitions import sql_definition
from crewledger.storage.incremental import AppendTable
from crewledger.streaming import documents, job_changes, payroll_runs, totals
from crewledger.streaming.arrivals import read_file_stream
from tests.support import rows
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.failures import stopped_at
from tests.support.messy import generate_messy_tables
from tests.support.rows import (
    CREATION_TIME,
    PAYMENT_TIME,
    action,
    address,
    job,
    person,
    result,
)

# The source tables that are streamed into each stored table.
STREAM_SOURCE_TABLES = {
    **dict.fromkeys(("versions", "sessions", "alerts"), ["assignments"]),
    **dict.fromkeys(("totals", "balances"), ["pay_results"]),
    "documents": documents.STREAMED_TABLES,
    "progress": ["pay_actions"],
    "open": ["pay_actions", "pay_results"],
}


class LandingZone:
    """Folders in which source rows arrive as files."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._numbers = itertools.count()

    def stream(self, table):
        (self._folder / table).mkdir(parents=True)
        return read_file_stream(self._spark, table, self._folder / table, batch_bytes=1)

    def deliver(self, stream_job, **tables):
        """Let rows arrive, run the job until it has caught up, and return its table."""
        for table, arriving in tables.items():
            rows.write_rows(
                self._folder / table / f"{next(self._numbers)}.parquet", table, arriving
            )
        return stream_job.catch_up()


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (job_changes.assignment_change_stream, "versions"),
        (job_changes.edit_sessions_stream, "sessions"),
        (job_changes.backdated_changes_stream, "alerts"),
        (documents.person_extract_stream, "documents"),
        (totals.ledger_totals_stream, "totals"),
        (totals.year_balances_stream, "balances"),
        (payroll_runs.run_progress_stream, "progress"),
        (payroll_runs.missing_net_pay_stream, "open"),
    ],
)
def test_stops_and_later_files_lose_and_double_nothing(
    spark, tmp_path, output, stream, table
):
    made = generate_messy_tables(seed=1)
    streamed = STREAM_SOURCE_TABLES[table]
    exports = tmp_path / "exports"
    for name in SCHEMAS:
        if name in streamed:
            (exports / f"{name}.parquet").mkdir(parents=True)
        else:
            rows.write_rows(exports / f"{name}.parquet", name, made[name])

    def export(half):
        for name in streamed:
            rows.write_rows(
                exports / f"{name}.parquet/{half}.parquet", name, made[name][half::2]
            )

    assert stream(spark, exports, output).isEmpty()
    export(0)
    for after in (False, True):
        with stopped_at(f"{table}/_log/00000000.json", after):
            stream(spark, exports, output)
    export(1)
    expected = run_sql(exports, sql_definition(stream.__name__))
    assert_same_rows(stream(spark, exports, output), expected)


def test_a_file_with_another_schema_stops_a_running_stream(landing, tmp_path, output):
    progress = payroll_runs.run_progress_job(landing.stream("pay_actions"), output)
    landing.deliver(progress, pay_actions=[action()])
    folder = tmp_path / "landing" / "pay_actions"
    lacking = pq.read_table(folder / "0.parquet").drop_columns("action_status")
    pq.write_table(lacking, folder / "late arrival.parquet")
    with pytest.raises(
        Exception, match="action_status should be string but is missing"
    ):
        progress.catch_up()
    assert values(progress.table.read(), "actions") == [1]


def test_a_folder_of_files_is_streamed_in_place_and_followed(spark, tmp_path, output):
    def export(number):
        file = tmp_path / "exports" / "pay_actions.parquet" / f"{number}.parquet"
        rows.write_rows(file, "pay_actions", [action(number)])
        return file

    def actions_counted():
        return values(
            payroll_runs.run_progress_stream(spark, tmp_path / "exports", output),
            "actions",
        )

    for number in range(3):
        export(number)
        assert actions_counted() == [number + 1]
    # A file that is moved in keeps the time at which it was written.
    os.utime(export(3), (0, 0))
    assert actions_counted() == [4]


def test_only_real_differences_of_a_job_are_emitted(landing, output):
    versions = job_changes.newest_version_job(landing.stream("assignments"), output)
    old, current, new = (
        job(start=date(year, 1, 1), position_id=year) for year in (2020, 2021, 2030)
    )
    landing.deliver(versions, assignments=[current, job(2)])
    landing.deliver(versions, assignments=[old, current])
    assert values(landing.deliver(versions, assignments=[new]), "position_id") == [
        None,
        2030,
    ]
    emitted = values(
        versions.table.changes(), "version", "assignment_id", "change_type"
    )
    assert emitted == [(1, 1, "added"), (1, 2, "added"), (3, 1, "changed")]


def test_a_late_edit_joins_two_sessions_and_a_copy_counts_once(landing, output):
    def edit(minute):
        return job(
            effective_sequence=minute,
            creation_date=CREATION_TIME + timedelta(minutes=minute),
        )

    sessions = job_changes.edit_sessions_job(landing.stream("assignments"), output)
    apart = landing.deliver(sessions, assignments=[edit(0), edit(60), edit(91)])
    assert values(apart, "edits") == [1, 1, 1]
    joined = landing.deliver(sessions, assignments=[edit(30), edit(0)])
    assert values(joined, "first_edit", "edits") == [
        (CREATION_TIME, 3),
        (edit(91)["creation_date"], 1),
    ]


def test_a_backdated_change_raises_one_alert_however_often_it_arrives(
    spark, source, landing, output
):
    paid = Tables.from_folder(
        spark, source(pay_periods=[rows.period()], pay_actions=[action()])
    )
    alerts = job_changes.backdating_alerts_job(
        landing.stream("assignments"), paid, output
    )
    backdated = job(
        start=date(2025, 8, 20), creation_date=PAYMENT_TIME + timedelta(days=1)
    )
    landing.deliver(alerts, assignments=[backdated, job(creation_date=PAYMENT_TIME)])
    landing.deliver(alerts, assignments=[backdated])
    assert values(alerts.table.changes(), "periods_affected", "days_late") == [(1, 6)]


def test_net_pay_settles_an_action_whichever_arrives_first(
    spark, source, landing, output
):
    tables = Tables.from_folder(
        spark, source(pay_inputs=[rows.pay_input(input_name="Net Pay")])
    )
    watch = payroll_runs.net_pay_watch_job(
        landing.stream("pay_actions"), landing.stream("pay_results"), tables, output
    )

    def net_pay(action_id, seconds):
        return result(
            action_id,
            "0",
            action_id,
            creation_date=PAYMENT_TIME + timedelta(seconds=seconds),
        )

    landing.deliver(
        watch,
        pay_actions=[action(2), action(3)],
        pay_results=[net_pay(1, 0), net_pay(4, -1)],
    )
    still_open = landing.deliver(
        watch,
        pay_actions=[action(1), action(4)],
        pay_results=[net_pay(2, 3600), net_pay(3, 3601)],
    )
    assert values(still_open, "payroll_rel_action_id", "is_action") == [
        (3, True),
        (4, True),
    ]


def test_an_action_with_time_left_is_not_overdue(spark, source, output):
    hour = timedelta(hours=1)
    folder = source(
        pay_actions=[action(1), action(2, creation_date=PAYMENT_TIME + hour)]
    )
    overdue = payroll_runs.missing_net_pay_stream(
        spark, folder, output, 1, PAYMENT_TIME + 2 * hour
    )
    assert values(overdue, "payroll_rel_action_id") == [1]


def test_a_repeated_batch_is_quarantined_once(spark, source, output):
    # A malformed value, made up for the test.
    folder = source(pay_inputs=[rows.pay_input()], pay_results=[result(value="n/a")])
    with stopped_at("totals/_log/00000000.json"):
        totals.ledger_totals_stream(spark, folder, output)
    totals.ledger_totals_stream(spark, folder, output)
    quarantine = AppendTable(output / "quarantine", SCHEMAS["pay_results"])
    assert values(quarantine.read(), "result_value") == ["n/a"]


def test_changes_to_others_reach_a_document(spark, source, landing, output):
    streams = {table: landing.stream(table) for table in documents.STREAMED_TABLES}
    extract = documents.person_documents_job(
        streams, Tables.from_folder(spark, source()), output, RUN_DATE
    )
    landing.deliver(
        extract,
        people=[person(1), person(2), person(3), person(4)],
        assignments=[job(1, manager_assignment_id=2), job(2)],
        addresses=[address(4, postal_code="newer")],
    )
    stored = landing.deliver(
        extract,
        people=[
            person(2, start=date(2025, 1, 1), last_name="Renamed", contact_person_id=3)
        ],
        addresses=[address(4, postal_code="older", creation_date=datetime(2019, 1, 1))],
    )
    assert values(stored, "Person_Id", "Asg.Manager_Name", "Postal") == [
        (1, ("First2 Renamed",), ()),
        (2, (None,), ()),
        (4, (), ("newer",)),
    ]
    second_batch = extract.table.changes().where("version = 2")
    assert values(second_batch, "Person_Id", "change_type") == [
        (1, "changed"),
        (3, "removed"),
    ]
