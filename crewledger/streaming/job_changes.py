"""Streaming jobs that process assignment changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, to_date, window
from pyspark.sql.types import IntegerType, LongType, StructType

from crewledger.functions import alias_columns
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.temporal import END, FROM, START, TO, to_spans, overlap_join
from crewledger.operators.timelines import merge_spans
from crewledger.plans import pay
from crewledger.plans.staff import PLACEMENT_COLUMNS, VERSION_KEY, latest_changes
from crewledger.sources.schemas import DAY, ID, TIME, select_schema, make_struct
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.incremental import KeyedTable
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.workspace import (
    materialize,
    materialized,
    resolve_output_folder,
)
from crewledger.streaming.arrivals import BATCH_BYTES, BatchBytes, read_table_stream
from crewledger.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)

_NEWEST_VERSION_SCHEMA = select_schema(
    "assignments", [*VERSION_KEY, *PLACEMENT_COLUMNS]
)
_SESSION_SCHEMA = make_struct(
    person_id=ID,
    first_edit=TIME,
    last_edit=TIME,
    edits=LongType(),
    earliest_effective=DAY,
)
_BACKDATING_ALERT_SCHEMA = StructType(
    [
        *select_schema("assignments", [*VERSION_KEY, "person_id"]),
        *make_struct(
            periods_affected=LongType(), first_period_start=DAY, days_late=IntegerType()
        ),
    ]
)


def newest_version_job(assignments: DataFrame, folder: StoragePath) -> StreamJob:
    """Upsert each assignment's latest version. The table's ``changes()`` omits no-op updates."""
    table = KeyedTable(folder, _NEWEST_VERSION_SCHEMA, ["assignment_id"])

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return greatest_per_key(versions, table.keys, [START, "effective_sequence"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(get_latest_versions(batch_df), folder.spark) as updates:
            assignment_ids = updates.select(table.keys)
            table.merge(
                get_latest_versions(updates.unionByName(table.read(assignment_ids))),
                assignment_ids,
                batch_id,
            )

    return StreamJob(
        assignments.select(_NEWEST_VERSION_SCHEMA.names), table, process_batch
    )


def assignment_change_stream(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batch_bytes: BatchBytes = BATCH_BYTES,
) -> DataFrame:
    """Stream assignment changes into a table of each assignment's latest version."""
    folder = resolve_output_folder(spark, output, "newest-versions")
    assignments = read_table_stream(
        open_tables(spark, source), "assignments", batch_bytes
    )
    return newest_version_job(assignments, folder / "versions").catch_up()


def edit_sessions_job(
    assignments: DataFrame, folder: StoragePath, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Sessionize each person's edits, starting a new session when inactivity exceeds ``gap``.

    Late-arriving edits extend or merge existing sessions, which are then replaced.
    """
    table = KeyedTable(folder, _SESSION_SCHEMA, ["person_id", "first_edit"])
    span_columns = {"first_edit": FROM, "last_edit": TO}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Edits in the same tumbling window of length `gap` share a session, so pre-aggregate them.
        time_window = window("creation_date", f"{int(gap.total_seconds())} seconds")
        partial_sessions = batch_df.groupBy("person_id", time_window).agg(
            F.min("creation_date").alias("first_edit"),
            F.max("creation_date").alias("last_edit"),
            count("*").alias("edits"),
            F.min(START).alias("earliest_effective"),
        )
        with materialized(
            partial_sessions.select(_SESSION_SCHEMA.names), folder.spark
        ) as new_sessions:
            person_ids = new_sessions.select("person_id").distinct()
            sessions = merge_spans(
                new_sessions.unionByName(table.read(person_ids)).withColumnsRenamed(
                    span_columns
                ),
                ["person_id"],
                {"edits": F.sum, "earliest_effective": F.min},
                reach=lit(gap),
            )
            table.merge(
                sessions.select("*", *alias_columns(**span_columns)),
                person_ids,
                batch_id,
            )

    edits = assignments.select(*VERSION_KEY, "person_id", "creation_date")
    return StreamJob(edits.dropDuplicates(list(VERSION_KEY)), table, process_batch)


def edit_sessions_stream(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batch_bytes: BatchBytes = BATCH_BYTES,
) -> DataFrame:
    """Stream assignment changes into per-person edit sessions, for one notification per session."""
    folder = resolve_output_folder(spark, output, "edit-sessions")
    assignments = read_table_stream(
        open_tables(spark, source), "assignments", batch_bytes
    )
    return edit_sessions_job(assignments, folder / "sessions").catch_up()


def backdating_alerts_job(
    assignments: DataFrame, tables: Tables, folder: StoragePath
) -> StreamJob:
    """Emit one alert per assignment version that overlaps periods paid before it was created."""
    table = KeyedTable(folder, _BACKDATING_ALERT_SCHEMA, VERSION_KEY)
    first_payments = (
        pay.completed_actions(tables)
        .where(~pay.is_retroactive())
        .groupBy(*pay.PAYSLIP_KEY, "start_date", "end_date")
        .agg(F.min("action_created").alias("paid_at"))
    )
    paid_periods = materialize(
        to_spans(
            first_payments,
            "person_id",
            "start_date",
            "paid_at",
            start="start_date",
            end="end_date",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days_late = datediff(to_date("creation_date"), START).alias("days_late")
        alerts = (
            overlap_join(batch_df.distinct(), paid_periods, ["person_id"], START, END)
            .where(col("paid_at") < col("creation_date"))
            .groupBy(*VERSION_KEY, "person_id", days_late)
            .agg(
                count("*").alias("periods_affected"),
                F.min("start_date").alias("first_period_start"),
            )
        )
        # A duplicate in a later batch produces an identical alert, so merging it is a no-op.
        with materialized(alerts, folder.spark) as batch_alerts:
            table.merge(batch_alerts, batch_alerts.select(table.keys), batch_id)

    versions = latest_changes(assignments).select(
        *VERSION_KEY, END, "person_id", "creation_date"
    )
    return StreamJob(versions, table, process_batch)


def backdated_changes_stream(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batch_bytes: BatchBytes = BATCH_BYTES,
) -> DataFrame:
    """Stream assignment changes and alert on those backdated into periods already paid."""
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "backdated-changes")
    assignments = read_table_stream(tables, "assignments", batch_bytes)
    return backdating_alerts_job(assignments, tables, folder / "alerts").catch_up()
