"""Streaming jobs that monitor in-progress payroll runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, window

from crewledger.functions import alias_columns
from crewledger.operators.joins import union_all
from crewledger.operators.temporal import FROM, TO, temporal_join
from crewledger.plans import pay
from crewledger.plans.pay import ACTION_ID
from crewledger.sources.schemas import TIME
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.incremental import KeyedTable
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.workspace import materialized, resolve_output_folder
from crewledger.streaming.arrivals import BATCH_BYTES, BatchBytes, read_table_stream
from crewledger.streaming.job import StreamJob

NET_PAY_DEADLINE = timedelta(hours=1)


def run_progress_job(
    actions: DataFrame, folder: StoragePath, window_duration: str = "15 minutes"
) -> StreamJob:
    """Count each run's actions by outcome per tumbling window, never dropping late data."""
    counts = (
        actions.groupBy("payroll_action_id", window("creation_date", window_duration))
        .agg(
            count("*").alias("actions"),
            count_if(pay.is_completed()).alias("completed"),
            count_if(col("action_status") == "E").alias("failed"),
            count_if(pay.is_retroactive()).alias("retroactive"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    table = KeyedTable(folder, counts.schema, ["payroll_action_id", "window_start"])
    return StreamJob(counts, table, table.upsert, output_mode="update")


def run_progress_stream(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batch_bytes: BatchBytes = BATCH_BYTES,
) -> DataFrame:
    """Stream pay actions into throughput and failure counts per run and 15-minute window."""
    folder = resolve_output_folder(spark, output, "run-progress")
    actions = read_table_stream(open_tables(spark, source), "pay_actions", batch_bytes)
    return run_progress_job(actions, folder / "progress").catch_up()


def net_pay_watch_job(
    actions: DataFrame,
    results: DataFrame,
    tables: Tables,
    folder: StoragePath,
    deadline: timedelta = NET_PAY_DEADLINE,
) -> StreamJob:
    """Reconcile the action and result streams, regardless of arrival order.

    The table holds only unmatched rows: completed actions with no net pay amount created by their
    ``deadline``, and net pay amounts with no pending action. Matched rows are deleted.
    """
    completed_actions = actions.where(pay.is_completed()).select(
        ACTION_ID,
        "creation_date",
        "payroll_action_id",
        "person_id",
        *alias_columns(is_action=lit(True), deadline=col("creation_date") + deadline),
    )
    payments = (
        pay.money_amounts(tables.replace(pay_results=results))
        .where(pay.is_net_pay())
        .select(ACTION_ID, "creation_date", lit(False).alias("is_action"))
    )
    events = union_all([completed_actions, payments])
    table = KeyedTable(folder, events.schema, [ACTION_ID, "is_action", "creation_date"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, folder.spark) as new_events:
            action_ids = new_events.select(ACTION_ID).distinct()
            combined_df = new_events.unionByName(table.read(action_ids))
            action_events = combined_df.where("is_action")
            payment_events = combined_df.where(~col("is_action"))
            # A payment matches an action created at most `deadline` before it.
            match_intervals = payment_events.select(
                ACTION_ID,
                *alias_columns(
                    **{FROM: col("creation_date") - deadline, TO: "creation_date"}
                ),
            )
            unmatched_actions = temporal_join(
                action_events, match_intervals, [ACTION_ID], "creation_date", "anti"
            )
            unmatched_payments = payment_events.join(
                action_events, ACTION_ID, "anti"
            ).distinct()
            table.merge(
                unmatched_actions.unionByName(unmatched_payments), action_ids, batch_id
            )

    return StreamJob(events, table, process_batch)


def missing_net_pay_stream(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    batch_bytes: BatchBytes = BATCH_BYTES,
    due_by: datetime | None = None,
) -> DataFrame:
    """Stream actions and results, and return completed actions with no net pay within one hour.

    For an in-progress run, pass ``due_by`` to exclude actions that are not yet overdue.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "missing-net-pay")
    actions = read_table_stream(tables, "pay_actions", batch_bytes)
    results = read_table_stream(tables, "pay_results", batch_bytes)
    unmatched_events = net_pay_watch_job(
        actions, results, tables, folder / "open"
    ).catch_up()
    unmatched_actions = unmatched_events.where("is_action")
    if due_by is not None:
        unmatched_actions = unmatched_actions.where(
            col("deadline") < lit(due_by.isoformat()).cast(TIME)
        )
    return unmatched_actions.select(
        ACTION_ID, "payroll_action_id", "person_id", "deadline"
    )
