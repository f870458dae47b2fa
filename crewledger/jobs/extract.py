"""Entry points for the person extract. Runs with the same ``output`` share their baselines."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from crewledger.functions import alias_columns
from crewledger.jobs.deliveries import (
    STANDARD_DELIVERIES,
    CsvDelivery,
    Delivery,
    FieldDelivery,
    FieldMode,
    XmlDelivery,
)
from crewledger.jobs.extract_runs import ExtractRuns, Run
from crewledger.operators.joins import union_all
from crewledger.plans.extract.layout import PERSON_ID
from crewledger.plans.extract.shapes import with_aligned_jobs
from crewledger.settings import FIRST_EXTRACT_DATE, LAST_MONTH_END, RUN_DATE
from crewledger.sources.tables import Source, open_tables
from crewledger.storage.paths import Location
from crewledger.storage.workspace import resolve_output_folder

_RECEIPT_SCHEMA = "delivery string, output_type string, records long, persons long, output_path string"


def run_extract(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    effective_date: date = RUN_DATE,
    run_id: str | None = None,
    deliveries: Sequence[Delivery] = STANDARD_DELIVERIES,
    changes_only: bool = False,
    baseline_only: bool = False,
) -> DataFrame:
    """Write all deliveries in a single run and return the record and person counts for each."""
    run = _get_extract_runs(spark, output).run(
        open_tables(spark, source),
        run_id or _new_run_id(),
        effective_date,
        deliveries,
        changes_only,
        baseline_only,
    )
    receipts = [
        run.received_by(delivery).select(
            *alias_columns(
                delivery=lit(delivery.name),
                output_type=lit(delivery.output_type),
                records=count("*"),
                persons=count_distinct(PERSON_ID),
                output_path=lit(str(run.delivered[delivery.name])),
            )
        )
        for delivery in deliveries
        if delivery.name in run.delivered
    ]
    return (
        union_all(receipts) if receipts else spark.createDataFrame([], _RECEIPT_SCHEMA)
    )


def deliver_csv(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    effective_date: date = RUN_DATE,
) -> DataFrame:
    """Deliver the full extract as flattened CSV with a timestamped name."""
    return _deliver(spark, source, output, effective_date, CsvDelivery())


def deliver_xml(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    effective_date: date = RUN_DATE,
) -> DataFrame:
    """Deliver the full extract as XML, plus a lookup table with one document per person."""
    return _deliver(spark, source, output, effective_date, XmlDelivery())


def record_baseline(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    day: date = FIRST_EXTRACT_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Save a baseline snapshot of the documents as of ``day`` without writing any deliveries.

    If ``run_id`` is omitted, runs are numbered ``run_1``, ``run_2`` and so on.
    """
    tables = open_tables(spark, source).as_entered_by(day)
    runs = _get_extract_runs(spark, output)
    run = runs.run(tables, run_id or runs.next_run_id(), day, baseline_only=True)
    metadata_cols = alias_columns(run_id=lit(run.run_id), as_of=lit(run.as_of))
    return with_aligned_jobs(run.baseline().select(*metadata_cols, "*"))


def deliver_changed_documents(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    day: date = RUN_DATE,
    first_baseline: date = LAST_MONTH_END,
    deliveries: Sequence[Delivery] = STANDARD_DELIVERIES,
) -> DataFrame:
    """Deliver the documents that were added, changed or removed since the stored baseline.

    If no baseline exists, one is first recorded as of ``first_baseline``.
    """
    run = _deliver_changes(spark, source, output, day, first_baseline, deliveries)
    return with_aligned_jobs(run.changes().drop("previous"))


def deliver_changed_fields(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    day: date = RUN_DATE,
    first_baseline: date = LAST_MONTH_END,
    modes: Sequence[FieldMode] = tuple(FieldMode),
) -> DataFrame:
    """Deliver field-level changes: changed fields only, or all with status and old values."""
    deliveries = [FieldDelivery(mode) for mode in modes]
    run = _deliver_changes(spark, source, output, day, first_baseline, deliveries)
    return union_all(
        run.received_by(delivery).select(lit(delivery.name).alias("mode"), "*")
        for delivery in deliveries
    )


def _get_extract_runs(spark: SparkSession, output: Location | None) -> ExtractRuns:
    return ExtractRuns(resolve_output_folder(spark, output, "extract"))


def _new_run_id() -> str:
    return uuid.uuid4().hex


def _deliver(
    spark: SparkSession,
    source: Source,
    output: Location | None,
    day: date,
    delivery: Delivery,
) -> DataFrame:
    run = _get_extract_runs(spark, output).run(
        open_tables(spark, source), _new_run_id(), day, [delivery]
    )
    return run.received_by(delivery)


def _deliver_changes(
    spark: SparkSession,
    source: Source,
    output: Location | None,
    day: date,
    first_baseline: date,
    deliveries: Sequence[Delivery],
) -> Run:
    tables = open_tables(spark, source)
    runs = _get_extract_runs(spark, output)
    if not runs.successes():
        baseline_tables = tables.as_entered_by(first_baseline)
        runs.run(baseline_tables, _new_run_id(), first_baseline, baseline_only=True)
    return runs.run(
        tables.as_entered_by(day), _new_run_id(), day, deliveries, changes_only=True
    )
