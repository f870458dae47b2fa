"""Update person documents incrementally instead of rerunning the full extract."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from crewledger.operators.joins import union_all
from crewledger.plans.extract.documents import person_documents
from crewledger.plans.extract.layout import DOCUMENT_SCHEMA, PERSON_ID
from crewledger.plans.extract.shapes import with_aligned_jobs
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.incremental import AppendTable, KeyedTable
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.workspace import materialized, resolve_output_folder
from crewledger.streaming.arrivals import BATCH_BYTES, BatchBytes, read_table_stream
from crewledger.streaming.job import StreamJob

STREAMED_TABLES = ("people", "assignments", "addresses")


def person_documents_job(
    streams: Mapping[str, DataFrame],
    tables: Tables,
    folder: StoragePath,
    effective_date: date,
) -> StreamJob:
    """Maintain person documents built from all rows ingested from ``STREAMED_TABLES``.

    Each micro-batch rebuilds only the documents it can affect. The table's ``changes()`` returns
    the documents actually inserted, updated or deleted in each batch.
    """
    # Union the three streams, nesting each row in a struct column named after its table.
    combined_stream = union_all(
        streams[name].select(struct("*").alias(name)) for name in STREAMED_TABLES
    )
    raw_table = AppendTable(folder / "received", combined_stream.schema)
    table = KeyedTable(folder / "documents", DOCUMENT_SCHEMA, [PERSON_ID])

    def split_into_tables(combined_df: DataFrame) -> Tables:
        return tables.replace(
            **{
                name: combined_df.select(f"{name}.*").where(
                    col("person_id").isNotNull()
                )
                for name in STREAMED_TABLES
            }
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_table.append(batch_df, batch_id)
        snapshot = split_into_tables(raw_table.read())
        with materialized(
            _find_affected_people(split_into_tables(batch_df), snapshot), folder.spark
        ) as affected_ids:
            documents = person_documents(snapshot, effective_date, only=affected_ids)
            table.merge(documents, affected_ids.toDF(PERSON_ID), batch_id)

    return StreamJob(combined_stream, table, process_batch)


def person_extract_stream(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    effective_date: date = RUN_DATE,
    batch_bytes: BatchBytes = BATCH_BYTES,
) -> DataFrame:
    """Stream people, assignments and addresses into a persisted table of person documents."""
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "person-documents")
    streams = {
        name: read_table_stream(tables, name, batch_bytes) for name in STREAMED_TABLES
    }
    documents = person_documents_job(streams, tables, folder, effective_date).catch_up()
    return with_aligned_jobs(documents)


def _find_affected_people(batch_tables: Tables, snapshot: Tables) -> DataFrame:
    """Return IDs of people with new rows, newly referenced contacts, and reports of changed managers."""
    changed_people_assignments = snapshot.assignments.join(
        batch_tables.people, "person_id", "semi"
    )
    changed_assignment_ids = union_all(
        df.select(col("assignment_id").alias("manager_assignment_id"))
        for df in (batch_tables.assignments, changed_people_assignments)
    )
    direct_reports = snapshot.assignments.join(
        changed_assignment_ids.distinct(), "manager_assignment_id", "semi"
    )
    contacts = batch_tables.people.select(
        col("contact_person_id").alias("person_id")
    ).dropna()
    affected_dfs = [
        direct_reports,
        contacts,
        *(batch_tables[name] for name in STREAMED_TABLES),
    ]
    return union_all(df.select("person_id") for df in affected_dfs).distinct()
