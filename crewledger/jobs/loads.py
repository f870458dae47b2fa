"""Jobs that load raw exports into typed tables and quarantine invalid records.

Each load is a single write to the ``destination=loaded`` and ``destination=quarantine``
partitions, so the input is read once and both partitions always come from the same load.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim, when
from pyspark.sql.types import StructType

from crewledger.functions.numbers import TOTAL_TYPE, parse_amount
from crewledger.plans import pay
from crewledger.plans.pay import ACTION_ID, PERIOD_ID
from crewledger.sources.formats import CSV
from crewledger.sources.schemas import SCHEMAS, TEXT, make_struct
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.paths import Location, StoragePath
from crewledger.storage.versioned import SnapshotTable
from crewledger.storage.workspace import resolve_output_folder

DESTINATION = "destination"
LOADED = "loaded"
QUARANTINE = "quarantine"

# Payroll results with any other validation outcome are quarantined.
_LOADABLE_OUTCOMES = ("text", "missing", "amount")


def load_pay_results(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Load payroll results by pay period with a decimal ``amount`` and return counts per outcome.

    Results with an unknown action, period or input, or with an unparseable monetary value, are
    quarantined unchanged with the reason in ``outcome``.
    """
    validated = _with_outcome(open_tables(spark, source))
    routed = validated.withColumn(
        DESTINATION, _destination(col("outcome").isin(*_LOADABLE_OUTCOMES))
    )
    table = SnapshotTable(resolve_output_folder(spark, output, "pay-results"))
    table.replace(
        routed.hint("rebalance", PERIOD_ID), partition_by=[DESTINATION, PERIOD_ID]
    )
    return (
        table.read()
        .groupBy(PERIOD_ID, "outcome")
        .agg(
            count("*").alias("results"),
            F.sum("amount").cast(TOTAL_TYPE).alias("amount_total"),
        )
    )


def with_loaded_results(tables: Tables, output: Location) -> Tables:
    """Return ``tables`` with the results from ``load_pay_results``, including quarantined rows.

    This enables partition pruning for reports that cover only a few periods, such as the journal.
    """
    return tables.replace(
        pay_results=SnapshotTable(StoragePath(tables.spark, output)).read()
    )


def with_colocated_payroll(
    tables: Tables, output: Location, num_buckets: int, prefix: str = "colocated_"
) -> Tables:
    """Return ``tables`` with results and actions saved as new catalog tables bucketed by action ID.

    Reports over all periods can then join the two without shuffling the results. The extra write
    is worthwhile when several such reports run on the same export.
    """
    bucketed_tables = {}
    for name in ("pay_results", "pay_actions"):
        writer = (
            tables[name]
            .repartition(num_buckets, ACTION_ID)
            .write.bucketBy(num_buckets, ACTION_ID)
        )
        path = StoragePath(tables.spark, output) / name
        writer.sortBy(ACTION_ID).saveAsTable(
            prefix + name, format="parquet", path=str(path)
        )
        bucketed_tables[name] = tables.spark.table(prefix + name)
    return tables.replace(**bucketed_tables)


def read_delimited(spark: SparkSession, table: str, path: Location) -> DataFrame:
    """Read a CSV export of a source table that has no array columns. Empty strings become null.

    Malformed records keep their text in ``raw_record`` and have nulls in the fields that failed to
    parse. The read fails if the header does not match the declared schema.
    """
    schema = StructType([*SCHEMAS[table], *make_struct(raw_record=TEXT)])
    permissive_csv = CSV.reading_with(
        mode="PERMISSIVE", columnNameOfCorruptRecord="raw_record"
    )
    return permissive_csv.reader(spark, schema).load(str(path))


def load_delimited_files(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    table: str = "addresses",
) -> DataFrame:
    """Load a CSV export and return each record with its ``outcome``: loaded or rejected.

    Rejected records are quarantined with their raw text.
    """
    records = read_delimited(spark, table, source)
    is_valid = col("raw_record").isNull()
    target_table = SnapshotTable(resolve_output_folder(spark, output, table))
    target_table.replace(
        records.withColumn(DESTINATION, _destination(is_valid)), [DESTINATION]
    )
    outcome = when(is_valid, "loaded").otherwise("rejected")
    return target_table.read().select(*SCHEMAS[table].names, outcome.alias("outcome"))


def _destination(is_valid: Column) -> Column:
    return when(is_valid, LOADED).otherwise(QUARANTINE)


def _with_outcome(tables: Tables) -> DataFrame:
    actions = tables.pay_actions.join(
        tables.pay_periods, col("earn_time_period_id") == col(PERIOD_ID), "left"
    ).select(ACTION_ID, PERIOD_ID, lit(True).alias("has_action"))
    inputs = tables.pay_inputs.select(
        "input_value_id", pay.is_money_input().alias("is_money")
    )

    value = col("result_value")
    is_money = col("is_money")
    outcome = (
        when(col("has_action").isNull(), "no_action")
        .when(col(PERIOD_ID).isNull(), "no_period")
        .when(is_money.isNull(), "no_input")
        .when(~is_money, "text")
        .when(value.isNull() | (trim(value) == ""), "missing")
        .when(col("amount").isNull(), "bad_amount")
        .otherwise("amount")
    )
    return (
        pay.results(tables)
        .join(actions, ACTION_ID, "left")
        .join(inputs, "input_value_id", "left")
        .withColumn(
            "amount", when(is_money & col(PERIOD_ID).isNotNull(), parse_amount(value))
        )
        .select(
            *SCHEMAS["pay_results"].names, PERIOD_ID, outcome.alias("outcome"), "amount"
        )
    )
