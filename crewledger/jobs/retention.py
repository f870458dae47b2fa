"""Data retention job that copies the staff and payroll tables, excluding expired leavers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, when, zeroifnull

from crewledger.functions import alias_columns
from crewledger.operators.joins import union_all
from crewledger.operators.sizing import MAX_BROADCAST_IDS, broadcast_if_small
from crewledger.operators.skew import salted_join
from crewledger.operators.temporal import START
from crewledger.plans.pay import ACTION_ID
from crewledger.plans.staff import LEAVE_DATE
from crewledger.settings import RETENTION_CUT_OFF
from crewledger.sources.schemas import SCHEMAS, SETUP_TABLES, TIME
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.paths import Location
from crewledger.storage.workspace import materialize, resolve_output_folder

# Maps a table name to its foreign key column referencing another person or assignment.
_FOREIGN_KEYS = {"people": "contact_person_id", "assignments": "manager_assignment_id"}


def purge_leavers(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    cut_off: date = RETENTION_CUT_OFF,
) -> DataFrame:
    """Copy the staff and payroll tables without expired leavers and reconcile the row counts.

    A person is expired if all their service periods ended before ``cut_off`` and they have no pay
    actions since. Their rows are dropped, and references to them or their assignments become null.

    The output folder must be new or empty. A previous copy may contain people who have since
    expired, and this library never deletes previous output, so the job fails if it finds any.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output, "purged")
    if folder.exists() and folder.names():
        raise FileExistsError(
            f"{folder} is not empty: dispose of it, or choose another folder"
        )
    retained = _without_expired_people(tables, cut_off)
    for name, df in retained.items():
        fk_updates = (
            {_FOREIGN_KEYS[name]: _nullify_dangling_reference(name)}
            if name in _FOREIGN_KEYS
            else {}
        )
        purged = df.withColumns(fk_updates).select(SCHEMAS[name].names)
        purged.write.parquet(str(folder / f"{name}.parquet"))
    return _reconcile_row_counts(tables, Tables.from_folder(spark, folder), retained)


def expired_people(tables: Tables, cut_off: date) -> DataFrame:
    """Return each ``person_id`` whose service periods and pay actions all predate ``cut_off``."""
    has_ended = coalesce(col(LEAVE_DATE) < cut_off, lit(False))
    recent_actions = tables.pay_actions.where(
        col("creation_date") >= lit(cut_off).cast(TIME)
    )
    return (
        tables.service_periods.groupBy("person_id")
        .agg(bool_and(has_ended).alias("has_left"))
        .where("has_left")
        .join(recent_actions.select("person_id").distinct(), "person_id", "anti")
        .select("person_id")
    )


def _without_expired_people(tables: Tables, cut_off: date) -> dict[str, DataFrame]:
    """Return each table's retained rows, flagging references to purged rows as ``dangling``."""
    expired = materialize(expired_people(tables, cut_off))
    expired_ids = broadcast_if_small(expired, MAX_BROADCAST_IDS)
    person_tables = [
        name for name in SCHEMAS if name not in (*SETUP_TABLES, "pay_results")
    ]
    retained = {
        name: tables[name].join(expired_ids, "person_id", "anti")
        for name in person_tables
    }

    expired_actions = materialize(
        tables.pay_actions.join(expired_ids, "person_id", "semi").select(ACTION_ID)
    )
    expired_actions = broadcast_if_small(expired_actions, MAX_BROADCAST_IDS)
    retained["pay_results"] = tables.pay_results.join(
        expired_actions, ACTION_ID, "anti"
    )

    assignment_ids = [
        df.select("assignment_id")
        for df in (tables.assignments, retained["assignments"])
    ]
    purged_ids = {
        "people": expired,
        "assignments": assignment_ids[0]
        .distinct()
        .subtract(assignment_ids[1].distinct()),
    }
    for name, foreign_key in _FOREIGN_KEYS.items():
        dangling_keys = (
            purged_ids[name].toDF(foreign_key).withColumn("dangling", lit(True))
        )
        retained[name] = salted_join(
            retained[name], dangling_keys, [foreign_key], ["person_id", START], "left"
        )
    return retained


def _nullify_dangling_reference(table_name: str) -> Column:
    return when(col("dangling").isNull(), col(_FOREIGN_KEYS[table_name]))


def _reconcile_row_counts(
    source: Tables, purged: Tables, retained: dict[str, DataFrame]
) -> DataFrame:
    count_inputs = [
        *[(name, "source", source[name]) for name in retained],
        *[(name, "copy", purged[name]) for name in retained],
        *[
            (name, "cleared", retained[name].where("dangling"))
            for name in _FOREIGN_KEYS
        ],
    ]
    counts = union_all(
        df.select(lit(name).alias("table_name"), count("*").alias(metric))
        for name, metric, df in count_inputs
    )
    metrics = alias_columns(
        rows_kept=F.sum("copy"),
        rows_removed=F.sum("source") - F.sum("copy"),
        references_cleared=zeroifnull(F.sum("cleared")),
    )
    return counts.groupBy("table_name").agg(*metrics)
