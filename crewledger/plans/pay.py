"""Shared definitions of earnings actions, money inputs and paid amounts for reports.

``pay_results`` is by far the largest table. It is always filtered by the broadcast inputs before
being joined to the actions, and that is the only join that shuffles all of its amounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, least, struct, when

from crewledger.functions import ColumnOrName
from crewledger.functions.dates import epoch_month
from crewledger.functions.numbers import AMOUNT, is_amount, total
from crewledger.operators.joins import bloom_prefilter, expand_wildcard_keys
from crewledger.operators.sizing import repartition_by_memory
from crewledger.operators.temporal import (
    END,
    to_counted_spans,
    filter_unexpired,
    temporal_join,
)
from crewledger.operators.timelines import explode_by_month
from crewledger.sources.schemas import SCHEMAS
from crewledger.sources.tables import Tables
from crewledger.storage.workspace import materialize

ACTION_ID = "payroll_rel_action_id"
PERIOD_ID = "time_period_id"
PROCESSING_DATE = "process_sub_date"
RELATIONSHIP_ID = "payroll_relationship_id"
RESULT_KEY = ("run_result_id", "input_value_id")
PAYSLIP_KEY = ("person_id", PERIOD_ID)

# Columns that identify a result's job within its payroll relationship. Null is a wildcard.
JOB_IDS = ("payroll_assignment_id", "payroll_term_id")
OWNER_KEY = (RELATIONSHIP_ID, PERIOD_ID, *JOB_IDS)

# Names of the inputs that hold monetary values.
MONEY_INPUTS = ("Pay Value", "Contribution Amount", "Amount Deducted", "Net Pay")

RESULT_COLUMNS = SCHEMAS["pay_results"].names

# Struct column that holds a result's action columns after filter_to_periods has joined them.
_ATTACHED_ACTION = "attached_action"
_EARNINGS_PERIOD_ID = "earn_time_period_id"
_MAX_BROADCAST_ACTIONS = 500_000
# Approximate in-memory size of a result row during a sort or aggregation.
RESULT_ROW_BYTES = 100


def is_money_input() -> Column:
    """Return whether an input holds monetary values, as opposed to hours, codes or notes."""
    return col("input_name").isin(*MONEY_INPUTS)


def is_earning() -> Column:
    """Return whether an input counts toward gross pay."""
    return col("classification") == "Earnings"


def is_employment_cost() -> Column:
    """Return whether an input is an employment cost: gross pay or employer charges."""
    return col("classification").isin("Earnings", "Employer Charges")


def is_net_pay() -> Column:
    """Return whether an input holds the net amount paid to the person."""
    return col("input_name") == "Net Pay"


def is_completed() -> Column:
    """Return whether an action finished without error."""
    return col("action_status") == "C"


def is_retroactive() -> Column:
    """Return whether an action is a retroactive correction to its period."""
    return col("retro_component_id").isNotNull()


def results(tables: Tables) -> DataFrame:
    """Return the payroll results and any attached action, dropping columns added during loading."""
    df = tables.pay_results
    return df.select(
        *RESULT_COLUMNS, *[name for name in df.columns if name == _ATTACHED_ACTION]
    )


def earnings_periods(tables: Tables) -> DataFrame:
    """Return the pay periods in the earnings category."""
    return tables.pay_periods.where(col("period_category") == "E")


def earnings_actions(tables: Tables) -> DataFrame:
    """Return actions of any status joined to their earnings period."""
    return _normalize_actions(tables).join(earnings_periods(tables), PERIOD_ID)


def with_earnings_action(rows: DataFrame, tables: Tables) -> DataFrame:
    """Inner join ``rows`` to their earnings action and its period.

    The period is joined last to keep its columns out of the shuffle.
    """
    if _ATTACHED_ACTION in rows.columns:
        with_action = rows.select("*", f"{_ATTACHED_ACTION}.*").drop(_ATTACHED_ACTION)
    else:
        with_action = rows.join(_normalize_actions(tables), ACTION_ID)
    return with_action.join(earnings_periods(tables), PERIOD_ID)


def _normalize_actions(tables: Tables) -> DataFrame:
    return tables.pay_actions.withColumnsRenamed(
        {_EARNINGS_PERIOD_ID: PERIOD_ID, "creation_date": "action_created"}
    )


def completed_actions(tables: Tables) -> DataFrame:
    """Return the completed (paid) earnings actions, including retroactive ones."""
    return earnings_actions(tables).where(is_completed())


def amounts_for_inputs(tables: Tables, inputs: DataFrame) -> DataFrame:
    """Join results to ``inputs`` and keep the rows whose value parses as an ``amount``."""
    flagged_inputs = inputs.drop("element_type_id").withColumn(
        "_wanted", isnotnull("input_value_id")
    )
    value = col("result_value")
    return (
        results(tables)
        .join(flagged_inputs, "input_value_id")
        # The flag blocks predicate pushdown, which would run the pattern match on every result.
        .where(when(col("_wanted"), is_amount(value)))
        .withColumn("amount", value.try_cast(AMOUNT))
        .drop("_wanted")
    )


def money_amounts(tables: Tables) -> DataFrame:
    """Return the amounts of money inputs across all actions."""
    return amounts_for_inputs(tables, tables.pay_inputs.where(is_money_input()))


def earnings_amounts(tables: Tables) -> DataFrame:
    """Return the money amounts in earnings periods, with their action and period columns."""
    return with_earnings_action(money_amounts(tables), tables)


def paid_amounts(tables: Tables) -> DataFrame:
    """Return the amounts actually paid: the money amounts of completed earnings actions.

    The partition count scales with the number of results, even if there are few actions.
    """
    amounts = money_amounts(tables)
    if _ATTACHED_ACTION not in amounts.columns:
        estimated_bytes = tables.pay_results.count() * RESULT_ROW_BYTES
        amounts = repartition_by_memory(amounts, [ACTION_ID], estimated_bytes)
        tables = tables.replace(
            pay_actions=repartition_by_memory(
                tables.pay_actions, [ACTION_ID], estimated_bytes
            )
        )
    return with_earnings_action(amounts, tables).where(is_completed())


def action_totals(tables: Tables, where: Column) -> DataFrame:
    """Sum ``amount`` per action over money inputs matching ``where``, omitting actions with none."""
    return (
        money_amounts(tables)
        .where(where)
        .groupBy(ACTION_ID)
        .agg(total("amount").alias("amount"))
    )


def malformed_amounts(tables: Tables, *added: ColumnOrName) -> DataFrame:
    """Return the raw results of money inputs whose value is neither null nor a valid amount.

    Any ``added`` columns are taken from the result's earnings action and period.
    """
    inputs = tables.pay_inputs.where(is_money_input())
    money_results = results(tables).join(inputs, "input_value_id", "semi")
    malformed = money_results.where(~is_amount("result_value"))
    if added:
        malformed = with_earnings_action(malformed, tables)
    return malformed.select(*RESULT_COLUMNS, *added)


def filter_to_periods(
    tables: Tables, period_filter: Column, input_filter: Column | None = None
) -> Tables:
    """Filter the payroll tables to the earnings periods that match ``period_filter``.

    Reports on a few periods read the actions and results several times, so this scans the history
    once and materializes the matching actions and their results, pre-joined to those actions.
    ``input_filter`` is an optional predicate on each result's input and value. Results that are
    already partitioned by period are read in place, without applying ``input_filter``.
    """
    tables = _filter_periods_and_actions(tables, period_filter)
    if PERIOD_ID in tables.pay_results.columns:
        return tables

    actions = _normalize_actions(tables)
    action_count, min_id, max_id = actions.select(
        count("*"), F.min(ACTION_ID), F.max(ACTION_ID)
    ).first()
    actions = actions.select(
        ACTION_ID, struct(actions.drop(ACTION_ID).columns).alias(_ATTACHED_ACTION)
    )
    if action_count <= _MAX_BROADCAST_ACTIONS:
        actions = broadcast(actions)
    # IDs mostly increase over time, so a range filter lets the scan skip other periods' files.
    candidates = results(tables).where(col(ACTION_ID).between(min_id, max_id))
    if action_count > _MAX_BROADCAST_ACTIONS:
        candidates = bloom_prefilter(candidates, actions, ACTION_ID, action_count)
    if input_filter is not None:
        inputs = tables.pay_inputs.withColumnRenamed("input_value_id", "_input")
        join_condition = (col("input_value_id") == col("_input")) & input_filter
        candidates = candidates.join(
            inputs.drop("element_type_id"), join_condition, "semi"
        )
    return tables.replace(
        pay_results=materialize(
            candidates.drop(_ATTACHED_ACTION).join(actions, ACTION_ID)
        )
    )


def prefilter_to_periods(tables: Tables, period_filter: Column) -> Tables:
    """Approximate ``filter_to_periods`` for a report that reads results once and joins actions itself.

    Results are neither shuffled nor materialized. Bloom filter false positives can leave a few
    results from other actions.
    """
    tables = _filter_periods_and_actions(tables, period_filter)
    if PERIOD_ID in tables.pay_results.columns:
        return tables
    actions = tables.pay_actions
    return tables.replace(
        pay_results=bloom_prefilter(
            results(tables), actions, ACTION_ID, actions.count()
        )
    )


def _filter_periods_and_actions(tables: Tables, period_filter: Column) -> Tables:
    """Filter periods and their actions. Results are filtered only if they have a period column."""
    tables = tables.replace(pay_periods=earnings_periods(tables).where(period_filter))
    periods = tables.pay_periods.select(PERIOD_ID)
    period_actions = tables.pay_actions.join(
        periods, col(_EARNINGS_PERIOD_ID) == col(PERIOD_ID), "semi"
    )
    tables = tables.replace(pay_actions=materialize(period_actions))
    if PERIOD_ID in tables.pay_results.columns:
        return tables.replace(
            pay_results=tables.pay_results.join(periods, PERIOD_ID, "semi")
        )
    return tables


def prune_expired_history(
    tables: Tables, history: DataFrame, end: str = END
) -> DataFrame:
    """Drop history rows that ended before the earliest period and so cannot affect pay."""
    first_day = earnings_periods(tables).select(
        F.min(least("start_date", "end_date", PROCESSING_DATE))
    )
    return filter_unexpired(history, first_day.scalar(), end)


def versions_on_processing_dates(
    tables: Tables, versions: DataFrame, *columns: str
) -> DataFrame:
    """Return the job versions valid on each period's processing date, per payroll relationship.

    Versions are deduplicated on payroll IDs, dates and ``columns``; ``copies`` holds the row count.
    """
    processing_dates = (
        earnings_actions(tables)
        .select(
            RELATIONSHIP_ID,
            PERIOD_ID,
            "start_date",
            PROCESSING_DATE,
            epoch_month(PROCESSING_DATE).alias("_month"),
        )
        .distinct()
    )
    min_date, max_date = (
        earnings_periods(tables)
        .select(F.min(PROCESSING_DATE), F.max(PROCESSING_DATE))
        .first()
    )
    spans = to_counted_spans(versions, RELATIONSHIP_ID, *JOB_IDS, *columns)
    monthly_spans = explode_by_month(spans, min_date, max_date, "_month")
    return temporal_join(
        processing_dates, monthly_spans, [RELATIONSHIP_ID, "_month"], PROCESSING_DATE
    ).drop("_month")


def aggregate_owner_versions(
    versions: DataFrame, *counts: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate ``versions_on_processing_dates`` by each owner key that a result could match.

    Join the output to results with a null-safe join on ``OWNER_KEY``. Reports multiply by these
    counts, so duplicate versions never cause join fan-out in the shuffled rows.
    """
    return expand_wildcard_keys(versions, JOB_IDS).groupBy(*OWNER_KEY, *by).agg(*counts)
