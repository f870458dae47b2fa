"""Payslip anomaly scoring, used to prioritize review before a payroll run is posted."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    sqrt,
    struct,
    zeroifnull,
)

from crewledger.functions import alias_columns
from crewledger.functions.dates import epoch_month
from crewledger.operators.joins import null_safe_join, union_all
from crewledger.operators.ordered import running_totals
from crewledger.operators.sizing import broadcast_if_small, repartition_by_memory
from crewledger.operators.skew import salted_lookup_join
from crewledger.plans import pay
from crewledger.plans.pay import PAYSLIP_KEY, PERIOD_ID
from crewledger.plans.staff import posts_as_of
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.workspace import materialize

_PERSON_KEY = ("payroll_id", "position_id", "person_id")
_PEER_GROUP_KEYS = (("payroll_id",), ("payroll_id", "position_id"))
_PAYSLIP_KEY = (*_PERSON_KEY, PERIOD_ID, "period_name")

# Weight of the prior from broader peer groups, as a number of payslips in the narrower group.
_PRIOR_WEIGHT_PAYSLIPS = 0.25
# Differences below this fraction of the typical payslip size are immaterial.
_MATERIALITY = 0.02


def payslip_anomaly_scores(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Score and rank the payslips processed in the month of ``run_date``, most anomalous first.

    Each element's expected amount and spread are estimated from the person's earlier payslips,
    with shrinkage toward their position and then their payroll when history is sparse.
    ``anomaly_score`` is the L2 norm of the deviations, each scaled by its spread. A missing element
    also counts as a deviation if the person has had it before or most of their peers have it.
    ``review_rank`` starts at 1 in each period, and the ``main_`` columns describe the element
    with the largest deviation.
    """
    lines = materialize(_build_payslip_lines(open_tables(spark, source), run_date))
    profiles = materialize(_build_profiles(lines))
    history = profiles.where(~col("is_current"))
    current = lines.where("is_current")
    amount = col("amount")
    payslips = current.select(*_PAYSLIP_KEY).distinct()
    past_elements = null_safe_join(
        payslips, history.dropna(subset=["element_name"]), _PERSON_KEY
    )
    peer_elements = [
        null_safe_join(payslips, _find_common_elements(profiles, keys), keys)
        for keys in _PEER_GROUP_KEYS
    ]
    lines_to_score = (
        union_all([current, past_elements, *peer_elements])
        .groupBy(*_PAYSLIP_KEY, "element_name")
        .agg(zeroifnull(F.sum(amount)).alias("amount"))
    )
    lines_to_score = _refine_expectations(
        with_peer_expectations(lines_to_score, profiles), history, _PERSON_KEY
    )

    tolerance = col("spread") + greatest(col("size") * _MATERIALITY, lit(1.0))
    deviation = F.abs(amount - col("expected")) / tolerance
    top_contributor = F.max(struct(deviation, "element_name", amount, "expected"))
    scores = lines_to_score.groupBy(*PAYSLIP_KEY, "period_name").agg(
        *alias_columns(
            anomaly_score=F.round(sqrt(F.sum(deviation * deviation)), 6),
            main_element=top_contributor["element_name"],
            main_amount=top_contributor["amount"],
            main_expected=F.round(top_contributor["expected"], 2),
        )
    )
    rank_order = [desc("anomaly_score"), "person_id"]
    return running_totals(scores, [PERIOD_ID], rank_order, {"review_rank": lit(1)})


def with_peer_expectations(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add peer-group estimates of each line's ``expected`` amount, ``spread`` and payslip ``size``.

    Estimates are computed once per payroll, position and element. The join back to the lines is
    salted to handle skew, since most people are on one payroll and have the same few elements.
    """
    lookup_key = ("payroll_id", "position_id", "element_name")
    null_estimates = dict.fromkeys(
        ("expected", "spread", "size"), lit(None).cast("double")
    )

    def build_lookup(keys_df: DataFrame) -> DataFrame:
        initial_estimates = keys_df.select("*", "peers.*").withColumns(null_estimates)
        # Include the current month at payroll level, so a payroll's first run is its own baseline.
        payroll_estimates = _refine_expectations(
            initial_estimates, profiles, ["payroll_id"]
        )
        history = profiles.where(~col("is_current"))
        return _refine_expectations(
            payroll_estimates, history, ["payroll_id", "position_id"]
        ).drop(*lookup_key)

    # Wrap the join key in a struct so that null positions match.
    keyed_lines = lines.withColumn("peers", struct(*lookup_key))
    return salted_lookup_join(keyed_lines, ["peers"], ["person_id"], build_lookup).drop(
        "peers"
    )


def _build_payslip_lines(tables: Tables, run_date: date) -> DataFrame:
    """Sum the non-retroactive ``amount`` per payslip and element, through the run month."""
    age_months = epoch_month(lit(run_date)) - epoch_month(pay.PROCESSING_DATE)
    positions = posts_as_of(tables.assignments, run_date).select(
        "person_id", "position_id"
    )
    amounts = pay.paid_amounts(tables).where(~pay.is_retroactive() & (age_months >= 0))
    # Repartition by person so the aggregation and the join share one shuffle.
    estimated_bytes = tables.pay_results.count() * pay.RESULT_ROW_BYTES
    return (
        repartition_by_memory(
            amounts.withColumn("is_current", age_months == 0),
            ["person_id"],
            estimated_bytes,
        )
        .groupBy(
            *PAYSLIP_KEY, "period_name", "payroll_id", "is_current", "element_name"
        )
        .agg(F.sum("amount").cast("double").alias("amount"))
        .join(
            repartition_by_memory(positions, ["person_id"], estimated_bytes),
            "person_id",
            "left",
        )
    )


def _build_profiles(lines: DataFrame) -> DataFrame:
    """Compute ``count``, ``sum`` and sum of ``squares`` per person, element and ``is_current``.

    Rows with a null element summarize payslip size, defined as the largest absolute line amount.
    """
    amount = col("amount")
    sizes = lines.groupBy(*_PAYSLIP_KEY, "is_current").agg(
        F.max(F.abs(amount)).alias("amount")
    )
    moments = alias_columns(
        count=F.count("*"), sum=F.sum(amount), squares=F.sum(amount * amount)
    )
    return (
        union_all([lines, sizes])
        .groupBy(*_PERSON_KEY, "is_current", "element_name")
        .agg(*moments)
    )


def _find_common_elements(profiles: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the elements that appear on more than half of a peer group's payslips."""
    counts = profiles.groupBy(*group_keys, "element_name").agg(
        F.sum("count").alias("count")
    )
    has_element = col("element_name").isNotNull()
    payslip_counts = counts.where(~has_element).select(
        *group_keys, col("count").alias("payslips")
    )
    frequencies = null_safe_join(counts.where(has_element), payslip_counts, group_keys)
    common = frequencies.where(2 * col("count") > col("payslips")).select(
        *group_keys, "element_name"
    )
    return broadcast_if_small(materialize(common))


def _refine_expectations(
    priors: DataFrame, profiles: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Blend the prior ``expected``, ``spread`` and ``size`` with each group's observed statistics.

    An element that is missing from a payslip counts as 0.
    """
    moments = profiles.groupBy(*group_keys, "element_name").agg(
        *[F.sum(name).alias(name) for name in ("count", "sum", "squares")]
    )
    payslip_stats = moments.where(col("element_name").isNull()).select(
        *group_keys, *alias_columns(payslips="count", largest=col("sum") / col("count"))
    )
    joined = null_safe_join(priors, moments, [*group_keys, "element_name"], "left")
    joined = null_safe_join(joined, payslip_stats, group_keys, "left")

    count = col("payslips")
    mean = zeroifnull("sum") / count
    variance = F.abs(zeroifnull("squares") / count - mean * mean)
    weight = count / (count + _PRIOR_WEIGHT_PAYSLIPS)
    observed = {"expected": mean, "spread": sqrt(variance), "size": col("largest")}
    blended = {
        name: coalesce(weight * value + (1 - weight) * col(name), value, name)
        for name, value in observed.items()
    }
    return joined.withColumns(blended).select(priors.columns)
