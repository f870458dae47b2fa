"""Pay equity reports: peer salary benchmarks and gender pay gaps."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from crewledger.functions import alias_columns
from crewledger.functions.rates import WEEKS_PER_YEAR, fte_salary
from crewledger.operators.joins import null_safe_join, union_all
from crewledger.operators.ordered import exact_medians, value_positions
from crewledger.operators.skew import salted_join
from crewledger.plans.staff import people_as_of, salaried_employees
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.workspace import materialize


def salary_benchmarks(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank each employee's FTE salary within their position and compare it to the exact median."""
    employees = materialize(
        salaried_employees(open_tables(spark, source), run_date)
        .select(
            "person_id",
            "position_id",
            *alias_columns(fte_salary=fte_salary("salary_amount", "normal_hours")),
        )
        .dropna()
    )
    pay_level_key = ["position_id", "fte_salary"]
    pay_levels = value_positions(
        employees.groupBy(*pay_level_key).count(), ["position_id"], "fte_salary"
    )
    medians = exact_medians(pay_levels, ["position_id"], "fte_salary")
    median = col("median").cast("double")
    metrics = alias_columns(
        peers="size",
        peer_median=median,
        compa_ratio=try_divide(col("fte_salary").cast("double"), median),
        pay_rank=col("size") - col("last_position") + 1,
    )
    benchmarks = salted_join(pay_levels, medians, ["position_id"], ["fte_salary"])
    with_benchmarks = salted_join(employees, benchmarks, pay_level_key, ["person_id"])
    return with_benchmarks.select(*employees.columns, *metrics)


def pay_gap(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute mean and exact median hourly pay for women and men, per employer and overall."""
    hourly_pay = (
        col("salary_amount").cast("double") / WEEKS_PER_YEAR / col("normal_hours")
    )
    scopes = array(
        struct(
            *alias_columns(scope=lit("employer"), legal_entity_id="legal_entity_id")
        ),
        struct(*alias_columns(scope=lit("all"), legal_entity_id=lit(None))),
    )
    group_key = ["scope", "legal_entity_id", "is_woman"]
    rates = value_positions(
        _salaried_employees_with_sex(open_tables(spark, source), run_date)
        .select(inline(scopes), "is_woman", hourly_pay.alias("hourly"))
        .groupBy(*group_key, "hourly")
        .count(),
        group_key,
        "hourly",
    )
    mean = F.sum(col("hourly") * col("count")) / F.sum("count")
    metrics = null_safe_join(
        exact_medians(rates, group_key, "hourly"),
        rates.groupBy(*group_key).agg(mean.alias("mean")),
        group_key,
    )

    # Emit the overall row even when there are no employees.
    metrics = union_all([metrics, spark.range(1).select(lit("all").alias("scope"))])

    def get_metric(is_woman: bool, metric: str) -> Column:
        return F.max(when(col("is_woman") == is_woman, col(metric)))

    return metrics.groupBy("scope", "legal_entity_id").agg(
        *alias_columns(
            women=zeroifnull(get_metric(True, "size")),
            men=zeroifnull(get_metric(False, "size")),
            women_mean=get_metric(True, "mean"),
            men_mean=get_metric(False, "mean"),
            women_median=get_metric(True, "median"),
            men_median=get_metric(False, "median"),
            mean_ratio=get_metric(True, "mean") / get_metric(False, "mean"),
            median_ratio=get_metric(True, "median") / get_metric(False, "median"),
        )
    )


def adjusted_pay_gap(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the raw and adjusted ratios of women's pay to men's pay for each employer.

    The adjusted ratio comes from a least-squares regression of log hourly pay on sex, position and
    location. It is null when sex is perfectly collinear with position and location.
    """
    log_pay = log(col("salary_amount").cast("double") / col("normal_hours"))
    # Group counts and means are sufficient for the fit, so its input scales with the
    # organisation structure rather than with headcount.
    group_stats = (
        _salaried_employees_with_sex(open_tables(spark, source), run_date)
        .groupBy("legal_entity_id", "position_id", "location_id", "is_woman")
        .agg(count("*").alias("people"), avg(log_pay).alias("log_pay"))
    )

    # Nested so that it is pickled by value and executors do not need to import this package.
    def fit_employer(key: tuple, table: pa.Table) -> pa.Table:
        counts = table["people"].to_numpy().astype(float)
        mean_log_pay = table["log_pay"].to_numpy()
        is_woman = table["is_woman"].to_numpy()
        position, location = (
            table[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for name in ("position_id", "location_id")
        )

        def compute_sex_residuals(weights: np.ndarray) -> np.ndarray:
            """Return the residuals from regressing ``is_woman`` on position and location."""
            features = np.column_stack([is_woman, np.eye(location.max() + 1)[location]])
            sums = np.zeros((position.max() + 1, features.shape[1]))
            np.add.at(sums, position, features * weights[:, None])
            centred = (
                features - (sums / np.bincount(position, weights)[:, None])[position]
            )
            scaled = centred * np.sqrt(weights)[:, None]
            location_effects = np.linalg.lstsq(
                scaled[:, 1:], scaled[:, 0], rcond=1e-10
            )[0]
            return centred[:, 0] - centred[:, 1:] @ location_effects

        raw_ratio = adjusted_ratio = None
        if is_woman.any() and not is_woman.all():
            means = [
                np.average(mean_log_pay[mask], weights=counts[mask])
                for mask in (is_woman, ~is_woman)
            ]
            raw_ratio = np.exp(means[0] - means[1])
        # Collinearity does not depend on the weights and is easiest to detect with unit weights.
        if np.abs(compute_sex_residuals(np.ones_like(counts))).max() > 1e-8:
            residuals = compute_sex_residuals(counts)
            adjusted_ratio = np.exp(
                (counts * residuals) @ mean_log_pay / ((counts * residuals) @ residuals)
            )
        return pa.table(
            {
                "legal_entity_id": pa.array([key[0].as_py()], pa.int64()),
                "people": pa.array([int(counts.sum())], pa.int64()),
                "raw_ratio": pa.array([raw_ratio], pa.float64()),
                "adjusted_ratio": pa.array([adjusted_ratio], pa.float64()),
            }
        )

    schema = (
        "legal_entity_id long, people long, raw_ratio double, adjusted_ratio double"
    )
    return group_stats.groupBy("legal_entity_id").applyInArrow(fit_employer, schema)


def _salaried_employees_with_sex(tables: Tables, run_date: date) -> DataFrame:
    people = people_as_of(tables.people, run_date).where(col("sex").isin("F", "M"))
    sex_by_person = people.select("person_id", (col("sex") == "F").alias("is_woman"))
    return salaried_employees(tables, run_date).join(sex_by_person, "person_id")
