"""Regression model for the expected salary of a job."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    log,
    log1p,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from crewledger.functions import alias_columns
from crewledger.operators.joins import union_all
from crewledger.plans.models.features import fit_encoder, traits, years_since
from crewledger.plans.staff import SERVICE_KEY, salaried_employees, with_unit_names
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.workspace import materialize

_NUMERIC_FEATURES = ("service", "log_service")
# Salaries this many times above or below the median are treated as data entry errors.
_IMPLAUSIBLE_FACTOR = 15


def expected_salary_model(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, folds: int = 3
) -> DataFrame:
    """Return each employee's full-time salary and a prediction from job, location and tenure.

    Employees are split into ``folds``. Each fold is scored by a ridge regression trained on the
    other folds' log salaries, which prevents target leakage. With only one employee there is no
    training data, so the prediction is 1, as for an untrained model.
    """
    staff = _build_staff_features(open_tables(spark, source), run_date)
    staff = materialize(
        staff.withColumn("fold", pmod(xxhash64("person_id"), lit(folds)))
    )
    if staff.isEmpty():
        return staff.select(
            "person_id", "full_time_salary", lit(0.0).alias("predicted_salary")
        )
    encoded = fit_encoder(staff, _NUMERIC_FEATURES).transform(staff)
    fold_filters = [col("fold") == fold for fold in range(folds)]
    return union_all(
        _predict(encoded.where(in_fold), encoded.where(~in_fold))
        for in_fold in fold_filters
    )


def _predict(holdout_df: DataFrame, train_df: DataFrame) -> DataFrame:
    salary = col("full_time_salary")
    train_df = train_df.withColumn("label", log(salary))
    median = train_df.approxQuantile("label", [0.5], 0.001)
    if median:
        is_plausible = F.abs(col("label") - median[0]) < math.log(_IMPLAUSIBLE_FACTOR)
        regression = LinearRegression(
            regParam=0.001, solver="l-bfgs", tol=1e-4, maxIter=40
        )
        holdout_df = regression.fit(train_df.where(is_plausible)).transform(holdout_df)
        estimate = exp("prediction")
    else:
        # All employees are in this fold, so fall back to the leave-one-out mean.
        count, total = holdout_df.select(F.count("*"), F.sum(salary)).first()
        estimate = (total - salary) / (count - 1) if count > 1 else lit(1.0)
    return holdout_df.select("person_id", salary, estimate.alias("predicted_salary"))


def _build_staff_features(tables: Tables, run_date: date) -> DataFrame:
    site = tables.site
    employees = (
        salaried_employees(tables, run_date)
        .join(tables.service_periods, list(SERVICE_KEY), "left")
        .withColumn("day", lit(run_date))
    )
    job_features = traits(
        "position_id", "location_id", "legal_entity_id", "ass_attribute1"
    )
    # Title tokens let rare positions share features with others of the same grade and occupation.
    title_tokens = regexp_extract_all(coalesce("title", lit("")), lit(r"\p{L}+"), 0)
    service_years = years_since("date_start", col("day"))
    full_week_salary = (col("salary_amount") * site.full_week_hours).cast("double")
    with_titles = with_unit_names(
        employees, tables.org_units, "day", site.language, title="position_id"
    )
    return with_titles.select(
        "person_id",
        *alias_columns(
            full_time_salary=full_week_salary / col("normal_hours"),
            traits=concat(job_features, title_tokens),
            service=service_years,
            log_service=log1p(service_years),
        ),
    )
