"""Attrition model: the probability that an employee leaves within a year."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log1p,
    substring_index,
    when,
)

from crewledger.functions import alias_columns
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.temporal import START, is_valid_on
from crewledger.plans.models.features import fit_encoder, traits, years_since
from crewledger.plans.staff import (
    LEAVE_DATE,
    POST_ORDER,
    SERVICE_KEY,
    is_active_employee,
    main_versions,
    with_unit_names,
)
from crewledger.settings import PLACEHOLDER_BIRTH_DATE, YEAR_BEFORE_RUN
from crewledger.sources.tables import Source, Tables, open_tables
from crewledger.storage.workspace import materialize

_CATEGORICAL_FEATURES = (
    "grade",
    "age_band",
    "ass_attribute1",
    "full_part_time",
    "legal_entity_id",
)
_NUMERIC_FEATURES = ("log_service", "log_time_in_post")


def leaver_risk(
    spark: SparkSession,
    source: Source,
    cut_off: date = YEAR_BEFORE_RUN,
    training_years: int = 4,
) -> DataFrame:
    """Return each employee's ``risk`` of leaving in the year after ``cut_off``, and the outcome.

    Trains a logistic regression on staff snapshots from the same date in each of the previous
    ``training_years`` years. Every label window ends by the cut-off, which avoids data leakage.
    """
    tables = open_tables(spark, source)
    snapshots = materialize(
        _build_yearly_staff_snapshots(tables, cut_off, range(training_years + 1))
    )
    training_set = snapshots.where(col("years_back") > 0)
    scoring_set = snapshots.where(col("years_back") == 0)

    example_count, leaver_count = training_set.select(
        count("*"), count_if("has_left")
    ).first()
    if not 0 < leaver_count < example_count:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (leaver_count + 1) / (example_count + 2)
        return scoring_set.select("person_id", "has_left", lit(base_rate).alias("risk"))

    encoder = fit_encoder(training_set, _NUMERIC_FEATURES)
    labelled = encoder.transform(training_set).withColumn(
        "label", col("has_left").cast("double")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(labelled)
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(encoder.transform(scoring_set)).select(
        "person_id", "has_left", risk
    )


def _build_yearly_staff_snapshots(
    tables: Tables, cut_off: date, years_back: Sequence[int]
) -> DataFrame:
    """Build labelled point-in-time snapshots of active employees on each year's cut-off date."""
    snapshot_date = col("day")
    keys = ["person_id", "years_back", "day"]

    def select_snapshot_versions(
        history: DataFrame, order_cols: Sequence[str]
    ) -> DataFrame:
        exploded = history.withColumn("years_back", explode(lit(list(years_back))))
        exploded = exploded.withColumn(
            "day", add_months(lit(cut_off), col("years_back") * -12)
        )
        return greatest_per_key(
            exploded.where(is_valid_on(snapshot_date)), keys, order_cols
        )

    employees = (
        select_snapshot_versions(main_versions(tables.assignments), POST_ORDER)
        .where(is_active_employee())
        .join(
            select_snapshot_versions(tables.people, [START]).select(
                *keys, "date_of_birth"
            ),
            keys,
            "left",
        )
        .join(tables.service_periods, list(SERVICE_KEY))
        .where(col(LEAVE_DATE).isNull() | (col(LEAVE_DATE) > snapshot_date))
    )
    birth_date = col("date_of_birth")
    language = tables.site.language
    employees = with_unit_names(
        employees, tables.org_units, "day", language, title="position_id"
    )
    employee_features = employees.withColumns(
        {
            # Position titles begin with their grade, such as Trainee or Senior.
            "grade": substring_index("title", " ", 1),
            "age_band": when(
                birth_date != PLACEHOLDER_BIRTH_DATE,
                floor(years_since(birth_date, snapshot_date) / 10),
            ),
        }
    )
    return employee_features.select(
        "person_id",
        "years_back",
        *alias_columns(
            has_left=coalesce(
                col(LEAVE_DATE) <= add_months(snapshot_date, 12), lit(False)
            ),
            traits=traits(*_CATEGORICAL_FEATURES),
            log_service=log1p(years_since("date_start", snapshot_date)),
            log_time_in_post=log1p(years_since(START, snapshot_date)),
        ),
    )
