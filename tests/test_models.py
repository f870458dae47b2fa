"""Tests for model accuracy on held-out data and for target leakage."""

import random
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from crewledger import Tables
from crewledger.months import add_months
from crewledger.plans.models.benefit_choices import (
    benefit_segments,
    benefit_suggestions,
)
from crewledger.plans.models.features import fit_encoder
from crewledger.plans.models.forecast import payroll_cost_forecast
from crewledger.plans.models.leavers import leaver_risk
from crewledger.plans.models.payslips import payslip_anomaly_scores
from crewledger.plans.models.salaries import expected_salary_model
from crewledger.settings import OPEN_END, YEAR_BEFORE_RUN
from crewledger.sql_definitions import sql_definition
from tests.support import rows
from tests.support.compare import assert_same_rows, run_sql, values


@pytest.fixture(scope="module")
def large(sample_data):
    return sample_data / "sf0.1"


def query_benefit_entries(source_dir, condition):
    sql = f"""
        SELECT DISTINCT person_id, element_type_id FROM element_entries
        WHERE {condition} AND element_type_id IN (
            SELECT element_type_id FROM (SELECT *, unnest(element_groups) AS item FROM pay_inputs)
            WHERE starts_with(item.group_name, 'Benefit_'))"""
    return run_sql(source_dir, sql).to_pandas()


@pytest.mark.parametrize(
    "model",
    [
        leaver_risk,
        expected_salary_model,
        benefit_segments,
        benefit_suggestions,
        payroll_cost_forecast,
        payslip_anomaly_scores,
    ],
)
def test_model_handles_empty_single_person_and_dirty_data(spark, source, messy, model):
    single_person_dir = source(
        assignments=[rows.job()],
        service_periods=[rows.service()],
        salaries=[rows.salary()],
        element_entries=[rows.element_entry()],
        pay_inputs=[rows.pay_input(groups=["Benefit_GYM"])],
        pay_periods=[rows.period(5), rows.period(8)],
        pay_actions=[rows.action(1, month=5), rows.action(2, month=8)],
        pay_results=[rows.result(1), rows.result(2, action_id=2)],
    )
    assert model(spark, source()).collect() == []
    for source_dir in (single_person_dir, messy):
        assert model(spark, source_dir).toArrow().to_pandas().notna().all(axis=None)


def test_leaver_risk_meets_auc_and_calibration_thresholds(spark, large):
    scored = leaver_risk(spark, large).toArrow().to_pandas()
    n_left = scored.has_left.sum()
    n_stayed = (~scored.has_left).sum()
    roc_auc = (
        (scored.risk.rank()[scored.has_left].sum() - n_left * (n_left + 1) / 2)
        / n_left
        / n_stayed
    )
    assert n_left >= 300 and roc_auc >= 0.6
    assert 1 / 1.5 <= scored.risk.mean() / scored.has_left.mean() <= 1.5
    assert scored.risk.between(0, 1).all()


def test_leaver_risk_scores_all_active_employees(spark, messy):
    sql = f"""
        SELECT person_id, coalesce(actual_termination_date <= '2025-08-28', false) AS has_left
        FROM (FROM ({sql_definition("main_versions")})
              WHERE '2024-08-28' BETWEEN effective_start_date AND effective_end_date
              QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY priority DESC) = 1)
        JOIN service_periods USING (period_of_service_id, person_id)
        WHERE active_employee AND coalesce(actual_termination_date > '2024-08-28', true)"""
    assert_same_rows(leaver_risk(spark, messy).drop("risk"), run_sql(messy, sql))


def test_leaver_risk_has_no_future_data_leakage(spark, sample_data):
    def truncate_at_cutoff(
        history_df,
        start_col="effective_start_date",
        end_col="effective_end_date",
        open_end=OPEN_END,
    ):
        as_of_end = when(col(end_col) > YEAR_BEFORE_RUN, lit(open_end)).otherwise(
            col(end_col)
        )
        return history_df.where(col(start_col) <= YEAR_BEFORE_RUN).withColumn(
            end_col, as_of_end
        )

    tables = Tables.from_folder(spark, sample_data / "sf0.01")
    service_df = truncate_at_cutoff(
        tables.service_periods, "date_start", "actual_termination_date", None
    )
    as_of_tables = tables.replace(
        people=truncate_at_cutoff(tables.people).drop("person_types"),
        assignments=truncate_at_cutoff(tables.assignments),
        org_units=truncate_at_cutoff(tables.org_units),
        service_periods=service_df.drop("attribute1", "last_working_date"),
    )
    full_history_scores, as_of_scores = (
        dict(values(leaver_risk(spark, t), "person_id", "risk"))
        for t in (tables, as_of_tables)
    )
    assert full_history_scores == pytest.approx(as_of_scores, abs=1e-9)


def test_expected_salary_halves_median_baseline_error(spark, large):
    predictions = expected_salary_model(spark, large).toArrow().to_pandas()
    actual = predictions.full_time_salary

    def median_relative_error(estimate):
        return ((estimate - actual).abs() / actual).median()

    assert (
        median_relative_error(predictions.predicted_salary)
        <= median_relative_error(actual.median()) / 2
    )
    assert (predictions.predicted_salary > 0).all()


def test_expected_salary_covers_all_salaried_employees_without_target_leakage(
    spark, messy
):
    sql = f"""
        SELECT person_id, 37.5 * salary / normal_hours AS full_time_salary
        FROM ({sql_definition("salaried_employees")})"""
    baseline_df = expected_salary_model(spark, messy)
    assert_same_rows(baseline_df.drop("predicted_salary"), run_sql(messy, sql))

    tables = Tables.from_folder(spark, messy)
    baseline_row = baseline_df.first()
    is_selected = col("person_id") == baseline_row.person_id
    new_salary = col("salary_amount") * when(is_selected, 2).otherwise(1)
    updated_tables = tables.replace(
        salaries=tables.salaries.withColumn("salary_amount", new_salary)
    )
    updated_row = (
        expected_salary_model(spark, updated_tables).where(is_selected).first()
    )
    assert updated_row.full_time_salary == pytest.approx(
        2 * baseline_row.full_time_salary
    )
    assert updated_row.predicted_salary == pytest.approx(
        baseline_row.predicted_salary, rel=1e-9
    )


def test_segments_explain_at_least_twenty_percent_of_variance(spark, large):
    enrolments = query_benefit_entries(
        large, "'2025-08-28' BETWEEN effective_start_date AND effective_end_date"
    )
    vectors = pd.crosstab(enrolments.person_id, enrolments.element_type_id)
    people = (
        benefit_segments(spark, large)
        .toArrow()
        .to_pandas()
        .set_index("person_id")
        .sort_index()
    )

    centroids = vectors.groupby(people.segment).transform("mean")
    assert people.benefits_held.tolist() == vectors.sum(axis=1).tolist()
    assert people.distance.tolist() == pytest.approx(
        ((vectors - centroids) ** 2).sum(axis=1).tolist()
    )
    assert (
        people.distance.sum()
        <= 0.8 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    assert set(people.segment) == set(range(5))
    assert people.segment.groupby(vectors.apply(tuple, axis=1)).nunique().max() == 1


def test_suggestions_outperform_popularity_baseline(spark, large):
    train = query_benefit_entries(large, "effective_start_date <= '2024-08-28'")
    holdout = query_benefit_entries(large, "effective_start_date > '2024-08-28'")
    suggestions = benefit_suggestions(spark, large).toArrow().to_pandas()

    popularity = (
        train.groupby("element_type_id")
        .size()
        .sort_values(ascending=False, kind="stable")
    )
    baseline = (
        train.groupby("person_id")
        .element_type_id.apply(
            lambda enrolled: [e for e in popularity.index if e not in set(enrolled)][:3]
        )
        .explode()
        .reset_index()
    )
    hits, baseline_hits = (
        predictions.merge(holdout).person_id.nunique()
        for predictions in (suggestions, baseline)
    )
    assert hits >= 1.2 * baseline_hits
    assert suggestions.merge(train).empty
    assert len(suggestions.drop_duplicates(["person_id", "element_type_id"])) == len(
        baseline
    )


def test_suggestions_have_no_future_data_leakage(spark, messy):
    tables = Tables.from_folder(spark, messy)
    entries_df = tables.element_entries.where(
        col("effective_start_date") <= YEAR_BEFORE_RUN
    )
    as_of_tables = tables.replace(
        element_entries=entries_df.drop("effective_end_date").distinct()
    )
    assert_same_rows(
        benefit_suggestions(spark, as_of_tables), benefit_suggestions(spark, tables)
    )


def test_forecast_error_is_within_eight_percent(spark, large):
    forecast_df = payroll_cost_forecast(spark, large)
    total_error, total_actual = forecast_df.select(
        F.sum(F.abs(col("forecast") - col("actual"))), F.sum(F.abs("actual"))
    ).first()
    assert total_error <= 0.08 * float(total_actual)


def test_forecast_follows_trend_and_ignores_outliers_and_future_data(spark, source):
    monthly_costs = {1: 100, 2: 110, 3: 5000, 4: 130, 5: 140, 6: 999, 8: 7}
    source_dir = source(
        pay_inputs=[rows.pay_input(1), rows.pay_input(2, "New in June")],
        pay_periods=[rows.period(month) for month in monthly_costs],
        pay_actions=[rows.action(month, month=month) for month in monthly_costs],
        pay_results=[
            *[
                rows.result(month, str(cost), month)
                for month, cost in monthly_costs.items()
            ],
            rows.result(9, action_id=6, input_id=2),
        ],
    )
    assert values(
        payroll_cost_forecast(spark, source_dir), "pay_month", "actual", "forecast"
    ) == [
        (date(2025, 6, 1), 999, pytest.approx(150)),
        (date(2025, 7, 1), 0, pytest.approx(160)),
        (date(2025, 8, 1), 7, pytest.approx(170)),
    ]


def test_injected_anomalies_rank_highest(spark, source):
    rng = random.Random(0)
    elements = {1: "Basic Salary", 2: "Tax", 3: "Commission", 4: "Expenses"}
    # Synthetic anomalies: a 10x salary, missing tax, an expense claim with no history, and a 10x
    # salary for a new hire. Person 99 is a correctly paid new hire in a new position.
    anomaly_factors = {(1, 1): 10, (2, 2): 0, (3, 4): 1, (98, 1): 10}
    actions, results = [], []
    for person_id in range(100):
        basic_salary = 2000 + 20 * person_id
        for month in range(8 if person_id >= 98 else 2, 9):
            actions.append(rows.action(len(actions), person_id, month))
            base_amounts = {
                1: basic_salary,
                2: basic_salary // 4,
                3: rng.randrange(1500),
                4: 1500,
            }
            for element_id, amount in base_amounts.items():
                factor = (
                    anomaly_factors.get((person_id, element_id)) if month == 8 else None
                )
                if amount := amount * (element_id != 4 if factor is None else factor):
                    results.append(
                        rows.result(
                            len(results), str(amount), len(actions) - 1, element_id
                        )
                    )
    source_dir = source(
        assignments=[
            rows.job(person_id, position_id=person_id // 33) for person_id in range(100)
        ],
        pay_inputs=[
            rows.pay_input(element_id, name) for element_id, name in elements.items()
        ],
        pay_periods=[rows.period(month) for month in range(2, 9)],
        pay_actions=actions,
        pay_results=results,
    )
    ranked = values(
        payslip_anomaly_scores(spark, source_dir),
        "review_rank",
        "person_id",
        "main_element",
    )
    assert [row[0] for row in ranked] == list(range(1, 101))
    assert {row[1:] for row in ranked[:4]} == {
        (person_id, elements[element_id]) for person_id, element_id in anomaly_factors
    }


def test_new_hire_missing_tax_paid_by_all_peers_ranks_highest(spark, source):
    actions, results = [], []
    for person_id in range(50):
        for month in range(8 if person_id < 2 else 5, 9):
            actions.append(rows.action(len(actions), person_id, month))
            for element_id, amount in [(1, 2000 + person_id), (2, 500 + person_id)][
                : 2 if person_id else 1
            ]:
                results.append(
                    rows.result(len(results), str(amount), len(actions) - 1, element_id)
                )
    source_dir = source(
        pay_inputs=[rows.pay_input(1), rows.pay_input(2, "Tax")],
        pay_periods=[rows.period(month) for month in range(5, 9)],
        pay_actions=actions,
        pay_results=results,
    )
    ranked_df = payslip_anomaly_scores(spark, source_dir)
    assert values(ranked_df, "review_rank", "person_id", "main_element")[0] == (
        1,
        0,
        "Tax",
    )


def test_forecast_and_anomaly_scores_use_two_years_of_history(spark, source):
    pay_dates = [add_months(date(2025, 8, 25), -offset) for offset in range(27)]
    source_dir = source(
        pay_inputs=[rows.pay_input(1), rows.pay_input(2, "Ended long ago")],
        pay_periods=[
            rows.period(time_period_id=n, process_sub_date=day)
            for n, day in enumerate(pay_dates)
        ],
        pay_actions=[rows.action(n, month=n) for n in range(27)],
        pay_results=[rows.result(n, "100", n, 1 if n < 15 else 2) for n in range(27)],
    )
    june_df = payroll_cost_forecast(spark, source_dir).where("pay_month = '2025-06-01'")
    # Linear trend fitted to twelve months of 100 followed by twelve months of zero.
    assert values(june_df, "forecast") == [
        pytest.approx(50 - 12.5 * 7200 / 1150),
        pytest.approx(100),
    ]
    [expected_amount] = values(
        payslip_anomaly_scores(spark, source_dir), "main_expected"
    )
    assert 40 < expected_amount < 60


def test_encoder_creates_one_feature_per_category(spark):
    traits_df = spark.range(5000).select(
        array(col("id").cast("string")).alias("traits")
    )
    assert fit_encoder(traits_df, []).transform(traits_df).first().features.size == 5000


def test_expected_salary_handles_high_cardinality_positions(spark, source):
    source_dir = source(
        assignments=[rows.job(n, position_id=n // 5) for n in range(25_000)],
        salaries=[
            rows.salary(n, "20000" if n // 5 % 2 else "80000") for n in range(25_000)
        ],
    )
    relative_error = F.abs(col("predicted_salary") / col("full_time_salary") - 1)
    assert (
        expected_salary_model(spark, source_dir).where(relative_error < 0.05).count()
        > 24_000
    )


def test_single_fold_falls_back_to_leave_one_out_mean(spark, source):
    source_dir = source(
        assignments=[rows.job(n) for n in (1, 2, 3)],
        salaries=[rows.salary(n, f"{n}0000") for n in (1, 2, 3)],
    )
    actual = values(
        expected_salary_model(spark, source_dir, folds=1),
        "person_id",
        "predicted_salary",
    )
    assert actual == [(1, 25_000), (2, 20_000), (3, 15_000)]


def test_benefit_models_handle_high_cardinality_elements(spark, source):
    enrolments = [(n, 2 * n + offset) for n in range(600) for offset in (0, 1)]
    source_dir = source(
        pay_inputs=[rows.pay_input(n, groups=["Benefit_X"]) for n in range(1200)],
        element_entries=[
            rows.element_entry(*pair) for pair in [*enrolments, (600, 1198)]
        ],
    )
    suggestions_df = benefit_suggestions(spark, source_dir).where("person_id = 600")
    assert values(suggestions_df, "suggestion_rank", "element_type_id") == [
        (1, 1199),
        (2, 0),
        (3, 1),
    ]
    assert benefit_segments(spark, source_dir, attempts=1).count() == 601
