"""Test sketches against exact counts and the adjusted pay gap against ordinary least squares."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from crewledger.jobs.history import approx_rolling_recipients
from crewledger.plans.payroll import estimates
from crewledger.plans.workforce.equity import adjusted_pay_gap
from crewledger.settings import RUN_DATE
from crewledger.sql_definitions import sql_definition
from tests.support import rows
from tests.support.compare import run_sql, values


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, sample_data, messy):
    return sample_data / "sf0.1" if request.param == "sample" else messy


def query_paid_amounts(folder, sql):
    amounts_sql = f"""
        SELECT *, date_trunc('month', end_date)::DATE AS pay_month
        FROM ({sql_definition("paid_amounts")})"""
    return [
        tuple(row.values())
        for row in run_sql(folder, f"WITH paid AS ({amounts_sql}) {sql}").to_pylist()
    ]


def assert_close_counts(estimated, exact):
    """Assert that the last column is within 5% or 2 and all other columns match exactly."""
    actual, expected = (
        {tuple(row[:-1]): row[-1] for row in data} for data in (estimated, exact)
    )
    assert len(estimated) == len(exact)
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_people_paid_is_within_tolerance(spark, folder):
    sql = """
        SELECT element_name, pay_month, count(*), count(DISTINCT person_id)
        FROM paid GROUP BY CUBE (element_name, pay_month)"""
    estimated = estimates.approx_people_paid(spark, folder).collect()
    assert_close_counts(estimated, query_paid_amounts(folder, sql))


def test_approx_rolling_recipients_is_within_tolerance(spark, folder, output):
    sql = """
        SELECT element_name, m.pay_month, count(DISTINCT p.pay_month), count(DISTINCT person_id)
        FROM (SELECT DISTINCT element_name, pay_month FROM paid) m JOIN paid p USING (element_name)
        WHERE date_diff('month', p.pay_month, m.pay_month) BETWEEN 0 AND 11
        GROUP BY ALL"""
    estimated = approx_rolling_recipients(spark, folder, output).collect()
    assert_close_counts(estimated, query_paid_amounts(folder, sql))


def test_incremental_refresh_reuses_stored_sketches_for_earlier_months(
    spark, source, output
):
    def write_payroll_source(month, person_ids):
        return source(
            pay_periods=[rows.period(7), rows.period(8)],
            pay_inputs=[rows.pay_input()],
            pay_actions=[
                rows.action(person_id, person_id, month) for person_id in person_ids
            ],
            pay_results=[
                rows.result(person_id, action_id=person_id) for person_id in person_ids
            ],
        )

    approx_rolling_recipients(spark, write_payroll_source(7, [1, 2]), output)
    df = approx_rolling_recipients(
        spark, write_payroll_source(8, [2, 3]), output, refresh_from=RUN_DATE
    )
    assert values(df, "months_present", "recipients") == [(1, 2), (2, 3)]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sql = "SELECT element_name, list(amount ORDER BY amount) FROM paid GROUP BY ALL"
    amounts_by_element = dict(query_paid_amounts(folder, sql))
    actual = estimates.approx_amount_quantiles(spark, folder).collect()
    assert sorted(row.element_name for row in actual) == sorted(amounts_by_element)
    for row in actual:
        amounts = amounts_by_element[row.element_name]
        assert (row.results, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, prob in estimates.QUANTILES.items():
            first = bisect_left(amounts, row[name]) + 1
            last = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert (
                first <= last
                and first - tolerance <= prob * len(amounts) <= last + tolerance
            )


def test_quantiles_preserve_decimal_precision_of_extreme_amounts(spark, source):
    extremes = ["-999999999999.9999", "900719925474.0993", "999999999999.9997"]
    folder = source(
        pay_periods=[rows.period()],
        pay_actions=[rows.action()],
        pay_inputs=[rows.pay_input()],
        pay_results=[
            rows.result(number, value) for number, value in enumerate(extremes)
        ],
    )
    row = estimates.approx_amount_quantiles(spark, folder).first()
    assert [str(row.p01), str(row.p50), str(row.p99)] == extremes


def compute_least_squares_gaps(folder):
    staff = run_sql(folder, sql_definition("women_and_men")).to_pandas(
        integer_object_nulls=True
    )
    gaps = {}
    for employer, group in staff.fillna({"legal_entity_id": "none"}).groupby(
        "legal_entity_id", sort=False
    ):
        is_female = (group.sex == "F").to_numpy()
        log_pay = np.log(group.hourly.to_numpy())
        controls = pd.get_dummies(
            group[["position_id", "location_id"]].map(str)
        ).to_numpy(float)
        design_matrix = np.column_stack([is_female, controls])
        is_identifiable = np.linalg.matrix_rank(design_matrix) > np.linalg.matrix_rank(
            controls
        )
        both_sexes = 0 < is_female.sum() < len(is_female)
        gaps[None if employer == "none" else employer] = (
            len(group),
            (
                np.exp(log_pay[is_female].mean() - log_pay[~is_female].mean())
                if both_sexes
                else None
            ),
            (
                np.exp(np.linalg.lstsq(design_matrix, log_pay)[0][0])
                if is_identifiable
                else None
            ),
        )
    return gaps


def assert_matches_least_squares(spark, folder):
    actual = {
        row[0]: tuple(row[1:]) for row in adjusted_pay_gap(spark, folder).collect()
    }
    assert actual == {
        employer: tuple(
            metric and pytest.approx(metric, rel=1e-9) for metric in metrics
        )
        for employer, metrics in compute_least_squares_gaps(folder).items()
    }
    return actual


def test_adjusted_pay_gap_matches_least_squares(spark, folder):
    assert_matches_least_squares(spark, folder)


def test_adjusted_pay_gap_is_null_when_unidentifiable_for_small_employers(
    spark, source
):
    rng, ids = random.Random(0), range(900)

    def sample_id(count):
        return rng.choice([None, *range(count)])

    folder = source(
        people=[rows.person(n, sex=rng.choice("FM")) for n in ids],
        salaries=[rows.salary(n, rng.randint(20_000, 90_000)) for n in ids],
        assignments=[
            rows.job(
                n,
                legal_entity_id=sample_id(200),
                position_id=sample_id(2),
                location_id=sample_id(2),
            )
            for n in ids
        ],
    )
    gaps = assert_matches_least_squares(spark, folder).values()
    non_null_flags = {
        (raw is not None, adjusted is not None) for _, raw, adjusted in gaps
    }
    assert non_null_flags == {(False, False), (True, False), (True, True)}
