"""Tests for column functions against hand-computed values and exact fractions."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.types import DecimalType

from crewledger.functions import dates, labels, ledger, numbers, rates, text


@pytest.fixture
def check(spark):
    """Return a helper that checks column expressions against (*inputs, *expected) tuples."""

    def assert_cases(schema, columns, cases):
        num_inputs = len(cases[0]) - len(columns)
        df = spark.createDataFrame([case[:num_inputs] for case in cases], schema)
        assert [tuple(row) for row in df.select("*", *columns).collect()] == cases

    return assert_cases


def to_decimal_rows(*rows):
    return [
        tuple(None if value is None else Decimal(value) for value in row)
        for row in rows
    ]


def test_humanize_code_converts_codes_to_labels(check):
    cases = [
        ("PART_TIME", "Part Time"),
        ("FIXED-TERM_FULL_TIME", "Fixed-Term Full Time"),
        ("2ND  émploi/o'NEIL", "2nd  Émploi/O'Neil"),
        ("", ""),
        (None, None),
    ]
    check("code string", [labels.humanize_code("code")], cases)


def test_flag_and_case_labels_preserve_nulls(check):
    columns = [
        labels.flag_label("code"),
        labels.case_label("code", {"Y": "yes"}, "other"),
    ]
    cases = [
        ("Y", "TRUE", "yes"),
        ("N", "FALSE", "other"),
        ("y", None, "other"),
        (None, None, None),
    ]
    check("code string", columns, cases)


def test_text_functions_return_null_for_empty_strings(check):
    columns = [
        text.concat_text("a", "b"),
        text.substring_text("a", 2, 1),
        text.empty_to_null("b"),
    ]
    cases = [
        ("xy", None, "xy", "y", None),
        ("", "", None, None, None),
        (None, " ", " ", None, " "),
    ]
    check("a string, b string", columns, cases)


def test_parse_amount_accepts_only_plain_decimals(check):
    # The malformed values are synthetic test data.
    rejected = [
        "1,250.00",
        "n/a",
        "NaN",
        "",
        " ",
        ".",
        "1e3",
        "1.00001",
        "1" * 13,
        "5\n",
        "\t5",
        "٣",
    ]
    accepted = [" +12.5 ", "-.0001", "7.", "999999999999.9999", "000"]
    cases = [(value, None) for value in [*rejected, None]] + [
        (v, Decimal(v)) for v in accepted
    ]
    check("value string", [numbers.parse_amount("value")], cases)


def test_weighted_sum_is_exact_beyond_long_range(spark):
    terms = to_decimal_rows(
        *[("999999999999.9999", "2")] * 1000, ("-0.0001", "1"), ("-7.5", "-1")
    )
    df = spark.createDataFrame(
        [(a, int(f)) for a, f in terms], "a decimal(18,4), f int"
    )
    actual = df.select(numbers.weighted_sum("a", "f")).first()[0]
    assert actual == sum(amount * factor for amount, factor in terms)


def test_money_formats(check):
    cases = [
        (Decimal("0"), "0.00", "0"),
        (Decimal("-0.004"), "0.00", "0"),
        (Decimal("-0.495"), "-0.50", "-.5"),
        (Decimal("0.05"), "0.05", ".05"),
        (Decimal("12.3"), "12.30", "12.3"),
        (Decimal("100000"), "100000.00", "100000"),
        (None, None, None),
    ]
    check(
        "x decimal(18,4)",
        [numbers.format_money("x"), numbers.format_minimal("x")],
        cases,
    )


def test_division_avoids_double_rounding(check):
    dtype = DecimalType(20, 2)
    columns = [
        numbers.divide_rounded("a", "b", dtype),
        numbers.divide_truncated("a", "b", dtype),
    ]
    cases = to_decimal_rows(
        ("10049999999", "10000000000", "1.00", "1.00"),
        ("-9999999999", "10000000000", "-1.00", "-0.99"),
        ("1005", "-1000", "-1.01", "-1.00"),
        ("1", "0", None, None),
    )
    check("a decimal(30,0), b decimal(25,0)", columns, cases)


RATES_SCHEMA = "salary decimal(14,2), hours decimal(7,3), days decimal(5,2)"


def build_rate_columns():
    return [
        rates.hours_per_day("hours", "days"),
        rates.holiday_cost_per_day("salary", "hours", "days"),
        rates.fte_salary("salary", "hours"),
    ]


def test_pay_rates_match_hand_computed_values(check):
    cases = to_decimal_rows(
        ("30000", "22.5", "3", "7.50", "192.31", "50000"),
        ("26000", "20", "3", "6.66", "166.50", "48750"),
        ("-30000", "22.5", "3", "7.50", "-192.30", "-50000"),
        ("30000", "0", "3", "0", None, None),
        ("30000", None, "3", "0", None, None),
        ("30000", "20", "0", None, None, "56250"),
        ("52000", "99.999", "100", "1.00", "9.90", "19500"),
    )
    check(RATES_SCHEMA, build_rate_columns(), cases)


def test_pay_rates_match_exact_fractions(check):
    def truncate(value, places):
        return Fraction(math.trunc(value * 10**places), 10**places)

    def round_half_up(value, places):
        return truncate(
            value + Fraction(1 if value > 0 else -1, 2 * 10**places), places
        )

    rng, cases = random.Random(0), []
    for _ in range(3000):
        salary = Fraction(rng.randint(-(10**6), 10 ** rng.choice([4, 7, 13])), 100)
        hours = Fraction(rng.randint(50, 60_000), 1000)
        days = Fraction(rng.randint(1, 700), 100)
        holiday_cost = salary / 52 / round_half_up(hours, 1) * truncate(hours / days, 2)
        exact_values = (
            *(salary, hours, days),
            truncate(round_half_up(hours / days, 4), 2),
            (
                round_half_up(holiday_cost, 2)
                if holiday_cost > 0
                else truncate(holiday_cost, 2)
            ),
            round_half_up(Fraction(75, 2) * salary / round_half_up(hours, 1), 2),
        )
        cases.append(
            tuple(
                Decimal(value.numerator) / value.denominator for value in exact_values
            )
        )
    check(RATES_SCHEMA, build_rate_columns(), cases)


def test_month_arithmetic(check):
    columns = [
        dates.shift_months("day", -7),
        dates.fiscal_year("day"),
        dates.epoch_month_end(dates.epoch_month("day")),
        dates.format_date("day"),
    ]
    cases = [
        (date(2025, 2, 28), date(2024, 7, 31), 2024, date(2025, 2, 28), "28/02/2025"),
        (date(2025, 7, 31), date(2024, 12, 31), 2024, date(2025, 7, 31), "31/07/2025"),
        (date(2025, 8, 1), date(2025, 1, 1), 2025, date(2025, 8, 31), "01/08/2025"),
        (date(1951, 1, 1), date(1950, 6, 1), 1950, date(1951, 1, 31), "01/01/1951"),
    ]
    check("day date", columns, cases)


def test_full_years_handles_leap_day_anniversary(check):
    leap_day = date(2020, 2, 29)
    days = {
        date(2021, 2, 27): 0,
        date(2021, 2, 28): 1,
        date(2024, 2, 28): 3,
        date(2024, 2, 29): 4,
    }
    cases = [(leap_day, day, years) for day, years in days.items()]
    check("start date, day date", [dates.full_years("start", "day")], cases)


def test_debit_or_credit_depends_on_amount_sign_and_tag(check):
    cases = [
        (5, "+", 5, None),
        (-5, "-", 5, None),
        (5, "-", None, 5),
        (-5, "+", None, 5),
        (0, "+", None, None),
        (5, "x", None, None),
        (5, None, None, None),
    ]
    check("amount int, tag string", ledger.debit_credit("amount", "tag"), cases)


def test_accounts_split_on_first_pipe(check):
    cases = [
        ("4000|17", "4000", "17"),
        ("a|b|c", "a", "b|c"),
        ("4000", None, "4000"),
        ("|17", None, "17"),
        ("4000|", "4000", None),
        (None, None, None),
    ]
    check("description string", ledger.split_account("description"), cases)


def test_journal_id_and_memo(check):
    columns = [ledger.journal_id("day", "99"), ledger.journal_memo("day", "UK Payroll")]
    cases = [
        (date(2025, 8, 31), "01202599", "Aug 25 UK Payroll"),
        (date(2026, 1, 31), "06202599", "Jan 26 UK Payroll"),
    ]
    check("day date", columns, cases)
