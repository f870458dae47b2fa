"""Tests for running the feeds with site-specific configuration."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from crewledger import SchemaMismatch, Site, Tables, cli
from crewledger.jobs import site_runs
from crewledger.sql_definitions import sql_definition
from tests.support import rows
from tests.support.compare import run_sql, values

# Maps head office literals in the SQL definitions to the Irish values for the July month end.
IRISH_SQL_REPLACEMENTS = {
    "WHERE run_date = DATE '2025-08-28'": "WHERE run_date = DATE '2025-07-31'",
    "AND DATE '2025-08-28' BETWEEN": "AND DATE '2025-07-31' BETWEEN",
    "'Quorvane Ireland'": "'Quorvane Ireland', 'Quorvane Services'",
    "<= 180": "<= 60",
    "-30 AND 180": "-90 AND 60",
    "3750": "3900",
    "'GB'": "'IE'",
    "'IRL'": "'IE'",
    "'GBR'": "'GB'",
    "('2025-07', '2025-08')": "('2025-07')",
    "INTERVAL 7 MONTH": "INTERVAL 0 MONTH",
    "'2' AS Subsidiary": "'5' AS Subsidiary",
    "'GBP'": "'EUR'",
    "UK Payroll": "IE Payroll",
}
FRENCH_SITE_TOML = """
name = "fr"
language = "F"
employers = ["Quorvane SA"]
full_week_hours = 35.5
group_marker = "Avantage:"
sex_lookup = "SEXE"
benefit_lookup = "AVANTAGE"
ledger_lookup = "COMPTE"
"""


def test_irish_control_totals_match_sql_definitions(spark, sample_data):
    folder = sample_data / "sf0.01"
    row_counts = Counter()
    totals = Counter()
    journal_group_cols = [
        "External_Id",
        "Subsidiary",
        "Currency",
        "Line_Memo",
        "Header_Memo",
    ]
    for feed, name, group_cols, measures in [
        ("census", "employee_census", ["CountryIdentifier"], ["FTESalary"]),
        ("benefits", "benefit_costs", ["ItemExternalID"], ["EmployeeCost"]),
        ("journal", "payroll_journal", journal_group_cols, ["Debit", "Credit"]),
    ]:
        sql = sql_definition(name)
        for default_value, irish_value in IRISH_SQL_REPLACEMENTS.items():
            sql = sql.replace(default_value, irish_value)
        for row in run_sql(folder, sql).to_pylist():
            label = "|".join(filter(None, map(row.get, group_cols))) or None
            for measure in measures:
                row_counts[feed, label, measure] += 1
                totals[feed, label, measure] += Decimal(row[measure] or 0)
    actual = {
        row[:3]: row[3:] for row in values(site_runs.run_irish_month_end(spark, folder))
    }
    assert actual == {key: (row_counts[key], totals[key]) for key in row_counts}
    assert {feed for feed, _, _ in actual} == {"census", "benefits", "journal"}


def test_run_site_uses_config_file_and_current_date_and_is_idempotent(
    spark, source, tmp_path, output, monkeypatch
):
    class FrozenDate(date):
        @classmethod
        def today(cls):
            return date(2025, 8, 3)

    monkeypatch.setattr(site_runs, "date", FrozenDate)
    french = {"language": "F", "source_lang": "F"}
    folder = source(
        people=[rows.person(sex="F")],
        assignments=[rows.job(normal_hours=Decimal(10))],
        service_periods=[rows.service()],
        salaries=[rows.salary(amount="1000")],
        org_units=[rows.unit(name="Quorvane SA")],
        element_entries=[rows.element_entry()],
        pay_periods=[rows.period(7), rows.period(8)],
        pay_actions=[rows.action(1, month=7), rows.action(2, month=8)],
        pay_results=[rows.result(1, "7"), rows.result(2, "8", action_id=2)],
        pay_inputs=[
            rows.pay_input(n, f"E{n}", groups=[f"Avantage:{n}"]) for n in (1, 2)
        ],
        lookup_values=[
            rows.lookup("SEXE", "F", "Femme", **french),
            *[rows.lookup("AVANTAGE", code, code, **french) for code in "12"],
            rows.lookup("COMPTE", "A", "E1", description="6000|1", tag="+"),
        ],
    )
    (tmp_path / "fr.toml").write_text(FRENCH_SITE_TOML)
    argv = f"run-site --source {folder} --output {output} --site {tmp_path / 'fr.toml'}".split()
    for options in ([], ["--run-date", "2025-07-31"], []):
        cli.main([*argv, *options], spark)

    census_df = spark.read.parquet(f"{output}/fr/census")
    assert values(census_df, "run_date", "Gender", "FTESalary") == [
        (date(2025, 7, 31), "Femme", 3550),
        (date(2025, 8, 3), "Femme", 3550),
    ]
    costs_df = spark.read.parquet(f"{output}/fr/benefits/costs")
    assert values(costs_df, "EmployeeCost") == ["0", "0", "7", "8"]
    journal_df = spark.read.csv(f"{output}/fr/ledger/journal", header=True)
    assert values(journal_df, "Date", "Debit") == [
        ("31/07/2025", "7.00"),
        ("31/08/2025", "8.00"),
    ]


def test_schema_mismatch_in_later_feed_prevents_publishing_any_feed(
    spark, source, output
):
    folder = source(pay_results=[rows.result()])
    path = f"{folder}/pay_results.parquet"
    pq.write_table(pq.read_table(path).drop_columns("result_value"), path)
    with pytest.raises(SchemaMismatch):
        site_runs.run_site(
            spark, Tables.from_folder(spark, folder).for_site(Site()), output
        )
    assert not output.exists()
