"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from crewledger import cli
from crewledger.jobs.deliveries import CsvDelivery, FieldDelivery, FieldMode
from crewledger.storage.versioned import PartitionedTable
from tests.support.compare import values
from tests.support.rows import job, person, service, unit


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    command_line = (
        "run-extract --source a --output b --effective-date 2025-01-31 --changes-only"
    )
    options = cli.build_parser().parse_args(
        [*command_line.split(), "--deliveries", "csv", "changed_fields"]
    )
    assert (options.effective_date, options.changes_only) == (date(2025, 1, 31), True)
    assert options.deliveries == [
        CsvDelivery(),
        FieldDelivery(FieldMode.CHANGED_FIELDS),
    ]


def test_every_parameter_is_exposed_as_an_option():
    parser = cli.build_parser()
    for name, function in cli.discover_commands().items():
        required = ["--cut-off", "2020-01-01"] if name == "purge-leavers" else []
        options = vars(
            parser.parse_args([name, "--source", "a", "--output", "b", *required])
        )
        assert set(inspect.signature(function).parameters) - set(options) == {"spark"}


def test_default_dates_are_relative_to_today():
    def parse_options(command, today=None):
        return cli.build_parser(today).parse_args(
            [command, "--source", "a", "--output", "b"]
        )

    assert parse_options("publish-census").run_date == date.today()
    options = parse_options("post-journal", date(2028, 1, 31))
    assert (options.run_date, options.period_names) == (
        date(2028, 1, 31),
        ("2027-12", "2028-01"),
    )
    assert parse_options("leaver-risk", date(2028, 2, 29)).cut_off == date(2027, 2, 28)


def test_job_writes_to_output_path(spark, source, output):
    folder = source(
        people=[person()], assignments=[job()], org_units=[unit(name="Other Ltd")]
    )
    command_line = (
        f"publish-census --source {folder} --output {output} --run-date 2024-02-29"
    )
    cli.main([*command_line.split(), "--employers", "Other Ltd"], spark)
    stored_df = PartitionedTable(output, "run_date").read()
    assert values(stored_df, "run_date", "EmployeeNumber") == [(date(2024, 2, 29), "1")]


def test_report_is_printed_or_written_to_parquet(spark, source, output, capsys):
    argv = ["continuous-service", "--source", source(service_periods=[service()])]
    cli.main(argv, spark)
    assert "spell_number" in capsys.readouterr().out
    cli.main([*argv, "--output", str(output)], spark)
    assert spark.read.parquet(str(output)).count() == 1
