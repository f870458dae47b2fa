"""Every report whose result can be stated exactly agrees with its SQL definition on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crewledger.cli import discover_commands
from crewledger.sql_definitions import sql_definition
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import write_tables

# Reports and streams that have the name of their definition.
REPORTS = """
    employee_census_deduped census_exclusions pay_rates assignment_labels
    census_repeats stale_unit_names
    benefit_uptake enrolment_reconciliation benefit_bundles unreported_benefit_costs
    journal_balance_lines period_to_date_balance journal_trial_balance unmapped_pay
    result_attribution period_endpoint_coverage
    person_extract extract_assignment_block
    gross_to_net payslip_documents element_running_ledger retro_pay_by_delay payroll_cost_rollup
    cost_allocation_by_day pay_variance duplicate_payments payments_after_leaving
    salary_pay_reconciliation largest_payments audit_sample pay_outliers
    current_and_future job_salary_timeline assignment_field_changes salary_changes
    monthly_headcount daily_headcount workforce_movements continuous_service cohort_retention
    tenure_survival salary_benchmarks pay_gap reporting_chains manager_rollup acting_managers
    history_defects orphan_references lookup_decode duplicate_people feed_reconciliation
    assignment_change_stream edit_sessions_stream backdated_changes_stream person_extract_stream
    ledger_totals_stream year_balances_stream run_progress_stream missing_net_pay_stream
""".split()

# For the other definitions, the job that must store and return those rows.
JOBS = {
    "employee_census": "publish_census",
    "census_daily_upsert": "upsert_census",
    "benefit_costs": "publish_benefit_costs",
    "benefit_costs_deduped": "publish_deduped_benefit_costs",
    "benefit_costs_backfill": "backfill_benefit_costs",
    "payroll_journal": "post_journal",
    "payroll_journal_deduped": "post_deduped_journal",
    "journal_backfill": "backfill_journal",
    "journal_element_lines": "publish_element_lines",
    "balance_dimensions": "store_balance_dimensions",
    "extract_csv_delivery": "deliver_csv",
    "extract_baseline_only": "record_baseline",
    "extract_changes_only": "deliver_changed_documents",
    "payroll_close": "close_payroll",
    "leaver_data_purge": "purge_leavers",
    "month_end_snapshots": "store_month_end_snapshots",
    "assignment_history_merge": "merge_assignment_history",
    "load_pay_results": "load_pay_results",
}


@pytest.fixture(scope="module")
def folders(sample_data, messy, tmp_path_factory):
    empty = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_data / "sf0.01", "messy": messy, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """The selected cases, computed a few at a time: one small query leaves most cores idle."""
    functions = {
        function.__name__: function for function in discover_commands().values()
    }

    def compute(name, data):
        return functions[JOBS.get(name, name)](spark, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compute, **case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", [*JOBS, *REPORTS])
def test_result_matches_definition(results, folders, name, data):
    actual = results[name, data].result()
    assert_same_rows(actual, run_sql(folders[data], sql_definition(name)))
    assert actual.num_rows > 0 or data != "sample"
