import pytest

from tablewright.plans import accounts, data_tests, ledger, monitoring

from .compare import assert_same

CASES = [
    (data_tests.check_not_null, data_tests.CHECK_NOT_NULL_SQL),
    (data_tests.check_unique, data_tests.CHECK_UNIQUE_SQL),
    (data_tests.check_accepted_values, data_tests.CHECK_ACCEPTED_VALUES_SQL),
    (data_tests.check_relationships, data_tests.CHECK_RELATIONSHIPS_SQL),
    (data_tests.schema_test_run, data_tests.SCHEMA_TEST_RUN_SQL),
    (data_tests.postings_validated, data_tests.POSTINGS_VALIDATED_SQL),
    (ledger.account_daily_balance, ledger.ACCOUNT_DAILY_BALANCE_SQL),
    (ledger.branch_monthly_totals, ledger.BRANCH_MONTHLY_TOTALS_SQL),
    (ledger.top_accounts_monthly, ledger.TOP_ACCOUNTS_MONTHLY_SQL),
    (ledger.dormant_accounts, ledger.DORMANT_ACCOUNTS_SQL),
    (ledger.late_postings_report, ledger.LATE_POSTINGS_REPORT_SQL),
    (ledger.postings_redeliveries, ledger.POSTINGS_REDELIVERIES_SQL),
    (ledger.ledger_monthly_eur, ledger.LEDGER_MONTHLY_EUR_SQL),
    (monitoring.source_freshness, monitoring.SOURCE_FRESHNESS_SQL),
    (accounts.snapshot_check_deletes_report, accounts.SNAPSHOT_CHECK_DELETES_REPORT_SQL),
    (accounts.account_change_log, accounts.ACCOUNT_CHANGE_LOG_SQL),
    (accounts.snapshot_stale_stamps, accounts.SNAPSHOT_STALE_STAMPS_SQL),
    (accounts.extract_run_summary, accounts.EXTRACT_RUN_SUMMARY_SQL),
    (accounts.retype_failures, accounts.RETYPE_FAILURES_SQL),
    (accounts.credit_limit_clean, accounts.CREDIT_LIMIT_CLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)
