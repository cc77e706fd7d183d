"""Loads, conversions and reports on small rows made up for the tests, with expected results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators.relations import create_schema
from tablewright.plans import accounts, ledger, monitoring
from tablewright.session import unique_name
from tablewright.sources.declared import Sources

POSTINGS = ("entry_id bigint, account_id bigint, branch_code string, entry_type string, amount decimal(15,2), "
            "currency string, booked_at timestamp_ntz, loaded_at timestamp_ntz, batch_id bigint, memo string")


def posting(entry, day, load, amount="1.00", currency="EUR", branch="B1", memo=None):
    booked = dt.datetime.fromisoformat(f"2025-{day} 12:00:00")
    return (entry, 7, branch, "FEE", None if amount is None else Decimal(amount), currency, booked,
            dt.datetime(2025, 6, load, 2), load, memo)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_postings_are_converted_at_the_latest_rate_of_their_day(spark):
    rates = spark.createDataFrame([
        ("a", 2, dt.date(2025, 1, 2), " usd", Decimal("0.5")), ("b", 1, dt.date(2025, 1, 2), "USD", Decimal("0.25")),
        ("a", 3, dt.date(2025, 1, 5), "USD", Decimal("2")), ("a", 4, dt.date(2025, 1, 1), "USD", None),
        ("a", 5, None, "USD", Decimal("9"))],
        "file_name string, line_no int, rate_date date, currency string, rate_to_eur decimal(12,6)")
    branches = spark.createDataFrame([("B1", "North")], "branch_code string, region string")
    table = spark.createDataFrame([
        posting(1, "01-01", 1, "100.00", "USD"), posting(2, "01-02", 1, "1.00", "usd "),
        posting(3, "01-04", 1, "-1.02", "USD", " b1"), posting(4, "01-05", 1, "1.00", "USD"),
        posting(5, "01-01", 1, "7.00", "eur"), posting(6, "01-01", 1, None, "USD"),
        posting(7, "02-01", 1, "1.00", "GBP", None), posting(7, "02-01", 2, "2.00", None, None)], POSTINGS)
    found = ledger.ledger_monthly_eur_frame(table, branches, rates)
    # 0.25 - 0.255 + 2 + 7 is rounded once, away from zero.
    assert rows(found) == [(dt.date(2025, 1, 1), "North", 6, 1, Decimal("9.00")),
                           (dt.date(2025, 2, 1), None, 1, 1, None)]


def test_accounts_that_vanish_and_return(spark):
    presence = {1: {1: "a", 2: "a", 3: "b"}, 2: {1: "a", 4: "a"}, 3: {2: "a", 3: "a", 4: "a"}, 4: {1: "a", 2: "b", 4: "b"}}
    table = spark.createDataFrame(
        [(account, run, dt.datetime(2025, 1, run), "n", "e", status, "t", "1", "b", None)
         for account, runs in presence.items() for run, status in runs.items() for _ in range(2)],
        "account_id long, extract_id int, extracted_at timestamp_ntz, holder_name string, email string, "
        "status string, tier string, credit_limit string, branch_code string, updated_at timestamp_ntz")
    day = [None, *(dt.datetime(2025, 1, run) for run in range(1, 5))]
    assert rows(accounts.vanished_and_returned(table)) == sorted([
        (4, 1, "closed", day[4], day[3]), (2, 2, "closed", day[2], day[1]), (4, 2, "returned", day[4], day[4]),
        (3, 4, "closed", day[3], day[2]), (4, 4, "returned", day[4], day[4])], key=repr)
    assert accounts.vanished_and_returned(table.limit(0)).count() == 0


def test_drift_counts_each_entry_once(spark):
    now = spark.createDataFrame([posting(i, "01-01", 2, memo="x") for i in range(1, 6)], POSTINGS)
    stored = spark.createDataFrame([
        posting(1, "01-01", 1, memo="x"), posting(2, "01-01", 1, memo="X"), posting(3, "01-01", 1, memo="x"),
        posting(3, "01-01", 2, memo="x"), posting(4, "01-01", 1, memo="x"), posting(4, "01-01", 2, memo=None),
        posting(9, "01-01", 2)], POSTINGS)
    assert rows(monitoring.drift(stored, now)) == [(dt.date(2025, 1, 1), 5, 1, 2, 2, 2)]


def test_freshness_checks_every_source(spark):
    schema = unique_name("feeds")
    create_schema(spark, schema)
    sources = Sources(spark, unique_name(""))
    at = dt.datetime(2025, 1, 10)
    ages = {"new": -1.5, "limit": 3600, "old": 3600.5, "stale": 7200.5, "none": None}
    for name, age in ages.items():
        when = [] if age is None else [(at - dt.timedelta(seconds=age),), (at - dt.timedelta(days=9),)]
        spark.createDataFrame(when, "at timestamp_ntz").write.saveAsTable(f"{schema}.{name}")
        sources.declare("feed", name, relation=f"{schema}.{name}")
    report = monitoring.freshness(sources, {("feed", name): "at" for name in ages}, at,
                                  dt.timedelta(hours=1), dt.timedelta(hours=2))
    assert {r.source_name: (r.age_seconds, r.status) for r in report.collect()} == {
        "feed.new": (-2, "pass"), "feed.limit": (3600, "pass"), "feed.old": (3600, "warn"),
        "feed.stale": (7200, "error"), "feed.none": (None, "error")}
    with pytest.raises(monitoring.StaleSources, match="feed.none, feed.stale"):
        monitoring.require_fresh(report)
    monitoring.require_fresh(report.where(F.col("status") != "error"))
