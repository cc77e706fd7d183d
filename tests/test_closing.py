"""Month ends and column profiles, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from tablewright.operators import materialize
from tablewright.operators.relations import RelationName, create_schema
from tablewright.plans import closing, profile
from tablewright.session import unique_name
from tablewright.sources.tables import read_table

from .compare import assert_same, normalize

POSTINGS = ("entry_id long, account_id long, currency string, amount decimal(15,2), memo string, "
            "booked_at timestamp_ntz, loaded_at timestamp_ntz")
JAN, FEB, MAR, APR = (dt.date(2025, m, 1) for m in (1, 2, 3, 4))


def posting(entry, amount, booked, loaded, currency="EUR", account=7):
    return (entry, account, currency, None if amount is None else Decimal(amount), None,
            dt.datetime(2025, booked, 28), dt.datetime(2025, loaded, 28, 2))


@pytest.mark.parametrize("name", ["account_month_end_positions", "month_end_close"])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_jobs_match_sql(spark, root_small, root_odd, name, tables):
    root = root_small if tables == "small" else root_odd
    assert assert_same(getattr(closing, name)(spark, root), getattr(closing, name.upper() + "_SQL"), root)


def test_closes_are_frozen_and_adjusted_later(spark):
    schema = unique_name("closes")
    create_schema(spark, schema)
    target = RelationName(schema, "closes")
    table = spark.createDataFrame([
        posting(1, "5.00", 1, 1), posting(2, None, 1, 1, "USD"),
        posting(1, "7.00", 1, 2), posting(3, "1.00", 2, 2), posting(2, "2.00", 1, 2),  # entry 2 moves to EUR
        posting(4, "4.00", 1, 4), posting(4, "4.00", 1, 4)], POSTINGS)
    first = [(JAN, JAN, "EUR", 1, Decimal(5), Decimal(5)), (JAN, JAN, "USD", 1, Decimal(0), Decimal(0))]
    second = [(FEB, JAN, "EUR", 2, Decimal(9), Decimal(4)), (FEB, JAN, "USD", 0, Decimal(0), Decimal(0)),
              (FEB, FEB, "EUR", 1, Decimal(1), Decimal(1))]
    third = [(APR, JAN, "EUR", 3, Decimal(13), Decimal(4)), (APR, FEB, "EUR", 1, Decimal(1), Decimal(0))]
    columns = ["close_month", "booked_month", "currency", "n_postings", "total_amount", "adjustment"]
    for upto, expected in ((2, first), (3, first + second), (5, first + second + third), (5, first + second + third)):
        closing.run_closes(spark, table.where(f"loaded_at < '2025-0{upto}-01'"), target)
        assert normalize(spark.table(target.quoted).select(columns).collect()) == normalize(expected)


def test_a_close_that_stops_is_finished(spark, monkeypatch):
    schema = unique_name("closes")
    create_schema(spark, schema)
    target = RelationName(schema, "closes")
    table = spark.createDataFrame([posting(1, "5.00", 1, 1), posting(1, "7.00", 1, 2)], POSTINGS)
    with monkeypatch.context() as patched:
        patched.setattr(closing, "publish_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            closing.run_closes(spark, table, target)
    materialize.recover(spark, target)
    closing.run_closes(spark, table, target)
    found = spark.table(target.quoted).select("close_month", "total_amount", "adjustment").collect()
    assert normalize(found) == normalize([(JAN, Decimal(5), Decimal(5)), (FEB, Decimal(7), Decimal(2))])


def test_positions_fill_months_without_postings(spark):
    table = spark.createDataFrame([posting(1, "5.00", 1, 1, " usd"), posting(2, "-1.01", 3, 3, "USD"),
                                   posting(3, None, 4, 4, None, 8), posting(4, "9.00", 5, 5, "EUR", None)], POSTINGS)
    rates = spark.createDataFrame([("USD", dt.date(2025, 2, 28), Decimal("0.5"), "f", 2)],
                                  "currency string, rate_date date, rate_to_eur decimal(12,6), file_name string, line_no int")
    history = spark.createDataFrame(
        [(7, "BASIC", "B1", dt.datetime(2025, 1, 5), dt.datetime(2025, 3, 1)),
         (7, "PLUS", "B2", dt.datetime(2025, 3, 1), None)],
        "account_id long, tier string, branch_code string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = closing.month_end_positions(table, rates, history).collect()
    assert normalize(found) == normalize([
        (7, "USD", JAN, 1, Decimal(5), None, "BASIC", "B1"), (7, "USD", FEB, 0, Decimal(5), Decimal("2.5"), "BASIC", "B1"),
        (7, "USD", MAR, 1, Decimal("3.99"), Decimal("2.00"), "PLUS", "B2"),
        (7, "USD", APR, 0, Decimal("3.99"), Decimal("2.00"), "PLUS", "B2"), (8, None, APR, 1, Decimal(0), None, None, None)])


def test_profile_of_odd_columns(spark):
    table = spark.createDataFrame(
        [(10, "b", Decimal("-5"), dt.datetime(2025, 1, 31, 2)), (9, "", None, None), (9, "b", Decimal("1.5"), None),
         (10, "", None, dt.datetime(2025, 1, 31, 2, 0, 0, 500)), (None, "B ", None, None)],
        "n int, text string, `odd.name` decimal(5,2), at timestamp_ntz")
    assert [tuple(r) for r in profile.profile({"t": table, "empty": table.where("false").select("n")}).collect()] == [
        ("t", "n", 5, 1, 2, "9", "10", "9", 2), ("t", "text", 5, 0, 3, "", "b", "", 2),
        ("t", "odd.name", 5, 3, 2, "-5.00", "1.50", "-5.00", 1),
        ("t", "at", 5, 3, 2, "2025-01-31 02:00:00.000000", "2025-01-31 02:00:00.000500", "2025-01-31 02:00:00.000000", 1),
        ("empty", "n", 0, 0, 0, None, None, None, 0)]


def test_profile_agrees_with_counting_each_column(spark, root_odd):
    found = {(r.table_name, r.column_name): r for r in profile.source_profile(spark, root_odd).collect()}
    for name in profile.LEDGER_TABLES:
        for column in read_table(spark, root_odd, name).columns:
            row = duckdb.sql(f"""SELECT count(*), count(*) - count({column}), count(DISTINCT {column}),
                                 max(n) FILTER ({column} IS NOT NULL)
                                 FROM (SELECT {column}, count(*) OVER (PARTITION BY {column}) AS n
                                       FROM '{root_odd}/{name}.parquet')""").fetchall()[0]
            got = found.pop((name, column))
            assert (got.n_rows, got.n_null, got.n_distinct, got.top_count) == (*row[:3], row[3] or 0)
    assert not found
