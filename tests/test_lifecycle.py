import datetime as dt

import pytest

from tablewright.plans import lifecycle

from .compare import assert_same


def test_table_model_build_with_fixed_time(spark, root_small):
    df = lifecycle.table_model_build(spark, root_small, built_at=dt.datetime(2025, 7, 1, 6, 0, 0))
    assert_same(df, lifecycle.ACCOUNT_DAY_TOTALS_SQL, root_small)


def test_load_timestamp_is_one_value(spark, root_small):
    df = lifecycle.load_timestamp(spark, root_small)
    assert df.select("load_ts").distinct().count() == 1
    fixed = lifecycle.stamp_load(spark, root_small, dt.datetime(2025, 7, 1, 2, 0, 0))
    assert_same(fixed, "SELECT *, TIMESTAMP '2025-07-01 02:00:00' AS load_ts FROM postings", root_small)


def test_view_model_build(spark, root_small):
    from tablewright.plans.ledger import LATEST_POSTINGS_SQL
    assert_same(lifecycle.view_model_build(spark, root_small), LATEST_POSTINGS_SQL, root_small)


def test_project_run_builds_in_order(spark, root_small):
    from tablewright.operators.project import Model, run_project
    from tablewright.plans.project import LEDGER_MODELS, project_run
    report = project_run(spark, root_small)
    rows = {r["model_name"]: r for r in report.collect()}
    assert set(rows) == {m.name for m in LEDGER_MODELS}
    assert all(r["status"] == "success" for r in rows.values()), rows
    # A failing model skips its dependants and the rest still run.
    models = [Model("a", "SELECT 1 AS x"), Model("b", "SELECT no_such_column FROM {a}"),
              Model("c", "SELECT * FROM {b}"), Model("d", "SELECT 2 AS y", "view")]
    out = {r["model_name"]: r["status"] for r in run_project(spark, models, {}, "tw_project_fail").collect()}
    assert out == {"a": "success", "b": "error", "c": "skipped", "d": "success"}
