"""Building and testing a small project, on rows made up for the tests."""

import pytest

from tablewright.operators import checks
from tablewright.operators.materialize import replace_table
from tablewright.operators.project import Step, build_project, step_order
from tablewright.operators.relations import RelationName
from tablewright.session import unique_name


def steps(rows, broken=False):
    def build(spark, target, names):
        return replace_table(spark, target, spark.createDataFrame(rows, "id long, code string"))

    return [
        Step("total", "table", "SELECT count(*) AS n FROM {ids}" if not broken else "SELECT missing FROM {ids}",
             description="How many there are."),
        Step("after_total", "view", "SELECT n + 1 AS n FROM {total}"),
        Step("ids", "view", "SELECT id FROM {base}"),
        Step("base", "seed", build),
        Step("unique_id", "test", lambda spark, _, names: checks.count_unique(spark.table(names["ids"]), "id"),
             reads=["ids"]),
        Step("codes", "table", "SELECT code, ${tw.wanted} AS wanted FROM {base}", header=["SET tw.wanted = 7"]),
    ]


def test_order_puts_tests_before_readers():
    order = step_order(steps([]))
    assert order.index("base") < order.index("ids") < order.index("unique_id") < order.index("total")


def test_a_failed_test_skips_only_what_lies_downstream(spark):
    schema = unique_name("steps")

    def run(*args, **options):
        found = build_project(spark, steps(*args, **options), {}, schema).collect()
        return {r.node_name: (r.status, r.n_rows) for r in found}

    built = {"base": ("success", 2), "ids": ("success", 2), "unique_id": ("pass", 0), "codes": ("success", 2),
             "total": ("success", 1), "after_total": ("success", 1)}
    assert run([(1, "a"), (2, "b")]) == built
    assert run([(1, "a"), (2, "b")]) == built
    total = RelationName(schema, "total")
    assert spark.catalog.getTable(total.dotted).description == "How many there are."
    assert {tuple(r) for r in spark.table(f"{schema}.codes").collect()} == {("a", 7), ("b", 7)}

    assert run([(1, "a"), (1, "b"), (3, None)]) == {
        "base": ("success", 3), "ids": ("success", 3), "unique_id": ("fail", 1), "codes": ("success", 3),
        "total": ("skipped", None), "after_total": ("skipped", None)}
    found = run([(1, "a")], broken=True)
    assert found["total"] == ("error", None) and found["after_total"] == ("skipped", None)
    assert spark.table(total.quoted).first().n == 2


def test_undeclared_inputs_fail_before_anything_is_built(spark):
    with pytest.raises(KeyError, match="nothing"):
        build_project(spark, [Step("a", "table", "SELECT * FROM {nothing}")], {}, unique_name("steps"))
