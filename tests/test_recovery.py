"""Writers after a stop, a repeat or bad input, on small rows made up for the tests."""

import datetime as dt

import pytest

from tablewright.operators import evolve, materialize, snapshots
from tablewright.operators.relations import RelationError, RelationName, create_schema
from tablewright.session import unique_name


@pytest.fixture
def target(spark):
    schema = unique_name("recovery")
    create_schema(spark, schema)
    return RelationName(schema, "kept")


def rows_of(spark, target):
    return sorted(tuple(r) for r in spark.table(target.quoted).collect())


def names_in(spark, target):
    return {r.tableName for r in spark.sql(f"SHOW TABLES IN {target.schema}").collect() if not r.isTemporary}


def batch(spark, *rows):
    return spark.createDataFrame(rows, "id long, value string")


def partitioned(spark, *rows):
    return spark.createDataFrame(rows, "id long, value string, part date")


JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.mark.parametrize("step", ["stage", "backup"])
def test_snapshot_after_a_stopped_swap_keeps_its_history(spark, target, step):
    def run(day, *rows):
        snapshots.snapshot_check(spark, target, batch(spark, *rows), key="id", check_cols=["value"],
                                 as_of=dt.datetime(2025, 1, day))

    run(1, (1, "a"), (2, "b"))
    run(2, (1, "A"), (2, "b"))
    with pytest.raises(RelationError):
        materialize.replace_table(spark, target, spark.table(target.quoted), fail_after=step)
    run(2, (1, "A"), (2, "b"))
    run(3, (1, "A"), (2, "B"))
    assert [r[:2] for r in rows_of(spark, target)] == [(1, "A"), (1, "a"), (2, "B"), (2, "b")]


def test_an_invalid_view_leaves_the_table(spark, target):
    materialize.create_table_as(spark, target, batch(spark, (1, "a")))
    with pytest.raises(Exception):
        materialize.refresh_view(spark, target, "SELECT no_such_column FROM (SELECT 1 AS x)")
    assert rows_of(spark, target) == [(1, "a")]
    materialize.refresh_view(spark, target, "SELECT 5 AS x")
    assert rows_of(spark, target) == [(5,)]


def test_retype_fails_on_a_bad_value_without_ansi_mode(spark, target):
    spark.sql(f"CREATE TABLE {target.quoted} (id long, code varchar(5), n string) USING parquet")
    spark.sql(f"INSERT INTO {target.quoted} VALUES (1, 'ab', '7'), (2, 'cd', 'seven')")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="seven"):
            evolve.retype_column(spark, target, "n", "int")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert rows_of(spark, target) == [(1, "ab", "7"), (2, "cd", "seven")]
    evolve.retype_column(spark, target, "n", "varchar(9)")
    types = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE {target.quoted}").collect()}
    assert types == {"id": "bigint", "code": "varchar(5)", "n": "varchar(9)"}
