"""Lifecycle tests of the table operators on small tables built here, odd rows included."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from tablewright.operators import checks
from tablewright.operators import materialize as mat
from tablewright.operators.evolve import retype_column
from tablewright.operators.relations import (
    RelationError,
    RelationExists,
    RelationName,
    create_schema,
    drop_relation,
    drop_schema,
    list_relations,
    list_schemas,
    relation_type,
    rename_relation,
    schema_exists,
)
from tablewright.operators.snapshots import snapshot_check, snapshot_timestamp
from tablewright.session import unique_name

from .compare import normalize


@pytest.fixture
def schema(spark):
    name = unique_name("tw_test")
    create_schema(spark, name)
    return name


def rows(df):
    return normalize(df.collect())


def test_schema_lifecycle_is_idempotent_and_case_insensitive(spark):
    name = unique_name("Tw_Case")
    create_schema(spark, name)
    create_schema(spark, name.upper())
    assert schema_exists(spark, name.lower()) and schema_exists(spark, name.upper())
    assert name.lower() in list_schemas(spark)
    mat.create_table_as(spark, RelationName(name.lower(), "t"), spark.range(3))
    mat.create_view_as(spark, RelationName(name.lower(), "v"), f"SELECT * FROM {name.lower()}.t")
    spark.range(1).createOrReplaceTempView("tw_temp_only")
    assert list_relations(spark, name) == [("t", "table"), ("v", "view")]
    drop_schema(spark, name.upper())
    drop_schema(spark, name)
    assert not schema_exists(spark, name)
    assert list_relations(spark, name) == []


def test_drop_relation_looks_up_the_type(spark, schema):
    t, v = RelationName(schema, "t"), RelationName(schema, "v")
    mat.create_table_as(spark, t, spark.range(2))
    mat.create_view_as(spark, v, f"SELECT * FROM {t.quoted}")
    assert drop_relation(spark, v) and drop_relation(spark, t)
    assert not drop_relation(spark, RelationName(schema, "missing"))
    assert list_relations(spark, schema) == []


def test_create_refuses_an_existing_name(spark, schema):
    t = RelationName(schema, "t")
    mat.create_table_as(spark, t, spark.range(3))
    with pytest.raises(RelationExists):
        mat.create_table_as(spark, t, spark.range(10))
    with pytest.raises(RelationExists):
        mat.create_view_as(spark, t, "SELECT 1 AS id")
    assert spark.table(t.quoted).count() == 3


def test_header_statements_run_first(spark, schema):
    t = RelationName(schema, "t")
    mat.create_table_as(spark, t, "SELECT CAST('2025-01-01 10:00:00' AS TIMESTAMP) AS ts",
                        sql_header=["SET spark.sql.session.timeZone = UTC"])
    assert spark.table(t.quoted).count() == 1


def test_append_by_position_keeps_repeats_and_rejects_mismatches(spark, schema):
    t = RelationName(schema, "t")
    spark.sql(f"CREATE TABLE {t.quoted} (id int, code varchar(3)) USING parquet")
    spark.sql(f"INSERT INTO {t.quoted} VALUES (1, 'a'), (1, 'a')")
    mat.append(spark, t, spark.createDataFrame([(1, "a"), (2, None)], "other int, name string"))
    assert spark.table(t.quoted).count() == 4
    before = rows(spark.table(t.quoted))
    with pytest.raises(RelationError):
        mat.append(spark, t, spark.createDataFrame([(3,)], "id int"))
    with pytest.raises(Exception):
        mat.append(spark, t, spark.createDataFrame([(3, "toolong")], "id int, code string"))
    with pytest.raises(Exception):
        mat.append(spark, t, spark.createDataFrame([("x", "b")], "id string, code string"))
    assert rows(spark.table(t.quoted)) == before


def test_stage_names_do_not_collide(spark, schema):
    target = RelationName(schema, "counts")
    a = mat.stage(spark, target, spark.range(2), suffix="a")
    b = mat.stage(spark, target, spark.range(5), suffix="b")
    assert a != b and a.schema == b.schema == schema
    assert spark.table(a.quoted).count() == 2 and spark.table(b.quoted).count() == 5


def test_failed_rebuild_keeps_the_old_table(spark, schema):
    t = RelationName(schema, "t")
    mat.create_table_as(spark, t, spark.range(4))
    bad = spark.range(4).select((F.lit(1) / F.lit(0)).cast("bigint").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        mat.replace_table(spark, t, bad)
    assert spark.table(t.quoted).count() == 4
    assert relation_type(spark, mat.staging_name(t, "swap")) is None


def test_interrupted_swap_recovers(spark, schema):
    t = RelationName(schema, "t")
    mat.create_table_as(spark, t, spark.range(4))
    with pytest.raises(RelationError):
        mat.replace_table(spark, t, spark.range(7), fail_after="backup")
    assert relation_type(spark, t) is None
    mat.recover(spark, t)
    assert spark.table(t.quoted).count() == 4
    mat.replace_table(spark, t, spark.range(7))
    assert spark.table(t.quoted).count() == 7
    assert relation_type(spark, mat.backup_name(t)) is None


def test_rename_partitioned_table_and_view(spark, schema):
    t, t2 = RelationName(schema, "t"), RelationName(schema, "t2")
    data = spark.createDataFrame([(i, i % 4) for i in range(12)], "id bigint, k bigint")
    mat.create_table_as(spark, t, data, partition_by=["k"])
    mat.create_view_as(spark, RelationName(schema, "v"), f"SELECT * FROM {t.quoted}")
    assert rename_relation(spark, t, t2)
    # A new table takes the old name; dropping it must not touch t2's files.
    mat.create_table_as(spark, t, data, partition_by=["k"])
    drop_relation(spark, t)
    assert spark.table(t2.quoted).count() == 12
    assert rename_relation(spark, RelationName(schema, "v"), RelationName(schema, "v2"),
                           view_sql=f"SELECT * FROM {t2.quoted}")
    assert spark.table(f"{schema}.v2").count() == 12
    assert not rename_relation(spark, RelationName(schema, "nothing"), RelationName(schema, "x"))


def test_checks_on_odd_rows(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (None, "B"), (2, None), (3, "a ")],
                               "id int, code string")
    parent = spark.createDataFrame([(1,), (None,)], "id int")
    assert checks.not_null(df, "code").count() == 1
    assert rows(checks.unique(df, "id")) == [(1, 2)]
    assert rows(checks.accepted_values(df, "code", ["A", "B"])) == [("a ", 1)]
    assert rows(checks.relationships(df, "id", parent, "id").select("id")) == [(2,), (3,)]
    run = checks.run_tests(spark, [checks.DataTest("ok", checks.count_not_null(parent.where("id = 1"), "id")),
                                   checks.DataTest("bad", checks.count_unique(df, "id"))])
    assert run.failed
    assert rows(run.results) == [("bad", 1, "fail"), ("ok", 0, "pass")]


POSTING_SCHEMA = ("entry_id bigint, account_id bigint, amount decimal(15,2), memo string, "
                  "booked_at timestamp_ntz, loaded_at timestamp_ntz, batch_id bigint, branch_code string, "
                  "entry_type string, currency string")


def _posting(entry, amount, memo, day, load):
    booked = dt.datetime(2025, 1, day, 9)
    return (entry, 7, None if amount is None else decimal.Decimal(amount), memo, booked,
            dt.datetime(2025, 1, load, 2), load, "BR001", "FEE", "EUR")


def test_snapshots_close_and_open_versions(spark, schema):
    cols = "account_id bigint, status string, tier string, updated_at timestamp_ntz"
    t1, t2, t3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    run1 = spark.createDataFrame([(1, "ACTIVE", "B", t1), (2, "ACTIVE", "B", t1)], cols)
    run2 = spark.createDataFrame([(1, "CLOSED", "B", t2), (2, "active", "B", t1)], cols)
    run3 = spark.createDataFrame([(1, "CLOSED", "B", t3)], cols)
    ts = RelationName(schema, "hist_ts")
    for i, r in enumerate((run1, run2, run3, run3), start=1):
        snapshot_timestamp(spark, ts, r, key="account_id", run=min(i, 3))
    got = sorted((r["account_id"], r["status"], r["valid_from"], r["valid_to"])
                 for r in spark.table(ts.quoted).collect())
    assert got == [(1, "ACTIVE", t1, t2), (1, "CLOSED", t2, t3), (1, "CLOSED", t3, None),
                   (2, "ACTIVE", t1, None)]
    ck = RelationName(schema, "hist_check")
    for i, (r, at) in enumerate(((run1, t1), (run2, t2), (run3, t3)), start=1):
        snapshot_check(spark, ck, r.drop("updated_at").withColumn("updated_at", F.lit(None).cast("timestamp_ntz")),
                       key="account_id", check_cols=["status", "tier"], as_of=at, hard_deletes=True, run=i)
    got = sorted((r["account_id"], r["status"], r["valid_from"], r["valid_to"])
                 for r in spark.table(ck.quoted).collect())
    assert got == [(1, "ACTIVE", t1, t2), (1, "CLOSED", t2, None), (2, "ACTIVE", t1, t2),
                   (2, "active", t2, t3)]
