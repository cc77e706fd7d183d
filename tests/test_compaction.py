"""Merging small files, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators import compaction, materialize
from tablewright.operators.compaction import compact_table
from tablewright.operators.relations import RelationError, RelationName, create_schema
from tablewright.session import unique_name

JAN, FEB, MAR = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


@pytest.fixture
def target(spark):
    schema = unique_name("compaction")
    create_schema(spark, schema)
    return RelationName(schema, "kept")


def files_of(spark, target):
    rows = spark.table(target.quoted).select("part", "_metadata.file_path").distinct().collect()
    return {part: {r.file_path for r in rows if r.part == part} for part in {r.part for r in rows}}


def rows_of(spark, target):
    return sorted(spark.table(target.quoted).collect(), key=repr)


def with_small_files(spark, target):
    """Three files for JAN and for NULL, one for FEB; row 5 is stored twice."""
    for n, rows in enumerate([[(1, JAN), (2, None), (9, FEB)], [(3, JAN), (4, None)], [(5, JAN), (5, JAN), (6, None)]]):
        df = spark.createDataFrame(rows, "file_number long, part date").coalesce(1)
        if n == 0:
            materialize.create_table_as(spark, target, df, partition_by=["part"])
        else:
            materialize.append(spark, target, df)
    return rows_of(spark, target)


def test_partitions_get_one_file_and_compact_ones_stay(spark, target):
    rows, files = with_small_files(spark, target), files_of(spark, target)
    report = {tuple(r) for r in compact_table(spark, target).collect()}
    assert report == {(JAN, 3, 1), (None, 3, 1), (FEB, 1, 1)}
    assert rows_of(spark, target) == rows
    merged = files_of(spark, target)
    assert {part: len(names) for part, names in merged.items()} == {JAN: 1, None: 1, FEB: 1}
    assert merged[FEB] == files[FEB]
    compact_table(spark, target)
    assert files_of(spark, target) == merged


def test_large_partitions_get_files_of_about_the_size(spark, target):
    rows = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(JAN).alias("part"))
    materialize.create_table_as(spark, target, rows.repartition(12), partition_by=["part"])
    size = spark.table(target.quoted).select("_metadata.file_path", "_metadata.file_size").distinct() \
        .agg(F.sum("file_size")).first()[0]
    report = compact_table(spark, target, file_bytes=size // 3).collect()
    assert report[0].files_before == 12 and 3 <= report[0].files_after <= 4
    assert spark.table(target.quoted).select("text").distinct().count() == 40_000 == spark.table(target.quoted).count()
    merged = files_of(spark, target)
    compact_table(spark, target, file_bytes=size // 3)
    assert files_of(spark, target) == merged


@pytest.mark.parametrize("lost", [0, 1, 2])
def test_a_merge_that_stops_is_finished(spark, target, monkeypatch, lost):
    rows = with_small_files(spark, target)

    def stop(session, staged, into):
        # Imitates a stop after Spark has deleted some old partitions.
        for part in [f"part = '{JAN}'", "part = null"][:lost]:
            session.sql(f"ALTER TABLE {into.quoted} DROP PARTITION ({part})")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "publish_partitions", stop)
        with pytest.raises(RuntimeError):
            compact_table(spark, target)
    compact_table(spark, target)
    assert rows_of(spark, target) == rows
    assert {part: len(names) for part, names in files_of(spark, target).items()} == {JAN: 1, None: 1, FEB: 1}


def test_empty_and_unpartitioned_tables(spark, target):
    empty = spark.createDataFrame([], "id long, part date")
    materialize.create_table_as(spark, target, empty, partition_by=["part"])
    assert compact_table(spark, target).collect() == []
    plain = target.sibling("plain")
    materialize.create_table_as(spark, plain, empty)
    with pytest.raises(RelationError):
        compact_table(spark, plain)
