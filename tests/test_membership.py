"""Looking up keys where most rows share one, on rows built here."""

import pytest
from pyspark.sql import functions as F

from tablewright.functions.membership import with_membership
from tablewright.operators import checks


@pytest.fixture
def shuffled_joins(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set(name, before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def n_tasks(rows):
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark, shuffled_joins):
    rows = spark.range(2000).select((F.col("id") % 1 + 7).alias("key"), "id")
    known = with_membership(rows, "key", spark.createDataFrame([(7,), (7,), (None,)], "k int"), "known")
    assert known.where("known").count() == 2000
    assert n_tasks(known) > 2
    orphans = checks.relationships(rows, "key", spark.createDataFrame([(8,)], "k int"), "k")
    assert orphans.count() == 2000
    assert n_tasks(orphans) > 2


def test_null_is_in_no_set_and_repeated_keys_repeat_no_row(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, text string")
    found = with_membership(rows, "key", spark.createDataFrame([(1,), (1,), (None,)], "k int"), "known")
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, "a", True), (1, "a", True), (2, "b", False),
                                                             (None, "c", False)]
