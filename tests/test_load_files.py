"""Rows that several jobs read: kept in few partitions, or arranged by load, on rows built here."""

from pyspark.sql import functions as F

from tablewright.session import keep
from tablewright.sources.tables import arranged_by


def test_small_kept_rows_have_few_partitions(spark):
    name = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(name)
    kept = keep(spark.range(100).groupBy((F.col("id") % 50).alias("k")).count())
    assert kept.count() == 50
    assert kept.select(F.spark_partition_id()).distinct().count() == 1
    assert spark.conf.get(name) == before
    kept.unpersist()


def test_arranged_rows_are_the_same(spark):
    rows = spark.createDataFrame([(2, "a", 1), (2, "a", 1), (1, None, 1), (3, "", 2)], "load long, text string, n int")
    arranged = arranged_by(rows, "load")
    assert arranged.schema == rows.schema
    assert sorted(map(tuple, arranged.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    assert [r.n for r in arranged.where("load = 3").collect()] == [2]
