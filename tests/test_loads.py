import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablewright.sources.tables import arranged_by


def test_tasks_share_the_rows_of_one_arranged_value(spark):
    rows = spark.range(2_000_000).select(F.lit(1).alias("load"), F.xxhash64("id").alias("value"))
    arranged = arranged_by(rows, "load").where("load = 1")
    assert arranged.count() == 2_000_000
    assert arranged.select(F.spark_partition_id()).distinct().count() > 1
