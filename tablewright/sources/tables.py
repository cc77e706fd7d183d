"""Reading the stored input tables of a data folder.

Every input is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy:
column pruning and filters reach the Parquet scan when the plan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_dir

#: Size of the Parquet row groups of arranged rows. Tasks share a file by whole row
#: groups, so with small ones all cores can read the rows of one value.
ROW_GROUP_BYTES = 1 << 22


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the stored table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def arranged_by(rows: DataFrame, column: str) -> DataFrame:
    """The same rows, stored once more with a folder per value of ``column``, which isn't NULL.

    Jobs that each read one value, or a range, then open only the files that hold it.
    """
    folder = scratch_dir(rows.sparkSession, f"by_{column}")
    (rows.hint("rebalance", column).write.option("parquet.block.size", ROW_GROUP_BYTES)
     .partitionBy(column).parquet(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).postings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def register_views(self, *names: str) -> None:
        """Register the named tables as temporary views for SQL bodies."""
        for name in names:
            self[name].createOrReplaceTempView(name)
