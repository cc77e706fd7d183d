"""Profiling raw tables before models are built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

LEDGER_TABLES = ["postings", "account_extracts", "account_extracts_next", "account_deltas", "branches"]


def as_text(value: Column, type_name: str) -> Column:
    """A value as text; timestamps always have six decimals, whatever the session's time zone."""
    text = value.cast("string")
    if type_name != "timestamp_ntz":
        return text
    return F.rpad(F.when(F.contains(text, F.lit(".")), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def column_profile(table: DataFrame, column: str) -> DataFrame:
    """One row that describes a column, also of an empty table.

    Equal values are counted first, partly before the shuffle, so a frequent value
    is one row from then on. Only this column is read.
    """
    value, n = F.col("value"), F.col("n")
    known = value.isNotNull()
    counts = table.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # The least of (-n, value) is the most frequent value, and the least of several.
    found = counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(~known, n)), F.lit(0)).alias("n_null"),
        F.count(value).alias("n_distinct"), F.min(value).alias("least"), F.max(value).alias("greatest"),
        F.min(F.when(known, F.struct((-n).alias("n"), value))).alias("top"))
    kind = table.schema[column].dataType.typeName()
    return found.select(
        F.lit(column).alias("column_name"), "n_rows", "n_null", "n_distinct",
        as_text(F.col("least"), kind).alias("min_value"), as_text(F.col("greatest"), kind).alias("max_value"),
        as_text(F.col("top.value"), kind).alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """A row for each column of each table: missing and distinct values, range, most frequent value."""
    return reduce(DataFrame.unionByName, [
        column_profile(table, column).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items() for column in table.columns])


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile of the raw ledger tables."""
    return profile({name: read_table(spark, root, name) for name in LEDGER_TABLES})
