"""Choosing one row per key: latest posting versions and account rows per run.

Each rule is an ordering; the first row of each key's group wins. Rows are
picked with ``row_number() = 1`` over a window, which Spark plans as a
per-partition group limit before the shuffle, so only candidate rows cross
the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSTING_COLUMNS = ["entry_id", "account_id", "branch_code", "entry_type", "amount",
                   "currency", "booked_at", "loaded_at", "batch_id", "memo"]

# Tracked columns of the account master, in comparison order.
TRACKED_COLUMNS = ["holder_name", "email", "status", "tier", "credit_limit", "branch_code"]

ACCOUNT_COLUMNS = ["account_id"] + TRACKED_COLUMNS + ["updated_at"]


def latest_posting_order() -> list[Column]:
    """Greatest loaded_at, then greater amount, then greater memo (NULLs lowest).

    Text compares by code point (Spark compares UTF-8 bytes, which orders the
    same). The remaining columns only break ties between rows that are not
    exact copies, so the choice never depends on row order.
    """
    return [F.col("loaded_at").desc(), F.col("amount").desc_nulls_last(),
            F.col("memo").desc_nulls_last(),
            F.col("account_id").asc_nulls_first(), F.col("branch_code").asc_nulls_first(),
            F.col("entry_type").asc_nulls_first(), F.col("currency").asc_nulls_first(),
            F.col("booked_at").asc_nulls_first(), F.col("batch_id").asc_nulls_first()]


def greatest_first(*columns: str) -> list[Column]:
    """Greatest in the columns, in order: text by code point, NULLs lowest."""
    return [F.col(c).desc_nulls_last() for c in columns]


def earliest_posting_order() -> list[Column]:
    """Least loaded_at, then greater amount, then greater memo (NULLs lowest)."""
    return [F.col("loaded_at").asc()] + latest_posting_order()[1:]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def latest_postings(postings: DataFrame) -> DataFrame:
    """The latest version of each entry_id."""
    return first_per_key(postings, ["entry_id"], latest_posting_order())


def tracked_order() -> list[Column]:
    """Smallest in the tracked columns, in order, by code point, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in TRACKED_COLUMNS] + [
        F.col("updated_at").asc_nulls_first(), F.col("extracted_at").asc_nulls_first()]


RUN_KEYS = ["account_id", "extract_id"]


def check_rows(extracts: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """One row per (account_id, extract_id), chosen by the tracked columns.

    Rows of a single run may be keyed by account_id alone, so the window
    shares its partitioning with a later join on account_id.
    """
    return first_per_key(extracts, keys, tracked_order())


def timestamp_rows(extracts: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """One row per (account_id, extract_id) by greatest updated_at; NULL stamps ignored."""
    order = [F.col("updated_at").desc()] + tracked_order()
    return first_per_key(extracts.where(F.col("updated_at").isNotNull()), keys, order)


def tracked_differ(left: str, right: str) -> Column:
    """True when any tracked column differs between two aliased rows, NULL equal to NULL."""
    cond = F.lit(False)
    for c in TRACKED_COLUMNS:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


# The earliest-version rule as (column, descending, nulls_first), most
# significant first, for row-wise choice inside stateful stream operators.
EARLIEST_POSTING_SPEC = [("loaded_at", False, True), ("amount", True, False), ("memo", True, False),
                         ("account_id", False, True), ("branch_code", False, True),
                         ("entry_type", False, True), ("currency", False, True),
                         ("booked_at", False, True), ("batch_id", False, True)]
