"""Telling which rows have a key of a given set, also where one key is on many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt into.
SHARES = 8


def with_membership(rows: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """``rows`` with the boolean ``flag``: whether ``column`` is in the single column of ``keys``.

    NULL is in no set, and ``keys`` may repeat. Where the join needs a shuffle, the rows
    of each key are dealt by their contents into ``SHARES`` parts, each of which meets
    the key, so that a key on a large share of the rows isn't left to one task.
    """
    known = (keys.select(F.col(keys.columns[0]).alias("_member")).where("_member IS NOT NULL").distinct()
             .select("_member", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_member_share")))
    # Spark can't hash maps.
    hashed = [F.col(c) for c, t in rows.dtypes if "map<" not in t and t != "variant"]
    share = F.pmod(F.xxhash64(*hashed), F.lit(SHARES)).cast("int")
    return (rows.withColumn("_share", share)
            .join(known, (F.col(column) == F.col("_member")) & (F.col("_share") == F.col("_member_share")), "left")
            .select(*[F.col(c) for c in rows.columns], F.col("_member").isNotNull().alias(flag)))
