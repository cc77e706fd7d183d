"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected equally often. The expected copies are
summed up along the source, one offset is added, and a document is emitted
once for every whole number that the sum passes at it. Documents of about the
same size lie together in that order, so the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.components import cut
from tablewright.sources.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: No document is taken more often than this, so no source grows beyond it.
MOST_COPIES = 3
#: Each band of sizes is counted in this many parts, so that documents of one
#: size in one source need not pass through one task.
BAND_PARTS = 64


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words wanted from each source.

    ``sizes`` has one row for each source with ``source, source_size, weight``.
    The total is shared by weight. A target stops at MOST_COPIES times its
    source's size, and the rest shares what that leaves. With sources in the
    order of their size per weight, those that stop come first: a source stops
    if the share per weight left after the earlier ones exceeds its limit.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)
    limit = MOST_COPIES * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    shared = (sizes.withColumn("per_weight", left / weights)
              .withColumn("place", F.row_number().over(order)))
    goes_on = limit > F.col("per_weight") * F.col("weight")
    first = F.min(F.when(goes_on, F.struct("place", "per_weight"))).over(everything)
    return (shared.withColumn("first", first)
            .select("source", "source_size",
                    F.when(F.col("place") >= F.col("first.place"),
                           F.col("first.per_weight") * F.col("weight"))
                    .otherwise(limit).cast("double").alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3),
                seed: int = 1) -> DataFrame:
    """How often to take each document so that the sources reach their targets.

    Sources in the order of their names (by code point, NULL last) weigh
    ``weights``, repeating. Returns one row for each document with the id,
    ``size`` (words), ``source_size``, ``target`` (both of its source),
    ``copies`` and ``taken`` (words taken, repeats counted). A NULL text has no
    words; a source without words has a target of 0 and gives no copies. Repeated
    rows are documents of their own. An empty table gives an empty table. The
    same rows always give the same result.
    """
    rows = cut(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                           word_count(text_col).alias("size"))
               .withColumn("band", F.floor(F.log1p("size") * 16))
               .withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(BAND_PARTS))))

    cells = cut(rows.groupBy("source", "band", "part")
                .agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    repeating = F.array(*map(F.lit, weights))
    sources = (cells.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(repeating, (F.row_number().over(by_name) - 1)
                                           % len(weights))))
    before = (Window.partitionBy("source").orderBy("band", "part")
              .rowsBetween(Window.unboundedPreceding, -1))
    known = source_targets(sources).withColumnRenamed("source", "named")
    # The offset has few binary digits, which keeps sums with whole numbers exact.
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**16 - 1)) + 1) / F.lit(2.0**16)
    cells = cut(cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
                .drop("size").join(known, F.col("source").eqNullSafe(F.col("named")))
                .select(F.xxhash64("source", F.col("source").isNull(), "band", "part").alias("cell"),
                        "before", "source_size", "target", offset.alias("offset")))

    within = Window.partitionBy("cell").orderBy("size", "id")
    place = F.col("before") + F.row_number().over(within)
    each = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    passed = (F.floor(place * each + F.col("offset"))
              - F.floor((place - 1) * each + F.col("offset")))
    return (rows.withColumn("cell", F.xxhash64("source", F.col("source").isNull(), "band", "part"))
            .select("cell", "id", "size").join(cells, "cell")
            .withColumn("copies", F.least(passed, F.lit(MOST_COPIES)).cast("long"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents mixed by source, weighing 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("copies")
