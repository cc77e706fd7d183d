"""Nearest neighbours by inner product, found by multiprobe p-stable hashing.

Each table projects the vectors onto a few random directions and cuts every
projection into intervals; a bucket is one interval of each. A query visits
buckets in the order of their estimated success: the chance that a neighbour
at the usual distance falls there. It stops once the visited buckets hold a
neighbour with the chance asked for. The likeliest buckets come first; what they
hold sets a score that a vector of the later ones must beat to be a candidate at all.
Candidates of all tables are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.arrow_groups import binary_rows
from tablewright.llm.components import cut
from tablewright.llm.vectors import as_binary, matrices, usable
from tablewright.sources.tables import read_table

#: Queries whose neighbours are found by brute force to learn the usual distance.
CALIBRATION_QUERIES = 64
#: Vectors that a bucket should hold; sets the number of directions of a table.
BUCKET_ROWS = 2048
#: Buckets that a query visits first; each later round visits this many times as many.
FIRST_VISITS, MORE_VISITS = 2, 3
#: Queries whose visits one task works out.
TASK_QUERIES = 256
#: Digits in which scores are compared while searching: sums may differ in the last bits.
SCORE_DIGITS = 12

_erf = np.vectorize(math.erf, otypes=[float])


def directions(width: int, tables: int, hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Gaussian directions and offsets (in interval widths) of every table."""
    rng = np.random.default_rng([seed, width])
    return (rng.normal(size=(width, tables * hashes)), rng.uniform(size=tables * hashes))


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all of them ``longest`` long.

    Among them the closest to a query is the one with the largest inner product.
    """
    rest = np.sqrt(np.maximum(longest**2 - (x * x).sum(1), 0.0))
    return np.column_stack([x, rest])


def visits(position: np.ndarray, reach: float, chance: float) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (interval numbers) to visit around ``position``, best first, with their chances.

    ``position`` and ``reach``, the spread of a neighbour's projection, are in
    interval widths.
    """
    span = math.ceil(4 * reach)
    steps = np.arange(-span, span + 2)
    edges = np.floor(position)[:, None] + steps[None]
    below = 0.5 * (1 + _erf((edges - position[:, None]) / (reach * math.sqrt(2))))
    each = np.diff(below, axis=1)
    joint = each[0]
    for row in each[1:]:
        joint = np.multiply.outer(joint, row)
    order = np.argsort(-joint, axis=None, kind="stable")
    enough = int(np.searchsorted(np.cumsum(joint.ravel()[order]), chance)) + 1
    cells = np.stack(np.unravel_index(order[:enough], joint.shape), 1) - span
    return cells + np.floor(position).astype(int), joint.ravel()[order[:enough]]


def cell_codes(cells: np.ndarray, table: int) -> np.ndarray:
    """One long for each row of interval numbers of a table."""
    code = np.full(len(cells), table + 1, np.int64)
    for column in cells.T:
        code = code * np.int64(4093) + column
    return code


def largest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """For each row of scores, the positions of its ``k`` largest, ties to smaller ids."""
    if scores.shape[1] > k:
        bound = np.partition(scores, -k, axis=1)[:, -k][:, None]
    else:
        bound = np.full((len(scores), 1), -np.inf)
    found = []
    for row, least in zip(scores, bound):
        at = np.flatnonzero(row >= least)
        found.append(at[np.lexsort((ids[at], -row[at]))][:k])
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str,
                       k: int = 20, tables: int = 2, chance: float = 0.97,
                       seed: int = 1) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (in double
    precision); ties go to the smaller id. A query's own id is no candidate.
    With fewer than ``k`` other rows all found are returned. Vectors that are
    NULL, zero or have a missing or non-finite component take no part, nor do
    rows without an id; a query's neighbours are among the vectors of its length.
    A row that repeats counts each time. Empty tables give an empty result.

    ``chance`` is the wanted share of true neighbours found. A query that meets too
    few vectors to fill its ranks is compared with all. The usual distance
    of the ``k``-th neighbour, which sets how many buckets that takes, is
    measured on CALIBRATION_QUERIES queries against all rows. Identical vectors
    are searched once; then the ``k + 1`` smallest ids of each stand for it,
    which no result can exceed.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & usable("vector"))
                .withColumn("node", F.xxhash64("vector")))

    first = Window.partitionBy("node", "salt").orderBy("id")
    rows = prepared(vectors).withColumn("salt", F.pmod(F.hash("id"), F.lit(16)))
    # Per part of a group first, so that no task sorts all copies of one vector.
    rows = rows.withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
    distinct = cut(rows.groupBy("node").agg(
        F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids"),
        F.first("vector").alias("vector"))
        # The smallest id stands for a vector, so that ties between vectors go by id.
        .withColumn("node", F.get("ids", F.lit(0)))
        .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
        .withColumn("width", F.size("vector")))
    wanted = cut(prepared(queries).withColumn("width", F.size("vector")))
    shapes = (distinct.groupBy("width").agg(F.count("*").alias("n"), F.max("norm").alias("longest"))
              .join(wanted.groupBy("width").agg(F.count("*").alias("n_asked")), "width").orderBy("width").collect())
    empty = "query_id long, rank int, vec_id long, score double"
    if not shapes:
        return vectors.sparkSession.createDataFrame([], empty)
    asked = wanted.groupBy("node").agg(F.first("vector").alias("vector"), F.first("width").alias("width"))
    best = reduce(DataFrame.unionByName, [
        _closest(*(df.where(F.col("width") == shape["width"]) for df in (distinct, asked)),
                 shape, k, tables, chance, seed) for shape in shapes])

    named = best.join(distinct.select("node", "ids", F.col("vector").alias("other")), "node")
    exact = F.aggregate(F.zip_with("vector", "other", lambda a, b: a.cast("double") * b),
                        F.lit(0.0), lambda s, x: s + x)
    results = (named.join(asked.select(F.col("node").alias("asked"), "vector"), "asked")
               .select("asked", "ids", exact.alias("score")))
    ranked = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return (wanted.select(F.col("node").alias("asked"), F.col("id").alias("query_id"),
                          F.monotonically_increasing_id().alias("copy"))
            .join(results, "asked")
            .select("query_id", "copy", "score", F.explode("ids").alias("vec_id"))
            .where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _closest(distinct: DataFrame, asked: DataFrame, shape: Row, k: int, tables: int, chance: float,
             seed: int) -> DataFrame:
    """``asked, node, score`` of the ``k + 1`` closest vectors, all of one length.

    ``shape`` has that length (``width``), their number ``n``, the ``longest`` norm and the
    number of queries, ``n_asked``.
    """
    width, longest = shape["width"], shape["longest"]
    distance = _usual_distance(distinct, asked, longest, k)
    interval = 2.0 * longest
    hashes = max(1, round(math.log(max(2.0, shape["n"] / BUCKET_ROWS), 2.5)))
    per_table = 1 - (1 - chance) ** (1 / tables)
    axes, offsets = directions(width + 1, tables, hashes, seed)

    def positions(x: np.ndarray) -> np.ndarray:
        return x @ axes / interval + offsets

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in matrices(batch, "vector"):
                cells = np.floor(positions(lifted(x, longest))).astype(np.int64)
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell_codes(cells[:, t * hashes:(t + 1) * hashes], t)),
                         batch["node"].take(pa.array(at)), as_binary(x)],
                        ["cell", "node", "values"])

    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in matrices(batch, "vector"):
                # The query has the neighbours' length too: only its direction counts.
                size = np.linalg.norm(x, axis=1, keepdims=True)
                place = positions(np.column_stack([x * (longest / size), np.zeros(len(x))]))
                for row in range(len(x)):
                    found = [visits(place[row, t * hashes:(t + 1) * hashes], distance / interval, per_table)
                             for t in range(tables)]
                    codes = np.concatenate([cell_codes(cells, t) for t, (cells, _) in enumerate(found)])
                    order = np.argsort(np.argsort(-np.concatenate([chances for _, chances in found]), kind="stable"))
                    same = pa.array(np.full(len(codes), row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes), batch["node"].take(pa.array(at)).take(same), pa.array(order)],
                        ["cell", "node", "place"])

    layout = "cell long, node long, values binary"
    points = distinct.mapInArrow(stored, layout)
    # Large buckets are split; a query visits every piece.
    sizes = cut(points.groupBy("cell").agg(F.count("*").alias("n"))
                .select("cell", F.ceil(F.col("n") / (4 * BUCKET_ROWS)).cast("int").alias("parts")))
    points = points.join(sizes, "cell").withColumn("part", F.pmod(F.hash("node"), F.col("parts")))
    # Few bytes, but much work: dealt by number.
    tasks = math.ceil(shape["n_asked"] / TASK_QUERIES)
    probes = cut(asked.repartition(tasks, "node").mapInArrow(probing, "cell long, node long, place long")
                 .join(sizes, "cell")
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    digits = SCORE_DIGITS - math.ceil(math.log10(longest) * 2)

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"asked": [], "node": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, x = right["node"].to_numpy(), binary_rows(right["values"], "<f8")
            for start in range(0, left.num_rows, 256):
                part = left.slice(start, 256)
                scores = np.round(binary_rows(part["values"], "<f8") @ x.T, digits)
                if "least" in part.column_names:
                    # Only what comes before the last one found so far.
                    least, last = (part[c].to_numpy()[:, None] for c in ("least", "last"))
                    scores[(scores < least) | ((scores == least) & (ids >= last))] = -np.inf
                at = [a[row[a] > -np.inf] for a, row in zip(largest(scores, ids, k + 1), scores)]
                found["asked"].append(np.repeat(part["node"].to_numpy(), [len(a) for a in at]))
                found["node"].append(ids[np.concatenate(at)])
                found["score"].append(np.concatenate([s[a] for s, a in zip(scores, at)]))
        kinds = {"asked": np.int64, "node": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.empty(0, kinds[c]), *v]) for c, v in found.items()})

    scores_layout = "asked long, node long, score double"

    def closest(candidates: DataFrame) -> DataFrame:
        # Both tables may find a vector, with sums that differ in their last bits.
        best = candidates.groupBy("asked", "node").agg(F.max("score").alias("score"))
        near = Window.partitionBy("asked").orderBy(F.desc("score"), "node")
        return (best.withColumn("at", F.row_number().over(near)).where(F.col("at") <= k + 1)
                .select("asked", "node", "score"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in matrices(batch, "vector"):
                yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(at)), as_binary(x)],
                                                 ["node", "values"])

    visited, visits_now, best = 0, FIRST_VISITS, None
    points, questions = cut(points), asked.mapInArrow(packed, "node long, values binary")
    last_place = probes.agg(F.max("place")).first()[0]
    while best is None or visited <= (last_place or 0):
        now = probes.where(F.col("place").between(visited, visited + visits_now - 1)).join(questions, "node")
        if best is not None:
            # The score of the last of k + 1; without so many, anything counts.
            bounds = (best.groupBy(F.col("asked").alias("node")).agg(
                F.count("*").alias("n"), F.min(F.struct("score", (-F.col("node")).alias("node"))).alias("worst"))
                .where(F.col("n") > k).select("node", F.col("worst.score").alias("least"),
                                              (-F.col("worst.node")).alias("last")))
            now = now.join(bounds, "node", "left").fillna({"least": -1e308, "last": 0})
        found = (now.groupBy("cell", "part").cogroup(points.groupBy("cell", "part"))
                 .applyInArrow(scored, scores_layout))
        best = cut(closest(found if best is None else best.unionByName(found)))
        visited, visits_now = visited + visits_now, visits_now * MORE_VISITS
    filled = best.groupBy(F.col("asked").alias("node")).count().where(F.col("count") > k)
    short = cut(asked.join(filled, "node", "left_anti"))
    if n_short := short.count():
        # Each block of these queries meets each part of the vectors.
        blocks, parts = (math.ceil(n / BUCKET_ROWS) for n in (n_short, shape["n"]))
        every = (distinct.mapInArrow(packed, "node long, values binary")
                 .withColumn("part", F.pmod(F.hash("node"), F.lit(parts)))
                 .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        short = (short.mapInArrow(packed, "node long, values binary")
                 .withColumn("cell", F.pmod(F.hash("node"), F.lit(blocks)))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
        compared = (short.groupBy("cell", "part").cogroup(every.groupBy("cell", "part"))
                    .applyInArrow(scored, scores_layout))
        best = closest(best.unionByName(compared))
    return best


def _usual_distance(distinct: DataFrame, asked: DataFrame, longest: float, k: int) -> float:
    """The distance within which most queries have their ``k`` neighbours."""
    sample = asked.orderBy("node").limit(CALIBRATION_QUERIES).select("vector").collect()
    if not sample:
        return longest
    x = np.array([row["vector"] for row in sample], dtype=np.float64)
    x *= longest / np.linalg.norm(x, axis=1, keepdims=True)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, y in matrices(batch, "vector"):
                scores = -np.partition(-(x @ y.T), min(k, len(y) - 1), axis=1)[:, :k + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(x)), scores.shape[1])),
                     pa.array(scores.ravel())], ["q", "score"])

    order = Window.partitionBy("q").orderBy(F.desc("score"))
    last = (distinct.mapInArrow(best, "q long, score double")
            .withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
            .groupBy("q").agg(F.min("score").alias("score"))
            .agg(F.percentile("score", 0.25)).first()[0])
    return max(math.sqrt(max(2 * longest**2 - 2 * last, 0.0)), 0.01 * longest)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
