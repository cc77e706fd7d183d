"""Near-duplicate embeddings, found by cross-polytope hashing.

A vector is rotated at random and falls into the bucket of its largest
coordinate. The rotation is three rounds of random sign changes and a fast
Hadamard transform. A bucket joins several such hashes, and each vector also
enters the buckets where one hash takes its second-largest coordinate. Vectors
that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrow_groups import binary_rows, groups, in_blocks
from tablewright.llm.components import connected_components, cut, forest
from tablewright.llm.vectors import as_binary, matrices, usable
from tablewright.sources.tables import read_table

#: Pairs compared at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 50_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
        x = x.reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def buckets(x: np.ndarray, tables: int, hashes: int, seed: int) -> np.ndarray:
    """The buckets of each row of ``x``: ``hashes + 1`` for each table, table by table."""
    width = 1 << max(1, x.shape[1] - 1).bit_length()
    padded = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng = np.random.default_rng([seed, x.shape[1]])
    weights = rng.integers(1, 2**63, size=(tables, hashes), dtype=np.uint64) | np.uint64(1)
    found = np.empty((len(x), tables, hashes + 1), np.uint64)
    for t in range(tables):
        first, second = np.empty((2, len(x), hashes), np.uint64)
        for k in range(hashes):
            y = padded
            for signs in rng.choice([-1.0, 1.0], size=(3, width)):
                y = hadamard(y * signs)
            order = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            vertex = 2 * order + (np.take_along_axis(y, order, 1) > 0) + 1
            first[:, k], second[:, k] = (vertex.astype(np.uint64) * weights[t, k]).T
        found[:, t, 0] = first.sum(1) + np.uint64(t)
        found[:, t, 1:] = found[:, t, :1] - first + second
    return found.reshape(len(x), -1).view(np.int64)


def _count_links(group: pa.Table, threshold: float, per_table: int) -> pa.RecordBatch | None:
    """Links between the two parts of a group, each counted only in the
    smallest bucket that its vectors share."""
    node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    codes = binary_rows(group["codes"], "<i8")
    code, part = group["code"][0].as_py(), group["part"].to_numpy()
    unit = binary_rows(group["unit"], "<f8")
    left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    links = np.zeros(len(node), np.int64)
    edges = []
    step = max(1, PAIRS_AT_ONCE // len(right))
    for start in range(0, len(left), step):
        rows = left[start:start + step]
        i, j = np.nonzero(unit[rows] @ unit[right].T >= threshold)
        i, j = rows[i], right[j]
        once = i < j if part.min() == part.max() else np.ones(len(i), bool)
        i, j = i[once], j[once]
        for at in range(0, len(i), PAIRS_AT_ONCE // 10):
            a, b = i[at:at + PAIRS_AT_ONCE // 10], j[at:at + PAIRS_AT_ONCE // 10]
            x = codes[a].reshape(len(a), -1, per_table, 1)
            y = codes[b].reshape(len(b), -1, 1, per_table)
            smallest = np.where(x == y, x, np.iinfo(np.int64).max).min(axis=(1, 2, 3))
            a, b = a[smallest == code], b[smallest == code]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            edges.append(np.stack([a, b], 1))
    if not links.any():
        return None
    tree = forest(map(tuple, np.concatenate(edges).tolist()))
    rows = np.fromiter(tree, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(node[rows]), pa.array(node[np.fromiter(tree.values(), np.int64)]),
         pa.array(links[rows])], ["a", "b", "links"])


def near_duplicate_embeddings(vectors: DataFrame, id_col: str, vector_col: str,
                              threshold: float = 0.95, tables: int = 8, hashes: int = 3,
                              rows_at_once: int = 2048, seed: int = 1) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold``.

    Returns one row for each row of ``vectors``: the id, ``n_links`` (other
    rows linked to it directly), ``component_id`` (smallest id that links
    reach, its own included) and ``kept`` (whether that is its own id).
    A vector that is NULL, zero or has a missing or non-finite component links
    with nothing, nor do vectors of different lengths. A row whose id is NULL
    counts as a link but names no component unless the whole group lacks ids.
    An empty table gives an empty table.

    Identical vectors are compared once and counted as often as they occur
    (told apart by a 64-bit hash). With the defaults a pair at a cosine of
    exactly 0.95 in 64 dimensions is missed about once in 10,000 times. A
    bucket of more than ``rows_at_once`` vectors is compared in pieces of about
    that size by separate tasks, so that its links are complete.
    """
    rows = cut(vectors.select(F.col(id_col).cast("long").alias("id"),
                              F.when(usable(vector_col), F.xxhash64(vector_col)).alias("node"),
                              F.col(vector_col).alias("vector")))
    classes = cut(rows.where("node is not null").groupBy("node")
                  .agg(F.count("*").alias("copies"), F.first("vector").alias("vector")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in matrices(batch, "vector"):
                unit = x / np.abs(x).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].take(pa.array(at)), batch["copies"].take(pa.array(at)),
                     as_binary(unit), as_binary(buckets(unit, tables, hashes, seed))],
                    ["node", "copies", "unit", "codes"])

    def codes_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashed(batches):
            codes = binary_rows(pa.chunked_array([batch["codes"]]), "<i8")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["node"].to_numpy(), codes.shape[1])),
                 pa.array(codes.ravel())], ["node", "code"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "block"):
            found = _count_links(group, threshold, hashes + 1)
            if found is not None:
                yield found

    entries = classes.mapInArrow(codes_only, "node long, code long")
    shared = entries.groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    members = in_blocks(entries.join(shared, "code"), rows_at_once)
    detail = classes.mapInArrow(hashed, "node long, copies long, unit binary, codes binary")
    found = cut(members.select("node", "code", "part", "block").join(detail, "node")
                .repartition("block").sortWithinPartitions("block")
                .mapInArrow(compared, "a long, b long, links long"))

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups_of = classes.select("node", "copies").join(links, "node", "left").join(
        connected_components(found), "node", "left")
    groups_of = cut(groups_of.select("node", "copies", F.coalesce("links", F.lit(0)).alias("links"),
                                     F.coalesce("component", "node").alias("component")))
    smallest = (rows.join(groups_of, "node").groupBy("component")
                .agg(F.min("id").alias("component_id")))
    described = cut(groups_of.join(smallest, "component"))
    alone = F.col("component").isNull()
    component = F.when(alone, F.col("id")).otherwise(F.col("component_id"))
    return (rows.select("id", "node").join(described, "node", "left")
            .select(F.col("id").alias(id_col),
                    F.when(alone, F.lit(0)).otherwise(F.col("links") + F.col("copies") - 1)
                    .cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings, one row per vector."""
    return near_duplicate_embeddings(read_table(spark, data_dir, "embeddings"),
                                     "vec_id", "embedding")
