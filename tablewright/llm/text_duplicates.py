"""Near-duplicate texts, found by bottom-k sketches of their word shingles.

One hash function orders all shingles. A text's sketch is its smallest values.
Inverted lists of retained values bring texts together, the sketch of the union
of two texts estimates whether they belong to one neighbourhood, and their full
sets confirm each link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrow_groups import groups, in_blocks
from tablewright.llm.components import connected_components, cut
from tablewright.llm.text_bytes import mixed, text_slices, words
from tablewright.sources.tables import read_table

#: Values of a sketch, and the estimate that puts two texts into one neighbourhood.
#: It lies far below the similarity of a link: two linked texts may be met only
#: through a third that is less like either.
SKETCH, NEIGHBOURS = 64, 0.5
#: How far two linked texts' estimates against a third may differ by chance.
MARGIN = 0.1
#: Lists of large sets are of RUN neighbouring values among the first RUN_VALUES.
#: Two texts at a similarity of 0.8 share none about once in 100,000 times.
RUN, RUN_VALUES = 3, 34
#: Sets under SMALL have few runs: theirs are lists of two of their first values
#: and about one size. Two texts share none about once in 10,000 times.
SMALL, SMALL_VALUES = 80, 8
#: Members of a neighbourhood that are compared with each other at a time, and
#: shingles that are counted at a time.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 4096


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its different shingles of ``size`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    factors = np.random.default_rng(size).integers(0, 2**63, size, dtype=np.uint64) | np.uint64(1)
    for _, data, ends in text_slices(column):
        _, _, hashes, first = words(data, ends)
        long_enough = max(0, len(hashes) - size + 1)
        joined = np.zeros(long_enough, np.uint64)
        for i, factor in enumerate(factors):
            joined += hashes[i:i + long_enough] * factor
        joined = mixed(joined)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            else:
                yield mixed((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))[:b - a]


def list_codes(values: np.ndarray, threshold: float) -> np.ndarray:
    """The inverted lists that a set enters, as hashes."""
    codes = []
    if len(values) < SMALL:
        first = values[:SMALL_VALUES]
        # Sets that may be linked by a single value also have lists of one.
        i, j = np.triu_indices(len(first), 0 if threshold * len(values) <= 1 else 1)
        # Sizes of linked sets are at most one step apart: each set enters the next step's lists too.
        step = int(math.log(len(values)) / max(-math.log(threshold), 0.01) + 1e-9)
        steps = mixed(np.array([step, step + 1], np.uint64))
        codes.append(mixed(mixed(first[i] + steps[:, None]) + first[j]).ravel())
    if len(values) >= int(SMALL * threshold):
        first = values[:RUN_VALUES]
        run = np.zeros(len(first) - RUN + 1, np.uint64)
        for i in range(RUN):
            run = mixed(run + first[i:i + len(run)])
        codes.append(run)
    return np.concatenate(codes).view(np.int64)


def estimate(x: np.ndarray, y: np.ndarray) -> float:
    """Similarity by the share of the smallest values of the union that both hold."""
    both = np.sort(np.concatenate([x, y]))
    again = both[1:] == both[:-1]
    union = np.delete(both, np.flatnonzero(again))[:SKETCH]
    return np.count_nonzero(both[1:][again] <= union[-1]) / len(union)


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = [estimate(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8"))
                   for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(similar, pa.float64())],
                                         ["a", "b", "similar"])


def _unsettled(members: DataFrame, estimated: DataFrame, settled: float) -> DataFrame:
    """``code, node`` of the members that their list's leader doesn't settle.

    Whatever is linked to a member of at least ``settled`` is in the leader's
    neighbourhood, and so are all members of a list without a distant one. Lists
    of the same members are returned once.
    """
    pair = members.selectExpr("code", "node", "least(node, leader) as a", "greatest(node, leader) as b")
    open_members = cut(pair.join(estimated.where(F.col("similar") < settled), ["a", "b"])
                       .select("code", "node", "similar"))
    mixed_lists = (open_members.groupBy("code")
                   .agg(F.min("similar").alias("least"), F.count("*").alias("n"),
                        F.bit_xor(F.xxhash64("node")).alias("all"))
                   .where((F.col("least") < NEIGHBOURS) & (F.col("n") > 1))
                   .groupBy("all", "n").agg(F.min("code").alias("code")))
    return open_members.join(mixed_lists, "code").select("code", "node")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links reach, comparing all pairs exactly."""
    sizes = np.array([len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[n[column] > 1]
    # Only shingles that several sets hold count; a product of 0/1 columns adds them up.
    column = (np.cumsum(n > 1) - 1)[column[n[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_SHINGLES):
        a, b = np.searchsorted(column, [start, start + BLOCK_SHINGLES])
        holds = np.zeros((len(sets), BLOCK_SHINGLES), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes[None] - shared)
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        reached = np.array([i]) if first[i] < 0 else np.empty(0, int)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(similar[reached].any(0) & (first < 0))
    return first


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent``.

    Texts are compared as sets of shingles of ``shingle_words`` words between
    ASCII white space, with A-Z lower-cased. Returns one row for each row of
    ``docs``: the id, ``n_shingles``, ``component_id`` (smallest id that links
    reach, its own included) and ``kept`` (whether that is its own id). A text
    without words, or NULL, links with nothing. A row whose id is NULL names no
    component unless the whole group lacks ids. An empty table gives an empty table.

    Equal sets are compared once (told apart by a 64-bit hash). Each member of a
    list is estimated against one that leads it; leaders differ from list to
    list. The texts that this joins form a neighbourhood, in which all are
    compared, by separate tasks for each BLOCK_ROWS of its members. Where a list
    mixes unlike texts, those that its leader doesn't settle are compared in the
    same way.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Tells rows apart by what they hold: ids may be missing or repeat.
    texts = texts.withColumn("row", F.xxhash64("id", "text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, lists = [], [], []
            for values in shingle_sets(batch["text"], shingle_words):
                sizes.append(len(values))
                nodes.append(int((values * values[::-1] + values).sum().view(np.int64)) if len(values) else None)
                lists.append(list_codes(values, percent / 100) if len(values) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["row"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(lists, pa.list_(pa.int64()))], ["id", "row", "n_shingles", "node", "lists"])

    def with_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in shingle_sets(batch["text"], shingle_words)]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found, pa.binary())], ["node", "shingles"])

    rows = cut(texts.mapInArrow(described, "id long, row long, n_shingles long, node long, lists array<long>"))
    sets_of = rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.any_value("lists").alias("lists"))
    entries = cut(sets_of.select("node", "row", F.explode("lists").alias("code")))
    lists = cut(entries.groupBy("code").agg(
        F.count("*").alias("n"), F.min_by("node", F.xxhash64("node", "code")).alias("leader"))
        .where("n > 1"))
    members = cut(entries.join(lists, "code"))
    # Many texts may have the same set: one of them will do.
    wanted = members.select("node", "row").distinct()
    sets = cut(texts.join(wanted.hint("shuffle_hash"), "row").dropDuplicates(["row"]).select("node", "text")
               .mapInArrow(with_node, "node long, shingles binary"))

    pairs = (members.selectExpr("least(node, leader) as a", "greatest(node, leader) as b")
             .where("a < b").distinct())
    sketch = f"substring(shingles, 1, {8 * SKETCH})"
    estimated = cut(pairs.join(sets.selectExpr("node as a", f"{sketch} as x"), "a")
                    .join(sets.selectExpr("node as b", f"{sketch} as y"), "b")
                    .select("a", "b", "x", "y").mapInArrow(_estimated, "a long, b long, similar double"))
    neighbourhoods = connected_components(estimated.where(F.col("similar") >= NEIGHBOURS))
    unsettled = _unsettled(members, estimated, NEIGHBOURS + 1 - percent / 100 + MARGIN)
    compared = cut(neighbourhoods.select(F.col("component").alias("code"), "node").unionByName(unsettled))
    sizes = compared.groupBy("code").agg(F.count("*").alias("n"))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "block"):
            node = group["node"].to_numpy()
            first = linked([np.frombuffer(x, "<u8") for x in group["shingles"].to_pylist()], percent)
            other = first != np.arange(len(first))
            if other.any():
                yield pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(node[first[other]])],
                                                 ["a", "b"])

    links = (in_blocks(compared.join(sizes, "code"), BLOCK_ROWS).select("block", "node")
             .join(sets, "node").repartition("block").sortWithinPartitions("block")
             .mapInArrow(confirmed, "a long, b long"))
    components = cut(connected_components(links))

    smallest = (rows.select("id", "node").join(components, "node").groupBy("component")
                .agg(F.min("id").alias("component_id")))
    alone = sets_of.select("node", F.col("id").alias("component_id")).join(components, "node", "left_anti")
    named = cut(components.join(smallest, "component").select("node", "component_id").unionByName(alone))
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (rows.select("id", "n_shingles", "node").join(named, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, on shingles of four words."""
    return near_duplicate_texts(read_table(spark, data_dir, "documents"), shingle_words=4)
