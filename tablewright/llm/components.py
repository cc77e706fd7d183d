"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir

#: So many links that are left after a round fit the memory of one task, which settles them.
FEW_LINKS = 100_000


def cut(df: DataFrame) -> DataFrame:
    """Store the rows in the shared checkpoint folder and go on from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it. Spark removes the files once nothing refers to them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def forest(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Every linked node with the smallest node it is linked to, directly or not."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for a, b in pairs:
        x, y = root(a), root(b)
        parent.setdefault(a, x)
        parent.setdefault(b, y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in parent}


def _forest_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = forest((a, b) for batch in batches
                   for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()),
                                          pa.array(found.values(), pa.int64())], ["node", "root"])


def connected_components(links: DataFrame, few_links: int = FEW_LINKS) -> DataFrame:
    """``node, component`` (the smallest node reachable) for each linked node.

    ``links`` has the long columns ``a`` and ``b``. Each partition reduces its
    links to a forest. If the forests agree on every node's root, they are the
    answer. Otherwise each node joins the neighbour (or itself) that comes first
    in a random order, new in each round, which leaves a fraction of the nodes;
    the links between those are solved in the same way, by one task as soon as
    there are no more than ``few_links``. An empty table gives an empty table.
    """
    steps: list[DataFrame] = []
    dealt = links.select("a", "b").where("a <> b").repartition("a")
    while True:
        roots = cut(dealt.mapInArrow(_forest_of_partition, "node long, root long"))
        found = cut(roots.groupBy("node").agg(F.min("root").alias("component"),
                                              F.max("root").alias("other")))
        if found.where("component <> other").isEmpty():
            break
        edges = roots.where("node <> root")
        near = roots.unionByName(edges.selectExpr("root as node", "node as root")) \
            .unionByName(edges.selectExpr("node", "node as root"))
        joins = cut(near.groupBy("node").agg(
            F.min_by("root", F.xxhash64("root", F.lit(len(steps)))).alias("component")))
        steps.append(joins)
        left = cut(edges.join(joins.selectExpr("node", "component as a"), "node")
                   .join(joins.selectExpr("node as root", "component as b"), "root")
                   .select("a", "b").where("a <> b").distinct())
        dealt = left.coalesce(1) if left.count() <= few_links else left.repartition("a")
    found = found.select("node", "component")
    if not steps:
        return found
    while steps:
        above = found.selectExpr("node as component", "component as final")
        found = (steps.pop().join(above, "component", "left")
                 .select("node", F.coalesce("final", "component").alias("component")))
    found = cut(found)
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "component").select("node", F.col("smallest").alias("component"))
