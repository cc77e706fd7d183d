"""Reading sorted partitions group by group inside ``mapInArrow`` functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, rows: int) -> DataFrame:
    """``members`` with ``part`` and ``block``, so that each two of a list meet once.

    A member has its list's ``code`` and length ``n``, and its ``node``. A list of
    more than ``rows`` members is cut into parts of about that size. Each block
    has one part, whose members meet each other, or two, whose members meet
    across.
    """
    parts = F.ceil(F.col("n") / rows).cast("int")
    return (members.withColumn("part", F.pmod(F.hash("node"), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("block", F.xxhash64("code", F.least("part", "other"),
                                            F.greatest("part", "other")))
            .drop("other"))


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of one ``key`` value at a time; equal keys must lie together.

    Only one group and one batch are held at once.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_tables(held).combine_chunks()
            held = []
        start = 0
        for cut in cuts.tolist():
            held.append(table.slice(start, cut - start))
            yield pa.concat_tables(held).combine_chunks()
            held, start = [], cut
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def binary_rows(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """A binary column of equally long values as a matrix, one row each."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=dtype).reshape(len(values), -1)
