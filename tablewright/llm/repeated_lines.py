"""Dropping lines that many documents share, with two Bloom filters.

One filter holds the lines seen once and one those seen in a second document.
Only lines in the second filter can repeat. They are shuffled, as hashes, to be
counted exactly and to choose the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import cut
from tablewright.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Bits of a filter for each line, and the bounds of its size. Beyond the upper
#: one more lines are suspected in vain; the result stays the same.
BITS_PER_LINE, LEAST_BITS, MOST_BITS = 16, 1 << 16, 1 << 28
#: A filter is built in this many slices, each by one task.
SLICES = 64


def line_keys(text: str, least_chars: int) -> list[bytes | None]:
    """A 128-bit hash for each line as it is compared: stripped of white space
    at both ends, with A-Z lower-cased. None for lines that are too short."""
    stripped = (line.strip(WHITE_SPACE) for line in text.split("\n"))
    return [xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least_chars else None
            for line in stripped]


def _positions(keys: list[bytes]) -> np.ndarray:
    """Two filter positions for each key, as 32-bit numbers."""
    return np.frombuffer(b"".join(keys), "<u4").reshape(-1, 4)[:, :2]


def _in_slices(positions: np.ndarray) -> list[bytes]:
    """Sorted positions, cut into the slices that they belong to."""
    cuts = np.searchsorted(positions, np.arange(1, SLICES, dtype=np.uint64) * (2**32 // SLICES))
    return [part.tobytes() for part in np.split(positions, cuts)]


def repeat_filter(texts: DataFrame, least_chars: int) -> np.ndarray:
    """The filter of lines seen in a second document, as bytes of eight bits.

    ``texts`` has the column ``text``. Each task sends the positions that it
    set; the slices of the filter, at most MOST_BITS in all, come to the driver.
    """
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            keys = [k for text in batch["text"].to_pylist() if text
                    for k in set(line_keys(text, least_chars)) if k is not None]
            found.append(_positions(keys))
        if not found:
            return
        once, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array(_in_slices(once), pa.binary()),
             pa.array(_in_slices(once[n > 1]), pa.binary())], ["slice", "once", "twice"])

    parts = cut(texts.mapInArrow(seen, "slice int, once binary, twice binary"))
    lines = (parts.agg(F.sum(F.length("once"))).first()[0] or 0) // 8
    bits = 1 << (lines * BITS_PER_LINE).bit_length()
    bits = min(max(bits, LEAST_BITS), MOST_BITS)
    width = 2**32 // bits

    def merged(group: pa.Table) -> pa.Table:
        number = group["slice"][0].as_py()
        once, twice = np.zeros((2, bits // SLICES), bool)
        for a, b in zip(group["once"].to_pylist(), group["twice"].to_pylist()):
            at, again = (np.frombuffer(x, "<u4") // width - number * len(once) for x in (a, b))
            twice[again] = True
            twice[at[once[at]]] = True
            # Different lines of one task that share a bit count as a repeat too.
            twice[at[1:][at[1:] == at[:-1]]] = True
            once[at] = True
        return pa.table({"slice": pa.array([number], pa.int32()),
                         "bits": pa.array([np.packbits(twice).tobytes()], pa.binary())})

    slices = parts.groupBy("slice").applyInArrow(merged, "slice int, bits binary").collect()
    whole = np.zeros((SLICES, bits // SLICES // 8), np.uint8)
    for row in slices:
        whole[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_documents: int = 3, least_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that at least ``least_documents`` documents hold.

    Lines are compared without white space at their ends and with A-Z
    lower-cased; those under ``least_chars`` characters always stay. The
    document with the largest id keeps a repeated line, each time it has it.
    Returns the columns of ``docs`` with the text rewritten, and ``n_lines``
    (before) and ``n_dropped`` in place of columns of these names. A NULL or
    empty text has one empty line. Rows that repeat count as documents of their
    own; rows with one id lose the same lines. A NULL id is smaller than any
    other. An empty table gives an empty table.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(texts.select("text"), least_chars))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = shared.value
        width = 2**32 // (len(repeats) * 8)
        for batch in batches:
            keys, rows = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                own = set(line_keys(text, least_chars)) - {None} if text else ()
                keys.extend(own)
                rows.extend([row] * len(own))
            at = _positions(keys) // width
            maybe = np.flatnonzero((repeats[at >> 3] >> (7 - (at & 7)) & 1).all(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in maybe], pa.binary()),
                 batch["id"].take(pa.array(np.array(rows, np.int64)[maybe]))], ["key", "id"])

    id_type = texts.schema["id"].dataType.simpleString()
    suspects = cut(texts.mapInArrow(suspected, f"key binary, id {id_type}"))
    repeated = cut(suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                   .where(F.col("n") >= least_documents).select("key", "keeper"))
    drops = (suspects.join(repeated, "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("id").alias("loser")).agg(F.collect_set("key").alias("keys")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, keys):
            lines = (text or "").split("\n")
            kept = lines
            if own is not None and text:
                lost = {bytes(k) for k in own}
                kept = [x for x, k in zip(lines, line_keys(text, least_chars)) if k not in lost]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    joined = (docs.select(row, F.col(id_col).alias("id"))
              .join(drops.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("loser")), "left")
              .select("row", without(F.col("row").getField(text_col), "keys").alias("new")))
    return joined.select(*(F.col("new.text").alias(c) if c == text_col
                           else F.col("row").getField(c).alias(c) for c in names),
                         "new.n_lines", "new.n_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every stored document keeps once lines shared by three or more are dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("text", 256).alias("kept_sha256"))
