"""Packing token sequences into few fixed-length ones, with a certificate.

Pieces are dealt into parts, and each part is packed by best-fit decreasing.
Dual feasible functions give the fewest sequences that a part can take. Parts
that use more exchange the pieces of their unfilled sequences and are packed
again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrow_groups import groups
from tablewright.llm.components import cut
from tablewright.llm.tokens import encoder, tokenizer_json
from tablewright.sources.tables import read_table

#: Pieces packed by one task at a time, about.
PART_PIECES = 20_000
#: Times that parts above their bound exchange pieces.
EXCHANGES = 3


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A proven lower bound on the number of bins, from dual feasible functions.

    Such a function gives any pieces that fit one bin a sum of at most 1, so its
    sum over all pieces is a bound. One family counts pieces above
    ``capacity - e`` as full and drops those below ``e``; the other rounds down
    to multiples of ``1/k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    total, weight = np.cumsum(counts), np.cumsum(counts * sizes)
    e = np.arange(0, capacity // 2 + 1)
    middle = weight[capacity - e] - np.where(e > 0, weight[np.maximum(e - 1, 0)], 0)
    best = (capacity * (total[-1] - total[capacity - e]) + middle).max()
    bound = -(-int(best) // capacity)
    for k in range(1, 100):
        scaled = (k + 1) * sizes
        whole = scaled % capacity == 0
        # In units of 1 / (capacity * k): exact for multiples, rounded down for the rest.
        value = np.where(whole, sizes * k, scaled // capacity * capacity)
        bound = max(bound, -(-int((value * counts).sum()) // (capacity * k)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: each piece's bin and offset, and the number of bins."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by the room left
    rooms = 0  # bit r is set if a bin has room r
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n = capacity, n, n + 1
        bins[i], offsets[i] = chosen, capacity - room
        room -= size
        if room:
            open_bins[room].append(chosen)
            rooms |= 1 << room
    return bins, offsets, n


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``item, sequence_id, offset`` for each row of ``pieces``.

    ``pieces`` has the unique long ``item`` and ``length`` from 1 to
    ``capacity``. Pieces of one sequence lie one after the other from 0.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "part"):
            lengths = group["length"].to_numpy()
            bins, offsets, n = best_fit(lengths, capacity)
            filled = np.bincount(bins, lengths, n) == capacity
            settled = filled[bins] | (n == fewest_bins(lengths, capacity))
            yield pa.RecordBatch.from_arrays(
                [group["item"].combine_chunks(), pa.array(lengths),
                 pa.array(group["part"].to_numpy() * 2**32 + bins), pa.array(offsets),
                 pa.array(settled)],
                ["item", "length", "sequence_id", "offset", "settled"])

    full = pieces.where(F.col("length") == capacity).select(
        "item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, open_pieces = [full], pieces.where(F.col("length") < capacity).select("item", "length")
    before = first = 0
    for attempt in range(EXCHANGES + 1):
        parts = max(1, -(-open_pieces.count() // PART_PIECES))
        dealt = open_pieces.select("item", "length", (F.pmod(F.xxhash64("item", F.lit(attempt)), F.lit(parts))
                                                      + first).alias("part"))
        found = cut(dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(
            packed, "item long, length long, sequence_id long, offset long, settled boolean"))
        used = found.agg(F.count_distinct("sequence_id")).first()[0]
        if attempt and used >= before:
            break
        if attempt:
            done.pop()
        done += [found.where(state).select("item", "sequence_id", "offset")
                 for state in ("settled", "not settled")]
        open_pieces = found.where("not settled").select("item", "length")
        before = found.where("not settled").agg(F.count_distinct("sequence_id")).first()[0]
        first += parts
        if not before or parts == 1:
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece, start, length, ids`` of each document's ids and ``end_id``.

    Only documents longer than ``capacity`` are cut, into pieces of that length
    and a last one that may be shorter. ``ids`` are unsigned 32-bit numbers. A
    NULL or empty text has ``end_id`` alone.
    """
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, numbers, ids = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                whole = coder.encode(text) + end
                for number, at in enumerate(range(0, len(whole), 4 * capacity)):
                    rows.append(row)
                    numbers.append(number)
                    ids.append(whole[at:at + 4 * capacity])
            numbers = np.array(numbers, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(numbers.astype(np.int32)),
                 pa.array(numbers * capacity), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut_up, f"id {id_type}, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies in sequences of ``capacity`` tokens.

    Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    piece's ids as unsigned 32-bit numbers), ``sequence_id`` and ``offset``. The
    ids themselves are those of ``token_pieces``. Rows that repeat are packed
    each. An empty table gives an empty table.
    """
    pieces = cut(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col)
                 .select(F.monotonically_increasing_id().alias("item"),
                         F.col("id").alias(id_col), "piece", "start", "length",
                         F.crc32("ids").alias("ids_crc32")))
    return pieces.join(pack(pieces, capacity), "item").drop("item")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The stored documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          tokenizer_json("word_bpe_49k.json", tokenizer_dir))
