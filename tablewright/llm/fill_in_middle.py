"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into units, runs of letters or single other characters, and
split between two of them at two places drawn from its id. The three pieces are
put in another order with a marker before each, or the text stays plain.

A whole batch goes through Arrow's compute functions: its units become one flat
array with the row and place of each; the units of one piece are filtered out,
gathered into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"

#: A unit in UTF-8: letters A-Z, or one character of one or more bytes.
UNIT = rb"[A-Za-z]+|[\x00-\x7F]|[\xC2-\xF4][\x80-\xBF]+"
#: Ends each unit while a text is split; no UTF-8 text has this byte.
END = b"\xff"
#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

LAYOUT = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about SLICE_BYTES; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def rearranged(batch: pa.RecordBatch, plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    """The rows of LAYOUT for a batch of ``doc_id, text, draws``."""
    text = pc.fill_null(batch["text"].cast(pa.large_string()), "")
    marked = pc.replace_substring_regex(text.cast(pa.large_binary()), UNIT, b"\\0" + END)
    lists = pc.split_pattern(marked, END)
    # What follows the last end is one more, empty unit; it changes no piece.
    n = pc.subtract(pc.list_value_length(lists), 1).to_numpy().astype(np.int64)
    flat, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    starts = np.concatenate([[0], np.cumsum(n + 1)])
    place = np.arange(len(row)) - starts[row]

    drawn = np.asarray(batch["draws"].flatten()).reshape(-1, 4)
    cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    role = (place >= cuts[row, 0]).astype(np.int8) + (place >= cuts[row, 1])

    def piece(wanted: int) -> pa.Array:
        chosen = role == wanted
        ends = np.concatenate([[0], np.cumsum(np.bincount(row[chosen], minlength=len(n)))])
        units = pa.LargeListArray.from_arrays(pa.array(ends), flat.filter(pa.array(chosen)))
        return pc.binary_join(units, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())

    prefix, middle, suffix = (piece(i) for i in range(3))
    plain = pc.or_(pc.match_substring_regex(text, MARKERS),
                   pa.array((n == 0) | (drawn[:, 2] % 100 >= 100 - plain_percent)))
    suffix_first = pa.array(drawn[:, 3] % 100 < suffix_first_percent)

    def joined(*pieces: str | pa.Array) -> pa.Array:
        wide = [pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in pieces]
        return pc.binary_join_element_wise(*wide, pa.scalar("", pa.large_string()))

    output = pc.if_else(suffix_first, joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                        joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    none = pa.scalar(None, pa.int64())
    return pa.RecordBatch.from_arrays([
        batch["doc_id"], pa.array(n), pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        pc.if_else(plain, none, pc.utf8_length(prefix)), pc.if_else(plain, none, pc.utf8_length(middle)),
        pc.if_else(plain, text, output).cast(pa.string())], LAYOUT.replace(",", "").split()[::2])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each text with its middle moved to the end, one row per row of ``docs``.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``. ``form`` says how the pieces lie: ``psm`` for prefix, suffix,
    middle; ``spm`` for suffix, prefix, middle; ``plain`` for the text itself, whose
    piece lengths are NULL. Plain are ``plain_percent`` of the texts and all that
    are empty or contain a marker; of the others ``suffix_first_percent`` are spm.

    A NULL text counts as empty. The draw depends on the id and the seed, so
    repeated rows give repeated results; a NULL id draws like an empty one. Other
    columns of ``docs`` don't matter and are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       draws(F.col(id_col), seed).alias("draws"))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield rearranged(part, plain_percent, suffix_first_percent)

    return rows.mapInArrow(transform, LAYOUT)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    pieces = F.split(output, MARKERS, -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = output
    for name, places in order.items():
        text = F.when(form == name, F.concat(*[F.get(pieces, F.lit(i)) for i in places])).otherwise(text)
    return text


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged, with checksums of the outputs and of the texts rebuilt from them."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
