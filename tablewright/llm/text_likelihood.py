"""How likely a text is under a subword lattice.

The vocabulary of an existing tokenizer gives the pieces. A word's probability
sums over all ways to spell it with pieces, each way being the product of its
pieces' scores. The scores are fitted on the words of the corpus. A word that
the corpus holds is one more arc across its lattice, scored by its count.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.arrow_groups import gathered
from tablewright.llm.components import cut
from tablewright.llm.text_bytes import _lower, mixed, text_slices, words
from tablewright.llm.tokens import tokenizer_json
from tablewright.sources.tables import read_table

#: Rounds of fitting the piece scores, and the count that each piece starts with.
FITTING_ROUNDS, PIECE_PRIOR = 2, 0.01
#: What a known word's count gives up to spellings of unknown words.
DISCOUNT = 0.6
#: Words that make up at least one in so many tokens are looked up in memory;
#: there can't be more of them than this number.
FREQUENT = 50_000
#: Words whose lattices are worked on at a time.
WORDS_AT_ONCE = 200_000
END = 0x20  # ends a word in a lattice; no word holds it


def vocabulary(tokenizer: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer as bytes, END after those that end a word."""
    model = json.loads(tokenizer)["model"]
    # Byte-level files write a printable byte as itself and the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    suffix = model.get("end_of_word_suffix") or ""
    pieces = []
    for piece in model["vocab"]:
        ends = bool(suffix) and piece.endswith(suffix)
        text = piece[:-len(suffix)] if ends else piece
        pieces.append(bytes(byte_of[c] for c in text) + bytes([END] * ends))
    return pieces


class Lattice:
    """Finds the pieces that start at each place of many words of one length."""

    def __init__(self, pieces: list[bytes]):
        numbers = {piece: i for i, piece in enumerate(pieces)}
        prefixes = sorted({piece[:n] for piece in pieces for n in range(1, len(piece) + 1)})
        codes = np.array([self._code(p) for p in prefixes], np.uint64)
        order = np.argsort(codes)
        self.codes = codes[order]
        self.piece = np.array([numbers.get(p, -1) for p in prefixes], np.int64)[order]

    @staticmethod
    def _code(text: bytes) -> int:
        code = 0
        for byte in text:
            code = (code * 0x9E3779B97F4A7C15 + byte + 1) % 2**64
        return code

    def arcs(self, text: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, stop, rows, pieces) for the rows of ``text`` with a piece there."""
        found = []
        for start in range(text.shape[1]):
            rows, codes = np.arange(len(text)), np.zeros(len(text), np.uint64)
            for stop in range(start, text.shape[1]):
                codes = codes * np.uint64(0x9E3779B97F4A7C15) + text[rows, stop] + np.uint64(1)
                at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
                known = self.codes[at] == codes
                rows, codes, at = rows[known], codes[known], at[known]
                if not len(rows):
                    break
                whole = self.piece[at] >= 0
                if whole.any():
                    found.append((start, stop + 1, rows[whole], self.piece[at[whole]]))
        return found


@cache
def lattice(tokenizer: str) -> Lattice:
    """One lattice for all tasks that a Python worker runs."""
    return Lattice(vocabulary(tokenizer))


def by_length(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and characters, with END, of words of one length at a time."""
    sizes = np.array([len(x) for x in texts])
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        data = b"".join(texts[i] + bytes([END]) for i in rows)
        yield rows, np.frombuffer(data, np.uint8).reshape(len(rows), -1)


def forward(arcs: list, scores: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Log probability of reaching each place of each word; the last is the word's."""
    reached = np.full((shape[0], shape[1] + 1), -np.inf)
    reached[:, 0] = 0
    for start, stop, rows, pieces in arcs:
        reached[rows, stop] = np.logaddexp(reached[rows, stop], reached[rows, start] + scores[pieces])
    return reached


def piece_uses(texts: list[bytes], grid: Lattice, scores: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all spellings of the words."""
    uses = np.zeros(len(scores))
    for _, text in by_length(texts):
        arcs = grid.arcs(text)
        reached = forward(arcs, scores, text.shape)
        onward = np.full(reached.shape, -np.inf)
        onward[:, -1] = -reached[:, -1]
        for start, stop, rows, pieces in reversed(arcs):
            through = scores[pieces] + onward[rows, stop]
            onward[rows, start] = np.logaddexp(onward[rows, start], through)
            uses += np.bincount(pieces, np.exp(reached[rows, start] + through), len(uses))
    return uses


def fit_pieces(known: DataFrame, tokenizer: str) -> np.ndarray:
    """Log scores of the vocabulary's pieces, fitted on the column ``word``.

    Each different word counts once: the scores serve for words not seen yet.
    One number for each piece comes to the driver in a round.
    """
    n = len(vocabulary(tokenizer))
    scores = np.full(n, -math.log(n))
    for _ in range(FITTING_ROUNDS):
        shared = known.sparkSession.sparkContext.broadcast(scores)

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(n)
            for batch in gathered(batches, WORDS_AT_ONCE):
                uses += piece_uses(batch["word"].to_pylist(), lattice(tokenizer), shared.value)
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

        found = (known.select("word").mapInArrow(expected, "piece long, uses double")
                 .groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow())
        uses = np.full(n, PIECE_PRIOR)
        uses[found["piece"].to_numpy()] += found["uses"].to_numpy()
        scores = np.log(uses / uses.sum())
    return scores


def count_words(docs: DataFrame) -> DataFrame:
    """``code, word, n, total`` of each different word: its hash, its bytes, and how
    often it occurs in the rows with ``learn`` and in all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            codes, texts, numbers = [], [], []
            for row, data, ends in text_slices(batch["text"]):
                starts, stops, hashes, first = words(data, ends)
                taught = np.repeat(learn[row:row + len(ends) - 1], np.diff(first))
                code, at, back, total = np.unique(hashes, True, True, True)
                lower = _lower[data].tobytes()
                codes.append(code)
                texts += [lower[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist())]
                numbers.append(np.stack([np.bincount(back, taught, len(code)), total]))
            if not texts:
                continue
            code, at, back = np.unique(np.concatenate(codes), True, True)
            n, total = (np.bincount(back, x, len(code)).astype(np.int64) for x in np.concatenate(numbers, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.view(np.int64)), pa.array([texts[i] for i in at.tolist()], pa.binary()),
                 pa.array(n), pa.array(total)], ["code", "word", "n", "total"])

    return (docs.select("text", "learn").mapInArrow(count, "code long, word binary, n long, total long")
            .groupBy("code", "word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))


def text_likelihood(docs: DataFrame, learn: Column, tokenizer: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learnt from the rows where ``learn`` holds.

    A text is its words between ASCII white space, with A-Z lower-cased, and an
    end. Returns one row for each row of ``docs``: the id, ``learnt``,
    ``n_tokens``, ``n_known`` (tokens that the learning rows hold too),
    ``train_tokens`` (of the learning rows), ``base_score`` (each token by its
    count, with one added for every token and one for all unseen ones) and
    ``score``. A NULL or empty text has its end alone. Without rows to learn
    from, all pieces weigh the same. An empty table gives an empty table.

    Words are told apart by a 64-bit hash where documents meet their scores.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    counted = cut(count_words(docs))
    known = counted.where("n > 0")
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
                         F.coalesce(F.sum("total"), F.lit(0))).first()
    ends = docs.where("learn").count()
    learnt, different, all_words = totals
    tokens = learnt + ends
    base = math.log10(tokens + different + (ends > 0) + 1)
    end = (ends + 1) / (tokens + 2)
    pieces = fit_pieces(known, tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    unknown = math.log(DISCOUNT * different / learnt) if learnt else 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = lattice(tokenizer)
        for batch in gathered(batches, WORDS_AT_ONCE):
            spelled = np.empty(batch.num_rows)
            for rows, text in by_length(batch["word"].to_pylist()):
                spelled[rows] = forward(grid.arcs(text), shared.value, text.shape)[:, -1]
            n = batch["n"].to_numpy()
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(n - DISCOUNT, 0) / max(learnt, 1))
            chance = np.logaddexp(whole, unknown + spelled) / math.log(10) + math.log10(1 - end)
            yield pa.RecordBatch.from_arrays(
                [batch["code"], batch["total"], pa.array((n > 0).astype(np.int64)),
                 pa.array(np.log10(n + 1)), pa.array(chance)], ["code", "total", "known", "base", "score"])

    scored = cut(counted.mapInArrow(score, "code long, total long, known long, base double, score double"))
    frequent = (scored.where(F.col("total") * FREQUENT >= all_words)
                .select("code", "known", "base", "score").orderBy("code").toArrow())
    table = {name: frequent[name].to_numpy() for name in frequent.column_names}
    looked_up = docs.sparkSession.sparkContext.broadcast(table)

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = looked_up.value
        names = ["known", "base", "score"]
        for batch in batches:
            for row, data, ends in text_slices(batch["text"]):
                _, _, hashes, first = words(data, ends)
                rows, hashes = np.repeat(np.arange(len(ends) - 1), np.diff(first)), hashes.view(np.int64)
                at = np.minimum(np.searchsorted(often["code"], hashes), max(0, len(often["code"]) - 1))
                is_often = often["code"][at] == hashes if len(often["code"]) else np.zeros(len(at), bool)
                sums = [np.bincount(rows[is_often], often[c][at[is_often]], len(ends) - 1) for c in names]
                order = np.lexsort((hashes[~is_often], rows[~is_often]))
                rare, of = hashes[~is_often][order], rows[~is_often][order]
                new = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (of[1:] != of[:-1])])[:len(of)])
                times = np.diff(np.append(new, len(of)))
                # A text's own row has its sums and, standing for no word, counts 0 times.
                own = np.arange(len(ends) - 1)
                of = np.concatenate([own, of[new]])
                ids = batch["row"].to_numpy()[row:row + len(own)]
                none = np.zeros(len(new))
                mine = pa.array(np.concatenate([own + row, none]), pa.int64(), mask=np.arange(len(of)) >= len(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[of]), pa.array(np.concatenate([mixed(ids.astype(np.uint64)).view(np.int64), rare[new]])),
                     pa.array(np.concatenate([np.zeros(len(own), np.int64), times])),
                     pa.array(np.concatenate([np.diff(first), none]).astype(np.int64)),
                     *(pa.array(np.concatenate([x, none])) for x in sums),
                     batch["id"].take(mine), batch["learn"].take(mine)],
                    ["row", "code", "times", "n_words", "known0", "base0", "score0", "id", "learn"])

    rows = docs.mapInArrow(
        per_document, "row long, code long, times long, n_words long, known0 double, base0 double, "
                      f"score0 double, id {docs.schema['id'].dataType.simpleString()}, learn boolean")
    rare = scored.where(F.col("total") * FREQUENT < all_words).select("code", "known", "base", "score")

    def total(name: str) -> Column:
        return F.sum(F.col(f"{name}0") + F.col("times") * F.coalesce(F.col(name), F.lit(0))).alias(name)

    sums = (rows.join(rare.hint("shuffle_hash"), "code", "left").groupBy("row")
            .agg(F.sum("n_words").alias("n_words"), total("known"), total("base"), total("score"),
                 *(F.first(c, ignorenulls=True).alias(c) for c in ("id", "learn"))))
    return (sums
            .select(F.col("id").alias(id_col), F.col("learn").alias("learnt"),
                    (F.col("n_words") + 1).alias("n_tokens"),
                    (F.round("known").cast("long") + int(ends > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + math.log10(ends + 1) - (F.col("n_words") + 1) * base).alias("base_score"),
                    (F.col("score") + math.log10(end)).alias("score")))


def document_likelihood(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all stored documents, learnt from six sevenths of them by a checksum of the id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    scored = text_likelihood(read_table(spark, data_dir, "documents"), checksum % 7 != 2,
                             tokenizer_json("word_bpe_49k.json", tokenizer_dir))
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
