"""Naming the language of a text with language-bitmask n-gram filters.

One Bloom filter holds the n-grams of all languages: each slot is a mask with
one bit for each language, so that a lookup returns all languages that hold an
n-gram. Counting the bits over a text, less the hits expected by chance, tells
how much of the text each language explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text_bytes import mixed, text_slices
from tablewright.sources.tables import read_table

UNDETERMINED = "und"
#: Bytes of an n-gram, slots of the filter and slots looked up for an n-gram.
GRAM_BYTES, SLOTS, LOOKUPS = 5, 1 << 20, 2
#: Documents of each language that the filter is fitted on, about; more are not read.
TRAINING_DOCUMENTS = 2000
#: An n-gram enters a language's filter if it makes up this share of its n-grams ...
LEAST_RATE = 2e-6
#: ... and this share of the n-gram's rates in all languages, which leaves out strays.
LEAST_SHARE = 0.1

_letters = np.arange(256, dtype=np.uint8)
_letters[[b for b in range(128) if not chr(b).isalpha()]] = 32


class LanguageFilter(NamedTuple):
    languages: list[str]
    slots: np.ndarray           # SLOTS rows of 64-bit masks, one column for each 64 languages
    by_chance: np.ndarray       # each language's share of hits among n-grams it doesn't hold


def grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of texts: its first row, hashed n-grams, and their ends by text.

    Letters are lower-cased; ASCII characters other than letters count as
    spaces, and each text has spaces around it.
    """
    texts = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    space, nothing = (pa.scalar(x, pa.large_string()) for x in ("  ", ""))
    texts = pc.binary_join_element_wise(space, texts, space, nothing)
    for row, data, ends in text_slices(texts):
        letters = _letters[data]
        # Every text has more than GRAM_BYTES - 1 bytes unless it is empty.
        codes = np.zeros(max(0, len(letters) - GRAM_BYTES + 1), np.uint64)
        for i in range(GRAM_BYTES):
            codes = (codes << np.uint64(8)) | letters[i:i + len(codes)]
        inside = np.ones(len(codes), bool)
        for back in range(1, GRAM_BYTES):
            cut = ends[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(codes))]] = False
        inside &= codes != 0x2020202020
        counts = np.concatenate([[0], np.cumsum(inside)])
        yield row, mixed(codes[inside]), counts[np.minimum(ends, len(codes))]


def slots_of(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(20 * i)) % np.uint64(SLOTS)).astype(np.int64)
            for i in range(LOOKUPS)]


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id") -> LanguageFilter:
    """The n-gram filter of all languages that label a row of ``labelled``.

    Reads about TRAINING_DOCUMENTS texts of each language, chosen by a hash of
    the id. What comes to the driver is the number of documents by language and
    the filter, which has SLOTS masks at most.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    masks = (len(languages) + 63) // 64
    if not languages:
        return LanguageFilter([], np.zeros((SLOTS, 0), np.uint64), np.zeros(0))
    numbers = {name: i for i, name in enumerate(languages)}
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in
                                        (name, min(1.0, TRAINING_DOCUMENTS / sizes[name]))]),
                         F.col(lang_col))
    chosen = labelled.where(F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([numbers[x] for x in batch["lang"].to_pylist()])
            for row, hashes, ends in grams(batch["text"]):
                of = np.repeat(langs[row:row + len(ends) - 1], np.diff(ends))
                for lang in np.unique(of).tolist():
                    found, n = np.unique(hashes[of == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), lang, np.int32)),
                         pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))],
                        ["lang", "gram", "n"])

    counted = (chosen.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
               .mapInArrow(count, "lang int, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist())
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counted.join(F.broadcast(total), "lang").withColumn("rate", F.col("n") / F.col("total"))
    everywhere = rates.groupBy("gram").agg(F.collect_list(F.struct("lang", "rate")).alias("in"),
                                           F.sum("rate").alias("sum"))
    held = (everywhere.select("gram", "sum", F.explode("in").alias("at"))
            .where((F.col("at.rate") >= LEAST_RATE) & (F.col("at.rate") >= F.col("sum") * LEAST_SHARE))
            .select("gram", F.col("at.lang").alias("lang")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch["lang"].to_numpy()
            bit = (np.uint64(1) << (lang % 64).astype(np.uint64)).view(np.int64)
            for slot in slots_of(batch["gram"].to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(lang // 64), pa.array(bit)],
                                                 ["slot", "word", "mask"])

    filled = (held.mapInArrow(place, "slot long, word int, mask long")
              .groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toArrow())
    counted.unpersist()
    slots = np.zeros((SLOTS, masks), np.uint64)
    slots[filled["slot"].to_numpy(), filled["word"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    fill = [(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.array(fill) ** LOOKUPS)


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def name_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, in place of columns of these names.

    ``lang_pred`` is the language that explains most n-grams of the whole text
    (of equals, the one with more labelled documents) and ``score`` the share it
    explains. A text that is NULL, empty or without letters gets UNDETERMINED
    and 0; so does every text if the model has no language.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    position = docs.columns.index(text_col)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, slots, by_chance = shared.value
        for batch in batches:
            known = np.zeros((batch.num_rows, len(languages)))
            for row, hashes, ends in grams(batch.column(position)):
                mask = None
                for at in slots_of(hashes):
                    mask = slots[at] if mask is None else mask & slots[at]
                sizes = np.maximum(np.diff(ends), 1)
                for i in range(len(languages)):
                    hit = (mask[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
                    sums = np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])
                    share = np.diff(sums[ends]) / sizes
                    known[row:row + len(sizes), i] = (share - by_chance[i]) / (1 - by_chance[i])
            best = known.argmax(1) if languages else np.zeros(batch.num_rows, int)
            score = known.max(1, initial=0).clip(0, 1)
            names = pa.array([*languages, UNDETERMINED]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pc.if_else(batch.column(batch.num_columns - 1), names, UNDETERMINED),
                 pc.if_else(batch.column(batch.num_columns - 1), pa.array(score), 0.0)],
                [*(f"c{i}" for i in range(batch.num_columns - 1)), "lang_pred", "score"])

    fields = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema))
    named = (docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)),
                         has_letter(f"`{text_col}`").alias("letters"))
             .mapInArrow(name, f"{fields}, lang_pred string, score double"))
    return named.toDF(*docs.columns, "lang_pred", "score")


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the documents, by a checksum of the id, that no filter is fitted on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document, fitted on four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    named = name_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return named.drop("text")
