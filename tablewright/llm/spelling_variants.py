"""Words that differ by one character, and the common word each rare one stands for.

The end of each word is marked, and the marked word is turned round so that each
place comes last once. Left out there, a character that was replaced or
inserted leaves what the other word has too: words that agree in all the rest
lie side by side once the turned words are sorted. No word is compared with
words that don't.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import cut

#: Marks the end of a word while it is turned.
END = "\0"

LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def runs_of_letters(text: str, shortest: int = 1) -> Column:
    """All unbroken runs of at least ``shortest`` Latin letters, with A-Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, CAPITALS, CAPITALS.lower()))


def turned(words: DataFrame) -> DataFrame:
    """``turn`` and ``member`` for each turn of the words (``word, n``).

    Each word comes once with every turn of itself (``whole``), and once with
    every character left out. ``first`` tells whether that character differs
    from the one before it: leaving out any of several equal ones in a row gives
    the same word, and only the first of them counts.
    """
    def member(i: Column, whole: bool) -> Column:
        place = F.substring("word", i, F.lit(1))
        return F.struct(
            F.concat(F.substring("word", i if whole else i + 1, F.length("word")), F.lit(END),
                     F.substring("word", F.lit(1), i - 1)).alias("turn"),
            F.struct((-F.col("n")).alias("rank"), "word", F.lit(whole).alias("whole"),
                     F.lit(whole) | (i == 1) | (place != F.substring("word", i - 1, F.lit(1))))
            .cast("struct<rank: long, word: string, whole: boolean, first: boolean>").alias("member"))

    size = F.length("word")
    turns = F.concat(F.transform(F.sequence(F.lit(1), size + 1), lambda i: member(i, True)),
                     F.transform(F.sequence(F.lit(1), size), lambda i: member(i, False)))
    return words.select(F.explode(turns).alias("t")).select("t.*")


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near`` and ``nearest``, the most frequent near word, for words that have any.

    Words with the same turn differ in one character there, so there are never
    more of them than different characters. Each gets one row that sums up the others.
    """
    groups = (turned(words).groupBy("turn").agg(F.sort_array(F.collect_list("member")).alias("members"))
              .where(F.size("members") > 1))

    def near(member: Column) -> Column:
        return F.filter("members", lambda other: (other["word"] != member["word"])
                        & F.when(member["whole"], other["first"])
                        .when(other["whole"], member["first"]).otherwise(True))

    each = (groups.select(F.explode(F.transform("members", lambda m: F.struct(
                m["word"].alias("word"), near(m).alias("near")))).alias("m"))
            .where(F.size("m.near") > 0))
    best = F.col("m.near")[0]
    return each.groupBy("m.word").agg(F.sum(F.size("m.near")).alias("n_near"),
                                      F.min(F.struct(best["rank"].alias("rank"), best["word"].alias("word")))
                                      .alias("nearest"))


def spelling_variants(occurrences: DataFrame, word_col: str = "word", shortest: int = 7,
                      fewest: int = 2, ratio: int = 10) -> DataFrame:
    """The words of a text collection with their near words and the form each stands for.

    ``occurrences`` has one row per occurrence of a word. Words of at least
    ``shortest`` characters that occur ``fewest`` times take part. Two are near if
    one inserted, deleted or replaced character makes one the other.

    Returns ``word``; ``n``, its occurrences; ``n_near``, its near words; ``form``,
    the most frequent of them (ties to the smallest by code point) if it occurs at
    least ``ratio`` times as often, with ``form_n``; and ``root``, the last word on
    the way from form to form, the word itself if it has none. NULLs and words with a
    zero character are left out. Other columns don't matter.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    word = F.col(word_col)
    words = cut(occurrences.select(word.alias("word"))
                .where((F.length(word) >= max(shortest, 1)) & ~F.contains(word, F.lit(END)))
                .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest))
    found = neighbours(words).withColumnRenamed("word", "near_word")
    is_form = -F.col("nearest.rank") >= ratio * F.col("n")
    named = cut(words.join(found, F.col("word") == F.col("near_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("nearest.word")).alias("form"),
        F.when(is_form, -F.col("nearest.rank")).alias("form_n")))

    # Each step multiplies the count by ratio or more; each pass doubles the steps made.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = named.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(int(math.log(most, ratio)).bit_length()):
        roots = cut(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = (roots.join(further, "root", "left")
                 .select("word", F.coalesce("further", "root").alias("root")))
    return (named.join(roots, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
