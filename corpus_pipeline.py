"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept. What a stage
returns is stored and read again, so that a later failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.languages import UNDETERMINED, fit_languages, name_languages
from tablewright.llm.packing import pack_documents
from tablewright.llm.repeated_lines import drop_repeated_lines
from tablewright.llm.source_mix import mix_sources
from tablewright.llm.text_duplicates import near_duplicate_texts
from tablewright.llm.tokens import tokenizer_json
from tablewright.session import scratch_dir
from tablewright.sources.tables import read_table

#: A text of which its best language explains less than this is no prose.
LEAST_EXPLAINED = 0.2


#: The columns that the stages work with.
WORKED_ON = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all further columns renamed, as a stage may use their names itself."""
    return docs.toDF(*(c if c in WORKED_ON else f"further_{i}" for i, c in enumerate(docs.columns)))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a number of their own: ids may repeat or be missing.

    The numbers depend on how the files are split, which may change from one read
    to the next, so they are stored with the rows.
    """
    path = scratch_dir(spark, "numbered")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, missing texts and those in no known language.

    Without any labelled document no language is known, and all texts with
    letters stay.
    """
    rows = _apart(docs)
    model = fit_languages(rows)
    named = name_languages(rows, model)
    known = F.col("score") >= LEAST_EXPLAINED if model.languages else F.col("text").rlike(r"\p{L}")
    return named.where(known & ((F.col("lang_pred") != UNDETERMINED) | F.lit(not model.languages))) \
        .select(rows.columns).toDF(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines of 20 characters or more that three or more documents share,
    but for one document. ``n_chars`` follows the text."""
    rows = _apart(docs)
    return (drop_repeated_lines(rows).withColumn("n_chars", F.length("text").cast("long"))
            .select(rows.columns).toDF(*docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicate texts."""
    rows = _numbered(spark, _apart(docs))
    kept = near_duplicate_texts(rows, "row_number").where("kept").select("row_number")
    return rows.join(kept, "row_number", "left_semi").drop("row_number").toDF(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 1, 2, 3 in turn.

    Texts without words add nothing to a source and are left out.
    """
    rows = _numbered(spark, _apart(docs))
    taken = mix_sources(rows, "row_number").where("taken > 0").select("row_number", "copies")
    return (rows.join(taken, "row_number")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .drop("row_number", "copies", "copy").toDF(*docs.columns))


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("language", in_a_language),
    ("shared lines", without_shared_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_by_source),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
