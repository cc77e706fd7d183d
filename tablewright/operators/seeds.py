"""Seeds: small CSV lookup files loaded into typed tables.

Each file is a table of its own, named after the file. Columns are the
header's names; columns named in the file's type declaration are converted
after trimming (dates written year-month-day, decimals plain), all others
stay text with their spaces. A file loads only when every record closes its
quotes, has the header's field count and converts; otherwise nothing of it
loads and its bad lines are kept with a reason:

- ``open_quote``: a quote does not close on the line;
- ``field_count``: the field count differs from the header's;
- ``bad_value``: a declared field does not convert.
"""

from __future__ import annotations

import logging
import re
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_lines import header_rows, parse_lines
from .materialize import create_table_as, replace_table
from .relations import RelationName, drop_relation

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

TypeSpec = Mapping[str, Mapping[str, str]]

log = logging.getLogger(__name__)


def seed_name(file_name: Column) -> Column:
    """The file's base name without .csv."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def topic(file_name: Column) -> Column:
    """The base name before its last underscore (the whole name when it has none)."""
    name = seed_name(file_name)
    return F.when(name.contains("_"), F.regexp_extract(name, r"^(.*)_[^_]*$", 1)).otherwise(name)


def convert(value: Column, type_name: str) -> Column:
    """A declared field's typed value (NULL when empty or when it does not convert)."""
    text = F.trim(value)
    if type_name == "date":
        return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    if type_name.startswith("decimal"):
        return F.when(text.rlike(PLAIN_DECIMAL_TEXT), text.try_cast(type_name))
    return text.try_cast(type_name)


def converts(value: Column, type_name: str) -> Column:
    """Whether a declared field converts: empty fields (NULL after trimming) always do."""
    text = F.trim(value)
    empty = value.isNull() | (text == "")
    return empty | convert(value, type_name).isNotNull()


def field(name: str) -> Column:
    """The record's value for header column ``name`` (NULL when the header lacks it)."""
    place = F.array_position(F.col("header"), name).cast("int")
    return F.try_element_at(F.col("fields"), F.nullif(place, F.lit(0)))


def _bad_value(types: TypeSpec) -> Column:
    cond = F.lit(False)
    for t, cols in types.items():
        topic_bad = F.lit(False)
        for name, type_name in cols.items():
            topic_bad = topic_bad | ~converts(field(name), type_name)
        cond = F.when(F.col("_topic") == t, topic_bad).otherwise(cond)
    return cond


def checked_lines(lines: DataFrame, types: TypeSpec) -> DataFrame:
    """Every data line with its file's topic, header, fields and reject reason (NULL if fine)."""
    parsed = parse_lines(lines).withColumn("_topic", topic(F.col("file_name")))
    reason = (F.when(~F.col("well_formed"), F.lit("open_quote"))
              .when(F.size("fields") != F.size("header"), F.lit("field_count"))
              .when(_bad_value(types), F.lit("bad_value")))
    return parsed.withColumn("reason", reason)


def rejected_lines(lines: DataFrame, types: TypeSpec) -> DataFrame:
    """file_name, line_no and reason of every malformed data line."""
    return (checked_lines(lines, types).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def file_outcomes(lines: DataFrame, types: TypeSpec) -> DataFrame:
    """One row per file: file_name, seed_name, loaded, n_rows, n_columns, topic, header and
    first_bad_line (the first rejected line, NULL when none)."""
    headers = header_rows(lines)
    per_file = (checked_lines(lines, types)
                .groupBy(F.col("file_name").alias("_f"))
                .agg(F.count(F.lit(1)).alias("_records"),
                     F.count_if(F.col("reason").isNotNull()).alias("_rejects"),
                     F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line")))
    loaded = F.col("header").isNotNull() & (F.coalesce(F.col("_rejects"), F.lit(0)) == 0)
    return (headers.join(per_file, F.col("file_name") == F.col("_f"), "left")
            .select("file_name", seed_name(F.col("file_name")).alias("seed_name"),
                    loaded.alias("loaded"),
                    F.when(loaded, F.coalesce(F.col("_records"), F.lit(0))).otherwise(0)
                    .cast("bigint").alias("n_rows"),
                    F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("n_columns"),
                    topic(F.col("file_name")).alias("topic"), "header", "first_bad_line"))


def loaded_records(lines: DataFrame, types: TypeSpec, topic_name: str,
                   columns: list[str]) -> DataFrame:
    """Typed records of the cleanly loading files of one topic, with file_name and line_no."""
    outcomes = file_outcomes(lines, types).where(F.col("loaded")).select(F.col("file_name").alias("_ok"))
    recs = (checked_lines(lines, types).where(F.col("_topic") == topic_name)
            .join(outcomes, F.col("file_name") == F.col("_ok"), "left_semi"))
    declared = types.get(topic_name, {})
    cols = [(convert(field(c), declared[c]) if c in declared else field(c)).alias(c) for c in columns]
    return recs.select("file_name", F.col("line_no").cast("int").alias("line_no"), *cols)


def table_name(seed: str) -> str:
    """The name that a seed's table has: Spark takes letters, digits and underscores only.

    A name with other characters gets underscores for them and a checksum, which
    keeps it apart from similar ones.
    """
    if re.fullmatch(r"\w+", seed, re.ASCII):
        return seed
    return f"{re.sub(r'\W', '_', seed, flags=re.ASCII)}_{zlib.crc32(seed.encode()):08x}"


def write_seed_tables(spark: SparkSession, lines: DataFrame, types: TypeSpec, schema: str) -> DataFrame:
    """Write one table per cleanly loading file, named after it (see ``table_name``); returns the file outcomes.

    The lines are parsed and checked once into a staging table partitioned by
    file, so each seed table's write reads only its own file's partition. A
    rerun replaces each seed table's rows. The outcomes are small (one row per
    file) and drive the loop on the driver; each table is its own write.
    """
    outcomes = file_outcomes(lines, types)
    files = outcomes.collect()
    staged = RelationName(schema, "tmp__seed_lines")
    drop_relation(spark, staged)
    create_table_as(spark, staged, checked_lines(lines, types).select(
        "fields", "header", "line_no", "file_name"), partition_by=["file_name"])
    try:
        checked = spark.table(staged.quoted)
        for row in files:
            if not row["loaded"]:
                log.warning("seed %s not loaded: first bad line %s", row["file_name"], row["first_bad_line"])
                continue
            declared = types.get(row["topic"], {})
            cols = [(convert(field(c), declared[c]) if c in declared else field(c)).alias(c)
                    for c in row["header"]]
            recs = checked.where(F.col("file_name") == row["file_name"]).select(*cols)
            replace_table(spark, RelationName(schema, table_name(row["seed_name"])), recs)
    finally:
        drop_relation(spark, staged)
    return spark.createDataFrame(files, outcomes.schema).select(
        "file_name", "seed_name", "loaded", "n_rows", "n_columns")


def load_csv(spark: SparkSession, path: str, target: RelationName,
             column_types: Mapping[str, str] | None = None) -> RelationName:
    """Load CSV files with a header row into a typed table; a rerun replaces its rows.

    Fields keep their spaces; quoted fields may span lines. A malformed row
    or a value that does not convert to its declared type fails the load and
    leaves any earlier table as it was.
    """
    raw = (spark.read.option("header", True).option("mode", "FAILFAST")
           .option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    types = {k.lower(): v for k, v in (column_types or {}).items()}
    cols = [F.col(c).cast(types[c.lower()]).alias(c) if c.lower() in types else F.col(c)
            for c in raw.columns]
    return replace_table(spark, target, raw.select(*cols))
