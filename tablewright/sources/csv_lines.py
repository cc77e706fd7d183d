"""CSV files held as line tables: one row per physical line (file_name, line_no, line).

Parsing rules:

- per line, one trailing carriage return is dropped, and a byte-order mark
  opening line 1; lines then empty are skipped;
- line 1 is the header; each other line is one record;
- fields split at commas and may be double-quoted, a doubled quote standing
  for one quote; quotes never span lines. A field that opens a quote without
  closing it (or has text after its closing quote) makes the line malformed;
- empty fields are NULL; quoted text has its quotes removed.

All of it runs in the JVM with regular expressions and higher-order
functions: the line table is distributed like any other, and files are
grouped only to share their header (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted field: a quote, then non-quotes or doubled quotes, then a quote.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
# An unquoted field: anything up to the next comma, not starting with a quote.
PLAIN_FIELD = r'(?!")[^,]*+'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
# A whole well-formed line: fields separated by commas.
WELL_FORMED_LINE = f"^{FIELD}(?:,{FIELD})*+\\z"
# One field after its leading comma (the line is read with a comma in front).
FIELD_AFTER_COMMA = f",({FIELD})"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark opening line 1."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """The fields of a well-formed line, unquoted; empty fields become NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)

    def unquote(f: Column) -> Column:
        inner = F.when(f.startswith('"'),
                       F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')))
        value = F.coalesce(inner, f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines: file_name, line_no, well_formed, fields (array) and header fields.

    Empty lines are dropped. Each data line carries its file's header fields,
    joined from the one header row per file.
    """
    cleaned = (lines.select("file_name", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("text"))
               .where(F.col("text") != "")
               .withColumn("well_formed", F.col("text").rlike(WELL_FORMED_LINE))
               .withColumn("fields", F.when(F.col("well_formed"), split_fields(F.col("text")))))
    headers = (cleaned.where(F.col("line_no") == 1)
               .select(F.col("file_name").alias("_hf"), F.col("fields").alias("header"),
                       F.col("well_formed").alias("header_ok")))
    return (cleaned.where(F.col("line_no") > 1)
            .join(headers, F.col("file_name") == F.col("_hf"), "left")
            .drop("_hf"))


def header_rows(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, header fields."""
    cleaned = lines.select("file_name", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("text"))
    return (cleaned.where(F.col("line_no") == 1)
            .select("file_name", F.when(F.col("text").rlike(WELL_FORMED_LINE),
                                        split_fields(F.col("text"))).alias("header")))
