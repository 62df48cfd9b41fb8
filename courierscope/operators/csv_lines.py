"""Parsing exported CSV files that arrive as lines of text.

Each file must start with the export header (a byte-order mark is allowed).
Every other line is split into fields by one regular expression evaluated in
the JVM: a field that starts with a double quote runs to its closing quote,
with a doubled quote standing for one quote; any other field runs to the next
comma and keeps its exact text. Lines that do not split into exactly 20
fields are set aside with a reason instead of failing the job.

Files are checked by joining each line to its file's header verdict, a table
of one row per file. Unless there are very many files, that table is broadcast
and the lines stay where they were read, however many of them one file holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierscope.columns import EXTERNAL_NAMES, ORDER_COLUMNS
from courierscope.functions.text import normalize_missing
from courierscope.operators.history import is_blank
from courierscope.operators.lookups import broadcast_if_small

EXPECTED_HEADER = ",".join(EXTERNAL_NAMES.values())

# One field: quoted (doubled quotes inside), or unquoted up to the next comma,
# or empty. Possessive quantifiers keep long fields from deep backtracking.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
# A whole line, with a comma put in front so every field is ",field".
_VALID_LINE = rf"^(?:,{_FIELD})++$"
# Fields, each match continuing exactly where the previous one ended.
_NEXT_FIELD = rf'\G,("(?:[^"]++|"")*+"|[^,"][^,]*+|)'
# Well-formed fields followed by a quoted field that is never closed. Each field must end at a comma,
# so the possessive repeat can't take the comma before the open quote.
_UNCLOSED = r'^(?:,(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)(?=,|$))*+,"(?:[^"]++|"")*+$'

REASON_BAD_HEADER = "bad_header"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_QUOTE = "bad_quote"


def is_header(line: Column | str) -> Column:
    """True for the header of an order export; it may start with a byte-order mark."""
    return F.coalesce(F.regexp_replace(line, "^\ufeff", "") == F.lit(EXPECTED_HEADER), F.lit(False))


def split_fields(line: Column) -> Column:
    """The line's fields as an array of text (quotes removed), or NULL if it does not parse."""
    prefixed = F.concat(F.lit(","), line)
    raw = F.regexp_extract_all(prefixed, F.lit(_NEXT_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        ).otherwise(f),
    )
    return F.when(prefixed.rlike(_VALID_LINE), unquoted)


def classify_lines(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """Every line with its verdict; ``first_lines`` spares a pass over all lines to find the headers.

    Columns: ``file_name``, ``line_no``, ``line``, ``kind`` (``header``,
    ``blank``, ``order`` or a quarantine reason) and ``fields``.
    """
    verdicts = (
        (lines if first_lines is None else first_lines)
        .filter(F.col("line_no") == 1)
        .select(
            "file_name",
            is_header("line").alias("accepted"),
        )
        .dropDuplicates(["file_name"])
    )
    joined = lines.join(broadcast_if_small(verdicts), "file_name", "left")
    fields = split_fields(F.col("line"))
    prefixed = F.concat(F.lit(","), F.col("line"))
    kind = (
        F.when(~F.coalesce(F.col("accepted"), F.lit(False)), F.lit(REASON_BAD_HEADER))
        .when(F.col("line_no") == 1, F.lit("header"))
        .when(is_blank("line"), F.lit("blank"))
        .when(F.col("fields").isNull() & prefixed.rlike(_UNCLOSED), F.lit(REASON_BAD_QUOTE))
        .when(F.col("fields").isNull(), F.lit(REASON_FIELD_COUNT))
        .when(F.size("fields") != len(ORDER_COLUMNS), F.lit(REASON_FIELD_COUNT))
        .otherwise(F.lit("order"))
    )
    return joined.withColumn("fields", fields).select("file_name", "line_no", "line", kind.alias("kind"), "fields")


def order_rows(classified: DataFrame) -> DataFrame:
    """The parsed orders: ``file_name``, ``line_no`` and the 20 raw text columns, missing tokens as NULL."""
    orders = classified.filter(F.col("kind") == "order")
    return orders.select(
        "file_name",
        "line_no",
        *[normalize_missing(F.get("fields", i)).alias(c) for i, c in enumerate(ORDER_COLUMNS)],
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines set aside: ``file_name``, ``line_no``, ``line``, ``reason``."""
    reasons = [REASON_BAD_HEADER, REASON_FIELD_COUNT, REASON_BAD_QUOTE]
    return classified.filter(F.col("kind").isin(reasons)).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )
