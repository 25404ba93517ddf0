"""Parse exported CSV files held as text in a table (one row per file).

Each file is split into records and fields by regular expressions that run
inside the JVM, so no row passes through Python:

* a record is a run of fields separated by commas, where a field is either
  quoted (commas, quotes doubled as ``""`` and line breaks allowed inside) or
  unquoted; a quote opens a quoted field only as its first character, so one
  inside a text (``7" frame``) is kept as it is; LF and CR LF both end a record, blank lines are skipped;
* the first record is the header, and the eight invoice columns are found by
  header name in any order; other columns are ignored;
* quoted fields are unquoted and doubled quotes undone; nothing is trimmed;
* values equal to a missing-value token become null.

Possessive quantifiers keep the regular expressions from backtracking, so
long quoted fields parse in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import null_if_missing
from basketlens.schema import RAW_COLUMNS

_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf'(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+)'
_RECORD = rf'{_CELL}(?:,{_CELL})*+'
_FIELD = rf',({_QUOTED}[^,]*+|[^,]*+)'
# A quoted field: what the quotes hold, and any text after the closing one.
_PARTS = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'


def split_records(content: Column) -> Column:
    """Array of the non-blank records of a CSV text, line breaks in quotes kept."""
    return F.filter(F.regexp_extract_all(content, F.lit(_RECORD), 0), lambda r: r != "")


def split_fields(record: Column) -> Column:
    """Array of the unquoted fields of one CSV record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(raw, unquote)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undo doubled quotes."""
    inner = F.regexp_replace(F.regexp_extract(field, _PARTS, 1), '""', '"')
    return F.when(field.startswith('"') & field.rlike(_PARTS), F.concat(inner, F.regexp_extract(field, _PARTS, 2))).otherwise(field)


def _missing_check(header: Column, file_name: Column) -> Column:
    """Error naming the required columns a file's header lacks, else true."""
    missing = F.filter(F.array(*[F.lit(c) for c in RAW_COLUMNS]), lambda c: ~F.array_contains(header, c))
    message = F.concat(
        F.lit("missing required column(s) "), F.array_join(missing, ", "), F.lit(" in "), file_name
    )
    return F.when(F.size(missing) > 0, F.raise_error(message)).otherwise(F.lit(True))


def parsed_files(exports: DataFrame, content: str = "content", file_name: str = "file_name") -> DataFrame:
    """Per file: its header fields and its data records (still as text)."""
    records = split_records(F.col(content))
    # A file without any record has an empty header, which lacks every column.
    first = F.coalesce(split_fields(F.try_element_at(records, F.lit(1))), F.array().cast("array<string>"))
    header = F.when(F.col(content).isNotNull(), first)
    body = F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))
    return exports.select(
        F.col(file_name).alias("file_name"),
        header.alias("header"),
        F.when(_missing_check(header, F.col(file_name)), body).alias("records"),
    )


def read_transactions(exports: DataFrame, content: str = "content", file_name: str = "file_name") -> DataFrame:
    """Raw invoice lines of every exported file: ``file_name`` and the eight text columns.

    Fails, naming the column and the file, when a header lacks a required column.
    """
    files = parsed_files(exports, content, file_name)
    lines = files.select("file_name", "header", F.explode("records").alias("record"))
    fields = lines.select("file_name", "header", split_fields(F.col("record")).alias("fields"))

    def value(name: str) -> Column:
        position = F.array_position(F.col("header"), name).cast("int")
        return null_if_missing(F.try_element_at(F.col("fields"), position))

    return fields.select("file_name", *[value(c).alias(c) for c in RAW_COLUMNS])
