"""Read CSV files of invoice lines, whatever the order of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.text import null_if_missing
from basketlens.schema import RAW_COLUMNS, require_columns
from basketlens.sources.csv_text import read_transactions


def read_csv_lines(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Raw invoice lines of a CSV file or a folder of them, all eight columns as text.

    Columns are found by name in each file's header, so files may order them
    differently and have others besides; a file without one of the eight
    fails with its name.

    With ``multi_line``, fields may hold quoted line breaks; each file is read
    and its header found within one task, which suits many files of up to some
    hundred megabytes.  Otherwise large files are split across tasks, for one
    small read of each file's header beforehand.
    """
    if multi_line:
        files = spark.read.text(path, wholetext=True).select("_metadata.file_path", "value")
        return read_transactions(files, "value", "file_path").select(*RAW_COLUMNS)
    reader = spark.read.options(header=True, quote='"', escape='"')
    names = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for name in names:
        by_header.setdefault(tuple(reader.csv(name).columns), []).append(name)
    parts = []
    for header, files in by_header.items():
        lines = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(files)
        require_columns(lines, RAW_COLUMNS, where=files[0])
        parts.append(lines.select(*[null_if_missing(F.col(f"`{c}`")).alias(c) for c in RAW_COLUMNS]))
    if not parts:
        raise FileNotFoundError(f"no CSV file in {path}")
    return reduce(DataFrame.unionByName, parts)
