"""Readers for invoice-line tables stored as Parquet.

Every reader names its columns and types explicitly, so a file whose columns
come in another order, or carry extra columns, is still read by name, and a
missing column fails before any work starts.  Tables are read as they are laid
out; ``tasks`` spreads the lines of a badly split one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.schema import FEED_SCHEMA, RAW_COLUMNS, require_columns


#: Session setting for the ``tasks`` of readers that are not given any.
READ_TASKS_KEY = "spark.basketlens.readTasks"


def _spread(df: DataFrame, tasks: int | None) -> DataFrame:
    """Hash ``df`` on the invoice number into ``tasks`` partitions, if given here or by the session.

    A table stored as one large row group is read by a single task; spreading
    its lines lets the parsing that follows use every core, for one shuffle.
    """
    tasks = tasks or int(df.sparkSession.conf.get(READ_TASKS_KEY, "0"))
    return df.repartition(tasks, "InvoiceNo") if tasks else df


def read_raw_lines(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """Raw invoice lines with all eight columns as text, selected by name."""
    df = spark.read.parquet(path)
    require_columns(df, RAW_COLUMNS, where=path)
    return _spread(df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS]), tasks)


def read_typed_lines(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """Typed invoice lines (numbers, timestamps) with the eight columns by name."""
    df = spark.read.parquet(path)
    require_columns(df, RAW_COLUMNS, where=path)
    return _spread(df.select(*RAW_COLUMNS), tasks)


def read_feed(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """All deliveries of the upload feed as a batch table."""
    df = spark.read.parquet(path)
    require_columns(df, [f.name for f in FEED_SCHEMA.fields], where=path)
    return _spread(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields]), tasks)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
