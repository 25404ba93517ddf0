"""Exactly-once ingest of exported CSV files into a month-partitioned lines table.

The export table is followed as a Structured Streaming file source: every
new Parquet file of exports is read once, each exported CSV file is
de-duplicated on its name (kept in the streaming state), parsed, cleaned and
appended to a Parquet table partitioned by ``invoice_month``.  The file sink
commits each micro-batch in its ``_spark_metadata`` log, and the checkpoint
records source progress, so a stopped or failed run resumes where it left
off without losing or repeating a line; readers of the table see committed
batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.cleaning import add_invoice_month, clean_transactions
from basketlens.plans.batch import fresh_output_dir
from basketlens.sources.csv_text import read_transactions
from basketlens.sources.tables import table_path

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)


def follow_path(path: str) -> str:
    """A glob that a file stream source follows for one file or a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def ingested_lines(exports: DataFrame) -> DataFrame:
    """Cleaned lines with invoice month and source file name, from export rows."""
    raw = read_transactions(exports)
    return add_invoice_month(clean_transactions(raw, keep=("file_name",)))


def ingest_export_files(
    spark: SparkSession,
    exports_path: str,
    table_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every export not loaded before into ``table_dir`` and stop when caught up."""
    reader = spark.readStream.schema(EXPORTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    exports = reader.parquet(follow_path(exports_path)).dropDuplicates(["file_name"])
    query = (
        ingested_lines(exports)
        .writeStream.format("parquet")
        .partitionBy("invoice_month")
        .option("checkpointLocation", checkpoint_location)
        .option("path", table_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed lines of an ingested table, in cleaned-line column order."""
    df = spark.read.parquet(table_dir)
    cols = [
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "country",
        "is_cancelled",
        "revenue",
        "invoice_month",
        "file_name",
    ]
    return df.select(*[F.col(c).cast("date") if c == "invoice_month" else F.col(c) for c in cols])


def export_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports of ``data_dir`` into a fresh table and return its lines."""
    base = fresh_output_dir(spark, "export-ingest")
    ingest_export_files(spark, table_path(data_dir, "invoice_exports"), f"{base}/lines", f"{base}/_checkpoint")
    return read_ingested(spark, f"{base}/lines")
