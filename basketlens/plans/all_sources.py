"""One history per customer from every form in which a shop's lines arrive.

Lines come as text, as a typed extract, as exported CSV files and through the
delivery feed.  Each form has its own way in; from there on they are one table,
so a customer who appears in several forms is analysed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans import ingest, jobs
from basketlens.plans.batch import fresh_output_dir, write_analyses
from basketlens.schema import CLEAN_COLUMNS
from basketlens.streaming import feed


def combined_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """Cleaned lines of all ``sources`` in one table, each with the name of its ``source``.

    Equal lines stay apart, within a source and across sources.
    """
    named = [lines.select(*CLEAN_COLUMNS, F.lit(name).alias("source")) for name, lines in sources.items()]
    return reduce(DataFrame.unionByName, named)


def run_all_sources(sources: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write the combined lines and every analysis of them; returns the customers' segments.

    ``source_count`` tells how many sources have lines of the customer.
    """
    out = output_dir.rstrip("/")
    write_analyses(combined_lines(sources), out)
    spark = next(iter(sources.values())).sparkSession
    seen = spark.read.parquet(f"{out}/cleaned_lines").groupBy("customer_id").agg(F.count_distinct("source").cast("int").alias("source_count"))
    return spark.read.parquet(f"{out}/rfm_segments").join(seen, "customer_id")


def all_sources_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four forms of ``data_dir``, analysed as one shop in a fresh folder."""
    sources = {
        "invoice_lines": jobs.cleaned_lines(spark, data_dir),
        "invoice_typed": jobs.typed_lines_clean(spark, data_dir),
        "invoice_exports": ingest.export_files_ingest(spark, data_dir),
        "invoice_feed": feed.feed_upsert_lines(spark, data_dir),
    }
    return run_all_sources(sources, fresh_output_dir(spark, "all-sources"))
