"""The whole customer-analytics batch job.

Raw lines are cleaned once and written as a table; every analysis reads that
table, and tables that others build on (the customer profile, segments, the
Pareto ranking, retention) are written first and read back.  Writing cuts
the lineage, so a lost executor costs a re-read of a written table instead of
a re-run from the raw input, and no line-level work runs twice.

Run it from the command line::

    python -m basketlens.plans.batch --input lines.parquet --output results/
    python -m basketlens.plans.batch --csv exports/ --output results/
    python -m basketlens.plans.batch --exports invoice_exports.parquet --output results/
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import chart_data, cleaning, cohorts, geography, pareto, profile, rfm, value
from basketlens.schema import RAW_COLUMNS
from basketlens.session import checkpoint_dir, recommended_settings, temporary_tables
from basketlens.sources.csv_files import read_csv_lines
from basketlens.sources.csv_text import parsed_files, read_transactions, split_fields
from basketlens.sources.tables import read_raw_lines, table_path

RESULT_NAMES = (
    "rfm_segments",
    "segment_summary",
    "cohort_retention",
    "customer_lifetime_value",
    "revenue_pareto",
    "pareto_cutoff",
    "country_summary",
    "pareto_curve",
    "retention_heatmap",
)


def _analytics_run_sql() -> str:
    sources = {
        "rfm_segments": rfm.RFM_SEGMENTS_SQL,
        "segment_summary": rfm.SEGMENT_SUMMARY_SQL,
        "cohort_retention": cohorts.COHORT_RETENTION_SQL,
        "customer_lifetime_value": value.CUSTOMER_LIFETIME_VALUE_SQL,
        "revenue_pareto": pareto.REVENUE_PARETO_SQL,
        "pareto_cutoff": pareto.PARETO_CUTOFF_SQL,
        "country_summary": geography.COUNTRY_SUMMARY_SQL,
        "pareto_curve": pareto.PARETO_CURVE_SQL,
        "retention_heatmap": cohorts.RETENTION_HEATMAP_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS result_name, count(*) AS row_count FROM ({sql}) AS t_{i}"
        for i, (name, sql) in enumerate(sources.items())
    )


# Reference SQL (DuckDB) for the rows the batch job writes per table.
CUSTOMER_ANALYTICS_RUN_SQL = _analytics_run_sql()


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_customer_analytics(raw: DataFrame, output_dir: str, **cleaning_options) -> DataFrame:
    """Clean ``raw`` once, write every analysis table under ``output_dir``.

    ``cleaning_options`` go to ``clean_transactions``, such as the shop's own
    ``service_pattern``, or ``fractional`` quantities.  Each table replaces the one of a previous run.  Returns one row per
    written table: ``result_name`` and its ``row_count``.
    """
    return write_analyses(cleaning.clean_transactions(raw, **cleaning_options), output_dir)


def write_analyses(clean: DataFrame, output_dir: str) -> DataFrame:
    """Write cleaned lines and every analysis of them under ``output_dir``; returns each table's ``row_count``.

    Columns beyond those of cleaned lines are kept in the table ``cleaned_lines``.
    """
    spark = clean.sparkSession
    out = output_dir.rstrip("/")
    clean = _write(clean, f"{out}/cleaned_lines")
    tx = cleaning.add_invoice_month(clean)
    prof = _write(profile.customer_profile(clean), f"{out}/customer_profile")

    written: dict[str, DataFrame] = {}
    written["rfm_segments"] = _write(
        rfm.rfm_segments(rfm.rfm_scores(rfm.metrics_from_profile(prof))), f"{out}/rfm_segments"
    )
    written["segment_summary"] = _write(rfm.segment_summary(written["rfm_segments"]), f"{out}/segment_summary")
    written["cohort_retention"] = _write(
        cohorts.cohort_retention(cohorts.cohort_counts(tx)), f"{out}/cohort_retention"
    )
    written["customer_lifetime_value"] = _write(
        value.customer_lifetime_value(prof), f"{out}/customer_lifetime_value"
    )
    written["revenue_pareto"] = _write(pareto.revenue_pareto(prof), f"{out}/revenue_pareto")
    written["pareto_cutoff"] = _write(pareto.pareto_cutoff(written["revenue_pareto"]), f"{out}/pareto_cutoff")
    written["country_summary"] = _write(geography.country_summary(clean), f"{out}/country_summary")
    written["pareto_curve"] = _write(
        chart_data.pareto_curve(written["revenue_pareto"], written["pareto_cutoff"]), f"{out}/pareto_curve"
    )
    written["retention_heatmap"] = _write(
        cohorts.retention_heatmap(written["cohort_retention"]), f"{out}/retention_heatmap"
    )
    counts = [(name, written[name].count()) for name in RESULT_NAMES]
    return spark.createDataFrame(counts, "result_name string, row_count bigint")


def run_from_lines(spark: SparkSession, input_path: str, output_dir: str, **cleaning_options) -> DataFrame:
    """The batch job over a Parquet table of raw invoice lines."""
    return run_customer_analytics(read_raw_lines(spark, input_path), output_dir, **cleaning_options)


def run_from_csv(spark: SparkSession, csv_path: str, output_dir: str, *, multi_line: bool = False, **cleaning_options) -> DataFrame:
    """The batch job over a CSV file, or a folder of them."""
    return run_customer_analytics(read_csv_lines(spark, csv_path, multi_line=multi_line), output_dir, **cleaning_options)


def run_from_exports(spark: SparkSession, exports_path: str, output_dir: str, **cleaning_options) -> DataFrame:
    """The batch job over a table of exported CSV files (one row per file)."""
    raw = read_transactions(spark.read.parquet(exports_path)).drop("file_name")
    return run_customer_analytics(raw, output_dir, **cleaning_options)


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run, inside the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def customer_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job on ``invoice_lines`` of ``data_dir``, written to a fresh folder."""
    return run_from_lines(spark, table_path(data_dir, "invoice_lines"), fresh_output_dir(spark, "customer-analytics"))


def csv_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job on the exported CSV files of ``data_dir``, written to a fresh folder."""
    return run_from_exports(spark, table_path(data_dir, "invoice_exports"), fresh_output_dir(spark, "csv-analytics"))


def export_file_stats(exports: DataFrame) -> DataFrame:
    """Per exported file: data records, lines kept by cleaning, and header shape.

    ``extra_columns`` lists header names beyond the eight required ones, in
    header order; ``standard_order`` tells whether the required names appear
    in the usual order.  One pass over each file's text.
    """
    files = parsed_files(exports)
    records = files.select("file_name", "header", F.explode_outer("records").alias("record"))
    fields = records.withColumn("fields", split_fields(F.col("record")))
    raw = fields.select(
        "file_name",
        "header",
        "record",
        *[
            F.try_element_at(F.col("fields"), F.array_position(F.col("header"), c).cast("int")).alias(c)
            for c in RAW_COLUMNS
        ],
    )
    kept = F.col("record").isNotNull() & cleaning.drop_reason(raw).isNull()
    per_file = raw.groupBy("file_name").agg(
        F.count("record").alias("records"),
        F.count_if(kept).alias("kept_lines"),
        F.first("header").alias("header"),
    )
    required = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    return per_file.select(
        "file_name",
        "records",
        "kept_lines",
        F.filter("header", lambda h: ~F.array_contains(required, h)).alias("extra_columns"),
        (F.filter("header", lambda h: F.array_contains(required, h)) == required).alias("standard_order"),
    )


def export_file_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_file_stats(spark.read.parquet(table_path(data_dir, "invoice_exports")))


def read_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark.read.parquet(table_path(data_dir, "invoice_exports")))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean invoice lines and write every customer analysis table.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="Parquet table of raw invoice lines")
    source.add_argument("--csv", help="CSV file of raw invoice lines, or a folder of them")
    source.add_argument("--exports", help="Parquet table of exported CSV files")
    parser.add_argument("--output", required=True, help="folder for the result tables")
    parser.add_argument("--multi-line", action="store_true", help="CSV fields may hold quoted line breaks; reads each file in one task")
    parser.add_argument("--service-pattern", default=cleaning.SERVICE_CODE_PATTERN, help="regular expression for stock codes that are no products")
    parser.add_argument("--fractional", action="store_true", help="quantities may be fractions, for goods sold by weight or length")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("basketlens-batch")
    for key, setting in recommended_settings().items():
        builder = builder.config(key, setting)
    spark = builder.getOrCreate()
    options = {"service_pattern": args.service_pattern, "fractional": args.fractional}
    with temporary_tables(spark):
        if args.input:
            summary = run_from_lines(spark, args.input, args.output, **options)
        elif args.csv:
            summary = run_from_csv(spark, args.csv, args.output, multi_line=args.multi_line, **options)
        else:
            summary = run_from_exports(spark, args.exports, args.output, **options)
        summary.show(truncate=False)


if __name__ == "__main__":
    main()
