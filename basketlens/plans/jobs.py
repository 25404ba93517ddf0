"""Ready-made analyses over a folder of invoice tables.

Each function takes a Spark session and the folder that holds the tables
(``invoice_lines.parquet`` and friends) and returns the analysis as a
DataFrame; nothing is collected.  They read the raw lines with an explicit
all-text schema, clean them, and compose the operators of ``basketlens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import (
    approx,
    baskets,
    chart_data,
    cleaning,
    cohorts,
    geography,
    history,
    loyalty,
    models,
    pareto,
    products,
    profile,
    quality,
    returns,
    rfm,
    sampling,
    trends,
    value,
)
from basketlens.session import checkpoint
from basketlens.sources.tables import read_raw_lines, read_typed_lines, table_path


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_lines(spark, table_path(data_dir, "invoice_lines"))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned invoice lines of ``invoice_lines``."""
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def month_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned invoice lines with their invoice month."""
    return cleaning.add_invoice_month(cleaned_lines(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.customer_profile(cleaned_lines(spark, data_dir))


def written_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile written once, for analyses that read it several times."""
    return checkpoint(customer_profile(spark, data_dir))


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.snapshot_time(cleaned_lines(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(cleaned_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm_metrics(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(rfm_scores(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_summary(rfm_segments(spark, data_dir))


def segment_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned_lines(spark, data_dir)
    return rfm.segment_product_mix(clean, rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(clean))))


def rfm_quintile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_quintile_cuts(rfm_metrics(spark, data_dir))


def rfm_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_code_counts(rfm_scores(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.customer_lifetime_value(customer_profile(spark, data_dir))


def segment_clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = written_profile(spark, data_dir)
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.metrics_from_profile(prof)))
    return value.segment_clv_summary(segments, value.customer_lifetime_value(prof))


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.revenue_pareto(customer_profile(spark, data_dir))


def pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.pareto_cutoff(revenue_pareto(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart-ready curve; the ranked customers are written once and read for all its parts."""
    curve = checkpoint(revenue_pareto(spark, data_dir))
    return chart_data.pareto_curve(curve, pareto.pareto_cutoff(curve))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.top_customers(written_profile(spark, data_dir))


def add_invoice_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_lines(spark, data_dir)


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.assign_cohorts(month_lines(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(month_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohort_counts(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_matrix(cohort_retention(spark, data_dir))


def retention_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_heatmap(cohort_retention(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_revenue(month_lines(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.country_summary(cleaned_lines(spark, data_dir))


def country_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.country_pareto(cleaned_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.top_countries(country_summary(spark, data_dir))


def cancellation_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.cancellation_rate_by_country(cleaned_lines(spark, data_dir))


def customer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.customer_countries(cleaned_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_revenue(month_lines(spark, data_dir))


def customer_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_monthly_revenue(month_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.invoice_totals(cleaned_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_lines(raw_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(raw_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped lines, written as a table of their own in the checkpoint folder."""
    return checkpoint(cleaning.rejected_lines(raw_lines(spark, data_dir)))


def typed_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_typed_lines(read_typed_lines(spark, table_path(data_dir, "invoice_typed")))


def approx_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_cohort_counts(cohorts.customer_months(month_lines(spark, data_dir)))


def approx_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_country_customers(cleaned_lines(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(month_lines(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rfm_scores(rfm_metrics(spark, data_dir))


def approx_pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_pareto_cutoff(customer_profile(spark, data_dir))


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.customer_sample(month_lines(spark, data_dir), fraction=0.1, seed=42)


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rfm_kmeans_segments(rfm_metrics(spark, data_dir))


def predicted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.predicted_clv(cleaned_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.segment_migration(cleaned_lines(spark, data_dir))


def monthly_segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_segment_snapshots(cleaned_lines(spark, data_dir))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_rules(cleaned_lines(spark, data_dir))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.customer_recommendations(cleaned_lines(spark, data_dir))


def return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_matches(cleaned_lines(spark, data_dir))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.repeat_purchase_curve(cleaned_lines(spark, data_dir))


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.customer_churn_flags(cleaned_lines(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.revenue_bridge(checkpoint(customer_monthly_revenue(spark, data_dir)))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_catalog(cleaned_lines(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_demand_forecast(cleaned_lines(spark, data_dir))
