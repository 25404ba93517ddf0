"""Approximate versions of the analyses, trading a bounded error for less work.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) that
merge across tasks; quantiles use ``percentile_approx``.  Each function states
its error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.ordering import SKETCH_ACCURACY, quintile_bin_from_position, rank_rows
from basketlens.operators.rfm import bin_from_cuts
from basketlens.session import checkpoint

# Relative standard deviation of the distinct-count sketches: 1%, so the
# 5% tolerance is five standard deviations.
DISTINCT_RSD = 0.01


def _estimate(column: str):
    return F.greatest(F.lit(1), F.approx_count_distinct(column, DISTINCT_RSD)).cast("long")


def approx_cohort_counts(assigned: DataFrame) -> DataFrame:
    """Estimated distinct customers per (cohort_month, cohort_index).

    Takes tagged lines, or the much smaller table of active customer months.
    """
    return (
        assigned.where(F.col("cohort_index").isNotNull())
        .groupBy("cohort_month", "cohort_index")
        .agg(_estimate("customer_id").alias("active_customers"))
    )


def approx_country_customers(tx: DataFrame) -> DataFrame:
    """Exact lines and estimated distinct customers per country."""
    return (
        tx.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("line_count"), _estimate("customer_id").alias("distinct_customers"))
    )


def approx_monthly_active_customers(tx: DataFrame) -> DataFrame:
    """Exact lines and estimated distinct customers per invoice month."""
    return (
        tx.where(F.col("invoice_month").isNotNull())
        .groupBy("invoice_month")
        .agg(F.count(F.lit(1)).alias("lines"), _estimate("customer_id").alias("customers"))
    )


def approx_cut_values(metrics: DataFrame, column: str, parts: int = 5) -> list:
    """Cut values from one quantile sketch, aimed at ranks ``floor(k(n-1)/parts) + 1``.

    The sketch's rank error is at most ``n / SKETCH_ACCURACY``.
    """
    n = metrics.where(F.col(column).isNotNull()).count()
    if n == 0:
        return []
    targets = [((k * (n - 1)) // parts + 1 - 0.5) / n for k in range(1, parts)]
    row = metrics.agg(F.percentile_approx(column, targets, SKETCH_ACCURACY).alias("c")).collect()[0]
    return list(row["c"])


def approx_rfm_scores(metrics: DataFrame) -> DataFrame:
    """RFM scores with recency and monetary cuts from quantile sketches.

    The frequency score stays exact (it orders customers one by one).
    """
    metrics = checkpoint(metrics)
    r_cuts = approx_cut_values(metrics, "recency")
    m_cuts = approx_cut_values(metrics, "monetary")
    ranked = rank_rows(metrics, "frequency", "customer_id", materialize=False)
    r_score = F.when(F.col("recency").isNotNull(), 6 - bin_from_cuts(F.col("recency"), r_cuts)).cast("int")
    scored = ranked.df.select(
        "customer_id",
        "recency",
        "monetary",
        "frequency",
        r_score.alias("r_score"),
        quintile_bin_from_position(F.col("position"), ranked.rows).alias("f_score"),
        bin_from_cuts(F.col("monetary"), m_cuts).alias("m_score"),
    )
    code = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return scored.withColumn("rfm_score", code)


def approx_pareto_cutoff(profile: DataFrame, threshold: float = 0.8, width: float = 0.002) -> DataFrame:
    """Estimated share of customers within the first ``threshold`` of revenue.

    Customers are grouped into revenue ranges whose ends differ by ``width``
    (0.2%), and only counts and sums of the ranges are ordered.  Customers of
    the range that crosses the threshold count with its mean revenue, so the
    error is at most ``width`` of that range's customers.
    """
    positive = profile.where(F.col("net_revenue") > 0)
    step = F.floor(F.ln(F.col("net_revenue").cast("double")) / width)
    ranges = positive.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("c"), F.sum("net_revenue").cast("double").alias("r")).orderBy(F.desc("step")).collect()
    n, limit = sum(r["c"] for r in ranges), sum(r["r"] for r in ranges) * threshold
    within, cum = 0, 0.0
    for r in ranges:
        if cum + r["r"] > limit:
            within += int((limit - cum) * r["c"] / r["r"])
            break
        within, cum = within + r["c"], cum + r["r"]
    schema = "threshold double, total_customers bigint, customer_share double"
    return profile.sparkSession.createDataFrame([(float(threshold), n, within / n if n else None)], schema)
