"""Sales trends over time and per-invoice totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cleaning import CLEANED_LINES_SQL, CLEANED_MONTH_LINES_SQL
from basketlens.operators.profile import zero_if_null


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Lines, invoices, customers, net and cancelled revenue per invoice month.

    Lines are first rolled up per (month, customer, invoice) with partial
    aggregation, so the two distinct counts run over that much smaller table.
    """
    cancelled = F.coalesce(F.col("is_cancelled"), F.lit(False))
    rolled = (
        tx.where(F.col("invoice_month").isNotNull())
        .groupBy("invoice_month", "customer_id", "invoice_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("revenue").alias("net"),
            F.sum(F.when(cancelled, F.col("revenue"))).alias("cancelled"),
        )
    )
    return rolled.groupBy("invoice_month").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        zero_if_null(F.sum("net")).alias("net_revenue"),
        zero_if_null(F.sum("cancelled")).alias("cancelled_revenue"),
    )


def customer_monthly_revenue(tx: DataFrame) -> DataFrame:
    """Net revenue, distinct invoices and lines of each customer in each active month.

    Undated lines count as none and are left out by that count: a filter on the
    month itself would move down to the lines and parse every date twice.
    """
    return (
        tx.groupBy("customer_id", "invoice_month")
        .agg(
            zero_if_null(F.sum("revenue")).alias("revenue"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.count("invoice_month").alias("lines"),
        )
        .where(F.col("lines") > 0)
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per (invoice, customer): earliest time, lines, net value, cancellation flag."""
    return clean.groupBy("invoice_no", "customer_id").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.count(F.lit(1)).alias("lines"),
        zero_if_null(F.sum("revenue")).alias("revenue"),
        F.col("invoice_no").startswith("C").alias("is_cancelled"),
    )


# Reference SQL (DuckDB).
MONTHLY_REVENUE_SQL = f"""
SELECT invoice_month, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers, coalesce(sum(revenue), 0) AS net_revenue,
       coalesce(sum(revenue) FILTER (WHERE is_cancelled), 0) AS cancelled_revenue
FROM ({CLEANED_MONTH_LINES_SQL}) AS l WHERE invoice_month IS NOT NULL GROUP BY invoice_month
"""

CUSTOMER_MONTHLY_REVENUE_SQL = f"""
SELECT customer_id, invoice_month, coalesce(sum(revenue), 0) AS revenue,
       count(DISTINCT invoice_no) AS invoices, count(*) AS lines
FROM ({CLEANED_MONTH_LINES_SQL}) AS l WHERE invoice_month IS NOT NULL GROUP BY customer_id, invoice_month
"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice_no, customer_id, min(invoice_ts) AS invoice_ts, count(*) AS lines,
       coalesce(sum(revenue), 0) AS revenue, starts_with(invoice_no, 'C') AS is_cancelled
FROM ({CLEANED_LINES_SQL}) AS l GROUP BY invoice_no, customer_id
"""
