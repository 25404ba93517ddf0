"""Country-level summaries and data-quality checks on countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.cleaning import CLEANED_LINES_SQL
from basketlens.operators.profile import zero_if_null

COUNTRY_SUMMARY_COLUMNS = ("country", "line_count", "distinct_customers", "total_revenue", "line_pct", "revenue_pct")


def country_totals(tx: DataFrame) -> DataFrame:
    """Lines, distinct customers and non-cancelled revenue per non-null country."""
    return (
        tx.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            zero_if_null(F.sum(F.when(~F.col("is_cancelled"), F.col("revenue")))).alias("total_revenue"),
        )
    )


def country_summary(tx: DataFrame) -> DataFrame:
    """Lines, customers and non-cancelled revenue per country, with percentages.

    ``line_count`` counts lines (cancelled and repeated ones included);
    ``total_revenue`` leaves cancelled lines out, and a country with only
    cancellations stays with 0.  Percentages run from 0 to 100; the grand
    totals come from a window over the per-country table (one row per country).
    """
    everything = Window.partitionBy()
    return (
        country_totals(tx)
        .select(
            "country",
            "line_count",
            "distinct_customers",
            "total_revenue",
            (F.col("line_count") * 100.0 / F.sum("line_count").over(everything)).alias("line_pct"),
            F.try_divide(
                F.col("total_revenue").cast("double") * 100.0, F.sum("total_revenue").over(everything).cast("double")
            ).alias("revenue_pct"),
        )
        .orderBy(F.desc("line_count"), F.asc("country"))
    )


def country_pareto(tx: DataFrame) -> DataFrame:
    """Countries by falling non-cancelled revenue with cumulative revenue and line shares.

    Shows how concentrated sales are across delivery countries.  The running
    sums are windows over the per-country table (one row per country).
    """
    totals = country_totals(tx)
    order = Window.orderBy(F.desc("total_revenue"), F.asc("country"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return totals.select(
        F.row_number().over(order).cast("long").alias("revenue_rank"),
        "country",
        "total_revenue",
        "line_count",
        F.sum("total_revenue").over(running).alias("cum_revenue"),
        F.try_divide(
            F.sum("total_revenue").over(running).cast("double"), F.sum("total_revenue").over(everything).cast("double")
        ).alias("cum_revenue_share"),
        (F.sum("line_count").over(running) / F.sum("line_count").over(everything)).alias("cum_line_share"),
    )


def top_countries(summary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` countries with the most lines, ties by country name."""
    return summary.orderBy(F.desc("line_count"), F.asc("country")).limit(n)


def cancellation_rate_by_country(tx: DataFrame) -> DataFrame:
    """Lines, cancelled lines, their share and the cancelled revenue per country."""
    cancelled = F.coalesce(F.col("is_cancelled"), F.lit(False))
    return (
        tx.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(cancelled).alias("cancelled_lines"),
            zero_if_null(F.sum(F.when(cancelled, F.col("revenue")))).alias("cancelled_revenue"),
        )
        .select(
            "country",
            "lines",
            "cancelled_lines",
            (F.col("cancelled_lines").cast("double") / F.col("lines").cast("double")).alias("cancel_share"),
            "cancelled_revenue",
        )
    )


def customer_countries(tx: DataFrame) -> DataFrame:
    """Customers whose lines name two or more distinct countries.

    Lines are first reduced to (customer, country) counts, so the per-customer
    list holds at most one entry per country.
    """
    pairs = tx.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("lines"))
    per_customer = pairs.groupBy("customer_id").agg(
        F.count("country").alias("country_count"),
        F.array_sort(F.collect_list("country")).alias("countries"),
        F.sum("lines").alias("lines"),
    )
    return per_customer.where(F.col("country_count") >= 2)


# Reference SQL (DuckDB).
COUNTRY_SUMMARY_SQL = f"""
WITH c AS (
  SELECT country, count(*) AS line_count, count(DISTINCT customer_id) AS distinct_customers,
         coalesce(sum(revenue) FILTER (WHERE NOT is_cancelled), 0) AS total_revenue
  FROM ({CLEANED_LINES_SQL}) AS l WHERE country IS NOT NULL GROUP BY country)
SELECT country, line_count, distinct_customers, total_revenue,
       line_count * 100.0 / (SELECT sum(line_count) FROM c) AS line_pct,
       total_revenue::DOUBLE * 100.0 / nullif((SELECT sum(total_revenue) FROM c)::DOUBLE, 0) AS revenue_pct
FROM c ORDER BY line_count DESC, country
"""

TOP_COUNTRIES_SQL = f"SELECT * FROM ({COUNTRY_SUMMARY_SQL}) AS s ORDER BY line_count DESC, country LIMIT 5"

CANCELLATION_RATE_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS lines, count(*) FILTER (WHERE is_cancelled) AS cancelled_lines,
       (count(*) FILTER (WHERE is_cancelled))::DOUBLE / count(*) AS cancel_share,
       coalesce(sum(revenue) FILTER (WHERE is_cancelled), 0) AS cancelled_revenue
FROM ({CLEANED_LINES_SQL}) AS l WHERE country IS NOT NULL GROUP BY country
"""

CUSTOMER_COUNTRIES_SQL = f"""
SELECT customer_id, count(DISTINCT country) AS country_count,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries,
       count(*) AS lines
FROM ({CLEANED_LINES_SQL}) AS l GROUP BY customer_id HAVING count(DISTINCT country) >= 2
"""

COUNTRY_PARETO_SQL = f"""
WITH c AS (
  SELECT country, coalesce(sum(revenue) FILTER (WHERE NOT is_cancelled), 0) AS total_revenue, count(*) AS line_count
  FROM ({CLEANED_LINES_SQL}) AS l WHERE country IS NOT NULL GROUP BY country)
SELECT row_number() OVER w AS revenue_rank, country, total_revenue, line_count,
       sum(total_revenue) OVER w AS cum_revenue,
       (sum(total_revenue) OVER w)::DOUBLE / nullif((SELECT sum(total_revenue) FROM c)::DOUBLE, 0) AS cum_revenue_share,
       (sum(line_count) OVER w)::DOUBLE / (SELECT sum(line_count) FROM c) AS cum_line_share
FROM c
WINDOW w AS (ORDER BY total_revenue DESC, country ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
