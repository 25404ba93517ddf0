"""The per-customer profile that every customer analysis reads.

Built in two aggregation steps: first per (customer, invoice), then per
customer.  Both steps aggregate partially before their shuffle, so a customer
holding a large share of all lines costs one partial row per task, and the two
distinct counts become plain counts without Spark's row expansion for
multiple distinct aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.parsing import MONEY_TYPE
from basketlens.operators.cleaning import CLEANED_LINES_SQL


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY_TYPE))


def invoice_rollup(clean: DataFrame) -> DataFrame:
    """One row per (customer_id, invoice_no): first/last time, revenue, lines, flag."""
    return clean.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("is_cancelled").alias("is_cancelled"),
    )


def customer_profile(clean: DataFrame) -> DataFrame:
    """One summary row per customer.

    ``first_ts``/``last_ts`` are the earliest and latest dated lines,
    ``net_revenue`` sums every line (cancellations and repeats included),
    ``invoice_count`` counts distinct invoices, ``purchase_count`` distinct
    non-cancelled invoices, and ``line_count`` all lines.
    """
    return (
        invoice_rollup(clean)
        .groupBy("customer_id")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            zero_if_null(F.sum("revenue")).alias("net_revenue"),
            F.count("invoice_no").alias("invoice_count"),
            F.count_if(~F.col("is_cancelled")).alias("purchase_count"),
            F.sum("lines").alias("line_count"),
        )
    )


def snapshot_time(clean: DataFrame) -> DataFrame:
    """One row: the latest dated line plus exactly one day, and the dated-line count."""
    return clean.agg(
        (F.max("invoice_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot_ts"),
        F.count("invoice_ts").alias("dated_lines"),
    )


def snapshot_of(profile: DataFrame) -> Column:
    """The recency reference time as a scalar subquery over a customer profile."""
    return profile.agg(F.max("last_ts") + F.expr("INTERVAL 1 DAY")).scalar()


# Reference SQL (DuckDB) for the profile of the cleaned ``invoice_lines``.
def _profile_sql(clean_sql: str) -> str:
    return f"""
SELECT customer_id,
       min(invoice_ts) AS first_ts,
       max(invoice_ts) AS last_ts,
       coalesce(sum(revenue), 0) AS net_revenue,
       count(DISTINCT invoice_no) AS invoice_count,
       count(DISTINCT CASE WHEN NOT is_cancelled THEN invoice_no END) AS purchase_count,
       count(*) AS line_count
FROM ({clean_sql}) AS clean
GROUP BY customer_id
"""


CUSTOMER_PROFILE_SQL = _profile_sql(CLEANED_LINES_SQL)

SNAPSHOT_TIME_SQL = f"""
SELECT max(invoice_ts) + INTERVAL 1 DAY AS snapshot_ts, count(invoice_ts) AS dated_lines
FROM ({CLEANED_LINES_SQL}) AS clean
"""
