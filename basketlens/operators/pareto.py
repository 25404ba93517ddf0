"""Revenue concentration: Pareto ranking, the 80% cutoff and the top customers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import MONEY_TYPE
from basketlens.operators.ordering import rank_rows
from basketlens.operators.profile import CUSTOMER_PROFILE_SQL

PARETO_COLUMNS = (
    "revenue_rank",
    "customer_id",
    "total_revenue",
    "cum_revenue",
    "cum_revenue_share",
    "cum_customer_share",
)


def revenue_pareto(profile: DataFrame) -> DataFrame:
    """Customers with positive net revenue, ranked by falling revenue (ties by id).

    ``cum_revenue`` is the exact decimal running sum, computed bucket by
    bucket (see ``ordering.rank_rows``), never in a single task.
    """
    positive = profile.where(F.col("net_revenue") > 0).select(
        "customer_id", F.col("net_revenue").alias("total_revenue")
    )
    ranked = rank_rows(positive, "total_revenue", "customer_id", descending=True, weight="total_revenue")
    total = float(ranked.total) if ranked.total is not None else None
    n = ranked.rows
    return ranked.df.select(
        F.col("position").cast("long").alias("revenue_rank"),
        "customer_id",
        "total_revenue",
        F.col("running").cast(MONEY_TYPE).alias("cum_revenue"),
        (F.col("running").cast("double") / F.lit(total)).alias("cum_revenue_share"),
        (F.col("position").cast("double") / F.lit(float(n or 1))).alias("cum_customer_share"),
    )


def pareto_cutoff(pareto: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Customers whose cumulative revenue is at most ``threshold`` of the total.

    The comparison is exact in decimals; the customer who crosses the line is
    out, so the count can be 0.  The share is null when there are no rows.
    """
    total = pareto.agg(F.sum("total_revenue")).scalar()
    limit = F.lit(Decimal(str(threshold))) * total
    return pareto.agg(
        F.lit(float(threshold)).alias("threshold"),
        F.count_if(F.col("cum_revenue") <= limit).alias("customers_within"),
        F.count(F.lit(1)).alias("total_customers"),
    ).withColumn(
        "customer_share",
        F.try_divide(F.col("customers_within").cast("double"), F.col("total_customers").cast("double")),
    )


def top_customers(profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest net revenue, with cumulative shares.

    A distributed top-k (each task keeps its best ``n``) replaces a full
    ranking; the totals are scalar aggregates over all positive customers.
    """
    positive = profile.where(F.col("net_revenue") > 0).select(
        "customer_id", F.col("net_revenue").alias("total_revenue")
    )
    totals = positive.agg(F.sum("total_revenue").alias("t"), F.count(F.lit(1)).alias("c"))
    total, count = totals.select("t").scalar(), totals.select("c").scalar()
    top = positive.orderBy(F.desc("total_revenue"), F.asc("customer_id")).limit(n)
    order = Window.orderBy(F.desc("total_revenue"), F.asc("customer_id"))
    ranked = top.withColumn("revenue_rank", F.row_number().over(order).cast("long")).withColumn(
        "cum_revenue", F.sum("total_revenue").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY_TYPE)
    )
    return ranked.select(
        "revenue_rank",
        "customer_id",
        "total_revenue",
        "cum_revenue",
        (F.col("cum_revenue").cast("double") / total.cast("double")).alias("cum_revenue_share"),
        (F.col("revenue_rank").cast("double") / count.cast("double")).alias("cum_customer_share"),
    )


# Reference SQL (DuckDB).
REVENUE_PARETO_SQL = f"""
WITH c AS (SELECT customer_id, net_revenue AS total_revenue FROM ({CUSTOMER_PROFILE_SQL}) AS p WHERE net_revenue > 0),
r AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS revenue_rank,
             sum(total_revenue) OVER (ORDER BY total_revenue DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum_revenue
      FROM c)
SELECT revenue_rank, customer_id, total_revenue, CAST(cum_revenue AS DECIMAL(38, 4)) AS cum_revenue,
       cum_revenue::DOUBLE / (SELECT sum(total_revenue) FROM c)::DOUBLE AS cum_revenue_share,
       revenue_rank::DOUBLE / (SELECT count(*) FROM c) AS cum_customer_share
FROM r
"""

PARETO_CUTOFF_SQL = f"""
WITH p AS ({REVENUE_PARETO_SQL})
SELECT 0.8::DOUBLE AS threshold,
       count(*) FILTER (WHERE cum_revenue <= 0.8 * (SELECT sum(total_revenue) FROM p)) AS customers_within,
       count(*) AS total_customers,
       (count(*) FILTER (WHERE cum_revenue <= 0.8 * (SELECT sum(total_revenue) FROM p)))::DOUBLE / nullif(count(*), 0) AS customer_share
FROM p
"""

PARETO_CURVE_SQL = f"""
WITH p AS ({REVENUE_PARETO_SQL}),
g AS (SELECT CAST(ceil(revenue_rank * 100.0 / (SELECT count(*) FROM p)) AS BIGINT) AS point, * FROM p)
SELECT point, arg_max(cum_customer_share, revenue_rank) AS cum_customer_share,
       arg_max(cum_revenue_share, revenue_rank) AS cum_revenue_share,
       0.8::DOUBLE AS threshold, (SELECT customer_share FROM ({PARETO_CUTOFF_SQL}) AS c) AS cutoff_customer_share
FROM g GROUP BY point
"""

TOP_CUSTOMERS_SQL = f"SELECT * FROM ({REVENUE_PARETO_SQL}) AS p WHERE revenue_rank <= 10"
