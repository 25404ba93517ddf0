"""Historical customer lifetime value (CLV)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.time import whole_days_between
from basketlens.operators.profile import CUSTOMER_PROFILE_SQL
from basketlens.operators.rfm import RFM_SEGMENTS_SQL


def lifetime_value_from_profile(profile: DataFrame) -> DataFrame:
    """Average order value × purchases × lifespan in 30-day months, per customer.

    ``aov`` divides net revenue by all distinct invoices, cancellations
    included; ``purchase_frequency`` counts only non-cancelled invoices;
    ``lifespan_months`` is (whole days from first to last line + 1) / 30.
    Customers whose value is null or not positive are left out.
    """
    aov = F.try_divide(F.col("net_revenue").cast("double"), F.col("invoice_count").cast("double"))
    lifespan = (whole_days_between(F.col("first_ts"), F.col("last_ts")) + 1).cast("double") / 30.0
    out = profile.select(
        "customer_id",
        aov.alias("aov"),
        F.col("purchase_count").alias("purchase_frequency"),
        lifespan.alias("lifespan_months"),
    ).withColumn("clv", F.col("aov") * F.col("purchase_frequency") * F.col("lifespan_months"))
    return out.where(F.col("clv").isNotNull() & (F.col("clv") > 0))


def customer_lifetime_value(profile: DataFrame) -> DataFrame:
    """Alias of ``lifetime_value_from_profile`` for a customer profile."""
    return lifetime_value_from_profile(profile)


def segment_clv_summary(segments: DataFrame, clv: DataFrame) -> DataFrame:
    """Customers, customers with a CLV, and total and average CLV per segment.

    Both inputs hold one row per customer, so the join shuffles customers,
    not lines.
    """
    joined = segments.select("customer_id", "segment").join(clv.select("customer_id", "clv"), "customer_id", "left")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("clv").alias("clv_customers"),
        F.coalesce(F.sum("clv"), F.lit(0.0)).alias("total_clv"),
        F.try_divide(F.sum("clv"), F.count("clv").cast("double")).alias("avg_clv"),
    )


# Reference SQL (DuckDB).
CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT * FROM (
  SELECT customer_id,
         net_revenue::DOUBLE / nullif(invoice_count, 0) AS aov,
         purchase_count AS purchase_frequency,
         (date_diff('second', first_ts, last_ts) // 86400 + 1)::DOUBLE / 30 AS lifespan_months,
         net_revenue::DOUBLE / nullif(invoice_count, 0) * purchase_count
           * ((date_diff('second', first_ts, last_ts) // 86400 + 1)::DOUBLE / 30) AS clv
  FROM ({CUSTOMER_PROFILE_SQL}) AS p) AS v
WHERE clv IS NOT NULL AND clv > 0
"""

SEGMENT_CLV_SUMMARY_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}), v AS ({CUSTOMER_LIFETIME_VALUE_SQL})
SELECT s.segment, count(*) AS customers, count(v.clv) AS clv_customers,
       coalesce(sum(v.clv), 0.0) AS total_clv, sum(v.clv) / nullif(count(v.clv), 0) AS avg_clv
FROM s LEFT JOIN v USING (customer_id) GROUP BY s.segment
"""
