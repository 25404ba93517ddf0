"""Customers as they were known at the start of each month, for models that must not see the future.

The feed corrects and completes lines after the fact.  A model trained on
today's lines would learn from corrections that nobody had at the time, so the
features of a month come from the deliveries received before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import MONEY_TYPE
from basketlens.functions.time import whole_days_between
from basketlens.operators.cleaning import add_invoice_month, cleaned_lines_sql, parsed_lines
from basketlens.operators.profile import zero_if_null
from basketlens.session import checkpoint
from basketlens.sources.tables import read_feed, table_path
from basketlens.streaming.feed import LATEST_DELIVERIES_SQL

#: Months of purchases after a cutoff that models learn to predict.
HORIZON = 6


def _next_month(moment: Column) -> Column:
    """The first start of a month after ``moment``."""
    return F.add_months(F.trunc(F.to_date(moment), "month"), 1)


def _spans(feed: DataFrame) -> DataFrame:
    """Revenue and times of each invoice, by the months in which its lines were known as they are.

    A delivery counts from the first month start after it was received and after
    its invoice time, up to that after the event's next delivery; the current
    one has no ``until``.
    """
    following = F.lead("received_at").over(Window.partitionBy("event_id").orderBy("received_at"))
    versions = add_invoice_month(parsed_lines(feed, keep=("event_id", "received_at"))).withColumn("next_received", following)
    kept = versions.where(F.col("drop_reason").isNull() & F.col("invoice_ts").isNotNull())
    since = _next_month(F.greatest("received_at", "invoice_ts")).alias("since")
    return kept.groupBy("customer_id", "invoice_no", "is_cancelled", "invoice_month", since, _next_month(F.col("next_received")).alias("until")).agg(
        F.sum("revenue").alias("revenue"), F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts")
    )


def point_in_time_features(feed: DataFrame) -> DataFrame:
    """Every customer at every month start (``cutoff``), with what it bought in the six months after.

    ``recency``, ``tenure``, ``monetary`` and ``frequency`` use only what had been
    delivered before the cutoff; ``next_revenue`` and ``next_purchases`` use the
    current lines.  The last cutoff lies six months before the latest invoice
    month.

    Lines that still stand are summed up month by month, so each counts once and
    not once for every later cutoff.  Only those corrected since are spread over
    the months in which they stood.
    """
    spans = checkpoint(_spans(feed))
    month = F.expr("INTERVAL 1 MONTH")
    last_cutoff = spans.where("until IS NULL").agg(F.add_months(F.max("invoice_month"), -HORIZON)).scalar()
    bought = F.coalesce(~F.col("is_cancelled") & F.col("invoice_no").isNotNull(), F.lit(False))
    of_invoice = Window.partitionBy("customer_id", "invoice_no")
    # From this month on the invoice counts as a purchase through a line that still stands.
    spans_of = spans.withColumn("lasting", F.min(F.when(F.col("until").isNull(), F.col("since"))).over(of_invoice))

    def totals(purchases: Column) -> list[Column]:
        return [F.sum("revenue").alias("revenue"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), purchases.alias("purchases")]

    standing = spans_of.where(F.col("until").isNull() & (F.col("since") <= last_cutoff))
    invoices = standing.groupBy("customer_id", "invoice_no", "since").agg(*totals(F.max((bought & (F.col("since") == F.col("lasting"))).cast("long"))))
    steps = invoices.groupBy("customer_id", "since").agg(*totals(F.sum("purchases")))
    of_customer = Window.partitionBy("customer_id").orderBy("since")
    so_far = of_customer.rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(
        "customer_id",
        "since",
        F.coalesce(F.add_months(F.lead("since").over(of_customer), -1), last_cutoff).alias("up_to"),
        F.sum("revenue").over(so_far).alias("revenue"),
        F.min("first_ts").over(so_far).alias("first_ts"),
        F.max("last_ts").over(so_far).alias("last_ts"),
        F.sum("purchases").over(so_far).alias("purchases"),
    )
    measures = ("revenue", "first_ts", "last_ts", "purchases")
    still_known = running.select("customer_id", F.explode(F.sequence("since", "up_to", month)).alias("cutoff"), *measures)

    corrected = spans_of.withColumn("up_to", F.least(F.add_months("until", -1), last_cutoff)).where(F.col("until").isNotNull() & (F.col("since") <= F.col("up_to")))
    stood = corrected.withColumn("cutoff", F.explode(F.sequence("since", "up_to", month)))
    extra = bought & F.coalesce(F.col("cutoff") < F.col("lasting"), F.lit(True))
    once_known = stood.groupBy("customer_id", "cutoff", "invoice_no").agg(*totals(F.max(extra.cast("long")))).drop("invoice_no")

    ahead = spans.where("until IS NULL").withColumn("cutoff", F.explode(F.sequence(F.add_months("invoice_month", 1 - HORIZON), "invoice_month", month)))
    following = ahead.where(F.col("cutoff") <= last_cutoff).groupBy("customer_id", "cutoff", "invoice_no").agg(
        F.sum("revenue").alias("next_revenue"), F.max(bought.cast("long")).alias("next_purchases")
    )

    rows = still_known.unionByName(once_known).unionByName(following.drop("invoice_no"), allowMissingColumns=True)
    customers = rows.groupBy("cutoff", "customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in ("revenue", "purchases", "next_revenue", "next_purchases")],
    )
    at = F.col("cutoff").cast("timestamp_ntz")
    return customers.where(F.col("last_ts").isNotNull()).select(
        "cutoff",
        "customer_id",
        whole_days_between(F.col("last_ts"), at).alias("recency"),
        whole_days_between(F.col("first_ts"), at).alias("tenure"),
        zero_if_null(F.col("revenue")).cast(MONEY_TYPE).alias("monetary"),
        F.col("purchases").alias("frequency"),
        zero_if_null(F.col("next_revenue")).cast(MONEY_TYPE).alias("next_revenue"),
        F.coalesce("next_purchases", F.lit(0)).alias("next_purchases"),
    )


def point_in_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of all customers of ``invoice_feed``."""
    return point_in_time_features(read_feed(spark, table_path(data_dir, "invoice_feed")))


# Reference SQL (DuckDB): the latest delivery of each event before every cutoff.
_CURRENT_SQL = cleaned_lines_sql(LATEST_DELIVERIES_SQL, ("event_id",))
_KNOWN_DELIVERIES = f"""
(SELECT f.*, m.cutoff FROM invoice_feed AS f JOIN (
   SELECT unnest(generate_series((SELECT date_trunc('month', min(received_at)) FROM invoice_feed),
                                 (SELECT date_trunc('month', max(invoice_ts)) - INTERVAL 6 MONTH FROM ({_CURRENT_SQL}) AS l), INTERVAL 1 MONTH)) AS cutoff) AS m
   ON f.received_at < m.cutoff
 QUALIFY row_number() OVER (PARTITION BY event_id, m.cutoff ORDER BY received_at DESC) = 1) AS invoice_lines
"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH now AS MATERIALIZED (SELECT * FROM ({_CURRENT_SQL}) AS l),
k AS (SELECT cutoff, customer_id, min(invoice_ts) AS a, max(invoice_ts) AS b, coalesce(sum(revenue), 0) AS monetary,
             count(DISTINCT invoice_no) FILTER (WHERE NOT is_cancelled) AS frequency
      FROM ({cleaned_lines_sql(_KNOWN_DELIVERIES, ("cutoff",))}) AS c WHERE invoice_ts < cutoff GROUP BY ALL)
SELECT CAST(k.cutoff AS DATE) AS cutoff, k.customer_id,
       date_diff('second', any_value(b), k.cutoff) // 86400 AS recency, date_diff('second', any_value(a), k.cutoff) // 86400 AS tenure,
       any_value(monetary) AS monetary, any_value(frequency) AS frequency, coalesce(sum(now.revenue), 0) AS next_revenue,
       count(DISTINCT now.invoice_no) FILTER (WHERE NOT now.is_cancelled) AS next_purchases
FROM k LEFT JOIN now ON now.customer_id = k.customer_id AND now.invoice_ts >= k.cutoff AND now.invoice_ts < k.cutoff + INTERVAL 6 MONTH
GROUP BY k.cutoff, k.customer_id
"""
