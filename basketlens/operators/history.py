"""How the segment picture changes over time.

``monthly_segment_snapshots`` scores every customer as of the end of every
month.  Instead of re-reading the lines once per month, lines are reduced
once to per-customer monthly increments (revenue, last time, first-invoice
counts); a window per customer turns them into running totals, and every
snapshot month is scored with the grouped exact ranking of ``ordering``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import ntz_literal, whole_days_between
from basketlens.operators.ordering import exact_cut_values_by_group, rank_rows_by_group
from basketlens.operators.profile import invoice_rollup, zero_if_null
from basketlens.operators.cleaning import CLEANED_LINES_SQL
from basketlens.operators.rfm import RFM_SEGMENTS_SQL, metrics_from_profile, rfm_scores, rfm_segments, segment_name
from basketlens.session import checkpoint


PROFILE_COLUMNS = ("first_ts", "last_ts", "net_revenue", "invoice_count", "purchase_count", "line_count")


def profiles_before_and_after(clean: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Customer profiles of the lines before ``cutoff`` and of all lines, from one pass.

    Both profiles come out of the same two partially aggregated steps, with
    the "before" measures as conditional aggregates; the result is written
    once.  A customer without a dated line before the cutoff has no "before"
    profile.
    """
    before = F.col("invoice_ts") < ntz_literal(cutoff)
    invoices = clean.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("is_cancelled").alias("is_cancelled"),
        F.min(F.when(before, F.col("invoice_ts"))).alias("first_ts_b"),
        F.max(F.when(before, F.col("invoice_ts"))).alias("last_ts_b"),
        F.sum(F.when(before, F.col("revenue"))).alias("revenue_b"),
        F.count_if(before).alias("lines_b"),
    )
    seen_before = F.col("lines_b") > 0
    both = checkpoint(
        invoices.groupBy("customer_id").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            zero_if_null(F.sum("revenue")).alias("net_revenue"),
            F.count("invoice_no").alias("invoice_count"),
            F.count_if(~F.col("is_cancelled")).alias("purchase_count"),
            F.sum("lines").alias("line_count"),
            F.min("first_ts_b").alias("first_ts_b"),
            F.max("last_ts_b").alias("last_ts_b"),
            zero_if_null(F.sum("revenue_b")).alias("net_revenue_b"),
            F.count(F.when(seen_before, F.col("invoice_no"))).alias("invoice_count_b"),
            F.count_if(~F.col("is_cancelled") & seen_before).alias("purchase_count_b"),
            F.sum("lines_b").alias("line_count_b"),
        )
    )
    after_profile = both.select("customer_id", *PROFILE_COLUMNS)
    before_profile = both.where(F.col("line_count_b") > 0).select(
        "customer_id", *[F.col(f"{c}_b").alias(c) for c in PROFILE_COLUMNS]
    )
    return before_profile, after_profile


def segment_migration(clean: DataFrame, cutoff: dt.datetime = dt.datetime(2022, 7, 1)) -> DataFrame:
    """Customers per (segment before ``cutoff``, segment on the full history).

    ``before`` scores only the dated lines before ``cutoff`` (its own snapshot
    and quintiles); ``after`` scores all lines.  Both profiles come from one
    pass over the lines, and the two per-customer tables are joined with a
    full outer join on customer id.
    """
    before_profile, after_profile = profiles_before_and_after(clean, cutoff)
    before = rfm_segments(rfm_scores(metrics_from_profile(before_profile))).select(
        "customer_id", F.lit(True).alias("scored_before"), F.col("segment").alias("segment_before")
    )
    after = rfm_segments(rfm_scores(metrics_from_profile(after_profile))).select(
        "customer_id", F.lit(True).alias("scored_after"), F.col("segment").alias("segment_after")
    )
    moved = before.join(after, "customer_id", "full")
    return moved.groupBy(
        F.coalesce(F.col("scored_before"), F.lit(False)).alias("scored_before"),
        "segment_before",
        F.coalesce(F.col("scored_after"), F.lit(False)).alias("scored_after"),
        "segment_after",
    ).agg(F.count(F.lit(1)).alias("customers"))


def monthly_customer_state(clean: DataFrame) -> DataFrame:
    """Per customer and snapshot month: running last time, revenue and purchases.

    One row per customer for every month from its first dated month to the
    last month in the data.  The lines are read once and written as one row for
    each invoice and month.  Running totals are kept for the months in which a
    customer was active, and repeated up to the month before the next one.
    """
    month = F.trunc(F.to_date("invoice_ts"), "month").alias("month")
    # Undated lines are left out on reading: a filter on the lines would parse every date twice.
    parts = checkpoint(
        clean.groupBy("customer_id", "invoice_no", month).agg(
            F.max("invoice_ts").alias("invoice_ts"),
            F.sum("revenue").alias("revenue"),
            F.max("is_cancelled").alias("is_cancelled"),
        )
    ).where(F.col("month").isNotNull())
    # An invoice with lines in several months is a purchase of the first one.
    invoices = invoice_rollup(parts).withColumn("month", F.trunc(F.to_date("first_ts"), "month"))
    monthly_invoices = invoices.groupBy("customer_id", "month").agg(
        F.count_if(~F.col("is_cancelled")).alias("new_purchases")
    )
    monthly_lines = (
        parts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "month")
        .agg(F.max("invoice_ts").alias("last_ts"), zero_if_null(F.sum("revenue")).alias("revenue"))
    )
    activity = monthly_lines.join(monthly_invoices, ["customer_id", "month"], "left")
    months = Window.partitionBy("customer_id").orderBy("month")
    running = months.rowsBetween(Window.unboundedPreceding, 0)
    totals = checkpoint(
        activity.select(
            "customer_id",
            "month",
            F.add_months(F.lead("month").over(months), -1).alias("until"),
            F.max("last_ts").over(running).alias("last_ts"),
            F.sum("revenue").over(running).cast("decimal(38,4)").alias("monetary"),
            F.sum("new_purchases").over(running).alias("frequency"),
        )
    )
    until = F.coalesce(F.col("until"), parts.agg(F.max("month")).scalar())
    return totals.select(
        "customer_id",
        F.explode(F.sequence(F.col("month"), until, F.expr("INTERVAL 1 MONTH"))).alias("snapshot_month"),
        "last_ts",
        "monetary",
        "frequency",
    )


def monthly_segment_snapshots(clean: DataFrame) -> DataFrame:
    """Scored customers and their monetary value per segment at the end of every month."""
    state = monthly_customer_state(clean)
    snapshots = state.groupBy("snapshot_month").agg(
        (F.max("last_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot_ts")
    )
    metrics = (
        state.join(F.broadcast(snapshots), "snapshot_month")
        .where((F.col("frequency") >= 1) & (F.col("monetary") > 0))
        .select(
            "snapshot_month",
            "customer_id",
            whole_days_between(F.col("last_ts"), F.col("snapshot_ts")).alias("recency"),
            "monetary",
            "frequency",
        )
    )
    r_cuts = exact_cut_values_by_group(metrics, "snapshot_month", "recency").select(
        "snapshot_month", *[F.col(f"c{i}").alias(f"r{i}") for i in range(4)]
    )
    ranked, stats = rank_rows_by_group(metrics, "snapshot_month", "frequency", "customer_id", materialize=False)
    scored = ranked.join(F.broadcast(r_cuts), "snapshot_month", "left").join(
        F.broadcast(stats.select("snapshot_month", "n")), "snapshot_month"
    )
    r_bin = F.lit(1)
    for i in range(4):
        r_bin = r_bin + (F.col("recency") > F.col(f"r{i}")).cast("int")
    f_bin = F.when(F.col("n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil((F.col("position") - 1) * 5 / (F.col("n") - 1)))
    )
    segments = scored.select(
        "snapshot_month",
        "monetary",
        segment_name((6 - r_bin).cast("int"), f_bin.cast("int")).alias("segment"),
    )
    return segments.groupBy("snapshot_month", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary")
    )



# Reference SQL (DuckDB): RFM segments on the lines before the cutoff and on
# all lines, matched per customer.
def _segment_migration_sql() -> str:
    before = RFM_SEGMENTS_SQL.replace(
        CLEANED_LINES_SQL, f"SELECT * FROM ({CLEANED_LINES_SQL}) AS c WHERE invoice_ts < TIMESTAMP '2022-07-01 00:00:00'"
    )
    return f"""
WITH b AS ({before}), a AS ({RFM_SEGMENTS_SQL})
SELECT b.customer_id IS NOT NULL AS scored_before, b.segment AS segment_before,
       a.customer_id IS NOT NULL AS scored_after, a.segment AS segment_after, count(*) AS customers
FROM b FULL OUTER JOIN a ON a.customer_id = b.customer_id
GROUP BY ALL
"""


SEGMENT_MIGRATION_SQL = _segment_migration_sql()


MONTHLY_SEGMENT_SNAPSHOTS_SQL = f"""
WITH l AS (SELECT * FROM ({CLEANED_LINES_SQL}) AS c WHERE invoice_ts IS NOT NULL),
months AS (
  SELECT unnest(generate_series(min(date_trunc('month', invoice_ts)), max(date_trunc('month', invoice_ts)), INTERVAL 1 MONTH)) AS m
  FROM l),
p AS (
  SELECT CAST(months.m AS DATE) AS snapshot_month, l.customer_id,
         max(l.invoice_ts) AS last_ts, coalesce(sum(l.revenue), 0) AS monetary,
         count(DISTINCT CASE WHEN NOT l.is_cancelled THEN l.invoice_no END) AS frequency
  FROM months JOIN l ON l.invoice_ts < months.m + INTERVAL 1 MONTH
  GROUP BY 1, 2),
s AS (SELECT snapshot_month, max(last_ts) + INTERVAL 1 DAY AS snap FROM p GROUP BY 1),
m AS (
  SELECT p.snapshot_month, p.customer_id, p.monetary, p.frequency,
         date_diff('second', p.last_ts, s.snap) // 86400 AS recency
  FROM p JOIN s USING (snapshot_month) WHERE p.frequency >= 1 AND p.monetary > 0),
f AS (SELECT *, row_number() OVER (PARTITION BY snapshot_month ORDER BY frequency, customer_id) AS rn FROM m),
e AS (SELECT snapshot_month,
             quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(rn::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS fe
      FROM f GROUP BY 1),
b AS (
  SELECT f.snapshot_month, f.monetary,
         5 - ((recency > re[1])::INT + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT) AS r,
         1 + (rn > fe[1])::INT + (rn > fe[2])::INT + (rn > fe[3])::INT + (rn > fe[4])::INT AS fs
  FROM f JOIN e USING (snapshot_month)),
g AS (
  SELECT snapshot_month, monetary,
    CASE WHEN r <= 2 AND fs <= 2 THEN 'Lost'
         WHEN r <= 2 AND fs <= 4 THEN 'At risk'
         WHEN r <= 2 THEN 'Can''t lose'
         WHEN r = 3 AND fs <= 2 THEN 'About to sleep'
         WHEN r = 3 AND fs = 3 THEN 'Need attention'
         WHEN r = 4 AND fs = 1 THEN 'Promising'
         WHEN r <= 4 AND fs >= 4 THEN 'Loyal customer'
         WHEN r = 4 THEN 'Potential Loyalist'
         WHEN fs = 1 THEN 'New customers'
         WHEN fs <= 3 THEN 'Potential Loyalist'
         ELSE 'Champion' END AS segment
  FROM b)
SELECT snapshot_month, segment, count(*) AS customers, sum(monetary) AS monetary
FROM g GROUP BY 1, 2
"""
