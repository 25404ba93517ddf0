"""Recency, frequency and monetary (RFM) scoring and rule-based segments.

Quintile scores need each customer's rank among all scored customers.  The
ranks come from ``ordering``: recency and monetary only need their four exact
cut values (found on a value histogram), and the frequency score needs each
customer's unique position in (frequency, customer_id) order.  No step sorts
all customers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.time import whole_days_between
from basketlens.operators.ordering import exact_cut_values_by_group, quintile_bin_from_position, rank_rows
from basketlens.operators.cleaning import CLEANED_LINES_SQL
from basketlens.operators.profile import CUSTOMER_PROFILE_SQL, customer_profile, snapshot_of
from basketlens.session import checkpoint

SCORE_COLUMNS = ("customer_id", "recency", "monetary", "frequency", "r_score", "f_score", "m_score", "rfm_score")


def metrics_from_profile(profile: DataFrame) -> DataFrame:
    """RFM metrics of every customer with a purchase and positive net spend.

    ``recency`` counts whole days from the customer's latest line to the
    snapshot (latest line of all customers plus one day), so it is at least 1.
    """
    snapshot = snapshot_of(profile)
    return profile.where((F.col("purchase_count") >= 1) & (F.col("net_revenue") > 0)).select(
        "customer_id",
        whole_days_between(F.col("last_ts"), snapshot).alias("recency"),
        F.col("net_revenue").alias("monetary"),
        F.col("purchase_count").alias("frequency"),
    )


def rfm_metrics(clean: DataFrame) -> DataFrame:
    """Recency, monetary and frequency of the scored customers of cleaned lines.

    The customer profile is written once, so the snapshot (a scalar over all
    customers) and the metrics read customers, not lines, a second time.
    """
    return metrics_from_profile(checkpoint(customer_profile(clean)))


def bin_from_cuts(value: Column, cuts: list) -> Column:
    """1 plus the number of cut values that ``value`` exceeds."""
    exceeded = [(value > F.lit(c)).cast("int") for c in cuts]
    total = F.lit(1)
    for e in exceeded:
        total = total + e
    return total.cast("int")


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores 1..5 for R (reversed), F and M, and the three-digit code.

    R and M use value quintiles (equal values share a score); F uses the
    position in (frequency, customer_id) order, so equal frequencies can
    differ.  A customer without a dated line has no R score and no code.

    ``metrics`` are read several times; those of ``rfm_metrics`` and
    ``metrics_from_profile`` are a cheap selection from a written profile.
    """
    cuts = measure_cuts(metrics)
    r_cuts, m_cuts = cuts.get("recency", ([], 0))[0], cuts.get("monetary", ([], 0))[0]
    ranked = rank_rows(metrics, "frequency", "customer_id", materialize=False)
    r_score = F.when(F.col("recency").isNotNull(), 6 - bin_from_cuts(F.col("recency"), r_cuts)).cast("int")
    f_score = quintile_bin_from_position(F.col("position"), ranked.rows)
    m_score = bin_from_cuts(F.col("monetary"), m_cuts)
    scored = ranked.df.select(
        "customer_id",
        "recency",
        "monetary",
        "frequency",
        r_score.alias("r_score"),
        f_score.alias("f_score"),
        m_score.alias("m_score"),
    )
    code = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return scored.withColumn("rfm_score", code)


def measure_cuts(metrics: DataFrame) -> dict[str, tuple[list, int]]:
    """Exact quintile cut values and counts of recency and monetary, in one pass.

    Both measures are stacked as (measure, value) and ranked per measure, so
    the sketch, bucket counts and cut lookup run once for both.
    """
    stacked = metrics.select(F.lit("recency").alias("measure"), F.col("recency").cast("decimal(38,4)").alias("value")).unionByName(
        metrics.select(F.lit("monetary").alias("measure"), F.col("monetary").cast("decimal(38,4)").alias("value"))
    )
    rows = exact_cut_values_by_group(stacked, "measure", "value").collect()
    return {r["measure"]: ([r[f"c{i}"] for i in range(4)], int(r["n"])) for r in rows}


def segment_name(r: Column, f: Column) -> Column:
    """Segment of a customer from its R and F scores; the ten rules cover all 25 pairs."""
    return (
        F.when(r.isNull() | f.isNull(), F.lit(None).cast("string"))
        .when((r <= 2) & (f <= 2), "Lost")
        .when((r <= 2) & (f <= 4), "At risk")
        .when(r <= 2, "Can't lose")
        .when((r == 3) & (f <= 2), "About to sleep")
        .when((r == 3) & (f == 3), "Need attention")
        .when((r == 4) & (f == 1), "Promising")
        .when((r <= 4) & (f >= 4), "Loyal customer")
        .when((r == 5) & (f == 1), "New customers")
        .when(f <= 3, "Potential Loyalist")
        .otherwise("Champion")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scored customers with their named segment."""
    return scores.withColumn("segment", segment_name(F.col("r_score"), F.col("f_score")))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Revenue, customer count and both shares (0 to 1) per segment.

    The grand totals come from a window over the grouped table, which has one
    row per segment (eleven at most), never over customers.
    """
    grouped = segments.groupBy("segment").agg(
        F.sum("monetary").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_customers"),
    )
    everything = Window.partitionBy()
    return grouped.select(
        "segment",
        "total_revenue",
        "total_customers",
        F.try_divide(F.col("total_customers").cast("double"), F.sum("total_customers").over(everything).cast("double")).alias("customer_share"),
        F.try_divide(F.col("total_revenue").cast("double"), F.sum("total_revenue").over(everything).cast("double")).alias("revenue_share"),
    ).orderBy(F.desc("total_revenue"), F.asc("segment"))


def rfm_quintile_cuts(metrics: DataFrame) -> DataFrame:
    """The four exact cut values of recency and of monetary, for scoring later.

    Cut k is the sorted value at zero-based position ``floor(k(n-1)/5)``; a
    value's bin is 1 plus the number of cuts it exceeds.
    """
    metrics = checkpoint(metrics)
    cuts = measure_cuts(metrics)
    rows = []
    for measure in ("recency", "monetary"):
        values, n = cuts.get(measure, ([], 0))
        rows += [(measure, k + 1, float(v), n) for k, v in enumerate(values)]
    schema = T.StructType(
        [
            T.StructField("measure", T.StringType()),
            T.StructField("k", T.IntegerType()),
            T.StructField("cut_value", T.DoubleType()),
            T.StructField("n", T.LongType()),
        ]
    )
    return metrics.sparkSession.createDataFrame(rows, schema)


def rfm_code_counts(scores: DataFrame) -> DataFrame:
    """Customers and summed monetary value per three-digit RFM code."""
    return scores.groupBy("rfm_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("monetary"),
    )


# Reference SQL (DuckDB).  Quintile edges use quantile_cont (linear
# interpolation) and right-closed bins, independently of the rank formula used
# by the Spark code.
RFM_METRICS_SQL = f"""
WITH profile AS ({CUSTOMER_PROFILE_SQL}),
snap AS (SELECT max(last_ts) + INTERVAL 1 DAY AS s FROM profile)
SELECT customer_id,
       CAST(date_diff('second', last_ts, s) // 86400 AS BIGINT) AS recency,
       net_revenue AS monetary,
       purchase_count AS frequency
FROM profile, snap
WHERE purchase_count >= 1 AND net_revenue > 0
"""

RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
f AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS rn FROM m),
e AS (SELECT quantile_cont(recency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS me,
             quantile_cont(rn::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS fe
      FROM f),
b AS (
  SELECT customer_id, recency, monetary, frequency,
         CASE WHEN recency IS NOT NULL THEN 5 - ((recency > re[1])::INT + (recency > re[2])::INT
              + (recency > re[3])::INT + (recency > re[4])::INT) END AS r_score,
         1 + (rn > fe[1])::INT + (rn > fe[2])::INT + (rn > fe[3])::INT + (rn > fe[4])::INT AS f_score,
         1 + (monetary::DOUBLE > me[1])::INT + (monetary::DOUBLE > me[2])::INT
           + (monetary::DOUBLE > me[3])::INT + (monetary::DOUBLE > me[4])::INT AS m_score
  FROM f, e)
SELECT customer_id, recency, monetary, frequency, CAST(r_score AS INTEGER) AS r_score,
       CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
FROM b
"""

RFM_SEGMENTS_SQL = f"""
SELECT *,
  CASE WHEN r_score IS NULL THEN NULL
       WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
       WHEN r_score <= 2 AND f_score <= 4 THEN 'At risk'
       WHEN r_score <= 2 THEN 'Can''t lose'
       WHEN r_score = 3 AND f_score <= 2 THEN 'About to sleep'
       WHEN r_score = 3 AND f_score = 3 THEN 'Need attention'
       WHEN r_score = 4 AND f_score = 1 THEN 'Promising'
       WHEN r_score <= 4 AND f_score >= 4 THEN 'Loyal customer'
       WHEN r_score = 4 THEN 'Potential Loyalist'
       WHEN f_score = 1 THEN 'New customers'
       WHEN f_score <= 3 THEN 'Potential Loyalist'
       ELSE 'Champion' END AS segment
FROM ({RFM_SCORES_SQL}) AS scores
"""

SEGMENT_SUMMARY_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL})
SELECT segment, sum(monetary) AS total_revenue, count(*) AS total_customers,
       count(*)::DOUBLE / (SELECT count(*) FROM s) AS customer_share,
       sum(monetary)::DOUBLE / (SELECT sum(monetary) FROM s)::DOUBLE AS revenue_share
FROM s GROUP BY segment
ORDER BY total_revenue DESC, segment
"""

RFM_CODE_COUNTS_SQL = f"""
SELECT rfm_score, count(*) AS customers, sum(monetary) AS monetary
FROM ({RFM_SCORES_SQL}) AS scores GROUP BY rfm_score
"""

RFM_QUINTILE_CUTS_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
v AS (SELECT 'recency' AS measure, list_sort(list(recency::DOUBLE) FILTER (WHERE recency IS NOT NULL)) AS vals FROM m
      UNION ALL
      SELECT 'monetary', list_sort(list(monetary::DOUBLE)) FROM m),
k AS (SELECT unnest([1, 2, 3, 4]) AS k)
SELECT measure, CAST(k AS INTEGER) AS k,
       vals[CAST(floor(k * (len(vals) - 1) / 5) AS BIGINT) + 1] AS cut_value,
       CAST(len(vals) AS BIGINT) AS n
FROM v, k WHERE len(vals) > 0
"""


def segment_product_mix(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Lines, distinct customers and net revenue per (segment, stock code).

    Shows what each segment buys.  Lines are first summed per customer and
    stock code, so a customer with a large share of all lines joins its
    segment with one row per product, and distinct customers become a count.
    """
    bought = clean.groupBy("customer_id", "stock_code").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    tagged = bought.join(segments.select("customer_id", "segment"), "customer_id")
    return tagged.groupBy("segment", "stock_code").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("net_revenue"),
    )


SEGMENT_PRODUCT_MIX_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}), l AS ({CLEANED_LINES_SQL})
SELECT s.segment, l.stock_code, count(*) AS lines, count(DISTINCT l.customer_id) AS customers,
       coalesce(sum(l.revenue), 0) AS net_revenue
FROM l JOIN s USING (customer_id) GROUP BY s.segment, l.stock_code
"""
