"""Keep cleaned lines and customer analyses current from the delivery feed.

The feed delivers invoice lines keyed by ``event_id``; an event can arrive
again unchanged (a redelivery) or with corrected values, and the delivery
with the latest ``received_at`` is the event's current state.

A Structured Streaming query reads the feed and, in ``foreachBatch``, updates
stored tables (see ``keyed_table``):

* ``lines``: the current version of every event, in parts by a hash of the
  event; a delivery that cleaning drops stays as a removal marker;
* ``customers`` and ``months``: the invoice rollup, which is lines and revenue
  per (customer, invoice, time, month, country, cancellation flag), in parts by
  customer and by month.  Each event's new version counts in and its previous
  one out, so a correction or a late line lands where it belongs;
* ``profiles`` and ``monthly_revenue``: the analyses of the parts that changed.

A batch reads and writes only the parts that its events, customers and months
fall in, whatever has been delivered before.  It can run again after a failure
with the same result, and the streaming checkpoint records which batches are
done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import MONEY_TYPE
from basketlens.operators import cohorts, geography, profile, rfm, trends
from basketlens.functions.parsing import invoice_ts_from_text
from basketlens.functions.time import micros_between
from basketlens.functions.text import null_if_missing
from basketlens.operators.cleaning import CLEANED_LINES_SQL, add_invoice_month, cleaned_lines_sql, parsed_lines
from basketlens.plans.ingest import follow_path
from basketlens.schema import FEED_SCHEMA, MONTH_COLUMNS, RAW_COLUMNS
from basketlens.session import checkpoint
from basketlens.sources.tables import read_feed
from basketlens.streaming.keyed_table import KeyedTable

#: Parts of the tables that are kept by event and by customer.  More of them mean
#: smaller ones to rewrite; some thousands suit a feed of billions of lines.
PARTS = 32


def _latest(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``key`` (a partial aggregate)."""
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_r")).select(*key, "_r.*")


def delivery_changes(batch: DataFrame) -> DataFrame:
    """The latest delivery of each event in a batch, parsed, with a kept flag."""
    latest = _latest(batch.select(*[f.name for f in FEED_SCHEMA.fields]), ["event_id"], ["received_at"])
    parsed = parsed_lines(latest, keep=("event_id", "received_at"))
    return parsed.withColumn("kept", F.col("drop_reason").isNull()).drop("drop_reason")


ROLLUP_KEY = ("customer_id", "invoice_no", "invoice_ts", "invoice_month", "country", "is_cancelled")


def _contributions(versions: DataFrame, sign: int) -> DataFrame:
    """Signed line and revenue counts of kept event versions, by rollup key."""
    kept = add_invoice_month(versions.where(F.col("kept")))
    return kept.select(
        *ROLLUP_KEY,
        F.lit(sign).cast("long").alias("lines"),
        (F.coalesce(F.col("revenue"), F.lit(0)) * sign).cast(MONEY_TYPE).alias("revenue"),
    )


def _summed(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy(*ROLLUP_KEY).agg(F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY_TYPE).alias("revenue"))


class FeedState:
    """The tables that follow a feed, in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str, parts: int = PARTS):
        base = base_dir.rstrip("/")
        versions = delivery_changes(spark.createDataFrame([], FEED_SCHEMA))
        rollup = _contributions(versions, 1)
        by_hash = lambda column: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
        by_month = F.coalesce(F.year("invoice_month") * 12 + F.month("invoice_month"), F.lit(0)).cast("int")
        self.lines = KeyedTable(f"{base}/lines", versions, by_hash("event_id"))
        self.customers = KeyedTable(f"{base}/customers", rollup, by_hash("customer_id"))
        self.months = KeyedTable(f"{base}/months", rollup, by_month)
        self.profiles = KeyedTable(f"{base}/profiles", profile_from_rollup(rollup).limit(0), by_hash("customer_id"))
        self.monthly_revenue = KeyedTable(f"{base}/monthly_revenue", monthly_revenue_from_rollup(rollup).limit(0), by_month)

    def apply(self, batch: DataFrame, batch_id: int, rollup: bool = True) -> None:
        """Merge one batch of deliveries into every table."""
        new = checkpoint(delivery_changes(batch))
        parts = self.lines.parts_of(new)
        before = self.lines.after(batch_id - 1, parts)
        merged = self.lines.replace(batch_id, _latest(before.unionByName(new), ["event_id"], ["received_at"]), parts)
        if rollup:
            events = new.select("event_id")
            changed = [_contributions(versions.join(events, "event_id", "left_semi"), sign) for versions, sign in ((merged, 1), (before, -1))]
            deltas = checkpoint(_summed(changed[0].unionByName(changed[1])).where((F.col("lines") != 0) | (F.col("revenue") != 0)))
            for table, analysis, result in (
                (self.customers, profile_from_rollup, self.profiles),
                (self.months, monthly_revenue_from_rollup, self.monthly_revenue),
            ):
                parts = table.parts_of(deltas)
                now = _summed(table.after(batch_id - 1, parts).unionByName(deltas)).where(F.col("lines") > 0)
                result.replace(batch_id, analysis(table.replace(batch_id, now, parts)), parts)


def current_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cleaned lines: the latest delivery of every event that cleaning keeps."""
    kept = FeedState(spark, base_dir).lines.current().where(F.col("kept"))
    return add_invoice_month(kept).select(*MONTH_COLUMNS, "event_id", "received_at")


def invoice_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines and revenue per rollup key."""
    return FeedState(spark, base_dir).customers.current()


def process_batch(batch: DataFrame, batch_id: int, base_dir: str, rollup: bool = True) -> None:
    """Apply one micro-batch to the tables in ``base_dir``."""
    FeedState(batch.sparkSession, base_dir).apply(batch, batch_id, rollup)


def follow_feed(
    spark: SparkSession,
    feed_path: str,
    base_dir: str,
    rollup: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every feed file not yet processed, then stop.

    Progress lives in ``<base_dir>/_checkpoint``; calling again after a stop
    or with new feed files continues from there.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(follow_path(feed_path))
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, base_dir, rollup))
        .option("checkpointLocation", f"{base_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Analyses read from the invoice rollup.  Each is an aggregation with
# partial aggregation before its shuffle, so a hot customer or country adds
# one partial row per task.


def profile_from_rollup(rollup: DataFrame) -> DataFrame:
    """``customer_profile`` from rollup rows (lines and revenue already summed)."""
    per_invoice = rollup.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.max("is_cancelled").alias("is_cancelled"),
    )
    return per_invoice.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("net_revenue"),
        F.count("invoice_no").alias("invoice_count"),
        F.count_if(~F.col("is_cancelled")).alias("purchase_count"),
        F.sum("lines").alias("line_count"),
    )


def country_summary_from_rollup(rollup: DataFrame) -> DataFrame:
    """``country_summary`` from rollup rows."""
    totals = (
        rollup.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            F.coalesce(F.sum(F.when(~F.col("is_cancelled"), F.col("revenue"))), F.lit(0)).cast(MONEY_TYPE).alias("total_revenue"),
        )
    )
    everything = Window.partitionBy()
    return totals.select(
        "country",
        "line_count",
        "distinct_customers",
        "total_revenue",
        (F.col("line_count") * 100.0 / F.sum("line_count").over(everything)).alias("line_pct"),
        F.try_divide(
            F.col("total_revenue").cast("double") * 100.0, F.sum("total_revenue").over(everything).cast("double")
        ).alias("revenue_pct"),
    ).orderBy(F.desc("line_count"), F.asc("country"))


def monthly_revenue_from_rollup(rollup: DataFrame) -> DataFrame:
    """``monthly_revenue`` from rollup rows."""
    return (
        rollup.where(F.col("invoice_month").isNotNull())
        .groupBy("invoice_month")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("net_revenue"),
            F.coalesce(F.sum(F.when(F.col("is_cancelled"), F.col("revenue"))), F.lit(0)).cast(MONEY_TYPE).alias("cancelled_revenue"),
        )
    )


def cohort_counts_from_rollup(rollup: DataFrame) -> DataFrame:
    """``cohort_counts`` from rollup rows, via (customer, month) activity."""
    active = rollup.where(F.col("invoice_month").isNotNull()).select("customer_id", "invoice_month").distinct()
    first = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    cells = active.withColumn("cohort_month", first).select(
        "cohort_month", cohorts.month_offset(F.col("invoice_month"), F.col("cohort_month")).alias("cohort_index")
    )
    return cells.groupBy("cohort_month", "cohort_index").agg(F.count(F.lit(1)).alias("active_customers"))


# Batch reports over all deliveries of the feed.


def _line_changed(prev: str, cur: str) -> Column:
    diffs = [~F.col(f"{prev}{c}").eqNullSafe(F.col(f"{cur}{c}")) for c in RAW_COLUMNS]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def feed_batch_stats(feed: DataFrame) -> DataFrame:
    """Per upload batch: deliveries, new events, redeliveries and corrections.

    Deliveries of one event are ordered by ``received_at`` in a window
    partitioned by event, which holds only that event's few deliveries.
    """
    order = Window.partitionBy("event_id").orderBy("received_at")
    prev = feed.select(
        "event_id",
        "batch_no",
        F.row_number().over(order).alias("nth"),
        *[F.col(c).alias(f"cur_{c}") for c in RAW_COLUMNS],
        *[F.lag(c).over(order).alias(f"prev_{c}") for c in RAW_COLUMNS],
    )
    first = F.col("nth") == 1
    return prev.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(first).alias("new_events"),
        (F.count(F.lit(1)) - F.count_if(first)).alias("redeliveries"),
        F.count_if(~first & _line_changed("prev_", "cur_")).alias("corrections"),
    )


def late_arrivals(feed: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Per invoice month: events by first delivery, how many came late, and the worst lag.

    An event's first delivery is its earliest ``received_at`` (a partial
    aggregate per event); its invoice time is parsed with the cleaning rules
    and events without one are left out.  Lags are exact zoneless differences.
    """
    first = feed.groupBy("event_id").agg(
        F.min_by(F.struct("received_at", "InvoiceDate"), F.col("received_at")).alias("_f")
    )
    ts = invoice_ts_from_text(null_if_missing(F.col("_f.InvoiceDate")))
    dated = first.select(F.col("_f.received_at").alias("received_at"), ts.alias("invoice_ts")).where(
        F.col("invoice_ts").isNotNull()
    )
    lag_us = micros_between(F.col("invoice_ts"), F.col("received_at"))
    return (
        dated.withColumn("invoice_month", F.trunc(F.to_date("invoice_ts"), "month"))
        .groupBy("invoice_month")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(lag_us > lateness_days * 86_400_000_000).alias("late_events"),
            F.max(lag_us / 3_600_000_000.0).alias("max_lag_hours"),
        )
    )


def month_close_restatement(feed: DataFrame) -> DataFrame:
    """Each month's revenue as known when it closed, next to what the feed says now.

    A month closes as the next one begins.  A delivery stands for its event from
    its arrival until the next delivery of that event, so one window per event
    tells which version was current at the close and which is today; copies of
    a delivery end each other at once.  What changed since then is split into
    ``late_revenue``, of events first delivered after the close, and
    ``correction``, all the rest.
    """
    of_event = Window.partitionBy("event_id")
    parsed = add_invoice_month(parsed_lines(feed, keep=("event_id", "received_at")))
    versions = parsed.select(
        "invoice_month",
        "revenue",
        "received_at",
        F.col("drop_reason").isNull().alias("kept"),
        F.add_months("invoice_month", 1).cast("timestamp_ntz").alias("close"),
        F.lead("received_at").over(of_event.orderBy("received_at")).alias("until"),
        F.min("received_at").over(of_event).alias("first_received"),
    )
    closed = (F.col("received_at") < F.col("close")) & F.coalesce(F.col("until") >= F.col("close"), F.lit(True))
    current = F.col("until").isNull()

    def revenue(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("revenue"))), F.lit(0)).cast(MONEY_TYPE)

    months = versions.where(F.col("kept") & F.col("invoice_month").isNotNull() & (closed | current)).groupBy("invoice_month").agg(
        F.count_if(closed).alias("closed_lines"),
        revenue(closed).alias("closed_revenue"),
        F.count_if(current).alias("current_lines"),
        revenue(current).alias("current_revenue"),
        revenue(current & (F.col("first_received") >= F.col("close"))).alias("late_revenue"),
    )
    return months.withColumn("correction", (F.col("current_revenue") - F.col("closed_revenue") - F.col("late_revenue")).cast(MONEY_TYPE))


# Query functions over a folder of tables.


def _run(spark: SparkSession, data_dir: str, rollup: bool = True) -> str:
    from basketlens.plans.batch import fresh_output_dir
    from basketlens.sources.tables import table_path

    base = fresh_output_dir(spark, "feed")
    follow_feed(spark, table_path(data_dir, "invoice_feed"), base, rollup)
    return base


def feed_upsert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_lines(spark, _run(spark, data_dir, rollup=False))


def incremental_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedState(spark, _run(spark, data_dir)).profiles.current()


def streaming_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.metrics_from_profile(FeedState(spark, _run(spark, data_dir)).profiles.current())


def streaming_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_summary_from_rollup(invoice_rollup(spark, _run(spark, data_dir)))


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedState(spark, _run(spark, data_dir)).monthly_revenue.current()


def streaming_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_counts_from_rollup(invoice_rollup(spark, _run(spark, data_dir)))


def feed_batch_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.sources.tables import table_path

    return feed_batch_stats(read_feed(spark, table_path(data_dir, "invoice_feed")))


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.sources.tables import table_path

    return late_arrivals(read_feed(spark, table_path(data_dir, "invoice_feed")))


def month_close_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.sources.tables import table_path

    return month_close_restatement(read_feed(spark, table_path(data_dir, "invoice_feed")))


# Reference SQL (DuckDB): the current state of every event is its latest
# delivery; the batch analyses then run on those lines.
LATEST_DELIVERIES_SQL = """
(SELECT * EXCLUDE (rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM invoice_feed)
 WHERE rn = 1) AS invoice_lines
"""

_CURRENT_CLEAN_SQL = cleaned_lines_sql(LATEST_DELIVERIES_SQL)

FEED_UPSERT_LINES_SQL = f"""
SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS invoice_month
FROM ({cleaned_lines_sql(LATEST_DELIVERIES_SQL, ("event_id", "received_at"))}) AS c
"""
FEED_UPSERT_LINES_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       is_cancelled, revenue, invoice_month, event_id, received_at
FROM ({FEED_UPSERT_LINES_SQL}) AS u
"""


def _on_feed(sql: str) -> str:
    return sql.replace(CLEANED_LINES_SQL, _CURRENT_CLEAN_SQL)


INCREMENTAL_CUSTOMER_PROFILE_SQL = _on_feed(profile.CUSTOMER_PROFILE_SQL)
STREAMING_RFM_METRICS_SQL = _on_feed(rfm.RFM_METRICS_SQL)
STREAMING_COUNTRY_SUMMARY_SQL = _on_feed(geography.COUNTRY_SUMMARY_SQL)
STREAMING_MONTHLY_REVENUE_SQL = _on_feed(trends.MONTHLY_REVENUE_SQL)
STREAMING_COHORT_COUNTS_SQL = _on_feed(cohorts.COHORT_COUNTS_SQL)

FEED_BATCH_STATS_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS nth,
         lag(struct_pack(InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country))
           OVER (PARTITION BY event_id ORDER BY received_at) AS prev
  FROM invoice_feed)
SELECT batch_no, count(*) AS deliveries, count(*) FILTER (WHERE nth = 1) AS new_events,
       count(*) FILTER (WHERE nth > 1) AS redeliveries,
       count(*) FILTER (WHERE nth > 1 AND (
         prev.InvoiceNo IS DISTINCT FROM InvoiceNo OR prev.StockCode IS DISTINCT FROM StockCode
         OR prev.Description IS DISTINCT FROM Description OR prev.Quantity IS DISTINCT FROM Quantity
         OR prev.InvoiceDate IS DISTINCT FROM InvoiceDate OR prev.UnitPrice IS DISTINCT FROM UnitPrice
         OR prev.CustomerID IS DISTINCT FROM CustomerID OR prev.Country IS DISTINCT FROM Country)) AS corrections
FROM d GROUP BY batch_no
"""

LATE_ARRIVALS_SQL = r"""
WITH f AS (SELECT event_id, arg_min(struct_pack(received_at, InvoiceDate), received_at) AS d FROM invoice_feed GROUP BY event_id),
p AS (SELECT d.received_at AS received_at,
             CASE WHEN regexp_full_match(d.InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} +\d{1,2}:\d{1,2}')
                  THEN try_strptime(regexp_replace(d.InvoiceDate, ' +', ' ', 'g'), '%m/%d/%Y %H:%M') END AS invoice_ts
      FROM f)
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS invoice_month, count(*) AS events,
       count(*) FILTER (WHERE date_diff('microsecond', invoice_ts, received_at) > 86400000000) AS late_events,
       max(date_diff('microsecond', invoice_ts, received_at)) / 3600000000.0 AS max_lag_hours
FROM p WHERE invoice_ts IS NOT NULL GROUP BY 1
"""

# For every month, the latest delivery of each event before its close.
_LINES_AT_CLOSE = """
(SELECT f.*, m.close FROM invoice_feed AS f JOIN (
   SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2060-01-01', INTERVAL 1 MONTH)) AS close) AS m
   ON f.received_at < m.close AND m.close >= (SELECT min(received_at) FROM invoice_feed) AND m.close <= (SELECT date_trunc('month', max(received_at)) + INTERVAL 1 MONTH FROM invoice_feed)
 QUALIFY row_number() OVER (PARTITION BY event_id, m.close ORDER BY received_at DESC) = 1) AS invoice_lines
"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH closed AS (SELECT date_trunc('month', invoice_ts) AS m, count(*) AS n, sum(revenue) AS v
                FROM ({cleaned_lines_sql(_LINES_AT_CLOSE, ("close",))}) AS c
                WHERE date_trunc('month', invoice_ts) + INTERVAL 1 MONTH = close GROUP BY 1),
born AS (SELECT event_id, min(received_at) AS born FROM invoice_feed GROUP BY 1),
current AS (SELECT date_trunc('month', invoice_ts) AS m, count(*) AS n, sum(revenue) AS v,
                   coalesce(sum(revenue) FILTER (WHERE born >= date_trunc('month', invoice_ts) + INTERVAL 1 MONTH), 0) AS late
            FROM ({cleaned_lines_sql(LATEST_DELIVERIES_SQL, ("event_id",))}) AS c JOIN born USING (event_id) WHERE invoice_ts IS NOT NULL GROUP BY 1)
SELECT CAST(m AS DATE) AS invoice_month, coalesce(closed.n, 0) AS closed_lines, coalesce(closed.v, 0) AS closed_revenue,
       coalesce(current.n, 0) AS current_lines, coalesce(current.v, 0) AS current_revenue, coalesce(late, 0) AS late_revenue,
       coalesce(current.v, 0) - coalesce(closed.v, 0) - coalesce(late, 0) AS correction
FROM closed FULL JOIN current USING (m)
"""
