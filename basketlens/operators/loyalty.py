"""When customers come back, who stays away too long, and what both do to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import MONEY_TYPE
from basketlens.functions.time import whole_days_between
from basketlens.operators.cleaning import CLEANED_LINES_SQL, CLEANED_MONTH_LINES_SQL
from basketlens.operators.profile import zero_if_null
from basketlens.session import checkpoint


def repeat_purchase_curve(clean: DataFrame) -> DataFrame:
    """The share of customers who bought a second time within each number of days.

    Customers who have bought on one day only may still return, so they count as
    at risk up to the latest purchase of anyone and not as lost (the Kaplan-Meier
    estimate).  One row per number of ``days`` after which someone came back:
    customers still ``at_risk`` then, those who ``repeated`` on that day, and the
    ``repeat_share`` so far.
    """
    bought = clean.where(~F.col("is_cancelled")).select("customer_id", F.to_date("invoice_ts").alias("day"))
    # Undated lines are left out on reading: a filter on the lines would parse every date twice.
    days = checkpoint(bought.distinct()).where(F.col("day").isNotNull())
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("day"))
    first_two = days.withColumn("place", place).where(F.col("place") <= 2).groupBy("customer_id").agg(
        F.min("day").alias("first"), F.max(F.when(F.col("place") == 2, F.col("day"))).alias("second")
    )
    waited = F.datediff(F.coalesce("second", days.agg(F.max("day")).scalar()), "first")
    # One row for each number of days from here on.
    counts = first_two.groupBy(waited.alias("days")).agg(F.count(F.lit(1)).alias("customers"), F.count("second").alias("repeated"))
    everyone = Window.partitionBy()
    at_risk = F.sum("customers").over(everyone.orderBy(F.desc("days")))
    came_back = counts.withColumn("at_risk", at_risk).where(F.col("repeated") > 0)
    unfinished = F.product(1 - F.col("repeated") / F.col("at_risk")).over(everyone.orderBy("days"))
    return came_back.select("days", "at_risk", "repeated", (1 - unfinished).alias("repeat_share"))


def customer_churn_flags(clean: DataFrame, multiple: float = 3) -> DataFrame:
    """Customers who have been away for more than ``multiple`` times their usual gap.

    The usual gap is the exact median number of days between a customer's
    successive active days; recency is measured as for RFM.  A customer seen on
    fewer than two days has no usual gap and no flag.
    """
    day = F.to_date("invoice_ts").alias("day")
    days = checkpoint(clean.groupBy("customer_id", day).agg(F.max("invoice_ts").alias("last_ts")))
    before = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    snapshot = days.agg(F.max("last_ts") + F.expr("INTERVAL 1 DAY")).scalar()
    customers = days.withColumn("gap", F.datediff("day", before)).groupBy("customer_id").agg(
        F.count("day").alias("active_days"), F.median("gap").alias("median_gap_days"), F.max("last_ts").alias("last_ts")
    )
    recency = customers.withColumn("recency", whole_days_between(F.col("last_ts"), snapshot)).drop("last_ts")
    return recency.withColumn("is_overdue", F.col("recency") > multiple * F.col("median_gap_days"))


def revenue_bridge(monthly: DataFrame) -> DataFrame:
    """How revenue moved from each month to the next, by what customers did.

    ``monthly`` holds a customer's net ``revenue`` in each active month.  The
    revenue of the month before (opening), plus that of new and returning
    customers, the growth and decline of those who stayed and the loss of those
    who did not come, makes the month's own (closing).  Months without any line
    have a row too.
    """
    of_customer = Window.partitionBy("customer_id").orderBy("invoice_month")
    following = lambda month: F.add_months(month, 1)
    rows = monthly.select(
        "invoice_month",
        F.col("revenue").alias("now"),
        F.lag("invoice_month").over(of_customer).alias("last_month"),
        F.lag("revenue").over(of_customer).alias("before"),
        F.lead("invoice_month").over(of_customer).alias("next_month"),
    )
    kept = F.coalesce(following(F.col("last_month")) == F.col("invoice_month"), F.lit(False))
    state = F.when(F.col("last_month").isNull(), "new").when(kept, "kept").otherwise("returning")
    left = F.coalesce(F.col("next_month") != following(F.col("invoice_month")), F.lit(True))
    nothing = F.lit(None).cast(MONEY_TYPE)
    here = F.struct(F.col("invoice_month").alias("month"), state.alias("state"), F.col("now").alias("revenue"), F.when(kept, F.col("now") - F.col("before")).otherwise(nothing).cast(MONEY_TYPE).alias("change"))
    after = F.struct(following(F.col("invoice_month")).alias("month"), F.when(left, "lost").otherwise("stayed").alias("state"), F.col("now").alias("revenue"), nothing.alias("change"))
    moves = rows.select(F.explode(F.array(here, after)).alias("move")).select("move.*")

    def total(column: str, *states: str, where=F.lit(True)):
        return F.sum(F.when(F.col("state").isin(*states) & where, F.col(column)))

    sums = moves.groupBy("month").agg(
        total("revenue", "lost", "stayed").alias("opening_revenue"),
        total("revenue", "new").alias("new_revenue"),
        total("revenue", "returning").alias("returning_revenue"),
        total("change", "kept", where=F.col("change") > 0).alias("expansion"),
        total("change", "kept", where=F.col("change") < 0).alias("contraction"),
        (-total("revenue", "lost")).alias("lost_revenue"),
        total("revenue", "new", "kept", "returning").alias("closing_revenue"),
        *[F.count_if(F.col("state") == s).alias(f"{s}_customers") for s in ("new", "returning", "kept", "lost")],
    )
    span = monthly.agg(F.min("invoice_month").alias("a"), F.max("invoice_month").alias("b")).where("a IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    filled = [zero_if_null(F.col(c)).cast(MONEY_TYPE).alias(c) if not c.endswith("_customers") else F.coalesce(c, F.lit(0)).alias(c) for c in sums.columns[1:]]
    return months.join(sums, "month", "left").select(F.col("month").alias("invoice_month"), *filled)


# Reference SQL (DuckDB).
REPEAT_PURCHASE_CURVE_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM ({CLEANED_LINES_SQL}) AS c WHERE NOT is_cancelled AND invoice_ts IS NOT NULL),
t AS (SELECT list_sort(list(day)) AS days FROM d GROUP BY customer_id),
w AS (SELECT date_diff('day', days[1], coalesce(days[2], (SELECT max(day) FROM d))) AS days, len(days) > 1 AS again FROM t),
h AS (SELECT days, (SELECT count(*) FROM w AS o WHERE o.days >= e.days) AS at_risk, count(*) AS repeated FROM w AS e WHERE again GROUP BY days)
SELECT days, at_risk, repeated, 1 - product(1 - repeated / at_risk) OVER (ORDER BY days) AS repeat_share FROM h
"""

CUSTOMER_CHURN_FLAGS_SQL = f"""
WITH c AS ({CLEANED_LINES_SQL}),
d AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM c WHERE invoice_ts IS NOT NULL),
g AS (SELECT customer_id, date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM d),
m AS (SELECT customer_id, count(*) AS active_days, median(gap) AS median_gap_days FROM g GROUP BY 1),
r AS (SELECT customer_id, floor(date_diff('second', max(invoice_ts), (SELECT max(invoice_ts) + INTERVAL 1 DAY FROM c)) / 86400)::BIGINT AS recency FROM c GROUP BY 1)
SELECT customer_id, coalesce(active_days, 0) AS active_days, median_gap_days, recency, recency > 3 * median_gap_days AS is_overdue
FROM r LEFT JOIN m USING (customer_id)
"""

REVENUE_BRIDGE_SQL = f"""
WITH r AS (SELECT customer_id, invoice_month AS m, coalesce(sum(revenue), 0) AS v FROM ({CLEANED_MONTH_LINES_SQL}) AS c WHERE invoice_month IS NOT NULL GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM r), (SELECT max(m) FROM r), INTERVAL 1 MONTH)) AS DATE) AS m),
born AS (SELECT customer_id, min(m) AS b FROM r GROUP BY 1),
x AS (SELECT months.m, born.b, now.v AS v, before.v AS p FROM months CROSS JOIN born
      LEFT JOIN r AS now ON now.customer_id = born.customer_id AND now.m = months.m
      LEFT JOIN r AS before ON before.customer_id = born.customer_id AND before.m = months.m - INTERVAL 1 MONTH)
SELECT m AS invoice_month, coalesce(sum(p), 0) AS opening_revenue,
       coalesce(sum(v) FILTER (WHERE b = m), 0) AS new_revenue,
       coalesce(sum(v) FILTER (WHERE b < m AND p IS NULL), 0) AS returning_revenue,
       coalesce(sum(v - p) FILTER (WHERE v > p), 0) AS expansion,
       coalesce(sum(v - p) FILTER (WHERE v < p), 0) AS contraction,
       coalesce(-sum(p) FILTER (WHERE v IS NULL), 0) AS lost_revenue,
       coalesce(sum(v), 0) AS closing_revenue,
       count(v) FILTER (WHERE b = m) AS new_customers,
       count(v) FILTER (WHERE b < m AND p IS NULL) AS returning_customers,
       count(v) FILTER (WHERE p IS NOT NULL) AS kept_customers,
       count(p) FILTER (WHERE v IS NULL) AS lost_customers
FROM x GROUP BY m
"""
