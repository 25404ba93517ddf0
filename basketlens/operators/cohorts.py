"""Monthly acquisition cohorts and retention.

Every cohort measure is derived from the (customer, month) activity table,
which holds at most one row per customer and calendar month.  The first
active month per customer is a window over that small table, so a customer
with a huge number of lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.cleaning import CLEANED_MONTH_LINES_SQL
from basketlens.operators.profile import zero_if_null
from basketlens.session import checkpoint


def month_offset(month: Column, cohort: Column) -> Column:
    """One-based number of calendar months from ``cohort`` to ``month``."""
    return (
        (F.year(month) - F.year(cohort)) * 12 + (F.month(month) - F.month(cohort)) + 1
    ).cast("int")


def customer_months(tx: DataFrame) -> DataFrame:
    """One row per (customer, invoice month) with activity: revenue and lines.

    Cancellations count as activity.  Adds ``cohort_month`` (the customer's
    first active month) and ``cohort_index`` (one-based month offset).
    """
    active = (
        tx.where(F.col("invoice_month").isNotNull())
        .groupBy("customer_id", "invoice_month")
        .agg(zero_if_null(F.sum("revenue")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    first = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    return active.withColumn("cohort_month", first).withColumn(
        "cohort_index", month_offset(F.col("invoice_month"), F.col("cohort_month"))
    )


def assign_cohorts(tx: DataFrame) -> DataFrame:
    """Every cleaned line with its customer's ``cohort_month`` and ``cohort_index``.

    The first month of each customer is written before it is joined back on
    ``customer_id``: adaptive execution only splits the join partition of a
    customer with a large share of all lines if neither side is an aggregate.
    """
    first = checkpoint(
        tx.where(F.col("invoice_month").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("invoice_month").alias("cohort_month"))
    )
    tagged = tx.join(first, "customer_id", "left")
    return tagged.select(
        *tx.columns,
        "cohort_month",
        F.when(F.col("invoice_month").isNotNull(), month_offset(F.col("invoice_month"), F.col("cohort_month"))).alias(
            "cohort_index"
        ),
    )


def cohort_counts(tx: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort_month, cohort_index)."""
    return (
        customer_months(tx)
        .groupBy("cohort_month", "cohort_index")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Share of each cohort active at every offset; 1.0 at offset 1.

    The cohort size is taken within a window partitioned by cohort month.
    """
    size = F.max(F.when(F.col("cohort_index") == 1, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.try_divide(F.col("active_customers").cast("double"), F.col("cohort_size").cast("double"))
    )


def observed_offsets(retention: DataFrame) -> list[int]:
    """The month offsets seen in any cohort; bounded by the months in the data."""
    return [r[0] for r in retention.select("cohort_index").distinct().orderBy("cohort_index").collect()]


def retention_matrix(retention: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """One row per cohort and one column ``m<k>`` per observed offset ``k``.

    A cell without activity is null.  Pass ``offsets`` to fix the columns;
    otherwise the retention table is written first, as it is read for the
    observed offsets too.
    """
    if offsets is None:
        retention = checkpoint(retention)
        offsets = observed_offsets(retention)
    wide = retention.groupBy("cohort_month").pivot("cohort_index", offsets).agg(F.first("retention"))
    return wide.select("cohort_month", *[F.col(str(k)).alias(f"m{k}") for k in offsets]).orderBy("cohort_month")


def retention_heatmap(retention: DataFrame) -> DataFrame:
    """The full grid of cohorts by offsets with retention and a whole-percent label.

    Each cohort is expanded with the sorted array of offsets seen anywhere (a
    scalar subquery of at most one entry per month in the data), then the
    retention cells are joined on.  Empty cells have null retention and label.
    The retention table (one row per active cell) is written first, as it is
    read three times.
    """
    retention = checkpoint(retention)
    offsets = retention.agg(F.array_sort(F.collect_set("cohort_index"))).scalar()
    grid = retention.select("cohort_month").distinct().select(
        "cohort_month", F.explode(offsets).alias("cohort_index")
    )
    cells = retention.select("cohort_month", "cohort_index", "retention")
    joined = grid.join(cells, ["cohort_month", "cohort_index"], "left")
    label = F.concat(F.bround(F.col("retention") * 100, 0).cast("long").cast("string"), F.lit("%"))
    return joined.select("cohort_month", "cohort_index", "retention", label.alias("label"))


def cohort_revenue(tx: DataFrame) -> DataFrame:
    """Net revenue and line count per (cohort_month, cohort_index)."""
    return (
        customer_months(tx)
        .groupBy("cohort_month", "cohort_index")
        .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    )


# Reference SQL (DuckDB).
_ASSIGNED_SQL = f"""
SELECT *, CAST(12 * (year(invoice_month) - year(cohort_month)) + month(invoice_month) - month(cohort_month) + 1 AS INTEGER) AS cohort_index
FROM (SELECT *, min(invoice_month) OVER (PARTITION BY customer_id) AS cohort_month
      FROM ({CLEANED_MONTH_LINES_SQL}) AS l) AS t
"""

ASSIGN_COHORTS_SQL = _ASSIGNED_SQL

COHORT_COUNTS_SQL = f"""
SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS active_customers
FROM ({_ASSIGNED_SQL}) AS a WHERE cohort_index IS NOT NULL
GROUP BY cohort_month, cohort_index
"""

COHORT_RETENTION_SQL = f"""
WITH c AS ({COHORT_COUNTS_SQL})
SELECT c.*, s.active_customers AS cohort_size, c.active_customers::DOUBLE / s.active_customers AS retention
FROM c JOIN c AS s ON s.cohort_month = c.cohort_month AND s.cohort_index = 1
"""

RETENTION_HEATMAP_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL}),
grid AS (SELECT m.cohort_month, i.cohort_index
         FROM (SELECT DISTINCT cohort_month FROM r) AS m, (SELECT DISTINCT cohort_index FROM r) AS i)
SELECT g.cohort_month, g.cohort_index, r.retention,
       CAST(CAST(round_even(r.retention * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS label
FROM grid AS g LEFT JOIN r USING (cohort_month, cohort_index)
"""

COHORT_REVENUE_SQL = f"""
SELECT cohort_month, cohort_index, coalesce(sum(revenue), 0) AS revenue, count(*) AS lines
FROM ({_ASSIGNED_SQL}) AS a WHERE cohort_index IS NOT NULL
GROUP BY cohort_month, cohort_index
"""
