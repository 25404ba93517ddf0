"""Chart-ready tables: a bounded Pareto curve and the retention heat-map grid.

Drawing is left to the caller; these tables carry exactly the points a chart
needs, so a plotting tool never has to read all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cohorts import retention_heatmap

__all__ = ["pareto_curve", "retention_heatmap"]


def pareto_curve(pareto: DataFrame, cutoff: DataFrame, points: int = 100, threshold: float = 0.8) -> DataFrame:
    """At most ``points`` curve points with the guide values of the cutoff.

    Row r of n falls in point ``ceil(r * points / n)``; each point keeps its
    member with the largest rank.  Grouping is a partial aggregate, so the
    work is spread over all tasks.
    """
    n = pareto.agg(F.count(F.lit(1))).scalar()
    point = F.ceil(F.col("revenue_rank") * points / n).cast("long")
    last = F.max_by(F.struct("cum_customer_share", "cum_revenue_share"), F.col("revenue_rank"))
    grouped = pareto.groupBy(point.alias("point")).agg(last.alias("p"))
    share = cutoff.select("customer_share").scalar()
    return grouped.select(
        "point",
        F.col("p.cum_customer_share").alias("cum_customer_share"),
        F.col("p.cum_revenue_share").alias("cum_revenue_share"),
        F.lit(float(threshold)).alias("threshold"),
        share.alias("cutoff_customer_share"),
    )
