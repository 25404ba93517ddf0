"""Learned customer models with Spark ML: RFM clusters and a revenue forecast.

Both train distributed estimators (``KMeans``, gradient-boosted trees) on the
per-customer tables; rows never leave the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.time import ntz_literal, whole_days_between
from basketlens.operators.sampling import customer_draw
from basketlens.session import checkpoint

RFM_FEATURES = ("log_recency", "log_frequency", "log_monetary")


def rfm_features(metrics: DataFrame) -> DataFrame:
    """Log-scaled recency, frequency and monetary values of dated scored customers."""
    return metrics.where(F.col("recency").isNotNull()).select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.log1p(F.col("recency").cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.col("monetary").cast("double")).alias("log_monetary"),
    )


def fit_rfm_clusters(metrics: DataFrame, k: int = 4, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit k-means on standardised log RFM values; return the model and assigned customers."""
    features = checkpoint(rfm_features(metrics))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(features)
    assigned = model.transform(features).select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.col("cluster").cast("int").alias("cluster"),
        vector_to_array("features").alias("scaled"),
    )
    return model, assigned


def rfm_kmeans_segments(metrics: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Scored customers with a data-driven cluster (0..k-1) from their RFM values.

    Customers without a dated line have no recency and a null cluster.
    """
    metrics = checkpoint(metrics.select("customer_id", "recency", "frequency", "monetary"))
    _, assigned = fit_rfm_clusters(metrics, k, seed)
    undated = metrics.where(F.col("recency").isNull()).withColumn("cluster", F.lit(None).cast("int"))
    return assigned.drop("scaled").unionByName(undated)


FORECAST_FEATURES = ("recency_days", "tenure_days", "invoices", "purchases", "revenue", "lines", "recent_revenue")


def _add_months(day: dt.datetime, months: int) -> dt.datetime:
    """First day of the month ``months`` after the month of ``day``."""
    years, month = divmod(day.month - 1 + months, 12)
    return dt.datetime(day.year + years, month + 1, 1)


def customer_history(clean: DataFrame, cutoff: dt.datetime, horizon_months: int = 6) -> DataFrame:
    """Per customer with a dated line before ``cutoff``: history features and future revenue.

    One pass over the lines: per (customer, invoice) and then per customer,
    with the history before the cutoff, the last half year before it and the
    horizon after it as conditional aggregates.
    """
    ts = F.col("invoice_ts")
    before = ts < ntz_literal(cutoff)
    recent = before & (ts >= ntz_literal(cutoff - dt.timedelta(days=182)))
    future = (ts >= ntz_literal(cutoff)) & (ts < ntz_literal(_add_months(cutoff, horizon_months)))
    invoices = clean.groupBy("customer_id", "invoice_no").agg(
        F.min(F.when(before, ts)).alias("first_ts"),
        F.max(F.when(before, ts)).alias("last_ts"),
        F.sum(F.when(before, F.col("revenue"))).alias("revenue"),
        F.count_if(before).alias("lines"),
        F.max("is_cancelled").alias("is_cancelled"),
        F.sum(F.when(recent, F.col("revenue"))).alias("recent"),
        F.sum(F.when(future, F.col("revenue"))).alias("future"),
    )
    seen = F.col("lines") > 0
    history = invoices.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.when(seen, F.col("invoice_no"))).cast("double").alias("invoices"),
        F.count_if(~F.col("is_cancelled") & seen).cast("double").alias("purchases"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.sum("lines").cast("double").alias("lines"),
        F.coalesce(F.sum("recent").cast("double"), F.lit(0.0)).alias("recent_revenue"),
        F.coalesce(F.sum("future").cast("double"), F.lit(0.0)).alias("actual_revenue"),
    )
    return history.where(F.col("lines") > 0).select(
        "customer_id",
        whole_days_between(F.col("last_ts"), ntz_literal(cutoff)).cast("double").alias("recency_days"),
        whole_days_between(F.col("first_ts"), ntz_literal(cutoff)).cast("double").alias("tenure_days"),
        "invoices",
        "purchases",
        "revenue",
        "lines",
        "recent_revenue",
        "actual_revenue",
    )


def predicted_clv(
    clean: DataFrame,
    cutoff: dt.datetime | None = None,
    horizon_months: int = 6,
    holdout: float = 0.2,
    seed: int = 11,
) -> DataFrame:
    """Each customer's revenue over the ``horizon_months`` after ``cutoff``, learned from history.

    Features come from the lines before ``cutoff`` (recency, tenure,
    invoices, purchases, revenue, lines, revenue of the last half year); the
    label is the net revenue in the horizon.  A gradient-boosted tree model
    (on log revenue) is trained on customers outside a hash-chosen hold-out share, and every
    customer with history gets a prediction, with ``is_holdout`` marking the
    customers the model never saw.  Without ``cutoff`` the horizon ends at the
    first day of the latest invoice month.  Learning log revenue predicts what
    a customer typically spends; the sum over all customers is lower than their
    total, most of which comes from a few very large orders.  Without any dated
    line the result is empty.
    """
    if cutoff is None:
        last = clean.agg(F.max("invoice_ts")).collect()[0][0] or dt.datetime(1970, 1, 1)
        month = last.month - horizon_months
        year = last.year + (month - 1) // 12
        cutoff = dt.datetime(year, (month - 1) % 12 + 1, 1)
    data = customer_history(clean, cutoff, horizon_months).withColumn(
        "is_holdout", customer_draw(F.col("customer_id"), seed) < holdout
    )
    data = checkpoint(data)
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features", handleInvalid="keep")
    # Revenue is heavy-tailed (one account can hold a large share), so the
    # trees learn log1p of the non-negative revenue and predictions go back
    # through expm1.
    data = data.withColumn("_label", F.log1p(F.greatest(F.col("actual_revenue"), F.lit(0.0))))
    gbt = GBTRegressor(featuresCol="features", labelCol="_label", maxIter=20, maxDepth=3, seed=seed)
    known = data.where(~F.col("is_holdout"))
    if known.isEmpty():
        scored = data.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = Pipeline(stages=[assembler, gbt]).fit(known).transform(data).withColumn("prediction", F.expm1(F.col("prediction")))
    return scored.select(
        "customer_id",
        ntz_literal(cutoff).alias("cutoff"),
        *FORECAST_FEATURES,
        "actual_revenue",
        F.col("prediction").alias("predicted_revenue"),
        "is_holdout",
    )
