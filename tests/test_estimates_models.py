"""Approximate analyses within their bounds, the sample, the models and the
segment history, each checked against an exact brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import approx, cleaning, cohorts, history, models, pareto, profile, rfm, sampling
from basketlens.session import checkpoint
from basketlens.sources.tables import read_raw_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    raw = read_raw_lines(spark, os.path.join(data_root, "sf0.01", "invoice_lines.parquet"))
    return cleaning.add_invoice_month(cleaning.clean_transactions(raw)).cache()


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= max(0.05 * exact, 2) and est >= 1


def test_approx_distinct_counts(lines):
    exact = {(r.cohort_month, r.cohort_index): r.active_customers for r in cohorts.cohort_counts(lines).collect()}
    est = {(r.cohort_month, r.cohort_index): r.active_customers for r in approx.approx_cohort_counts(cohorts.assign_cohorts(lines)).collect()}
    assert est.keys() == exact.keys() and all(_within(est[k], exact[k]) for k in exact)
    months = lines.where(F.col("invoice_month").isNotNull()).groupBy("invoice_month").agg(F.count_distinct("customer_id").alias("c"))
    exact_m = {r.invoice_month: r.c for r in months.collect()}
    est_m = {r.invoice_month: r.customers for r in approx.approx_monthly_active_customers(lines).collect()}
    assert est_m.keys() == exact_m.keys() and all(_within(est_m[k], exact_m[k]) for k in exact_m)
    countries = lines.where(F.col("country").isNotNull()).groupBy("country").agg(F.count_distinct("customer_id").alias("c"))
    exact_c = {r.country: r.c for r in countries.collect()}
    est_c = {r.country: r.distinct_customers for r in approx.approx_country_customers(lines).collect()}
    assert est_c.keys() == exact_c.keys() and all(_within(est_c[k], exact_c[k]) for k in exact_c)


def test_approx_scores_and_cutoff(lines):
    metrics = rfm.rfm_metrics(lines)
    exact = {r.customer_id: r for r in rfm.rfm_scores(metrics).collect()}
    est = {r.customer_id: r for r in approx.approx_rfm_scores(metrics).collect()}
    assert est.keys() == exact.keys()
    assert all(est[k].f_score == exact[k].f_score for k in exact)
    assert all(abs(est[k].m_score - exact[k].m_score) <= 1 for k in exact)
    prof = profile.customer_profile(lines)
    share = pareto.pareto_cutoff(pareto.revenue_pareto(prof)).collect()[0].customer_share
    guess = approx.approx_pareto_cutoff(prof).collect()[0]
    assert abs(guess.customer_share - share) <= 0.01


def test_customer_sample(lines):
    sample = sampling.customer_sample(lines, 0.1, seed=5)
    again = sampling.customer_sample(lines, 0.1, seed=5)
    picked = {r.customer_id for r in sample.select("customer_id").distinct().collect()}
    assert picked == {r.customer_id for r in again.select("customer_id").distinct().collect()}
    total = lines.select("customer_id").distinct().count()
    assert abs(len(picked) - 0.1 * total) <= 4 * math.sqrt(0.09 * total)
    # Every line of a sampled customer, and no other line.
    expected = lines.where(F.col("customer_id").isin(list(picked))).count()
    assert sample.count() == expected


def test_kmeans_assigns_nearest_center(lines):
    model, assigned = models.fit_rfm_clusters(rfm.rfm_metrics(lines), k=4)
    centers = np.array([c for c in model.stages[-1].clusterCenters()])
    rows = assigned.collect()
    for r in rows:
        dist = ((centers - np.array(r.scaled)) ** 2).sum(axis=1)
        assert dist[r.cluster] <= dist.min() + 1e-9
    assert len({r.cluster for r in rows}) == 4


def test_kmeans_keeps_undated_customers(lines):
    metrics = rfm.rfm_metrics(lines)
    rows = models.rfm_kmeans_segments(metrics).collect()
    assert len(rows) == metrics.count()
    assert all((r.cluster is None) == (r.recency is None) for r in rows) and any(r.cluster is None for r in rows)


def test_forecast_without_dates_is_empty(lines):
    undated = lines.limit(50).withColumn("invoice_ts", F.lit(None).cast("timestamp_ntz"))
    assert models.predicted_clv(undated).count() == 0


def test_forecast_beats_constants_on_held_out_customers(lines):
    out = models.predicted_clv(lines, cutoff=dt.datetime(2022, 7, 1)).toPandas()
    held = out[out.is_holdout]
    train_mean = out[~out.is_holdout].actual_revenue.mean()
    model_err = np.abs(held.predicted_revenue - held.actual_revenue).mean()
    mean_err = np.abs(train_mean - held.actual_revenue).mean()
    assert len(held) > 20 and model_err < mean_err
    for constant in (0, out[~out.is_holdout].actual_revenue.median()):
        assert model_err < 0.9 * np.abs(constant - held.actual_revenue).mean()


def test_monthly_snapshots_match_rescoring(lines):
    snaps = history.monthly_segment_snapshots(lines)
    for month in (dt.date(2021, 6, 1), dt.date(2022, 3, 1), dt.date(2022, 12, 1)):
        nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        cut = lines.where(F.col("invoice_ts") < F.lit(dt.datetime(nxt.year, nxt.month, 1)))
        want = {
            r.segment: (r.c, float(r.m))
            for r in rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(cut)))
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("c"), F.sum("monetary").alias("m"))
            .collect()
        }
        got = {r.segment: (r.customers, float(r.monetary)) for r in snaps.where(F.col("snapshot_month") == month).collect()}
        assert got == want


SNAPSHOT_LINES = [
    ("A", "1", "2022-01-10 09:00", 10, False),
    ("A", "1", "2022-02-02 09:00", 5, False),
    ("A", "2", None, 100, False),
    ("B", "3", "2022-01-20 09:00", 7, False),
    ("B", "3", "2022-01-20 09:00", 7, False),
    ("B", None, "2022-02-20 09:00", None, None),
    ("C", "C4", "2022-03-01 09:00", -3, True),
    (None, "5", "2022-04-05 09:00", 50, False),
]


def snapshot_lines(spark):
    columns = "customer_id string, invoice_no string, ts string, amount int, is_cancelled boolean"
    lines = spark.createDataFrame(SNAPSHOT_LINES, columns)
    return lines.select("*", F.col("ts").cast("timestamp_ntz").alias("invoice_ts"), F.col("amount").cast("decimal(38,4)").alias("revenue"))


def test_monthly_snapshots_of_odd_lines(spark):
    found = history.monthly_segment_snapshots(snapshot_lines(spark)).groupBy("snapshot_month").agg(F.sum("customers"), F.sum("monetary"))
    want = {(dt.date(2022, 1, 1), 2, 24), (dt.date(2022, 2, 1), 2, 29), (dt.date(2022, 3, 1), 2, 29), (dt.date(2022, 4, 1), 2, 29)}
    assert {tuple(r) for r in found.collect()} == want
    assert history.monthly_segment_snapshots(snapshot_lines(spark).where("ts IS NULL")).count() == 0


def test_monthly_snapshots_read_the_lines_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(history, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or checkpoint(df))
    plans.append(history.monthly_customer_state(snapshot_lines(spark))._jdf.queryExecution().optimizedPlan().toString())
    assert sum(plan.count("LogicalRDD") for plan in plans) == 1


def test_segment_migration_matches_reference_sql(spark, tables):
    from basketlens.sources.tables import read_raw_lines

    from .oracle import assert_matches, duck_tables

    clean = cleaning.clean_transactions(read_raw_lines(spark, os.path.join(tables, "invoice_lines.parquet")))
    con = duck_tables(tables)
    assert_matches(history.segment_migration(clean), con, history.SEGMENT_MIGRATION_SQL)
    assert_matches(history.monthly_segment_snapshots(clean), con, history.MONTHLY_SEGMENT_SNAPSHOTS_SQL)


def test_segment_migration_totals(lines):
    moves = history.segment_migration(lines).collect()
    after = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(lines))).count()
    before = rfm.rfm_metrics(lines.where(F.col("invoice_ts") < F.lit(dt.datetime(2022, 7, 1)))).count()
    assert sum(r.customers for r in moves if r.scored_after) == after
    assert sum(r.customers for r in moves if r.scored_before) == before
    assert all((r.segment_before is None) != r.scored_before or r.segment_before is None for r in moves)


def test_customer_history_equals_separate_passes(lines):
    cutoff = dt.datetime(2022, 7, 1)
    got = {r.customer_id: r for r in models.customer_history(lines, cutoff, 6).collect()}
    before = lines.where(F.col("invoice_ts") < F.lit("2022-07-01 00:00:00").cast("timestamp_ntz"))
    prof = {r.customer_id: r for r in profile.customer_profile(before).collect()}
    future = {
        r.customer_id: float(r.s)
        for r in lines.where(
            (F.col("invoice_ts") >= F.lit("2022-07-01 00:00:00").cast("timestamp_ntz"))
            & (F.col("invoice_ts") < F.lit("2023-01-01 00:00:00").cast("timestamp_ntz"))
        )
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("s"))
        .collect()
        if r.s is not None
    }
    assert got.keys() == prof.keys()
    for cid, p in prof.items():
        g = got[cid]
        assert (g.invoices, g.purchases, g.lines) == (p.invoice_count, p.purchase_count, p.line_count)
        assert g.revenue == pytest.approx(float(p.net_revenue))
        assert g.recency_days == (cutoff - p.last_ts).days and g.tenure_days == (cutoff - p.first_ts).days
        assert g.actual_revenue == pytest.approx(future.get(cid, 0.0))
