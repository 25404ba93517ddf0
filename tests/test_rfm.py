"""RFM scoring: the small shop by hand, the rank helper against brute force,
and every analysis against its reference SQL on the test tables."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import chart_data, cleaning, cohorts, geography, pareto, profile, rfm, trends, value
from basketlens.operators.ordering import exact_cut_values, rank_rows
from basketlens.sources.tables import read_raw_lines

from .helpers import SMALL_SHOP, raw_frame
from .oracle import assert_matches, duck_tables


@pytest.fixture(scope="module")
def shop(spark):
    return cleaning.clean_transactions(raw_frame(spark, SMALL_SHOP))


def test_small_shop_segments(shop):
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(shop)))
    got = {r.customer_id: (r.recency, float(r.monetary), r.frequency, r.rfm_score, r.segment) for r in segments.collect()}
    assert got == {
        "10": (100, 40.0, 1, "212", "Lost"),
        "100": (100, 40.0, 1, "212", "Lost"),
        "11": (38, 180.0, 2, "345", "Loyal customer"),
        "12": (1, 620.0, 3, "555", "Champion"),
        "13": (1, 5.0, 1, "521", "Potential Loyalist"),
        "14": (19, 90.0, 2, "454", "Loyal customer"),
        "9": (116, 25.0, 1, "131", "At risk"),
    }
    summary = [(r.segment, float(r.total_revenue), r.total_customers) for r in rfm.segment_summary(segments).collect()]
    assert summary == [("Champion", 620.0, 1), ("Loyal customer", 270.0, 2), ("Lost", 80.0, 2), ("At risk", 25.0, 1), ("Potential Loyalist", 5.0, 1)]


def test_small_shop_pareto_and_countries(shop):
    prof = profile.customer_profile(shop)
    curve = pareto.revenue_pareto(prof)
    rows = curve.orderBy("revenue_rank").collect()
    assert [r.customer_id for r in rows] == ["12", "11", "14", "10", "100", "9", "13"]
    assert rows[-1].cum_revenue_share == pytest.approx(1.0) and rows[-1].cum_customer_share == pytest.approx(1.0)
    cut = pareto.pareto_cutoff(curve).collect()[0]
    assert (cut.customers_within, cut.total_customers) == (2, 7)
    assert chart_data.pareto_curve(curve, pareto.pareto_cutoff(curve)).count() == 7
    countries = {r.country: (r.line_count, r.distinct_customers, float(r.total_revenue)) for r in geography.country_summary(shop).collect()}
    assert countries["Malta"] == (1, 1, 0.0) and countries["United Kingdom"] == (6, 2, 820.0)
    clv = {r.customer_id: r.clv for r in value.customer_lifetime_value(prof).collect()}
    assert clv["12"] == pytest.approx(1984.0) and clv["11"] == pytest.approx(296.0)


def test_small_shop_reports(shop):
    scores = rfm.rfm_scores(rfm.rfm_metrics(shop))
    codes = {r.rfm_score: (r.customers, float(r.monetary)) for r in rfm.rfm_code_counts(scores).collect()}
    assert codes == {"131": (1, 25.0), "212": (2, 80.0), "345": (1, 180.0), "454": (1, 90.0), "521": (1, 5.0), "555": (1, 620.0)}
    # France and the United Kingdom have six lines each; the name decides.
    top = geography.top_countries(geography.country_summary(shop), 3).collect()
    assert [(r.country, r.line_count) for r in top] == [("France", 6), ("United Kingdom", 6), ("Germany", 3)]
    assert [(r.customer_id, r.countries, r.lines) for r in geography.customer_countries(shop).collect()] == [("14", ["France", "Germany"], 2)]
    rates = {r.country: (r.lines, r.cancelled_lines, float(r.cancelled_revenue)) for r in geography.cancellation_rate_by_country(shop).collect()}
    assert rates == {"France": (6, 1, -10.0), "Germany": (3, 0, 0.0), "Malta": (1, 1, -40.0), "United Kingdom": (6, 1, -20.0)}
    months = {
        str(r.invoice_month): (r.lines, r.invoices, r.customers, float(r.net_revenue), float(r.cancelled_revenue))
        for r in trends.monthly_revenue(cleaning.add_invoice_month(shop)).collect()
    }
    assert months["2010-11-01"] == (4, 3, 3, 165.0, 0.0) and months["2011-02-01"] == (2, 2, 2, 25.0, -20.0)


def test_small_shop_cohorts(shop):
    tx = cleaning.add_invoice_month(shop)
    retention = cohorts.cohort_retention(cohorts.cohort_counts(tx))
    assert retention.count() == 9
    assert retention.where(F.col("cohort_index") == 1).where(F.col("retention") != 1.0).count() == 0
    heat = cohorts.retention_heatmap(retention)
    assert heat.count() == 16 and heat.where(F.col("retention").isNull()).count() == 7
    matrix = cohorts.retention_matrix(retention)
    assert matrix.columns == ["cohort_month", "m1", "m2", "m3", "m4"] and matrix.count() == 4


def _qcut_bins(values: list[float]) -> list[int]:
    """Quintile bins with interpolated edges and right-closed bins, by brute force."""
    edges = np.quantile(np.array(values, dtype=float), [0.2, 0.4, 0.6, 0.8])
    return [1 + int(sum(v > e for e in edges)) for v in values]


@pytest.mark.parametrize("n,distinct", [(1, 1), (2, 2), (7, 7), (50, 3), (400, 400), (1000, 12)])
def test_exact_cuts_match_brute_force(spark, n, distinct):
    rnd = random.Random(n)
    values = [rnd.randrange(distinct) for _ in range(n)]
    df = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(values)], "customer_id string, v long")
    cuts, count = exact_cut_values(df, "v")
    assert count == n
    got = [1 + sum(v > c for c in cuts) for v in values]
    assert got == _qcut_bins(values)


def test_rank_rows_with_hot_value_and_ties(spark):
    rnd = random.Random(3)
    # One value held by a third of the rows, plus ties elsewhere.
    rows = [(f"{rnd.randrange(10**6)}-{i}", 7 if i % 3 == 0 else rnd.randrange(40), Decimal(rnd.randrange(1000)) / 10) for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id string, f long, w decimal(38,4)")
    ranked = rank_rows(df, "f", "customer_id", weight="w")
    got = {r.customer_id: (r.position, r.running) for r in ranked.df.collect()}
    expected_order = sorted(rows, key=lambda r: (r[1], r[0]))
    running = Decimal(0)
    for pos, r in enumerate(expected_order, start=1):
        running += r[2]
        assert got[r[0]] == (pos, running)
    desc = rank_rows(df, "w", "customer_id", descending=True)
    got_desc = sorted((r.position, r.customer_id) for r in desc.df.collect())
    want_desc = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])))]
    assert got_desc == want_desc


def test_empty_input(spark):
    empty = cleaning.clean_transactions(raw_frame(spark, []))
    assert rfm.rfm_scores(rfm.rfm_metrics(empty)).count() == 0
    cut = pareto.pareto_cutoff(pareto.revenue_pareto(profile.customer_profile(empty))).collect()[0]
    assert cut.customers_within == 0 and cut.customer_share is None


ANALYSES = {
    "customer_profile": (lambda tx: profile.customer_profile(tx), profile.CUSTOMER_PROFILE_SQL),
    "snapshot_time": (lambda tx: profile.snapshot_time(tx), profile.SNAPSHOT_TIME_SQL),
    "rfm_segments": (lambda tx: rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(tx))), rfm.RFM_SEGMENTS_SQL),
    "segment_summary": (lambda tx: rfm.segment_summary(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(tx)))), rfm.SEGMENT_SUMMARY_SQL),
    "assign_cohorts": (lambda tx: cohorts.assign_cohorts(cleaning.add_invoice_month(tx)), cohorts.ASSIGN_COHORTS_SQL),
    "cohort_retention": (lambda tx: cohorts.cohort_retention(cohorts.cohort_counts(cleaning.add_invoice_month(tx))), cohorts.COHORT_RETENTION_SQL),
    "retention_heatmap": (
        lambda tx: cohorts.retention_heatmap(cohorts.cohort_retention(cohorts.cohort_counts(cleaning.add_invoice_month(tx)))),
        cohorts.RETENTION_HEATMAP_SQL,
    ),
    "cohort_revenue": (lambda tx: cohorts.cohort_revenue(cleaning.add_invoice_month(tx)), cohorts.COHORT_REVENUE_SQL),
    "customer_lifetime_value": (lambda tx: value.customer_lifetime_value(profile.customer_profile(tx)), value.CUSTOMER_LIFETIME_VALUE_SQL),
    "revenue_pareto": (lambda tx: pareto.revenue_pareto(profile.customer_profile(tx)), pareto.REVENUE_PARETO_SQL),
    "pareto_curve": (
        lambda tx: chart_data.pareto_curve(
            pareto.revenue_pareto(profile.customer_profile(tx)),
            pareto.pareto_cutoff(pareto.revenue_pareto(profile.customer_profile(tx))),
        ),
        pareto.PARETO_CURVE_SQL,
    ),
    "top_customers": (lambda tx: pareto.top_customers(profile.customer_profile(tx)), pareto.TOP_CUSTOMERS_SQL),
    "country_summary": (lambda tx: geography.country_summary(tx), geography.COUNTRY_SUMMARY_SQL),
    "country_pareto": (lambda tx: geography.country_pareto(tx), geography.COUNTRY_PARETO_SQL),
    "cancellation_rate_by_country": (lambda tx: geography.cancellation_rate_by_country(tx), geography.CANCELLATION_RATE_BY_COUNTRY_SQL),
    "customer_countries": (lambda tx: geography.customer_countries(tx), geography.CUSTOMER_COUNTRIES_SQL),
    "monthly_revenue": (lambda tx: trends.monthly_revenue(cleaning.add_invoice_month(tx)), trends.MONTHLY_REVENUE_SQL),
    "customer_monthly_revenue": (lambda tx: trends.customer_monthly_revenue(cleaning.add_invoice_month(tx)), trends.CUSTOMER_MONTHLY_REVENUE_SQL),
    "invoice_totals": (lambda tx: trends.invoice_totals(tx), trends.INVOICE_TOTALS_SQL),
    "rfm_quintile_cuts": (lambda tx: rfm.rfm_quintile_cuts(rfm.rfm_metrics(tx)), rfm.RFM_QUINTILE_CUTS_SQL),
    "segment_product_mix": (
        lambda tx: rfm.segment_product_mix(tx, rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(tx)))),
        rfm.SEGMENT_PRODUCT_MIX_SQL,
    ),
    "segment_clv_summary": (
        lambda tx: value.segment_clv_summary(
            rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(tx))), value.customer_lifetime_value(profile.customer_profile(tx))
        ),
        value.SEGMENT_CLV_SUMMARY_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_analysis_matches_reference_sql(spark, tables, name):
    build, sql = ANALYSES[name]
    tx = cleaning.clean_transactions(read_raw_lines(spark, os.path.join(tables, "invoice_lines.parquet")))
    assert_matches(build(tx), duck_tables(tables), sql)


def test_quintile_laws(spark, tables):
    tx = cleaning.clean_transactions(read_raw_lines(spark, os.path.join(tables, "invoice_lines.parquet")))
    scores = rfm.rfm_scores(rfm.rfm_metrics(tx)).collect()
    by_recency: dict = {}
    for r in scores:
        if r.recency is not None:
            by_recency.setdefault(r.recency, set()).add(r.r_score)
    assert all(len(s) == 1 for s in by_recency.values())
    ordered = sorted(scores, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(ordered, ordered[1:]))


def test_grouped_rank_rows_with_hot_value(spark):
    from basketlens.operators.ordering import rank_rows_by_group

    rnd = random.Random(1)
    # Half of each group shares one value; groups share the same ids.
    rows = [(g, f"c{i}", 1 if rnd.random() < 0.5 else rnd.randrange(1, 60)) for g in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, customer_id string, f long")
    ranked, stats = rank_rows_by_group(df, "g", "f", "customer_id")
    got = {(r.g, r.customer_id): r.position for r in ranked.collect()}
    assert len(got) == len(rows) == ranked.count()
    for g in ("a", "b"):
        order = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        assert [got[(g, r[1])] for r in order] == list(range(1, len(order) + 1))
    assert {r.g: r.n for r in stats.collect()} == {"a": 500, "b": 500}


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    folder = os.path.join(data_root, "odd")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        tx = cleaning.clean_transactions(read_raw_lines(spark, os.path.join(folder, "invoice_lines.parquet")))
        con = duck_tables(folder)
        assert_matches(cleaning.add_invoice_month(tx), con, cleaning.CLEANED_MONTH_LINES_SQL)
        assert_matches(rfm.rfm_metrics(tx), con, rfm.RFM_METRICS_SQL)
        assert_matches(value.customer_lifetime_value(profile.customer_profile(tx)), con, value.CUSTOMER_LIFETIME_VALUE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_rank_rows_descending_with_hot_value_and_weights(spark):
    rnd = random.Random(9)
    # A third of the customers share the highest revenue; ids are text, so
    # '10' sorts before '9'.
    rows = [(str(rnd.randrange(10**7)) + f"x{i}", Decimal("250.5") if i % 3 == 0 else Decimal(rnd.randrange(1, 25000)) / 100) for i in range(2400)]
    df = spark.createDataFrame(rows, "customer_id string, revenue decimal(38,4)")
    ranked = rank_rows(df, "revenue", "customer_id", descending=True, weight="revenue")
    got = {r.customer_id: (r.position, r.running) for r in ranked.df.collect()}
    running = Decimal(0)
    for pos, (cid, rev) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        running += rev
        assert got[cid] == (pos, running)
    assert ranked.rows == len(rows) and ranked.total == sum(r[1] for r in rows)


def test_ranking_splits_a_hot_value_evenly(spark):
    from basketlens.operators.ordering import range_partitioned

    # Long ids with a common prefix; half of the rows share one frequency.
    rows = [(f"customer-number-{i:09d}", 1 if i % 2 else i) for i in range(20000)]
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = spark.createDataFrame(rows, "customer_id string, f long").repartition(8)
        sizes = [r["count"] for r in range_partitioned(df, "f", "customer_id").groupBy("_range").count().collect()]
        assert len(sizes) > 150 and max(sizes) < 5 * len(rows) / 200
        got = {r.customer_id: r.position for r in rank_rows(df, "f", "customer_id").df.collect()}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert got == {cid: k for k, (cid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}


def test_large_typed_customer_numbers_are_kept(spark):
    from basketlens.functions.parsing import customer_id_from_number

    df = spark.createDataFrame([(1e33,), (26041.0,), (12.9,), (float("nan"),), (float("inf"),), (None,)], "c double")
    assert [r[0] for r in df.select(customer_id_from_number(F.col("c"))).collect()] == ["1" + "0" * 33, "26041", "12", None, None, None]
