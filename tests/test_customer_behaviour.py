"""Baskets, recommendations, returns and repeat purchases: by hand, against plain code and reference SQL."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from basketlens.operators import baskets, cleaning, loyalty, returns, trends
from basketlens.plans import batch, jobs
from basketlens.session import checkpoint
from basketlens.streaming import feed

from .helpers import SMALL_SHOP, raw_frame
from .oracle import assert_matches, duck_tables


def lines(spark, rows):
    """Cleaned lines from (invoice, product, quantity, time, customer), made up for the tests."""
    return cleaning.clean_transactions(raw_frame(spark, [(i, p, None, str(q), t, "1", c, None) for i, p, q, t, c in rows]))


@pytest.mark.parametrize("seed, min_support", [(1, 0.01), (2, 0.07), (3, 0.3)])
def test_basket_rules_equal_plain_counting(spark, seed, min_support):
    rng = random.Random(seed)
    sold = [{f"{p}0" for p in rng.choices(range(1, 9), range(1, 9), k=rng.randint(1, 6))} for _ in range(100)]
    rows = [(str(n), p, 1, None, "1") for n, basket in enumerate(sold) for p in basket]
    rows += rows[:9] + [("C7", "10", -1, None, "1"), ("500", None, 1, None, "1")]
    count = lambda items: sum(set(items) <= basket for basket in sold)
    every = sorted(set().union(*sold))
    want = {}
    for size in range(2, 7):
        for items in combinations(every, size):
            if 100 * count(items) >= round(min_support * 100) * len(sold):
                for p in items:
                    rest = tuple(x for x in items if x != p)
                    want[rest, p] = (count(items), count(items) / 100, count(items) / count(rest), count(items) / count(rest) * 100 / count([p]))
    got = {(tuple(r.antecedent), r.consequent): pytest.approx(tuple(r)[2:]) for r in baskets.basket_rules(lines(spark, rows), min_support).collect()}
    assert want == got


def test_no_baskets_no_rules(spark):
    assert baskets.basket_rules(lines(spark, [("C1", "10", -1, None, "1")])).count() == 0


def test_pair_rules_match_reference_sql(spark, tables):
    rules = jobs.basket_rules(spark, tables)
    assert_matches(rules.where("size(antecedent) = 1"), duck_tables(tables), baskets.PAIR_RULES_SQL)


def test_small_shop_recommendations(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PRODUCTS_A_TASK", 1)
    found = baskets.customer_recommendations(cleaning.clean_transactions(raw_frame(spark, SMALL_SHOP))).collect()
    # Buyers: mug 9 10 12 13 21, lamp 10 12 14, rug 100 11 12.
    mug_lamp, mug_rug, lamp_rug = 333_333, 142_857, 200_000
    want = {
        ("9", 1, "10002A", mug_lamp), ("9", 2, "10003", mug_rug), ("13", 1, "10002A", mug_lamp), ("13", 2, "10003", mug_rug),
        ("21", 1, "10002A", mug_lamp), ("21", 2, "10003", mug_rug), ("10", 1, "10003", mug_rug + lamp_rug),
        ("14", 1, "10001", mug_lamp), ("14", 2, "10003", lamp_rug),
        ("100", 1, "10002A", lamp_rug), ("100", 2, "10001", mug_rug), ("11", 1, "10002A", lamp_rug), ("11", 2, "10001", mug_rug),
    }
    assert {tuple(r) for r in found} == want


def test_recommendations_do_not_depend_on_the_catalogue_size(spark, monkeypatch):
    rng = random.Random(5)
    sold = lines(spark, [(str(n), str(rng.randint(1, 40)), 1, None, str(n % 30)) for n in range(300)])
    found = sorted(map(tuple, baskets.customer_recommendations(sold, 4, 3).collect()))
    monkeypatch.setattr(baskets, "CATALOGUE", 0)
    assert found == sorted(map(tuple, baskets.customer_recommendations(sold, 4, 3).collect())) and len(found) > 60


@pytest.mark.parametrize("popular", [1, 3, 4096])
def test_pairs_of_popular_and_rare_products(spark, monkeypatch, popular):
    monkeypatch.setattr(baskets, "POPULAR", popular)
    monkeypatch.setattr(baskets, "PRODUCTS_A_TASK", 2)
    monkeypatch.setattr(baskets, "SETS_A_PASS", 2)
    sold = ["abcd", "abc", "abd", "bcd", "e", "abcde", "ce"]
    sets = spark.createDataFrame([(str(n) if n else None, list(s)) for n, s in enumerate(sold)], "holder string, items array<string>")
    found = [(*sorted((r.one, r.other)), r.both) for r in baskets.common_holders(sets, baskets.product_holders(sets)).collect()]
    assert sorted(found) == [(a, b, n) for a, b in combinations("abcde", 2) if (n := sum(a in s and b in s for s in sold))]
    frequent, total = baskets.frequent_products(lines(spark, [(str(n), f"{ord(p)}", 1, None, "1") for n, s in enumerate(sold) for p in s]), 0.25)
    want = {tuple(str(ord(p)) for p in s): n for k in range(1, 6) for s in combinations("cdeab", k) if (n := sum(set(s) <= set(b) for b in sold)) >= 2}
    assert total == 7 and {tuple(sorted(s)): n for s, n in want.items()} == {tuple(r["items"]): r["count"] for r in frequent.collect()}


def test_returns_find_the_latest_purchase_of_enough_units(spark):
    rows = [
        ("1", "10", 5, "1/1/2022 9:00", "7"), ("2", "10", 2, "1/3/2022 9:00", "7"), ("3", "10", 4, "1/3/2022 9:00", "7"), ("4", "10", 4, "1/3/2022 9:00", "7"),
        ("5", "10", 9, "1/9/2022 9:00", "7"), ("6", "10", 9, "1/2/2022 9:00", "8"), ("6", None, 9, "1/2/2022 9:00", "7"),
        ("C1", "10", -4, "1/5/2022 8:59", "7"), ("C2", "10", -3, "1/5/2022 9:00", "7"), ("C2", "10", -2, "1/5/2022 9:00", "7"), ("C3", "10", -6, "1/8/2022 9:00", "7"),
        ("C4", "10", -9, "1/9/2022 9:00", "7"), ("C5", "10", -1, "no date", "7"), ("C6", None, -1, "1/9/2022 9:00", "7"), ("C7", "10", 1, "1/9/2022 9:00", "7"),
    ]
    found = {r.invoice_no: (r.returned_units, r.purchase_invoice_no, r.days_kept) for r in returns.return_matches(lines(spark, rows)).collect()}
    assert found == {"C1": (4, "4", 1), "C2": (5, "1", 4), "C3": (6, None, None), "C4": (9, "5", 0), "C5": (1, None, None), "C6": (1, None, None)}


def test_only_purchases_of_returned_products_are_compared(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(returns, "checkpoint", lambda df: kept.append(checkpoint(df)) or kept[-1])
    rows = [(str(n), str(10 + n % 5), 2, "1/1/2022 9:00", str(n % 3)) for n in range(30)] + [("C1", "11", -1, "1/2/2022 9:00", "1"), ("C2", "99", -1, "1/2/2022 9:00", "1")]
    found = {r.invoice_no: r.purchase_invoice_no for r in returns.return_matches(lines(spark, rows)).collect()}
    assert found == {"C1": "16", "C2": None}
    assert {r.invoice_no for r in kept[0].collect()} == {"1", "16", "C1", "C2"}


def test_repeat_purchases_count_recent_customers(spark):
    rows = [
        ("1", "10", 1, "1/1/2022 9:00", "1"), ("2", "10", 1, "1/1/2022 23:00", "1"), ("3", "10", 1, "1/3/2022 9:00", "1"),
        ("4", "10", 1, "1/1/2022 9:00", "2"), ("5", "10", 1, "1/5/2022 9:00", "2"), ("6", "10", 1, "1/4/2022 9:00", "3"), ("C7", "10", -1, "1/9/2022 9:00", "3"),
    ]
    found = [tuple(r) for r in loyalty.repeat_purchase_curve(lines(spark, rows)).orderBy("days").collect()]
    assert found == [(2, 2, 1, pytest.approx(0.5)), (4, 1, 1, pytest.approx(1.0))]


def test_repeat_purchases_parse_each_date_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(loyalty, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or checkpoint(df))
    rows = [("1", "10", 1, "1/1/2022 9:00", "1"), ("1", "10", 1, "no date", "1"), ("2", "10", 1, "1/4/2022 9:00", "1"), ("3", "10", 1, None, "2"), (None, "10", 1, "1/2/2022 9:00", "1")]
    assert [tuple(r) for r in loyalty.repeat_purchase_curve(lines(spark, rows)).collect()] == [(3, 1, 1, 1.0)]
    filters = [step for step in plans[0].splitlines() if "Filter" in step]
    assert filters and not any("InvoiceDate" in step for step in filters)


def test_small_shop_revenue_bridge(spark):
    rows = [("1", "10", 5, "1/1/2022 9:00", "1"), ("2", "10", 3, "1/2/2022 9:00", "2"), ("3", "10", 7, "2/1/2022 9:00", "1"), ("4", "10", 4, "4/1/2022 9:00", "2")]
    monthly = jobs.trends.customer_monthly_revenue(cleaning.add_invoice_month(lines(spark, rows)))
    found = [tuple(map(int, tuple(r)[1:])) for r in loyalty.revenue_bridge(monthly).orderBy("invoice_month").collect()]
    assert found == [(0, 8, 0, 0, 0, 0, 8, 2, 0, 0, 0), (8, 0, 0, 2, 0, -3, 7, 0, 0, 1, 1), (7, 0, 0, 0, 0, -7, 0, 0, 0, 0, 1), (0, 0, 4, 0, 0, 0, 4, 0, 1, 0, 0)]


def test_monthly_revenue_of_customers_parses_each_date_once(spark):
    rows = [
        ("1", "10", 5, "1/1/2022 9:00", "1"), ("1", "10", 5, "1/1/2022 9:00", "1"), ("1", "10", 2, "no date", "1"), (None, "10", 1, "1/2/2022 9:00", "1"),
        ("C2", "10", -3, "2/1/2022 9:00", "1"), ("3", "10", None, "1/3/2022 9:00", "2"), ("4", "10", 4, None, "3"),
    ]
    monthly = trends.customer_monthly_revenue(cleaning.add_invoice_month(lines(spark, rows)))
    found = {(r.customer_id, r.invoice_month.month, int(r.revenue), r.invoices, r.lines) for r in monthly.collect()}
    assert found == {("1", 1, 11, 1, 3), ("1", 2, -3, 1, 1), ("2", 1, 0, 1, 1)}
    filters = [step for step in monthly._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in step]
    assert filters and not any("InvoiceDate" in step for step in filters)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.customer_recommendations, baskets.CUSTOMER_RECOMMENDATIONS_SQL),
        (jobs.return_matches, returns.RETURN_MATCHES_SQL),
        (jobs.repeat_purchase_curve, loyalty.REPEAT_PURCHASE_CURVE_SQL),
        (jobs.customer_churn_flags, loyalty.CUSTOMER_CHURN_FLAGS_SQL),
        (jobs.revenue_bridge, loyalty.REVENUE_BRIDGE_SQL),
        (feed.month_close_restatement_job, feed.MONTH_CLOSE_RESTATEMENT_SQL),
    ],
)
def test_reports_match_reference_sql(spark, tables, job, sql):
    assert_matches(job(spark, tables), duck_tables(tables), sql)


def test_shop_exports_with_own_codes_and_fractions(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    # Made up: other column orders, CR LF, a quoted line break, and a quote inside a text.
    (exports / "a.csv").write_bytes(
        b'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n'
        b'1,10,7" ribbon,1.5,1/2/2022 9:00,0.0003,7,France\r\n1,X2,,1,1/2/2022 9:00,5,7,France\r\nC2,,,-0.25,1/3/2022 9:00,2,7,France\r\n'
    )
    (exports / "b.csv").write_bytes(
        b'CustomerID,Notes,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,Country\n'
        b'8,"two\nlines",3,11,"rope, ""thin""",2,1/4/2022 9:00,1.10,Malta\n8,,3,SVC CHARGE,,1,1/4/2022 9:00,9,Malta\n'
    )
    out = str(tmp_path / "out")
    summary = batch.run_from_csv(spark, str(exports), out, multi_line=True, service_pattern="^[^0-9]", fractional=True)
    assert {r.result_name for r in summary.collect()} == set(batch.RESULT_NAMES)
    found = {r.customer_id: (str(r.net_revenue), r.invoice_count, r.purchase_count, r.line_count) for r in spark.read.parquet(f"{out}/customer_profile").collect()}
    # 1.5 x 0.0003 is 0.00045, which rounds up to 0.0005.
    assert found == {"7": ("-0.4995", 2, 1, 2), "8": ("2.2000", 1, 1, 1)}
    one = batch.run_from_csv(spark, str(exports / "b.csv"), str(tmp_path / "one"), multi_line=True)
    assert one.count() == len(batch.RESULT_NAMES)
    (exports / "c.csv").write_text("InvoiceNo,StockCode\n1,10\n")
    with pytest.raises(Exception, match="(?s)UnitPrice.*c.csv"):
        batch.run_from_csv(spark, str(exports), out, multi_line=True)
