"""Product tables, features known at a time, and the job over all sources."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from basketlens.operators import cleaning, products, rfm
from basketlens.plans import all_sources, jobs
from basketlens.schema import FEED_SCHEMA
from basketlens.streaming import known_at

from .helpers import SMALL_SHOP, raw_frame
from .oracle import assert_matches, duck_tables


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.product_catalog, products.PRODUCT_CATALOG_SQL),
        (known_at.point_in_time_features_job, known_at.POINT_IN_TIME_FEATURES_SQL),
    ],
)
def test_tables_match_reference_sql(spark, tables, job, sql):
    assert_matches(job(spark, tables), duck_tables(tables), sql)


def test_catalog_breaks_ties_and_ignores_cancelled_prices(spark):
    row = lambda invoice, code, name, price, day: (invoice, code, name, "1", f"1/{day}/2011 9:00", price, "9", "France")
    lines = [
        row("1", "10", "mug b", "2.50", 3), row("2", "10", "mug a", "2.00", 5), row("3", "10", None, "0", 9),
        row("C4", "10", "mug a", "9.00", 20), row("C5", "10", "mug b", "9.00", 1), row("C6", "11", None, "1.00", 2),
    ]
    got = {r.stock_code: r for r in products.product_catalog(cleaning.clean_transactions(raw_frame(spark, lines))).collect()}
    assert got["10"].description.lower() == "mug a" and float(got["10"].usual_price) == 2.0
    assert (got["10"].first_sold.day, got["10"].last_sold.day) == (3, 9)
    assert tuple(got["11"])[1:] == (None, None, None, None)


def test_corrections_show_only_from_their_arrival(spark):
    def delivery(event, received, invoice, quantity, day):
        values = {"InvoiceNo": invoice, "StockCode": "10", "Description": "mug", "Quantity": quantity, "InvoiceDate": day, "UnitPrice": "1.00"}
        values |= {"CustomerID": "9", "Country": "France", "event_id": event, "received_at": received, "batch_no": 1}
        return tuple(values[f.name] for f in FEED_SCHEMA.fields)

    first, second = dt.datetime(2011, 1, 5), dt.datetime(2011, 3, 1)
    rows = [
        delivery("a", first, "1", "5", "1/4/2011 0:00"),
        delivery("a", second, "1", "3", "1/4/2011 0:00"),
        delivery("b", dt.datetime(2011, 9, 9), "2", "7", "9/8/2011 0:00"),
    ]
    got = known_at.point_in_time_features(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("cutoff").collect()
    # The correction arrives as March begins, so it counts from April; the last cutoff is six months before September.
    assert [(r.cutoff.month, r.recency, float(r.monetary), r.frequency, float(r.next_revenue), r.next_purchases) for r in got] == [(2, 28, 5.0, 1, 0.0, 0), (3, 56, 5.0, 1, 0.0, 0)]


def test_forecast_is_as_good_as_the_yearly_mean(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.product_demand_forecast(spark, folder).collect()
    sales = jobs.cleaned_lines(spark, folder).where("NOT is_cancelled AND quantity > 0 AND invoice_ts IS NOT NULL AND stock_code IS NOT NULL")
    days = sales.selectExpr("stock_code", "cast(invoice_ts AS date) AS day", "quantity").collect()
    last = max(r.day for r in days)
    units = defaultdict(int)
    for r in days:
        units[r.stock_code, (last - r.day).days // 7] += r.quantity
    codes = {r.stock_code for r in days}
    mean = {c: sum(math.log1p(units.get((c, w), 0)) for w in range(4, 56)) / 52 for c in codes}
    errors, plain = [], []
    for r in got:
        assert r.forecast >= 0
        weeks_ago = (last - r.week_start).days // 7
        if weeks_ago < 0:
            assert r.units_sold is None
            continue
        assert r.units_sold == units.get((r.stock_code, weeks_ago), 0)
        errors.append((math.log1p(r.forecast) - math.log1p(r.units_sold)) ** 2)
        plain.append((mean[r.stock_code] - math.log1p(r.units_sold)) ** 2)
    assert len(got) == 8 * len(codes) == 2 * len(errors)
    assert math.sqrt(sum(errors)) <= 1.05 * math.sqrt(sum(plain))


def test_forecast_without_sales(spark):
    clean = cleaning.clean_transactions(raw_frame(spark, SMALL_SHOP))
    assert products.product_demand_forecast(clean.limit(0)).count() == 0
    assert products.product_catalog(clean.limit(0)).count() == 0


def test_all_sources_are_one_history(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    got = all_sources.all_sources_run(spark, folder)
    con = duck_tables(folder)
    # The ways in have tests of their own; here their lines are put together once more.
    names = {"a": jobs.cleaned_lines, "b": jobs.typed_lines_clean, "c": all_sources.ingest.export_files_ingest, "d": all_sources.feed.feed_upsert_lines}
    for name, lines in names.items():
        lines(spark, folder).select(*cleaning.CLEAN_COLUMNS).write.parquet(f"{scratch}/{name}")
    together = " UNION ALL ".join(f"SELECT *, '{name}' AS form FROM read_parquet('{scratch}/{name}/*.parquet')" for name in names)
    segments = rfm.RFM_SEGMENTS_SQL.replace(cleaning.CLEANED_LINES_SQL, f"SELECT * EXCLUDE (form) FROM ({together}) AS t")
    counts = f"SELECT customer_id, count(DISTINCT form) AS source_count FROM ({together}) AS t GROUP BY 1"
    assert_matches(got, con, f"SELECT s.*, source_count FROM ({segments}) AS s JOIN ({counts}) AS n USING (customer_id)")
