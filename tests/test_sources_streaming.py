"""CSV exports, exactly-once ingest, and the feed stream with restarts."""

from __future__ import annotations

import csv
import glob
import io
import os
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from basketlens.functions.text import MISSING_TOKENS
from basketlens.operators import cohorts, geography, profile, rfm
from basketlens.plans import batch, ingest
from basketlens.schema import FEED_SCHEMA, RAW_COLUMNS, RAW_TEXT_SCHEMA, MissingColumnError
from basketlens.sources.csv_files import read_csv_lines
from basketlens.sources.csv_text import read_transactions
from basketlens.streaming import feed

from .oracle import assert_matches, duck_tables


def _python_csv(folder: str) -> list[tuple]:
    out = []
    for name, content in duckdb.sql(f"SELECT file_name, content FROM '{folder}/invoice_exports.parquet'").fetchall():
        rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header = rows[0]
        for r in rows[1:]:
            vals = [r[header.index(c)] for c in RAW_COLUMNS]
            out.append((name, *[None if v in MISSING_TOKENS else v for v in vals]))
    return out


def _key(row):
    return tuple("" if v is None else v for v in row)


def test_csv_matches_python_reader(spark, tables):
    got = read_transactions(spark.read.parquet(os.path.join(tables, "invoice_exports.parquet"))).collect()
    assert sorted(map(tuple, got), key=_key) == sorted(_python_csv(tables), key=_key)


def test_csv_quoting_and_missing_column(spark):
    # Exported files made up for the test: reordered header, an extra column
    # with a quoted line break, doubled quotes and CR LF endings.
    text = (
        'Country,Notes,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\r\n'
        'France,"two\nlines",1,10001,"7"" Frame, oak",2,1/5/2011 10:00,1.25,12\r\n'
        '\r\n'
        ',,2,10002,,NA,1/6/2011 10:00,#N/A,13\r\n'
    )
    files = spark.createDataFrame([("a.csv", text)], "file_name string, content string")
    rows = read_transactions(files).orderBy("InvoiceNo").collect()
    assert [tuple(r) for r in rows] == [
        ("a.csv", "1", "10001", '7" Frame, oak', "2", "1/5/2011 10:00", "1.25", "12", "France"),
        ("a.csv", "2", "10002", None, None, "1/6/2011 10:00", None, "13", None),
    ]
    stats = batch.export_file_stats(files.withColumn("exported_at", F.current_timestamp())).collect()[0]
    assert (stats.records, stats.kept_lines, stats.extra_columns, stats.standard_order) == (2, 2, ["Notes"], False)
    broken = spark.createDataFrame([("b.csv", "InvoiceNo,StockCode\n1,2\n")], "file_name string, content string")
    with pytest.raises(Exception, match="UnitPrice"):
        read_transactions(broken).collect()


def test_csv_quotes_inside_text(spark):
    # A file made up for the test, with quotes where no quoted field starts.
    head = ",".join(RAW_COLUMNS)
    text = f'{head}\n1,10001,7" frame,1,,2,3,France\n2,10002,9" frame,1,,2,3,"Isle, of ""Man"""\n3,10003,"oak" 5" x,1,,2,3,\n'
    files = spark.createDataFrame([("a.csv", text)], "file_name string, content string")
    want = [[None if v in MISSING_TOKENS else v for v in r] for r in list(csv.reader(io.StringIO(text)))[1:]]
    assert [list(r)[1:] for r in read_transactions(files).orderBy("InvoiceNo").collect()] == want
    with pytest.raises(Exception, match="InvoiceNo"):
        read_transactions(spark.createDataFrame([("empty.csv", "")], files.schema)).collect()


def test_csv_files_are_read_by_column_name(spark, scratch):
    # Files made up for the test: different orders, an extra column, stray quotes.
    os.makedirs(f"{scratch}/in")
    for name, header in (("a.csv", RAW_COLUMNS), ("b.csv", ("Notes", *reversed(RAW_COLUMNS)))):
        with open(f"{scratch}/in/{name}", "w") as f:
            out = csv.writer(f)
            out.writerow(header)
            out.writerows([[f"{c} {name} {i}" if c != "Country" else 'Isle, of "Man"' for c in header] for i in range(5000)])
            f.write(",".join("NA" if c == "Country" else '7" frame' for c in header) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        lines = read_csv_lines(spark, f"{scratch}/in")
        rows = lines.select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.task for r in rows}) > 4
    want = [tuple(f"{c} {n} {i}" if c != "Country" else 'Isle, of "Man"' for c in RAW_COLUMNS) for n in ("a.csv", "b.csv") for i in range(5000)]
    want += 2 * [tuple(None if c == "Country" else '7" frame' for c in RAW_COLUMNS)]
    assert sorted((tuple(r)[:-1] for r in rows), key=_key) == sorted(want, key=_key)
    with open(f"{scratch}/in/c.csv", "w") as f:
        f.write("InvoiceNo,Country\n1,France\n")
    with pytest.raises(MissingColumnError, match="UnitPrice"):
        read_csv_lines(spark, f"{scratch}/in")


def test_analytics_of_exported_files(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.result_name: r.row_count for r in batch.csv_analytics_run(spark, folder).collect()}
    rows = spark.createDataFrame([r[1:] for r in _python_csv(folder)], RAW_TEXT_SCHEMA)
    want = batch.run_customer_analytics(rows, batch.fresh_output_dir(spark, "csv-test")).collect()
    assert got == {r.result_name: r.row_count for r in want} and got["rfm_segments"] > 0


def _parquet_file(df, folder: str, name: str, target: str) -> None:
    """Write ``df`` as one Parquet file named ``name`` inside ``target``."""
    df.coalesce(1).write.parquet(folder)
    (written,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    os.makedirs(target, exist_ok=True)
    os.rename(os.path.join(folder, written), os.path.join(target, name))


def _split_table(spark, src: str, dest: str, column: str, parts: int) -> list[str]:
    """Cut a table into Parquet files by ranges of ``column`` (arrival order)."""
    df = spark.read.parquet(src)
    lo, hi = df.agg(F.min(column), F.max(column)).collect()[0]
    step = (hi - lo) // parts + 1
    names = []
    for i in range(parts):
        part = df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        names.append(f"part-{i:03d}.parquet")
        _parquet_file(part, f"{dest}/tmp-{i}", names[-1], dest)
    return names


def test_export_ingest_is_exactly_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(os.path.join(folder, "invoice_exports.parquet"))
    source = f"{scratch}/exports"
    _parquet_file(files.limit(1), f"{scratch}/w1", "first.parquet", source)
    table, ckpt = f"{scratch}/lines", f"{scratch}/ckpt"
    ingest.ingest_export_files(spark, source, table, ckpt)
    ingest.ingest_export_files(spark, source, table, ckpt)
    # The first file arrives again, together with the others.
    _parquet_file(files, f"{scratch}/w2", "all.parquet", source)
    ingest.ingest_export_files(spark, source, table, ckpt)
    got = ingest.read_ingested(spark, table)
    want = ingest.ingested_lines(files)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_feed_restart_equals_batch(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    source = f"{scratch}/feed"
    base = f"{scratch}/state"
    parts = _split_table(spark, os.path.join(folder, "invoice_feed.parquet"), source, "batch_no", 4)
    staged = f"{scratch}/arriving"
    os.makedirs(staged)
    for i, part in enumerate(parts):
        os.rename(f"{source}/{part}", f"{staged}/{part}")
        if i in (1, 3):
            feed.follow_feed(spark, staged, base, max_files_per_trigger=1)
    # A batch applied twice gives the same state.
    last = spark.read.parquet(f"{staged}/{parts[-1]}")
    feed.process_batch(last, 3, base)
    con = duck_tables(folder)
    state = feed.FeedState(spark, base)
    assert_matches(state.profiles.current(), con, feed.INCREMENTAL_CUSTOMER_PROFILE_SQL)
    assert_matches(state.monthly_revenue.current(), con, feed.STREAMING_MONTHLY_REVENUE_SQL)
    rollup = feed.invoice_rollup(spark, base)
    assert_matches(feed.current_lines(spark, base), con, feed.FEED_UPSERT_LINES_SQL)
    assert_matches(feed.profile_from_rollup(rollup), con, feed.INCREMENTAL_CUSTOMER_PROFILE_SQL)
    assert_matches(rfm.metrics_from_profile(feed.profile_from_rollup(rollup)), con, feed.STREAMING_RFM_METRICS_SQL)
    assert_matches(feed.country_summary_from_rollup(rollup), con, feed.STREAMING_COUNTRY_SUMMARY_SQL)
    assert_matches(feed.monthly_revenue_from_rollup(rollup), con, feed.STREAMING_MONTHLY_REVENUE_SQL)
    assert_matches(feed.cohort_counts_from_rollup(rollup), con, feed.STREAMING_COHORT_COUNTS_SQL)


def test_a_batch_rewrites_only_what_it_touches(spark, scratch):
    at = lambda day: datetime(2022, 1, day)
    line = lambda event, day, quantity, date, customer: (event, day, at(day), event, "10", None, quantity, date, "2", customer, None)
    batches = [
        [line(f"e{n}", 1, "1", "1/5/2022 9:00", str(n)) for n in range(200)],
        [line("e7", 2, "3", "1/5/2022 9:00", "7"), line("e7", 1, "9", "1/5/2022 9:00", "7")],
        [line("e7", 3, "3", "2/5/2022 9:00", "no customer"), line("new", 3, "1", "2/5/2022 9:00", "7")],
        [],
    ]
    state = feed.FeedState(spark, scratch)
    revenue = []
    for n, rows in enumerate(batches):
        deliveries = spark.createDataFrame(rows, FEED_SCHEMA)
        if n == 2:
            # A run that stopped between two tables: the lines are merged, the rest is not.
            feed.process_batch(deliveries, n, scratch, rollup=False)
        feed.process_batch(deliveries, n, scratch)
        revenue.append({str(r.invoice_month)[:7]: (r.lines, int(r.net_revenue)) for r in state.monthly_revenue.current().collect()})
    assert revenue == [{"2022-01": (200, 400)}, {"2022-01": (200, 404)}, {"2022-01": (199, 398), "2022-02": (1, 2)}, {"2022-01": (199, 398), "2022-02": (1, 2)}]
    assert {r.customer_id: (int(r.net_revenue), r.line_count) for r in state.profiles.current().where("customer_id = '7'").collect()} == {"7": (2, 1)}
    written = [len(glob.glob(f"{scratch}/lines/rows/batch={n}/part=*")) for n in range(4)]
    assert written == [feed.PARTS, 1, 2, 0] or written == [feed.PARTS, 1, 1, 0]
    assert len(glob.glob(f"{scratch}/profiles/rows/batch=1/part=*")) == 1


def test_feed_reports(spark, tables):
    raw = spark.read.parquet(os.path.join(tables, "invoice_feed.parquet"))
    con = duck_tables(tables)
    assert_matches(feed.feed_batch_stats(raw), con, feed.FEED_BATCH_STATS_SQL)
    assert_matches(feed.late_arrivals(raw), con, feed.LATE_ARRIVALS_SQL)
    late = feed.late_arrivals(raw).collect()
    first = con.sql(
        "SELECT count(*) FROM (SELECT event_id FROM invoice_feed GROUP BY event_id)"
    ).fetchall()[0][0]
    assert sum(r.events for r in late) <= first
    assert all(0 <= r.late_events <= r.events for r in late)


def test_batch_job_writes_every_table(spark, data_root, scratch):
    from basketlens.operators import chart_data, cleaning, pareto, value
    from basketlens.sources.tables import read_raw_lines

    folder = os.path.join(data_root, "odd")
    raw = read_raw_lines(spark, os.path.join(folder, "invoice_lines.parquet"))
    out = f"{scratch}/results"
    first = {r.result_name: r.row_count for r in batch.run_customer_analytics(raw, out).collect()}
    again = {r.result_name: r.row_count for r in batch.run_customer_analytics(raw, out).collect()}
    assert first == again and set(first) == set(batch.RESULT_NAMES)
    clean = cleaning.clean_transactions(raw)
    prof = profile.customer_profile(clean)
    curve = pareto.revenue_pareto(prof)
    retention = cohorts.cohort_retention(cohorts.cohort_counts(cleaning.add_invoice_month(clean)))
    expected = {
        "rfm_segments": rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(clean))).count(),
        "segment_summary": rfm.segment_summary(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(clean)))).count(),
        "cohort_retention": retention.count(),
        "customer_lifetime_value": value.customer_lifetime_value(prof).count(),
        "revenue_pareto": curve.count(),
        "pareto_cutoff": 1,
        "country_summary": geography.country_summary(clean).count(),
        "pareto_curve": chart_data.pareto_curve(curve, pareto.pareto_cutoff(curve)).count(),
        "retention_heatmap": cohorts.retention_heatmap(retention).count(),
    }
    assert first == expected
    assert {r[0]: r[1] for r in duck_tables(folder).sql(batch.CUSTOMER_ANALYTICS_RUN_SQL).fetchall()} == expected
    written = spark.read.parquet(f"{out}/rfm_segments")
    assert written.count() == expected["rfm_segments"]


def test_export_file_stats_match_python(spark, tables):
    from basketlens.operators.cleaning import clean_transactions

    exports = spark.read.parquet(os.path.join(tables, "invoice_exports.parquet"))
    got = {r.file_name: r for r in batch.export_file_stats(exports).collect()}
    kept = {
        r.file_name: r["count"]
        for r in clean_transactions(read_transactions(exports), keep=("file_name",)).groupBy("file_name").count().collect()
    }
    for name, content in duckdb.sql(f"SELECT file_name, content FROM '{tables}/invoice_exports.parquet'").fetchall():
        rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header = rows[0]
        stats = got[name]
        assert stats.records == len(rows) - 1
        assert stats.kept_lines == kept.get(name, 0)
        assert stats.extra_columns == [h for h in header if h not in RAW_COLUMNS]
        assert stats.standard_order == ([h for h in header if h in RAW_COLUMNS] == list(RAW_COLUMNS))
