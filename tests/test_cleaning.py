"""Cleaning rules: hand-made odd lines, and the reference SQL on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning
from basketlens.operators.quality import DUPLICATE_LINES_SQL, duplicate_lines
from basketlens.schema import MissingColumnError
from basketlens.sources.tables import read_raw_lines, read_typed_lines

from .helpers import raw_frame
from .oracle import assert_matches, duck_tables

# Odd lines made up for the test: padded text, cancellations in both cases,
# service codes, bad dates, bad customers and a repeated line.
ODD_LINES = [
    ("2001", "85123A", "  RED Mug ", "6", "12/1/2010 8:26", "2.55", "17850.0", " united KINGDOM "),
    ("C2002", "22423", "Cake Stand, 3 Tier", "-1", "12/01/2010 09:41", "12.75", "17850", "EIRE"),
    ("c2003", "22423", '7" Frame', "2", "1/31/2011 23:59", "1.25", "007", "guinea-bissau"),
    ("2004", "POST", "Postage", "1", "1/5/2011 10:00", "18.00", "12", "France"),
    ("2005", "A_B", "Range Quirk", "1", "1/5/2011 10:00", "1.00", "12", "France"),
    ("2006", "BANK CHARGES", "Bank Charges", "1", "1/5/2011 10:00", "15.00", "12.9", "u.s.a."),
    ("2007", "C2", "Carriage", "1", "2/30/2011 8:00", "50.00", "12", "France"),
    ("2008", "10001", "No Customer", "1", "1/6/2011 10:00", "1.00", "", "France"),
    ("2009", "10001", "Bad Customer", "1", "1/6/2011 10:00", "1.00", "abc", "France"),
    ("2010", "10001", "", "-3", "1/7/2011 10:00:00", "2.00", "13", "Unspecified"),
    ("2011", "10001", "Twin", "1", "2/1/2011 0:00", "0.00", "13", "NA"),
    ("2011", "10001", "Twin", "1", "2/1/2011 0:00", "0.00", "13", "NA"),
    ("2012", "10001", "No Quantity", "", "2/2/2011  0:00", "4.00", "13", "\tcôte d'ivoire "),
    ("2013", None, "Null code", "6.0", "2/3/2011 1:05", "2,55", "12d", "France"),
    ("2014", "sample", "Free sample", "1", "2/3/2011 1:05", "0", "14", "France"),
    ("2015", "X2", "Courier", "1", "2011-02-03 01:05", "1.00005", "0014", "france"),
]


def test_odd_lines(spark):
    rows = {r["invoice_no"] + "|" + str(r["description"]): r for r in cleaning.clean_transactions(raw_frame(spark, ODD_LINES)).collect()}
    assert len(cleaning.clean_transactions(raw_frame(spark, ODD_LINES)).collect()) == 10
    r = rows["2001|red mug"]
    assert (r.customer_id, r.country, r.revenue, r.invoice_ts) == ("17850", "United Kingdom", Decimal("15.3000"), dt.datetime(2010, 12, 1, 8, 26))
    assert rows["C2002|cake stand, 3 tier"].is_cancelled is True
    assert rows["c2003|7\" frame"].is_cancelled is False
    assert rows["c2003|7\" frame"].customer_id == "7"
    assert rows["c2003|7\" frame"].country == "Guinea-Bissau"
    assert rows["2006|bank charges"].customer_id == "12"
    assert rows["2006|bank charges"].country == "U.S.A."
    assert rows["2007|carriage"].invoice_ts is None
    assert rows["2010|None"].invoice_ts is None and rows["2010|None"].revenue == Decimal("-6.0000")
    assert rows["2011|twin"].country is None
    assert rows["2012|no quantity"].quantity is None and rows["2012|no quantity"].revenue is None
    assert rows["2012|no quantity"].invoice_ts == dt.datetime(2011, 2, 2, 0, 0)
    assert rows["2012|no quantity"].country == "Côte D'Ivoire"
    assert rows["2015|courier"].invoice_ts is None
    assert rows["2015|courier"].unit_price == Decimal("1.0001")
    assert rows["2015|courier"].customer_id == "14"
    assert "2004|postage" not in rows and "2005|range quirk" not in rows and "2014|free sample" not in rows
    assert "2013|null code" not in rows  # 12d is not a number


def test_rejected_and_kept_account_for_every_line(spark):
    raw = raw_frame(spark, ODD_LINES)
    rejected = cleaning.rejected_lines(raw).collect()
    kept = cleaning.clean_transactions(raw).count()
    assert kept + len(rejected) == len(ODD_LINES)
    assert sorted(r.reason for r in rejected) == ["no_customer", "no_customer", "no_customer", "non_product", "non_product", "non_product"]
    audit = {r.measure: r.line_count for r in cleaning.cleaning_audit(raw).collect()}
    assert audit["input_lines"] == audit["dropped_no_customer"] + audit["dropped_non_product"] + audit["kept_lines"]
    assert audit["kept_null_date"] == 3 and audit["kept_cancelled"] == 1


def test_missing_column_is_named(spark):
    raw = raw_frame(spark, ODD_LINES).drop("UnitPrice")
    with pytest.raises(MissingColumnError, match="UnitPrice"):
        cleaning.clean_transactions(raw)


def test_cleaning_matches_reference_sql(spark, tables):
    con = duck_tables(tables)
    raw = read_raw_lines(spark, os.path.join(tables, "invoice_lines.parquet"))
    assert_matches(cleaning.add_invoice_month(cleaning.clean_transactions(raw)), con, cleaning.CLEANED_MONTH_LINES_SQL)
    assert_matches(duplicate_lines(raw), con, DUPLICATE_LINES_SQL)
    assert_matches(cleaning.cleaning_audit(raw), con, cleaning.CLEANING_AUDIT_SQL)
    assert_matches(cleaning.rejected_lines(raw), con, cleaning.REJECTED_LINES_SQL)
    audit = {r.measure: r.line_count for r in cleaning.cleaning_audit(raw).collect()}
    assert audit["kept_lines"] == con.sql(f"SELECT count(*) FROM ({cleaning.CLEANED_LINES_SQL})").fetchall()[0][0]
    assert audit["input_lines"] == con.sql("SELECT count(*) FROM invoice_lines").fetchall()[0][0]
    assert cleaning.rejected_lines(raw).count() == audit["dropped_no_customer"] + audit["dropped_non_product"]


def test_typed_extract(spark, tables):
    typed = read_typed_lines(spark, os.path.join(tables, "invoice_typed.parquet"))
    clean = cleaning.clean_typed_lines(typed)
    con = duck_tables(tables)
    assert_matches(clean, con, cleaning.TYPED_LINES_CLEAN_SQL)
    expected = con.sql(
        "SELECT count(*) FROM invoice_typed WHERE CustomerID IS NOT NULL AND isfinite(CustomerID)"
        " AND NOT coalesce(regexp_full_match(StockCode, '[A-z]+'), false)"
    ).fetchall()[0][0]
    assert clean.count() == expected
    bad = clean.where(~F.col("customer_id").rlike("^-?[0-9]+$")).count()
    assert bad == 0
