"""Small helpers for building test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.schema import RAW_TEXT_SCHEMA


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw invoice lines (all text) from tuples in export column order."""
    return spark.createDataFrame(rows, RAW_TEXT_SCHEMA)


# A small shop, made up for the tests: 16 lines, 9 customers.
SMALL_SHOP = [
    ("1001", "10001", "mug", "10", "11/15/2010 9:00", "2.50", "9", "France"),
    ("1002", "10001", "mug", "4", "11/30/2010 23:00", "2.50", "10", "France"),
    ("1002", "10002A", "lamp", "2", "11/30/2010 23:00", "15.00", "10", "France"),
    ("1003", "10003", "rug", "2", "12/1/2010 8:00", "20.00", "100", "Germany"),
    ("1004", "10003", "rug", "5", "11/20/2010 10:00", "20.00", "11", "United Kingdom"),
    ("1005", "10003", "rug", "5", "1/10/2011 9:00", "20.00", "11", "United Kingdom"),
    ("C1006", "10003", "rug", "-1", "2/1/2011 12:00", "20.00", "11", "United Kingdom"),
    ("1007", "10002A", "lamp", "20", "12/5/2010 12:00", "15.00", "12", "United Kingdom"),
    ("1008", "10003", "rug", "10", "1/5/2011 12:00", "20.00", "12", "United Kingdom"),
    ("1009", "10001", "mug", "48", "3/10/2011 12:00", "2.50", "12", "United Kingdom"),
    ("1010", "10001", "mug", "2", "3/9/2011 18:00", "2.50", "13", "Germany"),
    ("1011", "10002A", "lamp", "3", "12/20/2010 12:00", "15.00", "14", "France"),
    ("1012", "10002A", "lamp", "3", "2/20/2011 12:00", "15.00", "14", "Germany"),
    ("C1013", "10003", "rug", "-2", "1/15/2011 12:00", "20.00", "20", "Malta"),
    ("1014", "10001", "mug", "4", "1/20/2011 12:00", "2.50", "21", "France"),
    ("C1015", "10001", "mug", "-4", "1/21/2011 12:00", "2.50", "21", "France"),
]
