"""Column names and schemas of raw and cleaned invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The eight columns of an exported invoice line, under their export names.
RAW_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("batch_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        *RAW_TEXT_SCHEMA.fields,
    ]
)

# Cleaned line columns, in output order.
CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "is_cancelled",
    "revenue",
)
MONTH_COLUMNS = CLEAN_COLUMNS + ("invoice_month",)


class MissingColumnError(ValueError):
    """Raised when an input lacks a column that the analysis needs."""


def require_columns(df: DataFrame, columns=RAW_COLUMNS, where: str = "input") -> None:
    """Fail with the names of any required columns that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{where} is missing required column(s): {', '.join(missing)}")
