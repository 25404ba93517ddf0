"""Cleaning of raw invoice lines.

Cleaning is a single narrow projection and filter: it never shuffles, so on a
cluster it runs inside the scan tasks, and Catalyst prunes the parse of every
column that a downstream analysis does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.parsing import (
    PRICE_TYPE,
    customer_id_from_number,
    customer_id_from_text,
    invoice_ts_from_text,
    is_cancellation,
    line_revenue,
    price_from_text,
    quantity_from_text,
)
from basketlens.functions.text import null_if_missing, strip_space, title_case
from basketlens.schema import CLEAN_COLUMNS, RAW_COLUMNS, require_columns

# Stock codes made only of characters U+0041 to U+007A (capital A to small z,
# including the six signs between Z and a) are service lines, not products.
SERVICE_CODE_PATTERN = r"\A[A-z]+\z"

REJECT_NO_CUSTOMER = "no_customer"
REJECT_NON_PRODUCT = "non_product"


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _parsed_fields(raw: DataFrame, missing_tokens: bool, fractional: bool = False) -> dict[str, Column]:
    """Expressions for every cleaned column, before any line is dropped."""

    def text(name: str) -> Column:
        c = F.col(name).cast("string")
        return null_if_missing(c) if missing_tokens and _is_text(raw, name) else c

    qty_type = raw.schema["Quantity"].dataType
    if fractional:
        quantity = price_from_text(text("Quantity")) if isinstance(qty_type, T.StringType) else F.col("Quantity").try_cast(PRICE_TYPE)
    elif isinstance(qty_type, T.StringType):
        quantity = quantity_from_text(text("Quantity"))
    elif isinstance(qty_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        q = F.col("Quantity")
        quantity = F.when(q == F.floor(q), q.try_cast(T.LongType()))
    else:
        quantity = F.col("Quantity").cast(T.LongType())

    if _is_text(raw, "InvoiceDate"):
        invoice_ts = invoice_ts_from_text(text("InvoiceDate"))
    else:
        invoice_ts = F.col("InvoiceDate").cast(T.TimestampNTZType())

    if _is_text(raw, "UnitPrice"):
        unit_price = price_from_text(text("UnitPrice"))
    else:
        unit_price = F.col("UnitPrice").try_cast(PRICE_TYPE)

    cid_type = raw.schema["CustomerID"].dataType
    if isinstance(cid_type, T.StringType):
        customer_id = customer_id_from_text(text("CustomerID"))
    elif isinstance(cid_type, (T.FloatType, T.DoubleType)):
        customer_id = customer_id_from_number(F.col("CustomerID"))
    else:
        customer_id = F.col("CustomerID").cast(T.DecimalType(38, 0)).cast("string")

    invoice_no = text("InvoiceNo")
    return {
        "invoice_no": invoice_no,
        "stock_code": text("StockCode"),
        "description": F.lower(strip_space(text("Description"))),
        "quantity": quantity,
        "invoice_ts": invoice_ts,
        "unit_price": unit_price,
        "customer_id": customer_id,
        "country": strip_space(title_case(text("Country"))),
        "is_cancelled": is_cancellation(invoice_no),
    }


def _reject_reason(fields: dict[str, Column], service_pattern: str = SERVICE_CODE_PATTERN) -> Column:
    """Why cleaning drops a line, or null when the line is kept."""
    service = F.coalesce(fields["stock_code"].rlike(service_pattern), F.lit(False))
    return F.when(fields["customer_id"].isNull(), F.lit(REJECT_NO_CUSTOMER)).when(
        service, F.lit(REJECT_NON_PRODUCT)
    )


def parsed_lines(
    raw: DataFrame,
    *,
    missing_tokens: bool = True,
    keep: tuple[str, ...] = (),
    service_pattern: str = SERVICE_CODE_PATTERN,
    fractional: bool = False,
) -> DataFrame:
    """Every raw line parsed into cleaned columns, with ``drop_reason`` (null when kept)."""
    require_columns(raw, RAW_COLUMNS, where="invoice lines")
    fields = _parsed_fields(raw, missing_tokens, fractional)
    reason = _reject_reason(fields, service_pattern).alias("drop_reason")
    parsed = raw.select(*[e.alias(n) for n, e in fields.items()], reason, *keep)
    return parsed.select(
        *[c for c in CLEAN_COLUMNS if c != "revenue"],
        line_revenue(F.col("quantity"), F.col("unit_price"), fractional).alias("revenue"),
        "drop_reason",
        *keep,
    )


def clean_transactions(
    raw: DataFrame,
    *,
    missing_tokens: bool = True,
    keep: tuple[str, ...] = (),
    service_pattern: str = SERVICE_CODE_PATTERN,
    fractional: bool = False,
) -> DataFrame:
    """Parse and normalise raw invoice lines into cleaned lines.

    Lines without a numeric customer and service lines (stock codes that
    ``service_pattern`` finds; by default those made only of letters) are
    dropped; every other line is kept, repeats included.  A field that cannot be
    read becomes null and the line stays.  Text input has its missing-value
    tokens turned into nulls first; typed input (numbers and timestamps) is used
    as it is.  With ``fractional``, quantities are decimals of four places, for
    goods sold by weight or length, instead of whole counts.  Columns named in
    ``keep`` (such as a source file name) are carried through unchanged after
    the cleaned ones.
    """
    parsed = parsed_lines(raw, missing_tokens=missing_tokens, keep=keep, service_pattern=service_pattern, fractional=fractional)
    return parsed.where(F.col("drop_reason").isNull()).drop("drop_reason")


def add_invoice_month(clean: DataFrame) -> DataFrame:
    """Add ``invoice_month``: the first day of the calendar month of ``invoice_ts``."""
    return clean.withColumn("invoice_month", F.trunc(F.to_date("invoice_ts"), "month"))


def clean_typed_lines(typed: DataFrame) -> DataFrame:
    """Clean a typed extract (numbers and timestamps) into cleaned lines with months.

    Missing-value tokens count as missing in descriptions and countries;
    invoice numbers and stock codes stay as they are.
    """
    texts = {c: null_if_missing(F.col(c)) for c in ("Description", "Country")}
    return add_invoice_month(clean_transactions(typed.withColumns(texts), missing_tokens=False))


def drop_reason(raw: DataFrame, *, missing_tokens: bool = True) -> Column:
    """Column naming the cleaning rule that drops each raw line (null when kept)."""
    return _reject_reason(_parsed_fields(raw, missing_tokens))


def rejected_lines(raw: DataFrame, *, missing_tokens: bool = True) -> DataFrame:
    """The raw lines that cleaning drops, unchanged, each with the rule that dropped it."""
    require_columns(raw, RAW_COLUMNS, where="invoice lines")
    reason = _reject_reason(_parsed_fields(raw, missing_tokens))
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


AUDIT_MEASURES = (
    "input_lines",
    "dropped_no_customer",
    "dropped_non_product",
    "kept_lines",
    "kept_null_date",
    "kept_null_quantity",
    "kept_null_price",
    "kept_cancelled",
)


def cleaning_audit(raw: DataFrame, *, missing_tokens: bool = True) -> DataFrame:
    """How many raw lines each cleaning rule drops or leaves partly unreadable.

    One global aggregate with map-side partial counts: a single pass over the
    raw lines, whatever their number.
    """
    require_columns(raw, RAW_COLUMNS, where="invoice lines")
    fields = _parsed_fields(raw, missing_tokens)
    reason = _reject_reason(fields)
    kept = reason.isNull()
    counts = raw.select(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(reason == REJECT_NO_CUSTOMER).alias("dropped_no_customer"),
        F.count_if(reason == REJECT_NON_PRODUCT).alias("dropped_non_product"),
        F.count_if(kept).alias("kept_lines"),
        F.count_if(kept & fields["invoice_ts"].isNull()).alias("kept_null_date"),
        F.count_if(kept & fields["quantity"].isNull()).alias("kept_null_quantity"),
        F.count_if(kept & fields["unit_price"].isNull()).alias("kept_null_price"),
        F.count_if(kept & F.coalesce(fields["is_cancelled"], F.lit(False))).alias("kept_cancelled"),
    )
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("line_count")) for m in AUDIT_MEASURES])
    return counts.select(F.inline(pairs))


# Reference SQL (DuckDB) for the cleaned lines of an ``invoice_lines`` table,
# written independently of the Spark expressions above.  Tests compare
# ``clean_transactions`` with it, and the analyses' reference SQL builds on it.
_TOKENS_SQL = (
    "('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
_SPACE_SQL = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

def cleaned_lines_sql(source: str = "invoice_lines", carry: tuple[str, ...] = (), with_reason: bool = False) -> str:
    """Reference SQL of the cleaned lines of ``source`` (a table or subquery).

    With ``with_reason`` every line is kept and ``drop_reason`` names the rule
    that drops it (null when kept).
    """
    extra = "".join(f", {c}" for c in carry)
    body = _parsed_lines_sql(source, extra)
    if with_reason:
        return f"""
SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer'
               WHEN coalesce(regexp_full_match(stock_code, '[A-z]+'), false) THEN 'non_product' END AS drop_reason
FROM ({body}) AS parsed_lines
"""
    return body + """WHERE customer_id IS NOT NULL
  AND NOT coalesce(regexp_full_match(stock_code, '[A-z]+'), false)
"""


def _parsed_lines_sql(source: str, extra: str) -> str:
    return rf"""
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       is_cancelled, CAST(quantity * unit_price AS DECIMAL(38, 4)) AS revenue{extra}
FROM (
  SELECT
    InvoiceNo AS invoice_no,
    StockCode AS stock_code,
    lower(replace(regexp_replace(Description, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g'), 'İ', 'i' || chr(775))) AS description,
    CASE WHEN regexp_full_match(Quantity, '[+-]?\d+(\.0+)?')
         THEN TRY_CAST(regexp_replace(Quantity, '\.0+$', '') AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(InvoiceDate, '\d{{1,2}}/\d{{1,2}}/\d{{4}} +\d{{1,2}}:\d{{1,2}}')
         THEN try_strptime(regexp_replace(InvoiceDate, ' +', ' ', 'g'), '%m/%d/%Y %H:%M') END AS invoice_ts,
    CASE WHEN regexp_full_match(UnitPrice, '[+-]?(\d+\.?\d*|\.\d+)')
         THEN TRY_CAST(UnitPrice AS DECIMAL(18, 4)) END AS unit_price,
    CASE WHEN regexp_full_match(CustomerID, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         THEN CAST(CAST(trunc(TRY_CAST(trim(CustomerID) AS DECIMAL(38, 6))) AS HUGEINT) AS VARCHAR) END AS customer_id,
    regexp_replace(
      array_to_string(list_transform(regexp_extract_all(Country, '\p{{L}}+|\P{{L}}+'),
                                     lambda x: upper(x[1]) || lower(replace(x[2:], 'İ', 'i' || chr(775)))), ''),
      '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g') AS country,
    starts_with(InvoiceNo, 'C') AS is_cancelled{extra}
  FROM (
    SELECT
      CASE WHEN InvoiceNo IN {_TOKENS_SQL} THEN NULL ELSE InvoiceNo END AS InvoiceNo,
      CASE WHEN StockCode IN {_TOKENS_SQL} THEN NULL ELSE StockCode END AS StockCode,
      CASE WHEN Description IN {_TOKENS_SQL} THEN NULL ELSE Description END AS Description,
      CASE WHEN Quantity IN {_TOKENS_SQL} THEN NULL ELSE Quantity END AS Quantity,
      CASE WHEN InvoiceDate IN {_TOKENS_SQL} THEN NULL ELSE InvoiceDate END AS InvoiceDate,
      CASE WHEN UnitPrice IN {_TOKENS_SQL} THEN NULL ELSE UnitPrice END AS UnitPrice,
      CASE WHEN CustomerID IN {_TOKENS_SQL} THEN NULL ELSE CustomerID END AS CustomerID,
      CASE WHEN Country IN {_TOKENS_SQL} THEN NULL ELSE Country END AS Country{extra}
    FROM {source}
  ) AS tokens
) AS parsed
"""


CLEANED_LINES_SQL = cleaned_lines_sql()

CLEANING_AUDIT_SQL = f"""
WITH p AS ({cleaned_lines_sql(with_reason=True)})
SELECT unnest(['input_lines', 'dropped_no_customer', 'dropped_non_product', 'kept_lines', 'kept_null_date',
               'kept_null_quantity', 'kept_null_price', 'kept_cancelled']) AS measure,
       unnest([count(*),
                count(*) FILTER (WHERE drop_reason = 'no_customer'),
                count(*) FILTER (WHERE drop_reason = 'non_product'),
                count(*) FILTER (WHERE drop_reason IS NULL),
                count(*) FILTER (WHERE drop_reason IS NULL AND invoice_ts IS NULL),
                count(*) FILTER (WHERE drop_reason IS NULL AND quantity IS NULL),
                count(*) FILTER (WHERE drop_reason IS NULL AND unit_price IS NULL),
                count(*) FILTER (WHERE drop_reason IS NULL AND is_cancelled)]) AS line_count
FROM p
"""

_RAW_COPY = "(SELECT *, " + ", ".join(f"{c} AS raw_{c}" for c in RAW_COLUMNS) + " FROM invoice_lines) AS invoice_lines"

REJECTED_LINES_SQL = f"""
SELECT {", ".join(f"raw_{c} AS {c}" for c in RAW_COLUMNS)}, drop_reason AS reason
FROM ({cleaned_lines_sql(_RAW_COPY, tuple(f"raw_{c}" for c in RAW_COLUMNS), with_reason=True)}) AS p
WHERE drop_reason IS NOT NULL
"""

TYPED_LINES_CLEAN_SQL = rf"""
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, is_cancelled,
       CAST(quantity * unit_price AS DECIMAL(38, 4)) AS revenue,
       CAST(date_trunc('month', invoice_ts) AS DATE) AS invoice_month
FROM (
  SELECT InvoiceNo AS invoice_no, StockCode AS stock_code,
         lower(replace(regexp_replace(Description, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g'), 'İ', 'i' || chr(775))) AS description,
         Quantity AS quantity, InvoiceDate AS invoice_ts,
         CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(18, 4)) AS unit_price,
         CAST(CAST(trunc(CustomerID) AS HUGEINT) AS VARCHAR) AS customer_id,
         regexp_replace(
           array_to_string(list_transform(regexp_extract_all(Country, '\p{{L}}+|\P{{L}}+'),
                                          lambda x: upper(x[1]) || lower(replace(x[2:], 'İ', 'i' || chr(775)))), ''),
           '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g') AS country,
         starts_with(InvoiceNo, 'C') AS is_cancelled
  FROM (SELECT * REPLACE (CASE WHEN Description IN {_TOKENS_SQL} THEN NULL ELSE Description END AS Description,
                          CASE WHEN Country IN {_TOKENS_SQL} THEN NULL ELSE Country END AS Country) FROM invoice_typed) AS typed
  WHERE CustomerID IS NOT NULL AND isfinite(CustomerID)
    AND NOT coalesce(regexp_full_match(StockCode, '[A-z]+'), false)) AS t
"""

CLEANED_MONTH_LINES_SQL = f"""
SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS invoice_month
FROM ({CLEANED_LINES_SQL}) AS cleaned
"""
