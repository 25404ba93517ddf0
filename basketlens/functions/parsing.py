"""Lenient parsers for invoice-line fields, as Spark column expressions.

A field that cannot be read becomes null instead of failing the job; each
parser states exactly which text it accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 4)
MONEY_TYPE = T.DecimalType(38, 4)

# A finite decimal number, optionally signed, optionally in exponent form,
# with white space allowed around it.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_PLAIN_NUMBER = r"^\s*([+-]?)0*(\d*)(\.\d*)?\s*$"
_EXPONENT_NUMBER = r"^([+-]?)(\d*)\.?(\d*)[eE]([+-]?\d+)$"
# A whole count, optionally written with a zero fraction such as ``6.0``.
_WHOLE_COUNT = r"^[+-]?\d+(\.0+)?$"
# A decimal price with a dot as separator.
_PRICE = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Month first date and time: M/d/yyyy H:mm with one or two digits per field
# and one or more spaces before the time.
_INVOICE_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) +(\d{1,2}):(\d{1,2})$"


def _truncated_digits(d: Column) -> Column:
    """Whole part of a decimal column as plain digits, rounded toward zero."""
    whole = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return whole.cast("string")


def _exponent_digits(c: Column) -> Column:
    """Whole digits of an exponent-form number such as ``1.5e3``, or null if not finite.

    The decimal point is shifted on the text: the digits are padded with
    zeros and cut at the point's new position, so no digit is rounded.
    """
    parts = F.split(F.regexp_replace(F.trim(c), _EXPONENT_NUMBER, "$1|$2|$3|$4"), r"\|")
    sign, int_part = F.element_at(parts, 1), F.element_at(parts, 2)
    digits = F.concat(int_part, F.element_at(parts, 3))
    point = F.length(int_part) + F.element_at(parts, 4).try_cast(T.IntegerType())
    whole = F.ltrim(F.substring(F.rpad(digits, F.greatest(point, F.length(digits)), "0"), F.lit(1), point), F.lit("0"))
    whole = F.when((point <= 0) | (whole == ""), F.lit("0")).otherwise(whole)
    finite = F.abs(F.trim(c).try_cast(T.DoubleType())) < float("inf")
    signed = F.when((sign == "-") & (whole != "0"), F.concat(F.lit("-"), whole)).otherwise(whole)
    return F.when(~digits.rlike("[1-9]"), F.lit("0")).when(finite, signed)


def customer_id_from_text(c: Column) -> Column:
    """Account number truncated toward zero as plain digits; null if not a finite number.

    ``0026041.0`` gives ``26041``, ``12.9`` gives ``12`` and ``1.5e3`` gives
    ``1500``.  Truncation works on the text, so long numbers keep every
    digit; a number is finite when it lies within the range of a double.
    """
    is_number = c.rlike(_NUMBER)
    plain_sign = F.regexp_extract(c, _PLAIN_NUMBER, 1)
    plain_digits = F.regexp_extract(c, _PLAIN_NUMBER, 2)
    plain = (
        F.when(plain_digits == "", F.lit("0"))
        .when(plain_sign == "-", F.concat(F.lit("-"), plain_digits))
        .otherwise(plain_digits)
    )
    # Exponent forms (rare): exact decimals at the largest scale that fits, so
    # the truncation sees the true fraction; numbers beyond 38 digits shift
    # the decimal point on the text.
    text = F.trim(c)
    exponent = F.coalesce(
        *[_truncated_digits(text.try_cast(T.DecimalType(38, scale))) for scale in (18, 12, 6)],
        F.element_at(F.transform(F.array(c), _exponent_digits), 1),
    )
    return F.when(is_number & ~c.rlike("[eE]"), plain).when(is_number, exponent)


def customer_id_from_number(c: Column) -> Column:
    """Account number given as a number: null unless finite, else truncated digits."""
    finite = ~F.isnan(c) & (F.abs(c) != float("inf"))
    # Numbers beyond a decimal's range keep their digits through their text.
    return F.when(finite, F.coalesce(_truncated_digits(c.try_cast(T.DecimalType(38, 6))), customer_id_from_text(c.cast("string"))))


def quantity_from_text(c: Column) -> Column:
    """Signed whole count; ``6.0`` reads as 6, anything else is null."""
    return F.when(c.rlike(_WHOLE_COUNT), c.try_cast(T.DecimalType(38, 0)).try_cast(T.LongType()))


def price_from_text(c: Column) -> Column:
    """Decimal price rounded half-up to four places; other text is null."""
    return F.when(c.rlike(_PRICE), c.try_cast(PRICE_TYPE))


def invoice_ts_from_text(c: Column) -> Column:
    """Zoneless timestamp from month-first ``M/d/yyyy H:mm`` text.

    Impossible dates such as ``2/30/2022`` and any other layout give null.
    """
    iso = F.regexp_replace(c, _INVOICE_DATE, "$3-$1-$2 $4:$5")
    return F.when(c.rlike(_INVOICE_DATE), iso.try_cast(T.TimestampNTZType()))


def is_cancellation(invoice_no: Column) -> Column:
    """An invoice number that starts with a capital ``C`` marks a cancellation."""
    return invoice_no.startswith("C")


def line_revenue(quantity: Column, unit_price: Column, fractional: bool = False) -> Column:
    """Quantity times unit price as decimal money: exact for whole counts, else rounded half-up."""
    return (quantity.cast(PRICE_TYPE if fractional else T.DecimalType(20, 0)) * unit_price).cast(MONEY_TYPE)
