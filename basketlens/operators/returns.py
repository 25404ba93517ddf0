"""Match returned products to the purchases they reverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import whole_days_between
from basketlens.operators.cleaning import CLEANED_LINES_SQL
from basketlens.session import checkpoint



def return_matches(clean: DataFrame) -> DataFrame:
    """Every returned product with the latest purchase that can be its origin.

    Lines count per invoice, customer and product.  A return is a cancelled
    group with negative units; its purchase is the customer's latest one of that
    product, up to the time of the return, of at least as many units (ties: the
    highest invoice number).  ``days_kept`` are whole days between the two.
    Returns without such a purchase, a date or a stock code keep nulls.

    Looking for the latest row is a running window, but "at least as many units"
    is not.  It becomes an equality through binary numbers: p exceeds r if some
    bit is 1 in p and 0 in r while all higher bits agree.  Purchases are filed
    once for each bit that is 1, returns once for each that is 0, and both once
    under the whole number.  Work grows with the rows times the digits of a
    quantity, however often one customer buys a product.

    Lines are dealt out by customer and product once.  Most products are never
    returned by their customer, and their purchases go no further.
    """
    of = ["invoice_no", "customer_id", "stock_code"]
    dealt = clean.where(F.col("invoice_no").isNotNull()).select(*of, "quantity", "invoice_ts", "is_cancelled").repartition("customer_id", "stock_code")
    groups = dealt.groupBy(*of).agg(
        F.sum("quantity").alias("units"), F.min("invoice_ts").alias("ts"), F.max("is_cancelled").alias("is_return")
    )
    sold = ~F.col("is_return") & (F.col("units") > 0) & F.col("stock_code").isNotNull() & F.col("ts").isNotNull()
    moved = groups.where(sold | (F.col("is_return") & (F.col("units") < 0))).withColumn("units", F.abs("units"))
    returned = F.max("is_return").over(Window.partitionBy("customer_id", "stock_code"))
    moved = checkpoint(moved.withColumn("returned", returned).where("returned").drop("returned"))
    digits = len(bin(moved.agg(F.max("units")).first()[0] or 0)) - 2

    shifted = lambda n: F.call_function("shiftright", F.col("units"), n)
    bits = F.filter(F.sequence(F.lit(0), F.lit(digits - 1)), lambda n: (shifted(n) % 2 == 1) != F.col("is_return"))
    higher = F.transform(bits, lambda n: F.struct(n.alias("bit"), F.call_function("shiftright", shifted(n), F.lit(1)).alias("rest")))
    filed = moved.withColumn("place", F.explode(F.concat(higher, F.array(F.struct(F.lit(-1).alias("bit"), F.col("units").alias("rest"))))))

    order = Window.partitionBy("customer_id", "stock_code", "place").orderBy("ts", "is_return", "invoice_no")
    purchase = F.when(~F.col("is_return"), F.struct(F.col("ts").alias("purchase_ts"), F.col("invoice_no").alias("purchase_invoice_no")))
    latest = F.last(purchase, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # An undated return sorts first and a missing stock code has no purchases, so both find nothing.
    found = filed.withColumn("purchase", latest).where("is_return").groupBy(*of, "units", "ts").agg(F.max("purchase").alias("purchase"))
    return found.select(
        *of,
        F.col("units").alias("returned_units"),
        F.col("ts").alias("returned_ts"),
        "purchase.purchase_invoice_no",
        "purchase.purchase_ts",
        whole_days_between(F.col("purchase.purchase_ts"), F.col("ts")).alias("days_kept"),
    )


# Reference SQL (DuckDB): every return with all candidates.
RETURN_MATCHES_SQL = f"""
WITH g AS (SELECT invoice_no, customer_id, stock_code, sum(quantity)::BIGINT AS units, min(invoice_ts) AS ts, bool_or(is_cancelled) AS c
           FROM ({CLEANED_LINES_SQL}) AS clean WHERE invoice_no IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT * FROM g WHERE c AND units < 0)
SELECT r.invoice_no, r.customer_id, r.stock_code, -r.units AS returned_units, r.ts AS returned_ts,
       p.invoice_no AS purchase_invoice_no, p.ts AS purchase_ts,
       CAST(floor(date_diff('second', p.ts, r.ts) / 86400) AS BIGINT) AS days_kept
FROM r LEFT JOIN g p ON NOT p.c AND p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.units >= -r.units AND p.ts <= r.ts
QUALIFY row_number() OVER (PARTITION BY r.invoice_no, r.customer_id, r.stock_code ORDER BY p.ts DESC NULLS LAST, p.invoice_no DESC) = 1
"""
