"""Products as reports need them: a clean name and usual price, and the demand of the weeks ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cleaning import CLEANED_LINES_SQL
from basketlens.session import checkpoint

#: Half-lives, in weeks, among which the forecast chooses how fast old sales lose weight.
HALF_LIVES = (4.0, 8.0, 16.0, 32.0, 1000.0)
#: Weeks that are forecast together, and weeks of sales that a forecast looks back on.
AHEAD, HISTORY = 4, 52


def product_catalog(clean: DataFrame) -> DataFrame:
    """One row per stock code: its most frequent description and price, and when it was sold.

    Cancelled lines say how a product is called but not what it costs or when it
    was sold.  Equally frequent descriptions go to the first in code point order,
    equally frequent prices to the lowest.  Lines are counted per code and value
    before any choice is made, so a best seller costs a few rows per task.
    """
    sold = ~F.col("is_cancelled")
    price = F.when(sold & (F.col("unit_price") > 0), F.col("unit_price"))
    lines = clean.where(F.col("stock_code").isNotNull()).groupBy("stock_code", "description", price.alias("price")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(sold, F.col("invoice_ts"))).alias("first_sold"),
        F.max(F.when(sold, F.col("invoice_ts"))).alias("last_sold"),
    )
    name = F.struct(F.nullif("description", F.lit("")).alias("description"), F.lit(None).cast(clean.schema["unit_price"].dataType).alias("price"))
    cost = F.struct(F.lit(None).cast("string").alias("description"), F.col("price"))
    values = lines.select("stock_code", F.explode(F.array(name, cost)).alias("value"), "lines", "first_sold", "last_sold")
    counts = values.groupBy("stock_code", "value").agg(F.sum("lines").alias("lines"), F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"))

    def most_frequent(field: str) -> Column:
        value = F.col("value")[field]
        return F.min(F.when(value.isNotNull(), F.struct(-F.col("lines"), value.alias("value"))))["value"]

    return counts.groupBy("stock_code").agg(
        most_frequent("description").alias("description"),
        most_frequent("price").alias("usual_price"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )


def _expected(known: int) -> list[Column]:
    """For each half-life, the mean log units a week by what was sold up to week ``known``.

    Weeks without a sale count as zero, so only weeks with sales need a row.
    """
    age = known - F.col("week")
    seen = (age >= 0) & (age < HISTORY)
    weights = [[0.5 ** (k / half_life) for k in range(HISTORY)] for half_life in HALF_LIVES]
    return [
        F.coalesce(F.sum(F.when(seen, F.pow(F.lit(0.5), age / half_life) * F.log1p("units"))) / sum(of_weeks), F.lit(0.0))
        for half_life, of_weeks in zip(HALF_LIVES, weights)
    ]


def product_demand_forecast(clean: DataFrame) -> DataFrame:
    """Units of each product in each of the next four weeks, and how such forecasts did in the last four.

    Weeks are spans of seven days that end on the latest day of any sale.  A
    forecast is the weighted mean of a product's log units over the 52 weeks
    before, in which older weeks count less.  How much less is chosen for all
    products together: the half-life that would have forecast the four weeks
    before the first forecast week best.  The last four weeks have
    ``units_sold`` beside a ``forecast`` made from earlier sales only; the next
    four have no ``units_sold`` yet.
    """
    sales = clean.where(~F.col("is_cancelled") & (F.col("quantity") > 0) & F.col("invoice_ts").isNotNull() & F.col("stock_code").isNotNull())
    daily = checkpoint(sales.groupBy("stock_code", F.to_date("invoice_ts").alias("day")).agg(F.sum("quantity").alias("units")))
    last_day = daily.agg(F.max("day")).scalar()
    # Week 0 ends on the last day, week -1 seven days earlier, week 1 is the first to come.
    week = -F.floor(F.datediff(last_day, "day") / 7).cast("int")
    weekly = checkpoint(daily.groupBy("stock_code", week.alias("week")).agg(F.sum("units").alias("units")))

    origins = {"tuning": -2 * AHEAD, "tested": -AHEAD, "coming": 0}
    sold = [F.coalesce(F.sum(F.when(F.col("week") == w, F.col("units"))), F.lit(0)) for w in range(1 - 2 * AHEAD, 1)]
    products = checkpoint(
        weekly.groupBy("stock_code").agg(F.array(*sold).alias("sold"), *[F.array(*_expected(known)).alias(name) for name, known in origins.items()])
    )

    def error(forecast: str, first: int, choice: int) -> Column:
        """Squared log error of one half-life over the four weeks from ``first`` in ``sold``."""
        return F.sum(sum(F.pow(F.log1p(F.col("sold")[first + k]) - F.col(forecast)[choice], 2) for k in range(AHEAD)))

    choices = range(len(HALF_LIVES))
    errors = products.agg(F.array(*[error("tuning", 0, k) for k in choices]).alias("tested"), F.array(*[error("tested", AHEAD, k) for k in choices]).alias("coming")).first()
    # Without any sale there are no errors and no rows.
    best = {name: min(choices, key=lambda k: errors[name][k] or 0.0) for name in ("tested", "coming")}

    def row(week: int) -> Column:
        tested = week <= 0
        return F.struct(
            F.date_add(last_day, 7 * week - 6).alias("week_start"),
            (F.col("sold")[2 * AHEAD - 1 + week] if tested else F.lit(None)).cast("long").alias("units_sold"),
            F.expm1(F.col("tested")[best["tested"]] if tested else F.col("coming")[best["coming"]]).alias("forecast"),
        )

    return products.select("stock_code", F.explode(F.array(*[row(w) for w in range(1 - AHEAD, AHEAD + 1)])).alias("week")).select("stock_code", "week.*")


# Reference SQL (DuckDB).
PRODUCT_CATALOG_SQL = f"""
WITH c AS (SELECT * FROM ({CLEANED_LINES_SQL}) AS l WHERE stock_code IS NOT NULL),
names AS (SELECT stock_code, description FROM c WHERE description <> '' GROUP BY 1, 2
          QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1),
prices AS (SELECT stock_code, unit_price FROM c WHERE unit_price > 0 AND NOT is_cancelled GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, unit_price) = 1)
SELECT stock_code, any_value(names.description) AS description, any_value(prices.unit_price) AS usual_price,
       min(invoice_ts) FILTER (WHERE NOT is_cancelled) AS first_sold, max(invoice_ts) FILTER (WHERE NOT is_cancelled) AS last_sold
FROM c LEFT JOIN names USING (stock_code) LEFT JOIN prices USING (stock_code) GROUP BY stock_code
"""
