"""Exact global order positions and running sums without a single-task window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task.
Here Spark range-partitions the rows by the whole sort key, tie-break included,
so a value that very many rows share is split like any other.  The partition
of each row is written with it; counts and sums per partition say what comes
before it, and a window inside each partition does the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import checkpoint

SKETCH_ACCURACY = 10000


@dataclass
class Ranked:
    """Rows with their ``position`` (1-based) and optional ``running`` weight sum."""

    df: DataFrame
    rows: int
    total: Decimal | int | float | None


def range_partitioned(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` written in ranges of ``order``; ``_range`` numbers them in that order."""
    return checkpoint(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))


def _numbered(placed: DataFrame, groups: list[str], order: list[Column], weight: str | None) -> DataFrame:
    """Add ``position`` and ``running`` within each group of range-partitioned rows."""
    sums = [F.count(F.lit(1)).alias("_n")] + ([F.sum(weight).alias("_w")] if weight else [])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*groups, "_range").agg(*sums).select(
        *groups,
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        *([F.sum("_w").over(before).alias("_w0")] if weight else []),
    )
    inside = Window.partitionBy(*groups, "_range").orderBy(*order)
    # One small row for each range, and one more for each further group in it.
    out = placed.join(F.broadcast(offsets), [*groups, "_range"]).withColumn("position", F.col("_n0") + F.row_number().over(inside))
    if weight:
        run = F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn("running", F.coalesce(F.col("_w0"), F.lit(0)) + run)
    return out.drop("_range", "_n0", "_w0")


def rank_rows(
    df: DataFrame, key: str, tie: str | None = None, *, descending: bool = False, weight: str | None = None, materialize: bool = True
) -> Ranked:
    """Number rows 1..n in the total order (``key`` asc/desc, then ``tie`` asc).

    ``tie`` makes the order total (leave it out only when ``key`` is unique).
    With ``weight``, ``running`` is the exact sum of that column over all rows
    up to and including the row.  Finding the ranges reads the input once more,
    so it is written first unless ``materialize`` is off.
    """
    order = [F.col(key).desc() if descending else F.col(key).asc()] + ([F.col(tie).asc()] if tie is not None else [])
    placed = range_partitioned(checkpoint(df) if materialize else df, *order)
    whole = placed.agg(F.count(F.lit(1)).alias("n"), (F.sum(weight) if weight else F.lit(None)).alias("total")).first()
    return Ranked(_numbered(placed, [], order, weight), whole["n"], whole["total"])


def quintile_bin_from_position(position: Column, n: int) -> Column:
    """Quintile bin 1..5 of the value at 1-based rank ``position`` among ``n`` values.

    Equal to linearly interpolated quintile edges with right-closed bins:
    ``max(1, ceil(5(r-1)/(n-1)))``, and 1 when ``n`` is 1.
    """
    if n <= 1:
        return F.lit(1)
    num = (position - 1) * 5
    return F.greatest(F.lit(1), ((num + (n - 2)) / F.lit(n - 1)).cast("long")).cast("int")


def cut_positions(n: int, parts: int = 5) -> list[int]:
    """Zero-based positions ``floor(k(n-1)/parts)`` of the ``parts - 1`` cut values."""
    return [math.floor(k * (n - 1) / parts) for k in range(1, parts)]


def exact_cut_values(values: DataFrame, column: str, parts: int = 5) -> tuple[list, int]:
    """The ``parts - 1`` cut values of a numeric column, exactly, and its count.

    Cut k is the sorted value at zero-based position ``floor(k(n-1)/parts)``.
    Values are first reduced to a histogram (value, count), so heavy ties cost
    one row; the histogram is then ranked with running counts.
    """
    hist = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    ranked = rank_rows(hist, column, weight="_c")
    n = int(ranked.total or 0)
    if n == 0:
        return [], 0
    picks = [
        F.min(F.when(F.col("running") >= p + 1, F.col(column))).alias(f"c{i}")
        for i, p in enumerate(cut_positions(n, parts))
    ]
    row = ranked.df.agg(*picks).collect()[0]
    return [row[f"c{i}"] for i in range(parts - 1)], n


def rank_rows_by_group(
    df: DataFrame, group: str, key: str, tie: str | None = None, *, weight: str | None = None, materialize: bool = True
) -> tuple[DataFrame, DataFrame]:
    """``rank_rows`` within each value of ``group`` (positions restart at 1).

    Returns the numbered rows and a table of ``group``, ``n`` (rows) and
    ``total`` (weight sum) per group.  Rows without a group are left out.
    """
    order = [F.col(key).asc()] + ([F.col(tie).asc()] if tie is not None else [])
    grouped = df.where(F.col(group).isNotNull())
    placed = range_partitioned(checkpoint(grouped) if materialize else grouped, F.col(group).asc(), *order)
    stats = placed.groupBy(group).agg(F.count(F.lit(1)).alias("n"), (F.sum(weight) if weight else F.lit(None).cast("long")).alias("total"))
    return _numbered(placed, [group], order, weight), stats


def exact_cut_values_by_group(values: DataFrame, group: str, column: str, parts: int = 5) -> DataFrame:
    """Per group: ``n`` and the exact cut values ``c0``..``c{parts-2}`` of ``column``."""
    hist = values.where(F.col(column).isNotNull()).groupBy(group, column).agg(F.count(F.lit(1)).alias("_c"))
    ranked, stats = rank_rows_by_group(hist, group, column, weight="_c")
    totals = stats.select(group, F.col("total").alias("_total"))
    with_n = ranked.join(F.broadcast(totals), group)
    picks = [
        F.min(F.when(F.col("running") >= F.floor(F.lit(k) * (F.col("_total") - 1) / parts) + 1, F.col(column))).alias(f"c{k - 1}")
        for k in range(1, parts)
    ]
    return with_n.groupBy(group).agg(F.first("_total").alias("n"), *picks)
