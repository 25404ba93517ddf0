"""Repeatable random samples of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def customer_draw(customer_id: Column, seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the customer id and the seed."""
    return F.xxhash64(customer_id, F.lit(seed)).bitwiseAND((1 << 53) - 1).cast("double") / _UNIT


def customer_sample(tx: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """All lines of a random subset of customers; each customer is in it with probability ``fraction``.

    The draw is a hash of the customer id and the seed, so the same seed gives
    the same sample on any cluster, and it is a plain filter: no shuffle, no
    join, and a customer's lines are never split.
    """
    return tx.where(customer_draw(F.col("customer_id"), seed) < fraction)
