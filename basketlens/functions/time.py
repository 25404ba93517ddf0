"""Elapsed time between zoneless timestamps, independent of the session time zone.

Subtracting two ``timestamp_ntz`` values gives a day-time interval without
any time-zone conversion; the helpers read whole days or microseconds from it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward zero."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    gap = end - start
    return (
        F.extract(F.lit("DAY"), gap).cast("long") * 86_400_000_000
        + F.extract(F.lit("HOUR"), gap).cast("long") * 3_600_000_000
        + F.extract(F.lit("MINUTE"), gap).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")
    )


def ntz_literal(moment) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, with no time-zone conversion."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
