"""Validation reports over raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.schema import RAW_COLUMNS, require_columns


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that occur more than once, with their number of copies.

    Text compares exactly and a null equals only a null (group-by semantics).
    """
    require_columns(raw, RAW_COLUMNS, where="invoice lines")
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


# Reference SQL (DuckDB).
DUPLICATE_LINES_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

