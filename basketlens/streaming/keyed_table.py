"""A stored table that batches update in place, one part at a time.

Rows are spread over parts by their key.  A batch reads the parts that its keys
fall in, and writes those anew; all others stay as they are.  Nothing is
overwritten: a batch writes under its own number, and a small list says which
batch holds the present version of each part.  The list is written last, so a
batch that stops midway leaves the table as it was and can run again with the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyedTable:
    """The table in ``folder``; ``empty`` is a DataFrame without rows that has its columns.

    ``part`` is the column expression that gives a row's part, a number.
    """

    def __init__(self, folder: str, empty: DataFrame, part):
        self.folder, self._empty, self._part = folder.rstrip("/"), empty, part
        self._spark = empty.sparkSession

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` fall in."""
        return sorted(r[0] for r in rows.select(self._part.alias("part")).distinct().collect())

    def _versions(self, batch: int) -> dict[int, int]:
        """Which batch holds each part after ``batch``; batches are numbered from 0."""
        if batch < 0:
            return {}
        return {r.part: r.held_by for r in self._spark.read.parquet(f"{self.folder}/parts/batch={batch}").select("part", "held_by").collect()}

    def after(self, batch: int, parts: list[int] | None = None) -> DataFrame:
        """The rows as they were after ``batch``, all or those of some ``parts``."""
        held = self._versions(batch)
        paths = [f"{self.folder}/rows/batch={held[p]}/part={p}" for p in (held if parts is None else parts) if p in held]
        return self._spark.read.schema(self._empty.schema).parquet(*paths) if paths else self._empty

    def current(self) -> DataFrame:
        """The rows after the latest finished batch; none before the first."""
        done = self._spark.read.parquet(f"{self.folder}/parts").agg(F.max("batch")).first()[0]
        return self.after(done)

    def replace(self, batch: int, rows: DataFrame, parts: list[int]) -> DataFrame:
        """Make ``rows`` the whole content of ``parts`` from ``batch`` on, and return them as written."""
        path = f"{self.folder}/rows/batch={batch}"
        held = {p: v for p, v in self._versions(batch - 1).items() if p not in parts}
        if parts:
            placed = rows.select(*self._empty.columns, self._part.alias("part"))
            placed.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)
            written = self._spark.read.schema(placed.schema).parquet(path)
            held |= {r.part: batch for r in written.select("part").distinct().collect()}
        listed = self._spark.createDataFrame(sorted(held.items()), "part int, held_by long").coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.folder}/parts/batch={batch}")
        return self.after(batch, parts)
