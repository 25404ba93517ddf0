"""Session settings the library relies on, and reliable checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Tables written inside the innermost ``temporary_tables`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Clusters name it in ``spark.checkpoint.dir``.  Only a local session that
    names none gets a fresh temporary folder; on a cluster a missing setting is
    an error, because a folder on one machine would not survive losing it.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local context (such as Spark Connect) rely on the setting.
        if configured is None:
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
        return configured
    current = sc.getCheckpointDir() or configured
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
        current = tempfile.mkdtemp(prefix="basketlens-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    The result is read back, so later steps start from the written table:
    the lineage is cut, a lost executor costs a re-read instead of a re-run,
    and the reader keeps column pruning and size statistics.  (An RDD
    checkpoint of an uncached plan would compute the input twice.)
    """
    return df.sparkSession.read.parquet(write_table(df))


def write_table(df: DataFrame) -> str:
    """Write ``df`` as a new Parquet table in the shared checkpoint folder; returns its path."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that the block wrote when it ends.

    Results read these tables, so save or collect them inside the block.
    Tables that other threads write meanwhile stay.
    """
    written: list[str] = []
    before = _written.set(written)
    try:
        yield
    finally:
        _written.reset(before)
        for name in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def recommended_settings() -> dict[str, str]:
    """Settings under which the analyses are designed to run."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
