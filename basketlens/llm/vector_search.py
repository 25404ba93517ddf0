"""Exact top-k search by inner product with a uniform threshold.

Vectors are cut into slices of dimensions, and every slice scores on its own.
Three phases find the best k without scoring lists in full:

1. each task sends the k best entries of every slice; the full scores of the
   best of them give a cutoff that the true top k cannot fall below;
2. with the cutoff C and m slices, an entry of the top k scores C/m or more in
   at least one slice, so only such entries are sent;
3. slices that an entry has not been seen in are looked up, which gives exact
   scores for the final order.

Queries are taken in blocks of bounded size, each a pass over all vectors whose
results are written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.session import checkpoint, write_table
from basketlens.sources.tables import table_path

#: Slices of a vector, queries sent to all tasks at a time, and vectors that a
#: task scores against them at once (a matrix of 32 MB at most).
SLICES, QUERY_BLOCK, ROW_BLOCK = 2, 4096, 1024


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled up with zeros."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    width = int(sizes.max(initial=0))
    flat = np.asarray(column.flatten())
    if len(flat) == len(sizes) * width:
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = flat
    return out


def inner_products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer inner products (row, query)."""
    width = min(rows.shape[1], queries.shape[1])
    rows, queries = rows[:, :width], queries[:, :width]
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, width)
    if largest < 2**53:
        return (rows.astype(np.float64) @ queries.T.astype(np.float64)).astype(np.int64)
    return rows @ queries.T


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, ``ROW_BLOCK`` at a time."""
    for batch in batches:
        for k in range(0, batch.num_rows, ROW_BLOCK):
            part = batch.slice(k, ROW_BLOCK)
            yield np.asarray(part.column(0)), as_matrix(part.column(1))


def _slices(width: int) -> list[slice]:
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query (``id``, ``numbers`` of type array of long).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and a vector is never its own result.  With fewer than
    ``k`` candidates all are returned.  Without queries or vectors the result
    is empty.
    """
    # Of equal vectors only those with the smallest ids can be among the best.
    same = Window.partitionBy("numbers").orderBy("id")
    vectors = checkpoint(vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"))
    blocks = max(1, -(-queries.count() // (QUERY_BLOCK // 2)))
    part = F.pmod(F.xxhash64("id"), F.lit(blocks))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def ranked(block: int) -> DataFrame:
        found = _search(vectors, queries.where(part == block).toArrow(), k)
        return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    return vectors.sparkSession.read.parquet(*[write_table(ranked(block)) for block in range(blocks)])


def _search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Entries of every query that include its ``k`` best."""
    spark = vectors.sparkSession
    matrix = as_matrix(queries["numbers"].combine_chunks()) if len(queries) else np.zeros((0, 1), np.int64)
    shared = spark.sparkContext.broadcast((np.asarray(queries["id"]), matrix))
    parts = _slices(matrix.shape[1])

    def local_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = shared.value
        best = [(np.zeros((0, len(ids)), np.int64), np.zeros((0, len(ids)), np.int64)) for _ in parts]
        for own, rows in _row_blocks(batches):
            for s, part in enumerate(parts):
                scores = inner_products(rows[:, part], matrix[:, part])
                scores[own[:, None] == ids[None, :]] = np.iinfo(np.int64).min
                scores, names = np.concatenate([best[s][0], scores]), np.concatenate([best[s][1], np.broadcast_to(own[:, None], scores.shape)])
                if len(scores) > k:
                    at = np.argpartition(-scores.astype(np.float64), k - 1, axis=0)[:k]
                    scores, names = np.take_along_axis(scores, at, 0), np.take_along_axis(names, at, 0)
                best[s] = scores, names
        for s, (scores, names) in enumerate(best):
            real = scores > np.iinfo(np.int64).min
            query = np.broadcast_to(np.arange(len(ids))[None, :], scores.shape)
            yield _batch(query[real], names[real], np.full(int(real.sum()), s), scores[real])

    def above(cutoffs: np.ndarray):
        def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, matrix = shared.value
            for own, rows in _row_blocks(batches):
                for s, part in enumerate(parts):
                    scores = inner_products(rows[:, part], matrix[:, part])
                    row, query = np.nonzero((scores * len(parts) >= cutoffs[None, :]) & (own[:, None] != ids[None, :]))
                    yield _batch(query, own[row], np.full(len(row), s), scores[row, query])

        return entries

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the slices that an entry has no score for yet."""
        _, matrix = shared.value
        for batch in batches:
            query, names, known, total = (np.array(c) for c in batch.columns[:4])
            rows = as_matrix(batch.column(4))
            for s, part in enumerate(parts):
                for at in np.array_split(missing := np.flatnonzero((known >> s & 1) == 0), max(1, len(missing) // 4096)):
                    wide = min(rows.shape[1], matrix.shape[1], part.stop)
                    total[at] += (rows[at, part.start : wide] * matrix[query[at], part.start : wide]).sum(axis=1)
            yield _batch(query, names, known, total)

    schema = "query int, id long, slice long, score long"
    complete = lambda entries: (
        entries.groupBy("query", "id").agg(F.bit_or(F.expr("shiftleft(1L, cast(slice as int))")).alias("known"), F.sum("score").alias("score"))
        .join(vectors, "id").select("query", "id", "known", "score", "numbers").mapInArrow(totals, schema)
    )
    lists = vectors.select("id", "numbers").mapInArrow(local_lists, schema)
    leading = lists.withColumn("place", F.row_number().over(Window.partitionBy("query", "slice").orderBy(F.desc("score"), "id"))).where(F.col("place") <= k)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    cutoffs = np.full(len(queries), np.iinfo(np.int64).min // (2 * SLICES))
    for row in complete(leading.drop("place")).withColumn("place", place).where(F.col("place") == k).select("query", "score").collect():
        cutoffs[row["query"]] = row["score"]
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(queries)), pa.int32()), "query_id": queries["id"]})) if len(queries) else spark.createDataFrame([], "query int, query_id long")
    entries = vectors.select("id", "numbers").mapInArrow(above(cutoffs), schema)
    return complete(entries).join(F.broadcast(names), "query").select("query_id", F.col("id").alias("vec_id"), "score")


def _batch(query: np.ndarray, ids: np.ndarray, part: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(ids), pa.array(part.astype(np.int64)), pa.array(score)], ["query", "id", "slice", "score"])


def whole_numbers(table: DataFrame, *keep: str, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors as ``id`` and ``numbers``, each component times ``scale`` rounded down; ``keep`` columns follow.

    Rows without an id, and vectors that are null or hold a null or non-finite component, are left out.
    """
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, real))
    return usable.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("numbers"), *keep)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The best matches of every fiftieth embedding among all others, on components scaled to integers.

    Embeddings that are null or hold a null or non-finite component take no part.
    """
    scaled = whole_numbers(spark.read.parquet(table_path(data_dir, "embeddings")))
    return top_k(scaled, scaled.where(F.col("id") % 50 == 0), k)
