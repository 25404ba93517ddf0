"""Hard negatives for contrastive training, found through lists that anchors share.

Anchors that point the same way have much the same neighbours.  They are
grouped into clusters, and all candidates are sorted once for a whole cluster,
by an upper bound of the score that any of its members can have with them: if
a candidate is at an angle a from the centre and no member further than r from
it, the two are at least a - r apart.  Every member walks the shared list and
stops as soon as the bound falls below the worst score it would still take,
which certifies that nothing better follows.

Each task keeps such lists for the candidates it reads, a bounded number at a
time, and carries the best scores over, so later lists end sooner.  Anchors are
taken in blocks of bounded size, and each block's result is written before the
next one starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.vector_search import as_matrix, inner_products, whole_numbers
from basketlens.session import checkpoint, checkpoint_dir

#: Anchors sent to all tasks at a time, and members of a cluster on average.
ANCHOR_BLOCK, CLUSTER = 4096, 64
#: Anchors read to place the cells that blocks are cut from, and most cells.
CELL_SAMPLE, MOST_CELLS = 20_000, 1024
#: Candidates sorted into one list, and those scored in the first step of a walk.
LIST_ROWS, FIRST_STEP = 1 << 16, 256

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _units(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one, and their lengths; a row of zeros stays one."""
    lengths = np.linalg.norm(matrix.astype(np.float64), axis=1)
    return matrix / np.maximum(lengths, 1e-300)[:, None], lengths


def centres(points: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Unit vectors around which ``points`` (rows of length one) lie, by spherical k-means."""
    found = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        sums = np.zeros_like(found)
        np.add.at(sums, nearest(points, found), points)
        moved = np.linalg.norm(sums, axis=1) > 1e-9
        found[moved] = _units(sums[moved])[0]
    return found


def nearest(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.argmax(points @ found.T, axis=1)


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


class Best:
    """The ``k`` best (score, id) of every slot, ties to the smaller id."""

    def __init__(self, slots: int, k: int):
        self.scores, self.ids = np.full((slots, k), _LOWEST), np.full((slots, k), _HIGHEST)

    def offer(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k, touched = self.scores.shape[1], np.unique(slot)
        slot = np.concatenate([slot, np.repeat(touched, k)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, ~score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        # A row that the table repeats counts once.
        new = np.ones(len(slot), bool)
        new[1:] = (slot[1:] != slot[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1]) | (score[1:] == _LOWEST)
        slot, score, ids = slot[new], score[new], ids[new]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top = place < k
        self.scores[slot[top], place[top]], self.ids[slot[top], place[top]] = score[top], ids[top]


@dataclass
class Anchors:
    """A block of anchors in clusters, with the scores wanted from their candidates.

    An anchor has one row of ``low`` and ``high``, with a column for each of its
    searches; ``same_label`` tells whose label candidates must, or must not, have.
    """

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def __post_init__(self):
        units, self.lengths = _units(self.matrix)
        self.centres = centres(units, -(-len(units) // CLUSTER))
        cluster = nearest(units, self.centres)
        apart = angles((units * self.centres[cluster]).sum(axis=1))
        self.members = [np.flatnonzero(cluster == c) for c in range(len(self.centres))]
        self.radius = [apart[m].max(initial=0.0) for m in self.members]

    def search(self, ids: np.ndarray, labels: np.ndarray, matrix: np.ndarray, best: Best) -> int:
        """Offer ``best`` the candidates that belong there; returns how many scores it took."""
        units, lengths = _units(matrix)
        width, scored = min(units.shape[1], self.centres.shape[1]), 0
        toward = angles(units[:, :width] @ self.centres[:, :width].T)
        for cluster, members in enumerate(self.members):
            # The margin covers the rounding of angles.
            bound = lengths * (np.cos(np.maximum(0.0, toward[:, cluster] - self.radius[cluster])) + 1e-6)
            shared, at, step = np.argsort(-bound), 0, FIRST_STEP
            while at < len(shared):
                members = members[bound[shared[at]] * self.lengths[members] >= self._wanted(members, best)]
                if not len(members):
                    break
                rows = shared[at : at + step]
                self._take(members, ids[rows], labels[rows], inner_products(matrix[rows], self.matrix[members]), best)
                scored, at, step = scored + len(rows) * len(members), at + step, min(2 * step, 4096)
        return scored

    def _wanted(self, members: np.ndarray, best: Best) -> np.ndarray:
        """The lowest score that any search of a member still takes."""
        searches = self.low.shape[1]
        worst = best.scores[:, -1].reshape(-1, searches)[members]
        return np.maximum(worst, self.low[members]).min(axis=1).astype(np.float64)

    def _take(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, best: Best) -> None:
        searches = self.low.shape[1]
        fits = ((labels[:, None] == self.labels[members]) == self.same_label) & (ids[:, None] != self.ids[members])
        for n in range(searches):
            slots = members * searches + n
            worst, last = best.scores[slots, -1], best.ids[slots, -1]
            better = (scores > worst) | ((scores == worst) & (ids[:, None] < last))
            row, member = np.nonzero(fits & better & (scores >= self.low[members, n]) & (scores <= self.high[members, n]))
            if len(row):
                best.offer(slots[member], scores[row, member], ids[row])


def _search_all(vectors: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """The ``k`` best candidates of every search: ``anchor`` and ``search`` (positions), ``rank``, ``id``, ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)
    searches = anchors.low.shape[1]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = Best(len(anchors.ids) * searches, k)
        for held in _lists(batches):
            anchors.search(np.asarray(held.column(0)), np.asarray(held.column(1)), as_matrix(held.column(2)), best)
        slot, place = np.nonzero(best.scores > _LOWEST)
        found = [(slot // searches).astype(np.int32), (slot % searches).astype(np.int32), best.ids[slot, place], best.scores[slot, place]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor", "search", "id", "score"])

    found = vectors.select("id", "label", "numbers").mapInArrow(local, "anchor int, search int, id long, score long").distinct()
    order = Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive batches joined into ones of about ``LIST_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LIST_ROWS:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _blocks(anchors: DataFrame) -> Iterator[pa.Table]:
    """The anchors in blocks of bounded size, each from one region of the space where possible."""
    cells = min(MOST_CELLS, -(-anchors.count() // ANCHOR_BLOCK))
    if not cells:
        return
    sample = anchors.orderBy(F.xxhash64("id")).limit(CELL_SAMPLE).toArrow()
    around = centres(_units(as_matrix(sample["numbers"].combine_chunks()))[0], cells)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(as_matrix(batch.column(2)))[0]
            width = min(units.shape[1], around.shape[1])
            cell = nearest(units[:, :width], around[:, :width]).astype(np.int32) if len(batch) else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    table = checkpoint(anchors.mapInArrow(placed, "id long, label long, numbers array<long>, cell int"))
    for cell, size in sorted(table.groupBy("cell").count().collect()):
        parts = -(-size // (ANCHOR_BLOCK // 2)) if size > ANCHOR_BLOCK else 1
        for part in range(parts):
            yield table.where((F.col("cell") == cell) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).drop("cell").toArrow()


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Other labels' vectors that score close to, but below, an anchor's positives.

    Vectors are compared by the inner product of their components times 256,
    rounded down.  An anchor (a row for which ``is_anchor`` holds) has as
    positives its ``positives`` best other rows of the same label.  For each of
    them the ``negatives`` best rows of other labels are returned whose score is
    within ``band`` per cent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Ties go to the smaller id, and fewer rows come where fewer exist.

    Rows with a null id or label, a null vector, or a null or non-finite
    component take no part.  Repeated rows count once.  A positive with a score
    below zero has no negatives, as the band is empty.  An empty table gives an
    empty result; other columns are ignored.
    """
    spark = table.sparkSession
    named = table.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.xxhash64(F.col(label_col)).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    vectors = checkpoint(whole_numbers(named, "label", "is_anchor", id_col="id", vector_col="vector"))
    anchors = vectors.where("is_anchor").select("id", "label", "numbers").dropDuplicates(["id"])
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    folder, blocks = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}", 0
    for block in _blocks(anchors):
        _block_negatives(vectors, block, positives, negatives, band).write.parquet(f"{folder}/block={blocks}")
        blocks += 1
    return spark.read.schema(schema).parquet(folder).select(*[x.split()[0] for x in schema.split(", ")]) if blocks else spark.createDataFrame([], schema)


def _block_negatives(vectors: DataFrame, block: pa.Table, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    """Hard negatives of one block of anchors."""
    spark = vectors.sparkSession
    ids, labels, matrix = np.asarray(block["id"]), np.asarray(block["label"]), as_matrix(block["numbers"].combine_chunks())
    every = np.full((len(ids), 1), _LOWEST + 1), np.full((len(ids), 1), _HIGHEST)
    near = _search_all(vectors, Anchors(ids, labels, matrix, *every, True), positives).toArrow()
    at = np.asarray(near["anchor"]), np.asarray(near["rank"]) - 1
    score = np.asarray(near["score"])
    # Searches without a positive want scores that no candidate has.
    low, high = np.full((len(ids), positives), _HIGHEST), np.full((len(ids), positives), _LOWEST)
    low[at], high[at] = -(-band[0] * score // 100), band[1] * score // 100
    low[low > high] = _HIGHEST
    found = _search_all(vectors, Anchors(ids, labels, matrix, low, high, False), negatives)
    # At most as many rows as a block has anchors, times the positives of each.
    pairs = pa.table({"anchor": near["anchor"], "search": pa.array(at[1].astype(np.int32)), "anchor_id": pa.array(ids[at[0]]), "positive_id": near["id"], "positive_score": near["score"]})
    schema = "anchor int, search int, anchor_id long, positive_id long, positive_score long"
    of = spark.createDataFrame(pairs) if len(pairs) else spark.createDataFrame([], schema)
    return found.join(F.broadcast(of), ["anchor", "search"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
