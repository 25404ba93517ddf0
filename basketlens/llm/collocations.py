"""Mine the phrases whose words occur together more often than apart.

Phrases grow by one word at a time, from relations of their occurrences.  A
relation holds what begins at each position of a piece of text, sorted by piece
and position, as long lists of numbers with a zero wherever nothing frequent
begins or a piece ends.  Neighbours in a list are therefore a merge join on
piece and next position: two phrases of k words that begin at neighbouring
positions are one of k + 1 words.  These are grouped and counted, and before the
next round the relation keeps only members of groups that are frequent enough,
since no longer phrase can be frequent without them.

That semi-join goes through a Bloom filter of bounded size.  A false member
costs some work in the next round but never shows in the result, as every phrase
is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm import text_bytes
from basketlens.session import checkpoint
from basketlens.sources.tables import table_path

#: Occurrences counted in a task before it passes the counts on.
COUNT_ROWS = 1 << 19
#: Groups in a row of a relation; readers hold thousands of rows at once.
ROW_GROUPS = 1 << 7
#: Bits of a filter for each group in it, and at most (32 MB).
GROUP_BITS, MOST_BITS = 16, 1 << 28

# Each byte as a blank where it separates words: white space and the marks that end a piece.
_BLANKED = np.arange(256, dtype=np.uint8)
_BLANKED[list(b".,;:!?\n\x0b\x0c\r\t ")] = 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of spans of UTF-8 bytes."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    picked = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked)])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of groups; never zero."""
    return text_bytes.mix(left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64)).astype(np.int64) | 1


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Runs of (language key, text) rows: their row numbers, bytes, and words with row, start, end and number."""
    for batch in batches:
        keys = np.asarray(batch.column(0))
        for first, data, offsets in text_bytes.runs(batch.column(1)):
            rows, starts, ends = text_bytes.words(_BLANKED[data], offsets)
            rows = rows + first
            yield batch, data, rows, starts, ends, _joined(keys[rows], text_bytes.SpanHashes(data)(starts, ends).astype(np.int64))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's distinct words with their counts, and the number of all words of a language under a null word."""
    for batch, data, rows, starts, ends, words in _word_runs(batches):
        found, at, counts = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([batch.column(2).take(pa.array(rows[at])), _spans(_LOWER[data], starts[at], ends[at]), pa.array(found), pa.array(counts)], ["lang", "phrase", "group", "count"])
        _, at, inverse = np.unique(np.asarray(batch.column(0))[rows], return_index=True, return_inverse=True)
        langs = batch.column(2).take(pa.array(rows[at]))
        yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(at), pa.string()), pa.array(np.zeros(len(at), np.int64)), pa.array(np.bincount(inverse, minlength=len(at)))], ["lang", "phrase", "group", "count"])


class GroupFilter:
    """A Bloom filter of the groups that a relation may keep."""

    def __init__(self, frequent: DataFrame):
        size = max(1, frequent.count()) * GROUP_BITS
        self.bits = min(MOST_BITS, 1 << size.bit_length())
        places = F.explode(F.array(*[F.shiftrightunsigned("group", n).bitwiseAND(self.bits - 1) for n in (1, 32)]))
        words = frequent.select(places.alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        found = words.toArrow()
        self.words = np.zeros(-(-self.bits // 64), np.uint64)
        self.words[np.asarray(found["word"])] = np.asarray(found["bits"]).astype(np.uint64)

    def __call__(self, groups: np.ndarray) -> np.ndarray:
        groups, last = groups.astype(np.uint64), np.uint64(self.bits - 1)
        held = np.ones(len(groups), bool)
        for at in (groups >> np.uint64(1) & last, groups >> np.uint64(32) & last):
            held &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return held


def _relation(groups: np.ndarray) -> pa.RecordBatch:
    """A list of groups as rows of about ``ROW_GROUPS``, cut only at zeros, with no two zeros in a row."""
    keep = groups != 0
    keep[1:] |= groups[:-1] != 0
    kept = groups[keep]
    zeros = np.flatnonzero(kept == 0)
    cuts = zeros[np.unique(zeros // ROW_GROUPS, return_index=True)[1]]
    offsets = np.unique(np.concatenate([[0], cuts, [len(kept)]])).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(kept))], ["groups"])


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The lists of a relation, one after another with a zero between them, about ``COUNT_ROWS`` at a time."""
    held, size = [], 0
    for batch in batches:
        column = batch.column(0)
        flat, bounds = np.asarray(column.flatten()), np.asarray(column.offsets)
        held.append(np.append(np.insert(flat, bounds[1:-1] - bounds[0], 0), 0))
        size += len(flat)
        if size >= COUNT_ROWS:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _neighbour_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of groups that begin at neighbouring positions, with their counts."""
    for groups in _lists(batches):
        left, right = groups[:-1], groups[1:]
        both = (left != 0) & (right != 0)
        left, right = left[both], right[both]
        _, at, counts = np.unique(_joined(left, right), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(left[at]), pa.array(right[at]), pa.array(counts)], ["left", "right", "count"])


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined(np.asarray(batch.column(0)), np.asarray(batch.column(1))))], [*batch.schema.names, "group"])


def frequent_phrases(docs: DataFrame, words: int, min_count: int, lang_col: str, text_col: str) -> tuple[list[DataFrame], DataFrame]:
    """The phrases of 1 to ``words`` words that occur ``min_count`` times or more in a language, and all words of each.

    A phrase has a number (``group``), those of its first and last words but one
    (``left``, ``right``), and how often its first and its last 1, 2, ... words
    occur (``heads``, ``tails``).
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("key"), F.col(text_col).alias("text"), lang.alias("lang"))
    counted = texts.mapInArrow(_word_counts, "lang string, phrase string, group long, count long").groupBy("lang", "phrase", "group").agg(F.sum("count").alias("count"))
    table = checkpoint(counted.where(F.col("phrase").isNull() | (F.col("count") >= min_count)))
    totals = table.where(F.col("phrase").isNull()).select("lang", F.col("count").alias("n"))
    one = F.array("count")
    levels = [table.where(F.col("phrase").isNotNull()).select("lang", "phrase", F.col("phrase").alias("last"), "group", "count", one.alias("heads"), one.alias("tails"))]

    held = spark.sparkContext.broadcast(GroupFilter(levels[0]))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, rows, starts, ends, found in _word_runs(batches):
            ends_before = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])[starts]
            found = np.where(held.value(found), found, 0)
            parted = np.flatnonzero((np.diff(ends_before) > 0) | (np.diff(rows) > 0)) + 1
            yield _relation(np.insert(found, parted, 0))

    relation = checkpoint(texts.mapInArrow(occurrences, "groups array<long>"))
    for size in range(2, words + 1):
        # Tasks have added up their own counts; doing so again before the shuffle would only take memory.
        counts = relation.mapInArrow(_neighbour_counts, "left long, right long, count long").repartition("left", "right")
        pairs = counts.groupBy("left", "right").agg(F.sum("count").alias("count"))
        pairs = pairs.where(F.col("count") >= min_count).mapInArrow(_numbered, "left long, right long, count long, group long")
        levels.append(checkpoint(_described(pairs, levels[-1])))
        if size < words:
            relation = checkpoint(relation.mapInArrow(_grown(spark.sparkContext.broadcast(GroupFilter(levels[-1]))), "groups array<long>"))
    return levels, totals


def _grown(held):
    """Joins the groups at neighbouring positions and keeps those that ``held`` has."""

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _lists(batches):
            left, right = groups[:-1], groups[1:]
            joined = np.where((left != 0) & (right != 0), _joined(left, right), 0)
            yield _relation(np.where(held.value(joined), joined, 0))

    return grown


def _described(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases joined with the shorter ones they begin and end with."""
    first = shorter.select(F.col("group").alias("left"), "lang", F.col("phrase").alias("begin"), "heads")
    rest = shorter.select(F.col("group").alias("right"), "last", "tails")
    count = F.array("count")
    return pairs.join(first, "left").join(rest, "right").select(
        "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "group", "count", F.concat("heads", count).alias("heads"), F.concat("tails", count).alias("tails"), "left", "right"
    )


def collocations(
    docs: DataFrame, words: int = 3, min_count: int = 10, top: int = 2000, absorbed: float = 0.5, *, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of 2 to ``words`` words of each language whose words belong together.

    Texts are lower-cased (A to Z) and split into pieces at ``.,;:!?`` and line
    breaks, and those at blanks and tabs into words.  A phrase that occurs
    ``a >= min_count`` times is scored at each cut into a first part (``l``
    times) and a rest (``r`` times) by ``1000000 * a * a / (l * r)`` rounded down;
    its lowest score counts.  A phrase inside a longer frequent one that makes up
    the share ``absorbed`` of its occurrences is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``, ordered within a language by falling score,
    falling ``a`` and phrase.  A null language is ``und``; null and empty texts
    hold no words, repeated rows count each time, and an empty table gives an
    empty result.  Other columns are ignored.
    """
    levels, totals = frequent_phrases(docs, words, min_count, lang_col, text_col)
    kept = []
    for size, level in enumerate(levels[1:], 2):
        if size < words:
            longer = levels[size].select(F.explode(F.array("left", "right")).alias("group"), F.col("count").alias("in_longer")).groupBy("group").agg(F.max("in_longer").alias("in_longer"))
            level = level.join(longer, "group", "left").where(F.coalesce(F.col("in_longer") < F.col("count") * absorbed, F.lit(True)))
        exact = lambda c: c.cast("decimal(19,0)")
        a = exact(F.col("count"))
        cuts = [F.struct(exact(F.element_at("heads", k)).alias("l"), exact(F.element_at("tails", size - k)).alias("r"), F.lit(k).alias("k")) for k in range(1, size)]
        scored = level.select("lang", "phrase", a.alias("a"), F.explode(F.array(*cuts)).alias("cut")).select("lang", "phrase", "a", "cut.*")
        scored = scored.withColumn("score", F.expr("(a * a * 1000000) div (l * r)"))
        lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
        kept.append(scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*"))
    found = kept[0]
    for more in kept[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")])


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
