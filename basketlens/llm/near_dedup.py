"""Find near-duplicate documents with an LSH forest over MinHash signatures.

A document is the set of its distinct word shingles; two are near duplicates
if the shared part of both sets is large enough.  Equal sets are first
collapsed into one class.  Each class has a MinHash signature, and every tree
of the forest sorts all signatures by its own order of their values.  Similar
documents share a long prefix in some of the orders, so each is compared with
the rows just before it, those of the longest common prefix.  In a crowded
region those neighbours agree on many values, in a sparse one on few: the
depth adapts without any bucket that could grow large.

Neighbours whose signatures look similar are candidates.  In a crowd of texts
just too different to be linked, signatures alone would let most pairs pass.
So each class also has a parity sketch, which tells how many shingles two sets
don't share much more precisely.  Links are confirmed on the full shingle sets.  A first search confirms one likely link per class,
which joins most documents into groups.  A second one, through other orders,
confirms the most similar pair of any two groups, so that the parts of a large
group merge through a few pairs.  A third one finds all pairs that still lie
across groups.  Most rows have then been compared with every row of their
region.  Those in crowded regions, where closer rows may hide a link, are
searched again through new orders until that links nothing more.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import text_bytes
from basketlens.llm.components import connected_components
from basketlens.session import checkpoint
from basketlens.sources.tables import table_path

#: MinHash values of a signature, sorted orders of each search, values in each order, and how many preceding rows each row is compared with.
VALUES, TREES, DEPTH, NEIGHBOURS = 256, 16, 16, 32
#: A region holds the rows that share the first five values of an order: the
#: place's first six bytes, the order's own number included.  Two linked
#: documents meet in a region of at least one of 16 orders in 99.8% of cases.
_REGION = np.uint64(2**48 - 1)
#: Estimates have a standard error of 0.03.  The best candidate between two
#: groups may look less similar than a link must be by MARGIN, others by CLOSE;
#: links that look more similar by SURE are tried first.
MARGIN, CLOSE, SURE = 0.13, 0.07, 0.07
#: Bits of a parity sketch, and how many shingles it covers at most; of larger sets it covers a half, a quarter and so on.
PARITIES, COVERED = 512, 1024
#: Linked pairs stay candidates up to so many standard errors of the parity sketches.
ERRORS = 3
#: Up to so many document ids (8 bytes each) are broadcast; beyond, Spark joins by shuffling.
BROADCAST_IDS = 4_000_000

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**32, VALUES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, VALUES, dtype=np.uint32)


def _orders(search: int) -> np.ndarray:
    """The sorted orders of one search: which values of a signature they compare, and in which sequence."""
    rng = np.random.default_rng([7, search])
    return np.stack([rng.permutation(VALUES)[:DEPTH] for _ in range(TREES)])


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text shorter than a shingle is one."""
    step = np.uint64(0xD6E8FEB86659FD93)
    for _, data, offsets in text_bytes.runs(column):
        rows, starts, ends = text_bytes.words(data, offsets)
        words = text_bytes.SpanHashes(data)(starts, ends)
        grams = words[: max(0, len(words) - size + 1)].copy()
        for k in range(1, size):
            grams = grams * step + words[k : k + len(grams)]
        grams = text_bytes.mix(grams)
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                found = np.sort(grams[a : b - size + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = np.multiply(whole, step, dtype=np.uint64) + word
                yield text_bytes.mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte for each of the MinHash values of a shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for k in range(0, len(short), 2048):
        part = short[None, k : k + 2048] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _level(sizes: np.ndarray) -> np.ndarray:
    """How often sets of these sizes must be halved until a parity sketch covers them."""
    return np.ceil(np.log2(np.maximum(sizes / COVERED, 1))).astype(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit; shingles that two sets share cancel out."""
    part = np.uint64((1 << int(_level(len(shingles)))) - 1)
    covered = shingles[(shingles >> np.uint64(9)) & part == 0]
    return np.packbits(np.bincount((covered % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES).astype(np.uint8) & 1)


def _may_link(unequal: np.ndarray, one: np.ndarray, other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether linked sets of the sizes ``one`` and ``other`` may have so many unequal parities.

    Sketches that cover different parts of their sets say nothing.
    """
    level = _level(one)
    rate = 0.5**level
    apart = (one + other) * (1 - similarity) / (1 + similarity) * rate
    even = np.exp(-2 * apart / PARITIES)
    error = np.sqrt(PARITIES / 4 * (1 - even**2) - apart * even**2 * rate)
    return (unequal <= PARITIES / 2 * (1 - even) + ERRORS * error) | (level != _level(other))


def _sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, values = [], [], []
            with np.errstate(over="ignore"):
                for found in shingle_sets(batch.column(1), size):
                    counts.append(len(found))
                    keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    values.append(signature(found).tobytes() + parities(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(values, pa.binary())], ["id", "n", "key", "values"]
            )

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(sketch, "id long, n long, key binary, values binary")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix).tobytes())]).cast(pa.binary())


def _sorted_orders(classes: DataFrame, orders: np.ndarray) -> DataFrame:
    """All signatures once for each order, sorted by it; nearly equal ones come together."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch.column(3), VALUES + PARITIES // 8)
            low = values[:, :VALUES] & 3
            bits = _binary(np.concatenate([low[:, 0::4] | low[:, 1::4] << 2 | low[:, 2::4] << 4 | low[:, 3::4] << 6, values[:, VALUES:]], axis=1))
            for tree, order in enumerate(orders):
                places = np.concatenate([np.full((len(values), 1), tree, np.uint8), values[:, order]], axis=1)
                yield pa.RecordBatch.from_arrays([_binary(places), *batch.columns[:3], bits], ["place", "id", "root", "n", "bits"])

    placed = classes.select("id", "root", "n", "values").mapInArrow(place, "place binary, id long, root long, n long, bits binary")
    return placed.repartitionByRange("place").sortWithinPartitions("place")


def _similarity(apart: np.ndarray) -> np.ndarray:
    # Two bits of unequal values agree by chance in a quarter of cases.
    return 1 - apart / VALUES / 0.75


def _neighbours(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that look similar among those next to each other: two ids, their two roots, and how far apart.

    With them come the ids of rows that were not compared with all of their region.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        region = _matrix(batch.column(0), DEPTH + 1)[:, :8].copy().view(np.uint64)[:, 0] & _REGION
        rows = [region, *(np.asarray(c) for c in batch.columns[1:4]), _matrix(batch.column(4), VALUES // 4 + PARITIES // 8).view(np.uint64)]
        known = 0
        if last:
            known = len(last[0])
            rows = [np.concatenate(x) for x in zip(last, rows)]
        region, ids, roots, sizes, bits = rows
        start = region & np.uint64(0xFFFF)
        found = [np.zeros((5, 0), np.int64)]
        for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            right = np.arange(max(known, step), len(ids))
            right = right[(start[right] == start[right - step]) & (roots[right] != roots[right - step])]
            left = right - step
            fits = np.minimum(sizes[right], sizes[left]) >= similarity * np.maximum(sizes[right], sizes[left])
            right, left = right[fits], left[fits]
            differ = bits[right] ^ bits[left]
            differ, unequal = differ[:, : VALUES // 32], np.bitwise_count(differ[:, VALUES // 32 :]).sum(axis=1, dtype=np.int64)
            apart = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1, dtype=np.int64)
            close = (_similarity(apart) >= similarity - MARGIN) & _may_link(unequal, sizes[right], sizes[left], similarity)
            right, left = right[close], left[close]
            found.append(np.stack([ids[left], ids[right], roots[left], roots[right], apart[close]]))
        right = np.arange(max(known, NEIGHBOURS), len(ids))
        right = right[region[right] == region[right - NEIGHBOURS]]
        last = [x[-NEIGHBOURS:] for x in rows]
        yield np.concatenate(found, axis=1), np.unique(ids[np.concatenate([right, right - NEIGHBOURS])])


def _first_of(keys: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Where each distinct key has its least row by ``order``."""
    at = np.lexsort((*order[::-1], keys))
    return at[np.concatenate([[True], keys[at][1:] != keys[at][:-1]])] if len(at) else at


def _first_links(classes: DataFrame, similarity: float) -> DataFrame:
    """One likely link (``a``, ``b``) for each class that has a similar neighbour.

    The smallest neighbour that is almost certainly linked comes first, so that
    a group's members choose alike; without one, the most similar neighbour.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (a, b, _, _, apart), _ in _neighbours(batches, similarity):
            one, other, apart = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([apart, apart])
            sure = np.flatnonzero(_similarity(apart) >= similarity + SURE)
            chosen = np.unique(np.concatenate([_first_of(one, apart, other), sure[_first_of(one[sure], other[sure])]]))
            yield pa.RecordBatch.from_arrays([pa.array(x[chosen]) for x in (one, other, apart)], ["a", "b", "apart"])

    sure = F.col("apart") <= (1 - similarity - SURE) * 0.75 * VALUES
    near = _sorted_orders(classes.withColumn("root", F.col("id")), _orders(0)).mapInArrow(choose, "a long, b long, apart long")
    return near.groupBy("a").agg(F.coalesce(F.min(F.when(sure, F.col("b"))), F.min(F.struct("apart", "b"))["b"]).alias("b"))


def _with_groups(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """``classes`` with the smallest class of each one's group (``node``, ``root``) as ``root``."""
    return classes.drop("root").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after ``links`` joined some of them; only their smallest classes are searched for chains."""
    for end in "ab":
        links = links.join(groups.select(F.col("node").alias(end), "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    tops = connected_components(checkpoint(links))
    moved = groups.join(tops.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
    return checkpoint(moved.select("node", F.coalesce("top", "root").alias("root")).unionByName(tops))


def _nearest_across(classes: DataFrame, similarity: float) -> DataFrame:
    """The pair (``a``, ``b``) that looks most similar of any two groups that meet."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (a, b, root_a, root_b, apart), _ in _neighbours(batches, similarity):
            low, high = np.minimum(root_a, root_b), np.maximum(root_a, root_b)
            _, group = np.unique(np.stack([low, high]), axis=1, return_inverse=True)
            chosen = _first_of(group, apart)
            rows = (np.minimum(a, b), np.maximum(a, b), low, high, apart)
            yield pa.RecordBatch.from_arrays([pa.array(x[chosen]) for x in rows], ["a", "b", "low", "high", "apart"])

    found = _sorted_orders(classes, _orders(1)).mapInArrow(choose, "a long, b long, low long, high long, apart long")
    return found.groupBy("low", "high").agg(F.min(F.struct("apart", "a", "b")).alias("best")).select("best.a", "best.b")


def _all_across(classes: DataFrame, similarity: float, search: int) -> DataFrame:
    """All pairs (``a``, ``b``) across groups that may well be linked.

    A row without ``b`` names a class that this search didn't compare with all of its region.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (a, b, _, _, apart), crowded in _neighbours(batches, similarity):
            chosen = np.flatnonzero(_similarity(apart) >= similarity - CLOSE)
            a, b = a[chosen], b[chosen]
            second = pa.concat_arrays([pa.array(np.maximum(a, b)), pa.nulls(len(crowded), pa.int64())])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.minimum(a, b), crowded])), second], ["a", "b"])

    return _sorted_orders(classes, _orders(search)).mapInArrow(choose, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    percent = round(similarity * 100)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                alike = [
                    100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both)
                    for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size))
                ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    left, right = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long, alike boolean")


def _texts_of(docs: DataFrame, pairs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` of the documents that the written table ``pairs`` names."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    ids = F.broadcast(ids) if 2 * pairs.count() <= BROADCAST_IDS else ids.distinct()
    return checkpoint(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(ids, "id", "left_semi").dropDuplicates(["id"]))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The group of near duplicates of each document.

    Returns one row per input row: the id as ``doc_id`` (long), ``n_shingles``,
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept`` (true for that smallest document).

    A null, empty or blank text has no shingles and is linked with nothing.  A
    row without an id is linked with nothing and kept, with a null component.
    Rows that repeat an id and a text are reported alike.
    """
    sketches = checkpoint(_sketches(docs, id_col, text_col, shingle_words))
    some = sketches.where("id is not null and key is not null")
    classes = checkpoint(some.groupBy("key").agg(F.min(F.struct("id", "n", "values")).alias("first")).select("key", "first.*"))

    def linked(pairs: DataFrame) -> DataFrame:
        texts = _texts_of(docs, pairs, id_col, text_col)
        return checkpoint(_confirmed(pairs, texts, shingle_words, similarity))

    picks = checkpoint(_first_links(classes, similarity).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = linked(picks).where("alike").select("a", "b")

    groups = connected_components(links)
    tried = linked(checkpoint(_nearest_across(_with_groups(classes, groups), similarity)))
    new, searched = tried.where("alike").select("a", "b"), classes
    for search in itertools.count(2):
        groups = _merged(groups, new)
        others = checkpoint(_all_across(_with_groups(searched, groups), similarity, search))
        found = linked(checkpoint(others.where("b is not null").join(tried, ["a", "b"], "left_anti")))
        new = found.where("alike").select("a", "b")
        if new.isEmpty():
            break
        tried = tried.unionByName(found)
        searched = searched.join(others.where("b is null").select(F.col("a").alias("id")), "id", "left_semi")

    members = classes.select("key", F.col("id").alias("node")).join(groups, "node", "left").select("key", F.coalesce("root", "node").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (
        sketches.select("id", "n", "key")
        .join(checkpoint(members), "key", "left")
        .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), shingle_words=2)
