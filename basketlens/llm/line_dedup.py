"""Remove lines that many documents repeat, keeping one copy of each.

Licence notices, menus and footers recur word for word across documents.  Most
lines of a corpus occur once, so shuffling every line to count it would be
wasted.  Two Bloom filters settle most of them first: one holds the lines seen
at least once, the other those seen at least twice.  Filters of different
tasks combine bit by bit (what two tasks both saw once was seen twice), and
only lines that the second filter suspects are shuffled, where a digest of the
whole line confirms the count and finds the document that keeps it.  A false
suspicion costs a shuffled row, never a wrong answer.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm import text_bytes
from basketlens.session import checkpoint
from basketlens.sources.tables import table_path

#: Bits of each filter: 16 MB to broadcast.  Past some tens of millions of
#: distinct long lines more lines are suspected and shuffled; a larger filter
#: then pays off.
FILTER_BITS = 1 << 27
_SEGMENT_BYTES = 1 << 16
#: White space that a line's ends are stripped of.
_BLANKS = b" \t\n\x0b\x0c\r"


def _line_key(line: bytes) -> bytes:
    return line.strip(_BLANKS).lower()


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _long_lines(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, starts, ends = text_bytes.lines(data, offsets)
    starts, ends = text_bytes.strip(data, starts, ends)
    long = text_bytes.code_points(data, starts, ends) >= min_chars
    return rows[long], starts[long], ends[long]


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each line."""
    size = np.uint64(bits)
    return hashes % size, (hashes >> np.uint64(32)) % size


def _get(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _put(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _seen_twice(spark: SparkSession, texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The filter of lines that occur in two documents or more."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for _, data, offsets in text_bytes.runs(batch.column(0)):
                rows, starts, ends = _long_lines(data, offsets, min_chars)
                hashes = text_bytes.SpanHashes(data)(starts, ends)
                # A line that one document repeats counts once for it.
                hashes = np.unique(np.stack([rows.astype(np.uint64), hashes]), axis=1)[1] if len(rows) else hashes
                hashes, counts = np.unique(hashes, return_counts=True)
                a, b = _places(hashes, bits)
                again = (_get(once, a) & _get(once, b)) | (counts > 1)
                for places in (a, b):
                    _put(twice, places[again])
                    _put(once, places)
        for k in range(0, bits // 8, _SEGMENT_BYTES):
            part = once[k : k + _SEGMENT_BYTES]
            if part.any():
                packed = [zlib.compress(x.tobytes(), 1) for x in (part, twice[k : k + _SEGMENT_BYTES])]
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), *(pa.array([x], pa.binary()) for x in packed)], ["segment", "once", "twice"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for segment, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in packed)
                if segment in found:
                    known = found[segment]
                    known[1] |= twice | (known[0] & once)
                    known[0] |= once
                else:
                    found[segment] = [once.copy(), twice.copy()]
        for segment, (_, twice) in found.items():
            if twice.any():
                yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int64()), pa.array([zlib.compress(twice.tobytes(), 1)], pa.binary())], ["segment", "twice"])

    parts = texts.mapInArrow(local, "segment long, once binary, twice binary")
    whole = np.zeros(bits // 8, np.uint8)
    for row in parts.repartition("segment").mapInArrow(merged, "segment long, twice binary").toLocalIterator():
        whole[row.segment : row.segment + _SEGMENT_BYTES] = np.frombuffer(zlib.decompress(row.twice), np.uint8)
    return whole


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``docs`` without lines that at least ``min_docs`` documents share.

    A text is split at line feeds.  Lines are compared without white space at
    their ends and without regard to the case of A to Z; only those of at least
    ``min_chars`` characters are removed, and the document with the largest id
    keeps all its copies.  Adds ``n_lines`` (before removal) and ``n_dropped``,
    replacing input columns of those names.

    A null text stays null and counts as one empty line.  Rows that repeat an
    id count as one document.  A row without an id keeps its lines and does
    not count.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    suspects_of = spark.sparkContext.broadcast(_seen_twice(spark, docs.where(F.col(id_col).isNotNull()).select(text_col), min_chars, filter_bits))
    id_type = docs.schema[id_col].dataType

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = suspects_of.value
        for batch in batches:
            for first, data, offsets in text_bytes.runs(batch.column(1)):
                rows, starts, ends = _long_lines(data, offsets, min_chars)
                a, b = _places(text_bytes.SpanHashes(data)(starts, ends), filter_bits)
                hit = _get(twice, a) & _get(twice, b)
                found = {(row, _digest(data[s:e].tobytes().lower())) for row, s, e in zip((rows[hit] + first).tolist(), starts[hit], ends[hit])}
                if found:
                    at, keys = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(keys, pa.binary())], ["id", "line"])

    schema = T.StructType([T.StructField("id", id_type), T.StructField("line", T.BinaryType())])
    suspects = checkpoint(docs.where(F.col(id_col).isNotNull()).select(id_col, text_col).mapInArrow(suspected, schema))
    repeated = checkpoint(
        suspects.groupBy("line").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs).select("line", "keeper")
    )
    dropped = suspects.join(repeated, "line").where(F.col("id") != F.col("keeper")).groupBy(F.col("id").alias("__id")).agg(F.collect_set("line").alias("__lines"))
    joined = docs.join(dropped, F.col(id_col) == F.col("__id"), "left").drop("__id")
    columns = [c for c in docs.columns]
    at = columns.index(text_col)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, drops = batch.column(at), batch.column(len(columns))
            data, offsets = text_bytes.column_bytes(texts)
            n_lines = np.diff(np.searchsorted(np.flatnonzero(data == 10), offsets)) + 1
            n_dropped = np.zeros(len(texts), np.int64)
            changed: dict[int, str] = {}
            for row in np.flatnonzero(np.asarray(drops.is_valid())).tolist():
                gone = set(drops[row].as_py())
                every = data[offsets[row] : offsets[row + 1]].tobytes().split(b"\n")
                kept = [x for x in every if len(x) < min_chars or _digest(_line_key(x)) not in gone]
                n_dropped[row] = len(every) - len(kept)
                changed[row] = b"\n".join(kept).decode()
            if changed:
                mask = np.zeros(len(texts), bool)
                mask[list(changed)] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(list(changed.values()), texts.type))
            arrays = [texts if i == at else batch.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_lines), pa.array(n_dropped)], [*columns, "n_lines", "n_dropped"])

    return joined.mapInArrow(cleaned, T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line removal did to each of the documents, with a digest of the text left."""
    kept = drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
