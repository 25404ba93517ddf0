"""Pack tokenized documents into training sequences of several context sizes.

Every document goes to the tier of the smallest context size that holds it
whole; of a longer one, full windows of the largest size are cut off first.
Tiers are packed from the longest down.  The gap that a document leaves in its
window is filled with the longest documents of shorter tiers that fit, and only
when none fits is one cut.  Sequences are thus full, except for the very last:
what a task cannot fill, less than one window, is passed on and packed together
with the rest of other tasks.

Sequences of one tier are dealt to step groups of equal numbers of tokens, by
falling cost of attention and in alternating direction, so that no training
step waits for one with longer documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.text_bytes import column_bytes
from basketlens.session import checkpoint
from basketlens.sources.tables import table_path

#: Context sizes in tokens, and tokens of one training step.
TIERS, STEP_TOKENS = (4096, 2048, 1024, 512), 1 << 16
#: Text encoded and packed at once, in bytes, and words whose ids a task remembers.
RUN_BYTES, KNOWN_WORDS = 1 << 23, 1 << 20
#: Tokens of unfinished windows that one task packs together.
REST_TOKENS = 1 << 20

# Punctuation after a letter or digit, without apostrophes, which can begin a token with letters in it.
_TAIL = r'(?s)^(?P<core>.*[\p{L}\p{N}])(?P<tail>[!-&(-/:-@\[-`{-~]+)$'


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _gather(flat: np.ndarray, offsets: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that ``pick`` names, one after another, and where each begins."""
    sizes = np.diff(offsets)[pick]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.arange(starts[-1]) + np.repeat(offsets[pick] - starts[:-1], sizes)], starts


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each distinct word is encoded once, with letters in lower case, as the
    tokenizer does itself, and without the punctuation that follows it.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._known: dict[str, list[int]] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text begins (and the last ends)."""
        lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = lists.flatten().dictionary_encode()
        ids, offsets = self._word_ids(words.dictionary)
        flat, starts = _gather(ids, offsets, np.asarray(words.indices))
        bounds = np.asarray(lists.offsets)
        return flat, starts[bounds - bounds[0]]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A special token is one only as it is written.
        marked = pc.match_substring(words, "<|")
        forms = pc.if_else(marked, words, pc.ascii_lower(words))
        split = pc.extract_regex(pc.if_else(marked, None, forms), _TAIL)
        core, tail = (pc.struct_field(split, name) for name in ("core", "tail"))
        parts = pa.concat_arrays([pc.if_else(split.is_valid(), core, forms), pc.if_else(split.is_valid(), tail, "").cast(forms.type)]).dictionary_encode()
        names = parts.dictionary.to_pylist()
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        new = [x for x in names if x not in self._known]
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            self._known.update(zip(some, (x.ids for x in self._tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        lists = [self._known[x] for x in names]
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])
        flat = np.fromiter(chain.from_iterable(lists), np.uint32, offsets[-1])
        # Each word is its core followed by its tail.
        pairs = np.asarray(parts.indices).reshape(2, -1).T.ravel()
        flat, starts = _gather(flat, offsets, pairs)
        return flat, starts[::2]


class Piece(NamedTuple):
    """Consecutive tokens of a document, from its token ``start`` on."""

    doc: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class Pool:
    """Pieces by length; finds the longest that fits without looking through them."""

    def __init__(self, pieces: Iterable[Piece] = ()):
        self._by_length: dict[int, list[Piece]] = {}
        self._lengths = 0
        for piece in pieces:
            self.add(piece)

    def add(self, piece: Piece) -> None:
        self._by_length.setdefault(len(piece.ids), []).append(piece)
        self._lengths |= 1 << len(piece.ids)

    def longest(self, most: int) -> int:
        """The greatest length of a piece up to ``most``, or 0."""
        return max(0, (self._lengths & ((2 << most) - 1)).bit_length() - 1)

    def take(self, length: int) -> Piece:
        same = self._by_length[length]
        piece = same.pop()
        if not same:
            self._lengths &= ~(1 << length)
        return piece


def pack(pieces: Iterable[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full sequences as (tier, pieces), and the pieces of the one window that could not be filled."""
    sequences, pool = [], Pool()
    for piece in pieces:
        while len(piece.ids) >= tiers[0]:
            window, piece = piece.cut(tiers[0])
            sequences.append((tiers[0], [window]))
        if len(piece.ids):
            pool.add(piece)
    for tier, shorter in zip(tiers, [*tiers[1:], 0]):
        while (length := pool.longest(tier)) > shorter:
            window, gap = [pool.take(length)], tier - length
            while gap and (length := pool.longest(gap) or pool.longest(tiers[0])):
                piece = pool.take(length)
                if length > gap:
                    piece, rest = piece.cut(gap)
                    pool.add(rest)
                window.append(piece)
                gap -= len(piece.ids)
            if gap:
                return sequences, window
            sequences.append((tier, window))
    return sequences, []


def close(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Sequences for the last pieces of all: full ones of falling size, then one that needs padding."""
    sequences, left = [], sum(len(p.ids) for p in pieces)
    while left:
        tier = next((t for t in tiers if t <= left), tiers[0])
        window, gap = [], min(tier, left)
        left -= gap
        while gap:
            piece, rest = pieces[0].cut(gap)
            pieces = [rest, *pieces[1:]] if len(rest.ids) else pieces[1:]
            window.append(piece)
            gap -= len(piece.ids)
        sequences.append((tier, window))
    return sequences


def step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for every sequence: one tier each, equal tokens, and a like cost of attention."""
    groups, used = [0] * len(sequences), 0
    for tier in sorted({t for t, _ in sequences}):
        own = [n for n, (t, _) in enumerate(sequences) if t == tier]
        own.sort(key=lambda n: -sum(len(p.ids) ** 2 for p in sequences[n][1]))
        steps = -(-len(own) * tier // step_tokens)
        for place, n in enumerate(own):
            turn, at = divmod(place, steps)
            groups[n] = used + (steps - 1 - at if turn % 2 else at)
        used += steps
    return groups


class _Writer:
    """Turns packed sequences into rows, with sequence and step numbers that no other task gives."""

    def __init__(self, level: int, id_type: pa.DataType):
        self._sequence = self._step = (level << 58) + (TaskContext.get().partitionId() << 36)
        self._id_type = id_type

    def packed(self, sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        rows: list[tuple[Piece, int, int, int, int]] = []
        groups = step_groups(sequences)
        for n, (tier, window) in enumerate(sequences):
            offset = 0
            for piece in window:
                rows.append((piece, self._sequence + n, offset, tier, self._step + groups[n]))
                offset += len(piece.ids)
        self._sequence += len(sequences)
        self._step += max(groups, default=-1) + 1
        return self._batch(rows, whole=False)

    def unfinished(self, pieces: list[Piece]) -> pa.RecordBatch:
        return self._batch([(piece, None, None, None, None) for piece in pieces], whole=True)

    def _batch(self, rows: list[tuple], whole: bool) -> pa.RecordBatch:
        pieces = [r[0] for r in rows]
        numbers = lambda values: pa.array(values, pa.int64())
        columns = [
            pa.array([p.doc for p in pieces], self._id_type),
            numbers([p.start for p in pieces]),
            numbers([len(p.ids) for p in pieces]),
            numbers([zlib.crc32(p.ids.astype("<u4")) for p in pieces]),
            numbers([p.doc_tokens for p in pieces]),
            *(numbers([r[k] for r in rows]) for k in range(1, 5)),
            pa.array([p.ids.astype("<u4").tobytes() if whole else None for p in pieces], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, _COLUMNS)


_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group", "ids"]


def _runs(texts: pa.Array) -> Iterator[tuple[int, list[pa.Array]]]:
    """Consecutive texts of about ``RUN_BYTES``: the first one's row, and its texts; a longer text comes alone, in parts."""
    data, offsets = column_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        if offsets[end] - offsets[row] <= RUN_BYTES:
            yield row, [texts.slice(row, end - row)]
        else:
            whole, parts, at = data[offsets[row] : offsets[end]].tobytes(), [], 0
            while at < len(whole):
                # White space never becomes part of a token.
                cut = whole.find(b" ", at + RUN_BYTES)
                cut = cut if cut >= 0 else len(whole)
                parts.append(pa.array([whole[at:cut].decode()]))
                at = cut
            yield row, parts
        row = end


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens, and ``end_id`` after them, laid out in training sequences.

    One row per piece of a document: ``doc_id``, ``start`` (its document's
    tokens before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens`` (of the whole document), ``sequence_id``,
    ``offset`` in the sequence, ``tier`` (the sequence's context size) and
    ``step_group``.  Only the last sequence of all can be shorter than its tier.

    A null or empty text is the end token alone.  Rows that repeat an id are
    packed as documents of their own.  An empty table gives an empty result;
    other columns are ignored.  ``tokenizer`` is the text of a tokenizer file
    whose tokens never hold white space.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rest, writer = WordEncoder(shared.value), [], None
        for batch in batches:
            writer = writer or _Writer(0, batch.schema.types[0])
            names, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
            for first, parts in _runs(texts):
                found = [encode(part) for part in parts]
                flat, starts = found[0] if len(found) == 1 else (np.concatenate([f for f, _ in found]), np.array([0, sum(len(f) for f, _ in found)]))
                flat = np.insert(flat, starts[1:], end_id).astype(np.uint32)
                starts = starts + np.arange(len(starts))
                own = (Piece(names[first + n], int(b - a), 0, flat[a:b]) for n, (a, b) in enumerate(zip(starts[:-1], starts[1:])))
                sequences, rest = pack(chain(rest, own))
                yield writer.packed(sequences)
                rest = [piece._replace(ids=piece.ids.copy()) for piece in rest]
        if rest:
            yield writer.unfinished(rest)

    def packed_on(level: int, last: bool):
        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, writer = [], None
            for batch in batches:
                writer = writer or _Writer(level, batch.schema.types[0])
                names, starts, tokens, ids = (batch.column(_COLUMNS.index(c)).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))
                pieces += [Piece(n, t, s, np.frombuffer(i, "<u4")) for n, s, t, i in zip(names, starts, tokens, ids)]
            if pieces:
                sequences, rest = pack(pieces)
                yield writer.packed(sequences + close(rest) if last else sequences)
                if not last and rest:
                    yield writer.unfinished(rest)

        return packed

    types = [docs.schema[id_col].dataType] + [T.LongType()] * 8 + [T.BinaryType()]
    schema = T.StructType([T.StructField(c, t) for c, t in zip(_COLUMNS, types)])
    levels = [checkpoint(docs.select(id_col, text_col).mapInArrow(encoded, schema))]
    while True:
        rest = levels[-1].where(F.col("ids").isNotNull())
        tasks = -(-(rest.agg(F.sum("length")).first()[0] or 0) // REST_TOKENS)
        if not tasks:
            break
        levels.append(checkpoint(rest.repartition(tasks).mapInArrow(packed_on(len(levels), tasks == 1), schema)))
    return reduce(DataFrame.unionByName, levels).where(F.col("ids").isNull()).drop("ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of up to 4096 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), read_tokenizer())
