"""Encode texts with a SentencePiece model, and decode them exactly.

Ids equal those of the model's own encoder.  A very long text is split into
chunks that tasks encode on their own.  The cuts must fall where the encoder
would end a piece anyway.  Mostly that is easy to see: no piece of the
vocabulary holds the two characters at a cut, such as a letter and a blank.
Where a run of text offers no such place, the chunk allows several cuts at
either end, and its transfer matrix says for each pair of cuts which pieces
stand at the two ends.  Matrices combine in any grouping, as in a max-plus
product: a way through two chunks scores 0 if the pieces that meet are ones
the encoder would leave apart, and minus infinity otherwise.  Exactly one way
through the whole text remains, and each chunk is then encoded between its cuts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property, lru_cache, reduce

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.sources.tables import table_path

#: Texts of more characters are split, into chunks of about so many.
GIANT_CHARS, CHUNK_CHARS = 65_536, 16_384
#: How far past its nominal place a plain cut is looked for.
REACH = 1024
#: The character that stands for a blank inside pieces.
_BLANK = "▁"

#: Pieces at both ends of a chunk, and the cuts inside it.
Way = tuple[int | None, int | None, tuple[int, ...]]
Matrix = dict[tuple[int, int], Way]


class Codec:
    """A SentencePiece model with exact decoding and safe cuts."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._raw_blank = [self._model.piece_to_id(f"<0x{b:02X}>") for b in _BLANK.encode()]
        self.apart = lru_cache(1 << 16)(self._apart)

    @cached_property
    def _bytes(self) -> list[bytes]:
        model = self._model
        return [
            bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else b"" if model.is_control(k) else model.id_to_piece(k).replace(_BLANK, " ").encode()
            for k in range(model.get_piece_size())
        ]

    @cached_property
    def _joints(self) -> set[str]:
        """Pairs of characters that stand next to each other in some piece."""
        pieces = [self._model.id_to_piece(k).replace(_BLANK, " ") for k in range(self._model.get_piece_size()) if not self._model.is_byte(k)]
        self.longest = max(map(len, pieces))
        return {p[k : k + 2] for p in pieces for k in range(len(p) - 1)}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts."""
        return [ids if _BLANK not in text else self._with_raw_blanks(text, True) for text, ids in zip(texts, self._model.encode(texts, num_threads=1))]

    def encode_inner(self, text: str) -> list[int]:
        """Ids of a part that does not begin its text."""
        if _BLANK in text:
            return self._with_raw_blanks(text, False)
        # The line feed joins no piece; it takes the blank that the model puts before every text.
        return self._model.encode("\n" + text)[2:]

    def _with_raw_blanks(self, text: str, first: bool) -> list[int]:
        """The model reads the blank's own character as a blank; its bytes keep it apart."""
        head, *rest = text.split(_BLANK)
        ids = self._model.encode(head) if first and head else self.encode_inner(head)
        if first and not head:
            ids = self._model.encode("\n")[:1]
        for part in rest:
            ids = [*ids, *self._raw_blank, *self.encode_inner(part)]
        return ids

    def decode(self, ids: list[int], first: bool = True) -> str:
        """The text of ``ids``; the first part of a text loses the blank that the model put before it."""
        table = self._bytes
        data = b"".join([table[k] for k in ids])
        return data.decode(errors="replace")[1 if first and data[:1] == b" " else 0 :]

    def _apart(self, left: int, right: int) -> bool:
        """Whether the encoder leaves these two pieces as they are when they meet."""
        if self._model.is_byte(left) or self._model.is_byte(right):
            return True
        return self.encode_inner((self._bytes[left] + self._bytes[right]).decode()) == [left, right]

    def cuts(self, text: str, chunk_chars: int = CHUNK_CHARS, reach: int = REACH) -> list[int]:
        """Where to cut a long text so that its chunks encode on their own."""
        joints, ends = self._joints, [[0]]
        for place in range(chunk_chars, len(text) - chunk_chars // 2, chunk_chars):
            plain = next((k for k in range(place, min(place + reach, len(text))) if text[k - 1 : k + 1] not in joints and text[k] != _BLANK and text[k - 1] != _BLANK), None)
            ends.append([plain] if plain is not None else list(range(place, place + self.longest)))
        ends.append([len(text)])
        matrices = [self._transfer(text, a, b) for a, b in zip(ends[:-1], ends[1:])]
        (_, _, inner), = reduce(self.combine, matrices).values()
        return [0, *inner, len(text)]

    def _transfer(self, text: str, starts: list[int], ends: list[int]) -> Matrix:
        out: Matrix = {}
        for a in starts:
            for b in ends:
                # Pieces only matter at cuts that have alternatives.
                ids = (self.encode_inner(text[a:b]) if a else self.encode([text[a:b]])[0]) if len(starts) + len(ends) > 2 else []
                out[a, b] = (ids[0] if len(starts) > 1 else None, ids[-1] if len(ends) > 1 else None, ())
        return out

    def combine(self, left: Matrix, right: Matrix) -> Matrix:
        """Ways through two neighbouring stretches of text; grouping does not matter."""
        after: dict[int, list] = {}
        for (b, c), way in right.items():
            after.setdefault(b, []).append((c, way))
        out: Matrix = {}
        for (a, b), (first, last, cuts) in left.items():
            for c, (next_first, next_last, next_cuts) in after.get(b, ()):
                if last is None or next_first is None or self.apart(last, next_first):
                    out[a, c] = (first, next_last, (*cuts, b, *next_cuts))
        return out


@lru_cache(2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _decoded(codec: Codec, parts: list[int], pieces: list[list[int] | None]) -> pa.Array:
    return pa.array([None if ids is None else codec.decode(ids, part == 0) for part, ids in zip(parts, pieces)], pa.string())


def encode(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", giant_chars: int = GIANT_CHARS, with_decoded: bool = False
) -> DataFrame:
    """Piece ids of every text: ``doc_id``, ``part`` (from 0) and ``pieces``.

    Texts of up to ``giant_chars`` characters are one part; the parts of longer
    ones are spread over all tasks, and their pieces in order are those of the
    whole text.  A null text has null pieces, an empty one none.  With
    ``with_decoded`` each part also has the ``text`` that its pieces decode to,
    as from ``decode`` but within the same task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_field = T.StructField("doc_id", docs.schema[id_col].dataType)
    schema = T.StructType([id_field, T.StructField("part", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    if with_decoded:
        schema.add("text", T.StringType())
    split_schema = T.StructType([id_field, T.StructField("part", T.IntegerType()), T.StructField("text", T.StringType())])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                ids, part_column, text_column = batch.slice(k, 256).columns
                texts, parts = text_column.to_pylist(), part_column.to_pylist()
                pieces = codec.encode([x if x and not part else "" for x, part in zip(texts, parts)])
                pieces = [None if x is None else codec.encode_inner(x) if part else whole for x, part, whole in zip(texts, parts, pieces)]
                decoded = [_decoded(codec, parts, pieces)] if with_decoded else []
                yield pa.RecordBatch.from_arrays([ids, part_column, pa.array(pieces, pa.list_(pa.int32())), *decoded], schema.names)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for row, text in enumerate(batch.column(1).to_pylist()):
                cuts = codec.cuts(text)
                parts = [text[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([row] * len(parts))), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())], split_schema.names)

    giant = F.coalesce(F.length(text_col) > giant_chars, F.lit(False))
    short = docs.where(~giant).select(F.col(id_col).alias("doc_id"), F.lit(0).alias("part"), F.col(text_col).alias("text"))
    chunks = docs.where(giant).select(id_col, text_col).mapInArrow(split, split_schema).repartition("doc_id", "part")
    return short.mapInArrow(whole, schema).unionByName(chunks.mapInArrow(whole, schema))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` of each part; the parts of a document in order are its text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    encoded = encoded.select("doc_id", "part", "pieces")
    names = [*encoded.columns, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                some = batch.slice(k, 256)
                texts = _decoded(codec, some.column(1).to_pylist(), some.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([*some.columns, texts], names)

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def tokenised(docs: DataFrame, model: bytes) -> DataFrame:
    """Pieces of every document, their number, and a digest of the text that they decode to."""
    return encode(docs, model, with_decoded=True).select("doc_id", "part", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded with the default model."""
    return tokenised(spark.read.parquet(table_path(data_dir, "documents")), read_model())
