"""Training sequences, from texts made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketlens.llm import packing

SCHEMA = "tier string, doc_id string, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer()


ODD_TEXTS = [
    "", " ", "\n\t", "word", "Don't stop... it's o'clock!!", "dogs'. dogs'", "A<|ENDOFTEXT|>b <|endoftext|>. x<|endoftext|>,",
    "É́é. naïve—. ΣΑΣ. ½, 12,5% (a)b[c]", "a b c\x1cd", "x" * 3000, "中文。English, 漢字!", "́a ,́ .́", "🙂🙂!? #tag @me",
]


def test_words_encode_like_whole_texts(tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choices("aBc'éÉ.,!<|>\n 1½-́", k=60)) for _ in range(400)]
    flat, starts = packing.WordEncoder(tokenizer)(pa.array(texts))
    for text, a, b in zip(texts, starts[:-1], starts[1:]):
        assert flat[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, text


def sequences_of(rows):
    found = {}
    for r in rows:
        found.setdefault(r.sequence_id, []).append(r)
    return {k: sorted(v, key=lambda r: r.offset) for k, v in found.items()}


@pytest.mark.parametrize("rest_tokens", [1 << 20, 3000])
def test_every_token_lies_in_one_full_sequence(spark, tokenizer, monkeypatch, rest_tokens):
    monkeypatch.setattr(packing, "REST_TOKENS", rest_tokens)
    monkeypatch.setattr(packing, "RUN_BYTES", 20_000)
    rng = random.Random(2)
    texts = ODD_TEXTS + [None, "same text", "same text"] + [" ".join(rng.choices(["One", "two,", "three.", "fourteen"], k=int(rng.paretovariate(0.7) * 20) % 9000)) for _ in range(300)]
    docs = spark.createDataFrame([("x", str(n), t) for n, t in enumerate(texts)], SCHEMA).repartition(6)
    rows = packing.pack_documents(docs, tokenizer).collect()
    plain = Tokenizer.from_str(tokenizer)
    of = {}
    for r in rows:
        of.setdefault(r.doc_id, []).append(r)
    assert set(of) == {str(n) for n in range(len(texts))}
    for doc, pieces in of.items():
        ids = np.array(plain.encode(texts[int(doc)] or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length])) and r.length > 0
            at += r.length
        assert at == len(ids)
    short = 0
    for window in sequences_of(rows).values():
        at = 0
        for r in window:
            assert r.offset == at and r.tier == window[0].tier and r.step_group == window[0].step_group
            at += r.length
        assert at <= window[0].tier
        short += at < window[0].tier
    assert short <= 1


def piece(n, length):
    return packing.Piece(n, length, 0, np.zeros(length, np.uint32))


def test_gaps_of_long_windows_take_whole_shorter_documents():
    sequences, rest = packing.pack([piece(0, 3000), piece(1, 1000), piece(2, 96), piece(3, 700), piece(4, 324)])
    assert [(tier, [p.doc for p in window]) for tier, window in sequences] == [(4096, [0, 1, 2]), (1024, [3, 4])] and not rest


def test_step_groups_hold_equal_tokens_and_like_cost():
    sequences = [(1024, [piece(n, 1024)] if n % 2 else [piece(n, 512), piece(n, 512)]) for n in range(32)]
    groups = packing.step_groups(sequences, step_tokens=8192)
    cost = [sum(len(p.ids) ** 2 for (_, w), g in zip(sequences, groups) if g == group for p in w) for group in range(4)]
    assert sorted(groups) == sorted(list(range(4)) * 8) and max(cost) == min(cost)


def test_no_documents_no_sequences(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0
