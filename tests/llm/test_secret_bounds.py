"""Secrets in random and very long texts; every credential here is made up for the tests."""

from __future__ import annotations

import random
import re
import time

from basketlens.llm import secret_scan


def plain_spans(text):
    assign = re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII)
    found = [(m.start(), "assign", m.end()) for m in assign if len(m.group(2)) >= 6]
    found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]
    order = ["assign", "access", "hex"]
    return sorted(found, key=lambda s: (s[0], order.index(s[1])))


def test_known_formats_equal_the_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["password", "API_key", "apiKEY", "token", '"', "'", " ", ":", "=", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "x-1", "é", "\n", "ſecret", "secret"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(600)] + [None, ""]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    for row in secret_scan.scan_secrets(docs).collect():
        assert [(s.start, s.kind, s.end) for s in row.secrets if s.kind != "hard"] == plain_spans(texts[row.doc_id] or "")


def test_long_values_take_linear_time():
    start = time.process_time()
    for value in ("a" * 10**6, "ab" * 500_000, "".join(random.Random(1).choices("abcdefgh12", k=10**6))):
        assert secret_scan.find_secrets(f"token: {value}")
    assert time.process_time() - start < 30


def test_the_vocabulary_has_a_bound(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "VOCABULARY", 10)
    words = [f"word{chr(97 + n)}" for n in range(26)]
    docs = spark.createDataFrame([(" ".join(w for k, w in enumerate(words) if k <= n),) for n in range(26)], "text string")
    new = [w for w in secret_scan.word_ranks(docs) if w in words]
    assert new and len(new) <= 10 and new == words[: len(new)]


def test_no_documents(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], "text string")).count() == 0
