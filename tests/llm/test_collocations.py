"""Collocations against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from basketlens.llm import collocations

SCHEMA = "group string, lang string, text string"


def plain_collocations(rows, words, min_count, top):
    counts, totals = Counter(), Counter()
    for _, lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(found)
            counts.update((lang or "und", tuple(found[i : i + k])) for k in range(1, words + 1) for i in range(len(found) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    scored = {}
    for (lang, phrase), a in frequent.items():
        if any(m == lang and len(q) > len(phrase) and 2 * b >= a and inside(phrase, q) for (m, q), b in frequent.items()):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        scored.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {
        (lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in scored.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])
    }


@pytest.mark.parametrize("words", [3, 4])
def test_equals_plain_counting(spark, monkeypatch, words):
    monkeypatch.setattr(collocations, "COUNT_ROWS", 500)
    monkeypatch.setattr(collocations, "ROW_GROUPS", 8)
    rng = random.Random(5)
    vocabulary = ["new", "York", "city", "Été", "a", "b—c", "d\x1c", "x"]
    texts = ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\x0b"]) for w in rng.choices(vocabulary, [8, 8, 5, 2, 1, 1, 1, 3], k=rng.randint(0, 60))) for _ in range(150)]
    texts += ["New York city " * 40, None, "", " ,.", "new york city new york"] * 2
    rows = [("same", rng.choice(["en", "de", None]), t) for t in texts]
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), words, top=20)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, words, 10, 20)


def test_no_texts_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
