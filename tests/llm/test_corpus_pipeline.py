"""Every stage of the document pipeline, each on what the one before kept; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from basketlens.session import checkpoint

FOOTER = "All rights reserved by the people who wrote this page, since 1999."
ITEM = "A farmer plants seven rows of beans and waters each row for nine minutes, how long does that take in total?"
WORDS = {
    "en": "the house with water and light that every people should have seen there while they were thinking about things".split(),
    "de": "der Hund und die Katze haben nicht gewusst dass zwischen den Häusern noch ein großer Garten gewesen war".split(),
}


def made_up_documents():
    rng = random.Random(9)
    text = lambda lang: " ".join("".join(rng.choices(WORDS[lang], k=2)) for _ in range(80))
    rows = [(n, text("en" if n % 2 else "de"), "en" if n % 2 else "de", "web") for n in range(40)]
    rows = [(n, f"{t}\n{FOOTER}" if n < 6 else t, lang, s) for n, t, lang, s in rows]
    plain = text("en")
    rows += [(100, plain, None, "web"), (101, plain + " end", "en", "web"), (102, "12345 !!! 678", "en", "web"), (103, None, "en", "web"), (104, f"{text('en')} {ITEM} {text('en')}", "en", "web")]
    return [(n, t, lang, s, len(t or ""), 0.5) for n, t, lang, s in rows]


def test_each_stage_keeps_clean_documents(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string, n_chars long, score double")
    before = {r.doc_id: r for r in docs.collect()}
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, checkpoint(stage(spark, docs, str(tmp_path)))
        kept.append({r.doc_id: r for r in docs.collect()})
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    known, lines, groups, clean, pieces = kept
    assert set(known) == set(before) - {102, 103} and known[100].lang == "en" and known[100].score == 0.5
    assert set(lines) == set(known) and [n for n in lines if FOOTER in lines[n].text] == [5]
    assert all(r.n_chars == len(r.text) for r in lines.values())
    assert set(groups) == set(lines) - {101} and set(clean) == set(groups) - {104} == set(pieces)
