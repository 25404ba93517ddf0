"""Surrogates where values are many, short or in any script; all personal data is made up for the tests."""

from __future__ import annotations

import string
import time

import pytest

from basketlens.llm import surrogates

KEY = b"a key for tests"


@pytest.mark.parametrize("name", ["王", "王伟", "محمد", "Weiß", "ß", "Ωμέγα", "Ёлкин", "אברהם", "ｱｷﾗ", "İpek", "Æsa", "ʻOluwa", "ǅ", "x"])
def test_names_in_any_script_find_a_surrogate(name):
    found = {surrogates.surrogate("name", name, KEY, attempt) for attempt in range(8)}
    assert name not in found and len(found) > 4 and all(found)
    assert name.isascii() or name == "İpek" or any(not x.isascii() for x in found)


def replaced(spark, texts):
    docs = spark.createDataFrame([(n, t, "own") for n, t in enumerate(texts)], "doc_id long, text string, text_key string").repartition(3)
    return [r.text for r in surrogates.replace_personal_data(docs, KEY).orderBy("doc_id").collect()]


def test_all_initials_stay_apart(spark):
    # "M." is a title.
    letters = string.ascii_uppercase.replace("M", "")
    new = replaced(spark, [f"Dr. {c}. Smith" for c in letters] + ["Mr. 王 came.", None, ""])
    initials = [t.split(". ")[1] for t in new[:25]]
    assert len(set(initials)) == 25 and not set(initials) & set(letters)
    assert "王" not in new[25] and new[26:] == [None, ""]


def test_addresses_outgrow_the_private_range():
    drawn = {surrogates.surrogate("ip", "8.8.8.8", KEY, attempt) for attempt in range(6)}
    assert {x.split(".")[0] == "10" for x in drawn} == {True, False} and any(x.startswith("2001:db8:") for x in drawn)


def test_long_runs_without_blanks_take_linear_time():
    start = time.process_time()
    assert surrogates.find_entities("a" * 200_000) == []
    assert [e[0] for e in surrogates.find_entities("x" * 50_000 + " jo@mail.org_ann@mail.org")] == ["email", "email"]
    assert time.process_time() - start < 10


def test_documents_without_personal_data_stay_in_place(spark):
    texts = ["Call Mr. Miller." if n % 10 == 0 else None if n % 10 == 1 else f"Nothing here, {'very ' * n}plain." for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = surrogates.replace_personal_data(docs, KEY).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [(r.doc_id, r.text) for r in found if not r.n_replaced] == [(n, t) for n, t in enumerate(texts) if n % 10]
    assert sorted(r.doc_id for r in found if r.n_replaced == 1 and "Miller" not in r.text) == list(range(0, 60, 10))


def test_no_documents(spark):
    assert surrogates.replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), KEY).count() == 0
