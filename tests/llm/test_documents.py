"""Operators over documents, against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from basketlens.llm import decontamination, language_id, line_dedup, near_dedup, secret_scan, surrogates
from basketlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, n_lines string"


def table(spark, texts):
    """Documents with ids from 0, and extra columns named like the operators' own."""
    return spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA).repartition(3)


def sentence(rng, n, words=400):
    return " ".join(f"w{int(words * rng.random() ** 2)}" for _ in range(n))


# Lines -------------------------------------------------------------------


def expected_lines(texts, min_docs=5):
    blanks, fold = " \t\n\x0b\x0c\r", {c: c + 32 for c in range(65, 91)}
    key = lambda line: line.strip(blanks).translate(fold)
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    gone = {x: max(ids) for x, ids in holders.items() if len(x) >= 40 and len(ids) >= min_docs}
    return {k: None if t is None else "\n".join(x for x in t.split("\n") if gone.get(key(x), k) == k) for k, t in enumerate(texts)}


def test_repeated_lines(spark):
    rng = random.Random(1)
    notice = "All of this text may be copied by anyone, Éva said."
    texts = [f"{sentence(rng, 12)}\n{notice if k % 2 else ' ' + notice.upper().replace('É', 'É') + chr(9)}\n{sentence(rng, 3)}" for k in range(12)]
    exactly_40, only_39 = "é" * 40, "é" * 39
    texts += [f"{exactly_40}\n{only_39}\n{exactly_40}" for _ in range(5)] + [None, "", "\n", "\n\n", notice, "short\nshort"]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts), filter_bits=1 << 19).collect()}
    want = expected_lines(texts)
    assert {k: r.text for k, r in got.items()} == want
    assert all(r.n_lines == (texts[k] or "").count("\n") + 1 and r.kept == "x" for k, r in got.items())
    assert got[12].n_dropped == 2 and got[16].n_dropped == 0


def test_crowded_filters_only_cost_time(spark):
    rng = random.Random(2)
    texts = ["\n".join(sentence(rng, 15) for _ in range(60)) + "\n" + "the same long line in each of these documents" for _ in range(8)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table(spark, texts), filter_bits=1 << 10).collect()}
    assert got == expected_lines(texts)


# Near duplicates ---------------------------------------------------------


def expected_groups(texts, size, percent=80):
    fold = {c: c + 32 for c in range(65, 91)}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets.append({tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)}


def test_near_duplicates(spark):
    rng = random.Random(3)
    texts = [None, "", " \t ", "one", "ONE", "one two", "two one", "É one", "é one"]
    for _ in range(8):
        words = sentence(rng, 120).split()
        for share in (0, 0, 0.01, 0.02, 0.04, 0.06, 0.15):
            texts.append(" ".join(f"n{rng.random()}" if rng.random() < share else w for w in words))
    texts += [sentence(rng, 60) for _ in range(20)]
    for size in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(table(spark, texts), shingle_words=size).collect()}
        assert got == expected_groups(texts, size)


def test_links_in_a_crowd(spark):
    """Pairs just above the threshold, among texts that all share most of their words."""
    rng = random.Random(6)
    shared, texts = [f"s{k}" for k in range(350)], []
    for pair in range(1500):
        own = [f"p{pair}x{k}" for k in range(70)]
        texts += [" ".join(shared + own + [f"t{pair}{side}{k}" for k in range(50)]) for side in "ab"]
    rng.shuffle(texts)
    partner = {}
    for k, text in enumerate(texts):
        partner.setdefault(text.split()[350], []).append(k)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table(spark, texts), shingle_words=2).collect()}
    assert got == {k: pair[0] for pair in partner.values() for k in pair}


def test_few_pairs_are_compared_in_a_crowd_without_links(spark, monkeypatch):
    """Texts that are 0.71 similar to each other: their number of pairs must not decide the work."""
    shared, tested, confirmed = [f"s{k}" for k in range(350)], [], near_dedup._confirmed

    def counted(pairs, *others):
        tested.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    texts = [" ".join(shared + [f"t{text}x{k}" for k in range(70)]) for text in range(400)]
    got = near_dedup.near_duplicates(table(spark, texts), shingle_words=2)
    assert got.where("kept").count() == len(texts)
    assert sum(tested) < 2 * len(texts)


def test_parity_sketches_keep_linked_sets_of_any_size():
    rng = np.random.default_rng(3)
    for size in (1, 5, 40, 900, 5000, 200_000):
        own = size // 9  # shared / all = 8 / 10 at most
        kept = 0
        for _ in range(20):
            sets = rng.integers(0, 2**63, size + own, dtype=np.uint64)
            one, other = near_dedup.parities(sets[:size]), near_dedup.parities(sets[own:])
            unequal = np.bitwise_count(one ^ other).sum(keepdims=True)
            kept += near_dedup._may_link(unequal, np.array([size]), np.array([size]), 0.8)[0]
        assert kept >= 19


def test_connected_components(spark):
    rng = random.Random(8)
    names = rng.sample(range(1000), 160)
    links = list(zip(names[:60], names[1:60])) + [(names[60], x) for x in names[61:90]] + [tuple(rng.sample(names[90:], 2)) for _ in range(40)] + [(5000, 5000)]
    want = {x: x for link in links for x in link}
    for _ in want:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {node: root for node, root in want.items() if node != root}


def test_near_duplicates_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(0, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


# Language ----------------------------------------------------------------


def test_language(spark):
    rng = random.Random(4)
    parts = {"aa": "tor mek lun sab dit".split(), "bb": "ëlo uzi ipa öre ayu".split()}
    make = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(make(lang, 30), lang) for lang in parts for _ in range(60)] + [("x", None), (None, "aa")], "text string, lang string")
    model = language_id.fit(labelled)
    texts = [make(lang, n) for lang in parts for n in (5, 40, 3000)] + [None, "", "123 !?"]
    got = {r.doc_id: r for r in language_id.identify(table(spark, texts).withColumnRenamed("kept", "score"), model).collect()}
    assert [got[k].lang_pred for k in range(9)] == ["aa"] * 3 + ["bb"] * 3 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.fit(labelled.where("lang is null"))
    assert {r.lang_pred for r in language_id.identify(table(spark, texts), nothing).collect()} == {"und"}


# Benchmark ---------------------------------------------------------------


def test_leaks(spark):
    rng = random.Random(5)
    item = "a train leaves with 12 people and 5 km later another 12 people join so how many people does the train hold now in total"
    other = item.replace("12", "40").replace(" 5 ", " 9 ")
    mixed = item.replace("12", "40", 1).replace("12 people join", "77 people join")
    texts = [f"{sentence(rng, 50)} {x} {sentence(rng, 50)}" for x in (item, other, mixed, "", item[:50])] + [None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, sentence(rng, 30)), (3, None), (4, ""), (5, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {(0, 1), (1, 1)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(table(spark, texts), benchmark).collect()) == [2, 3, 4, 5, 6]
    assert decontamination.find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_leak_as_whole_lines(spark):
    texts = ["Name the capital", "x\n  name the CAPITAL \r\ny\nName the capital", "Name the capital of Peru", "Name\nthe capital", "", None]
    benchmark = spark.createDataFrame([(1, "Name the capital\n"), (2, "Name the capital"), (3, " \n "), (4, None)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect())
    assert found == [(0, 1), (0, 2), (1, 1), (1, 2)]


def test_leaks_with_other_names_or_in_capitals(spark):
    item = "Anna has 12 apples. Anna gives 5 to Tom. How many apples does Anna keep?"
    renamed = item.replace("Anna", "Maria").replace("12", "30")
    texts = [item, renamed, f"Read The News. The rest is new. {renamed} The end.", item.upper(), item.lower(), "Anna has 12 pears. Tom gives Anna 5 more of them. How many pears are there?"]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()]
    assert sorted(found) == [(k, 1) for k in range(5)]


# Personal data -----------------------------------------------------------


def test_surrogates(spark):
    # Made-up people, numbers and addresses.
    texts = [
        "Write to Ana.Lee@mail.example.org or call +1 (555) 010-2485, card 4111 1111 1111 1111.",
        "ana.lee@mail.example.org again, from 192.0.2.17; Mrs. Julia said so.",
        "Nothing to see: version 1.2, year 2024, 3.5 km.",
        None,
        "",
        "Two hosts: 192.0.2.17 and 192.0.2.18",
    ]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, texts), b"key").collect()}
    assert [got[k].n_replaced for k in range(6)] == [3, 3, 0, 0, 0, 2]
    assert [got[k].text for k in (2, 3, 4)] == texts[2:5]
    values = lambda k: [got[k].text[a:b] for _, a, b in surrogates.find_entities(got[k].text)]
    email, phone, card = values(0)
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", phone) and re.fullmatch(r"\d{4}( \d{4}){3}", card)
    assert values(1)[0].lower() == email.lower() and values(1)[1] == values(5)[0] != values(5)[1]
    assert values(1)[2] in surrogates.FEMALE and values(1)[2] != "Julia"
    for old in ("Ana.Lee", "010-2485", "4111", "192.0.2", "Julia"):
        assert not any(old in (r.text or "") for r in got.values())


def test_colliding_surrogates_are_drawn_again(spark):
    # All single-letter names: nearly every first draw collides with another or with a real one.
    texts = [f"Mr. {c} came." for c in "abcdefghijklm"]
    got = {r.doc_id: r.text.split()[1] for r in surrogates.replace_personal_data(table(spark, texts), b"k").collect()}
    assert len(set(got.values())) == 13 and not set(got.values()) & set("abcdefghijklm")


def test_phone_formats_and_whole_names():
    # Made-up numbers and people.
    numbers = ["+14155550100", "+49 170 1234567", "06 12 34 56 78", "0170 1234567", "(030) 123456", "030/1234567", "612 34 56 78", "4155550100", "+44 (0)20 7946 0958"]
    for number in numbers:
        text = f"Call {number}, please."
        assert [(k, text[a:b]) for k, a, b in surrogates.find_entities(text)] == [("phone", number)]
    for text in ("On 01.02.2024 10 of 12 came.", "It is 0.123456789 wide, 20240131 or 1700000000."):
        assert surrogates.find_entities(text) == []
    text = "Smith? Mr. and Mrs. John Smith met Frau Dr. Anna von Berg, Mme Dupont and Sra. Ruiz. SMITH said: Berg's car, blacksmith."
    assert [text[a:b] for _, a, b in surrogates.find_entities(text)] == "Smith John Smith Anna Berg Dupont Ruiz SMITH Berg".split()


def test_names_keep_their_gender_in_large_corpora(spark):
    # Made-up people, among them all common names.
    texts = [f"Mrs. {n} Lee" for n in surrogates.FEMALE] + [f"Mr. {n} Lee" for n in surrogates.MALE] + ["Mrs. Ingrid Lee, LEE", "Herr Jürgen Lee"]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(table(spark, texts), b"key").collect()}
    new = [got[k].split()[1] for k in range(34)]
    assert len(set(new)) == 34 and not set(new) & {*surrogates.FEMALE, *surrogates.MALE}
    women = {*range(16), 32}
    assert all(n.endswith(surrogates.FEMALE_ENDINGS if k in women else surrogates.MALE_ENDINGS) for k, n in enumerate(new))
    assert len({t.split()[2].strip(",") for t in got.values()}) == 1 and got[32].split()[3] == got[0].split()[2].upper()


# Secrets -----------------------------------------------------------------


@pytest.mark.parametrize("cheap, dear", [("password123", "xK9#vQ2m!pL"), ("19870412", "7f3kq9zt1mwc"), ("aaaaaaaaaaaa", "a8Qz!kW0pXe"), ("qwertyuiop", "qPzMtYwXoRb")])
def test_guess_cost(cheap, dear):
    assert secret_scan.guess_cost(cheap) < secret_scan.HARD <= secret_scan.guess_cost(dear)


def test_secrets(spark):
    # Made-up credentials.
    texts = ["é token = abc12 token: abcdef", "AKIA" + "Z" * 16 + " AKIAZZZ", "x" + "0a" * 12 + " " + "0a" * 11, "pwd: xK9#vQ2m!pL, the secret: tomorrow", None, "", "passwords are hard"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert got[0] == [("assign", 16, 29)] and got[1] == [("access", 0, 20)] and got[2] == [("hex", 1, 25)]
    assert got[3] == [("hard", 5, 17), ("assign", 22, 38)]
    assert got[4] == got[5] == got[6] == []


def test_ordinary_words_are_no_secrets(spark):
    # Made-up credentials, one of them repeated.
    prose = "It is mandatory to renew the certificate; documentation follows."
    texts = [prose] * 3 + ["Authorization: mandatory", "credentials: documentation, certificate", *["pwd: qzkwxvjyhgpt"] * 4]
    got = {r.doc_id: [s.kind for s in r.secrets] for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert got == {k: ["hard"] if k > 4 else [] for k in range(9)}
