"""Tokens, pages, conversations and vectors, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from basketlens.llm import chat_format, page_text, sentence_pieces, vector_search


# Tokens ------------------------------------------------------------------


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model()


def encode_in_chunks(codec, text, chunk, reach):
    cuts = codec.cuts(text, chunk, reach)
    parts = [text[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    ids = [codec.encode_inner(p) if k else codec.encode([p])[0] for k, p in enumerate(parts)]
    return len(parts), sum(ids, []), "".join(codec.decode(i, k == 0) for k, i in enumerate(ids))


@pytest.mark.parametrize("reach", [64, 0])
def test_chunks_encode_like_the_whole(model, reach):
    codec, whole = sentence_pieces.Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = ["".join(rng.choices("etaoinshrdlu", k=420)), "ab" * 200, "=-" * 150, " ".join("".join(rng.choices("thean ", k=6)) for _ in range(60))]
    for text in texts:
        parts, ids, back = encode_in_chunks(codec, text, 100, reach)
        assert parts > 1 and ids == whole.encode(text) and back == text


def test_matrices_combine_in_any_grouping(model):
    codec = sentence_pieces.Codec(model)
    text = "".join(random.Random(2).choices("etaoinsh", k=200))
    ends = [[0], list(range(50, 66)), list(range(100, 116)), list(range(150, 166)), [200]]
    codec._joints
    a, b, c, d = (codec._transfer(text, x, y) for x, y in zip(ends[:-1], ends[1:]))
    combine = codec.combine
    assert combine(combine(combine(a, b), c), d) == combine(combine(a, b), combine(c, d)) == combine(a, combine(b, combine(c, d)))


def test_tokens_decode_exactly(spark, model):
    texts = ["plain words", " two  blanks \n\t", "▁ a▁b", "▁", "é🙂\x01 ﬁ", "", None, "long text, " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, model, giant_chars=5000), model).orderBy("doc_id", "part").collect()
    assert sentence_pieces.encode(docs, model, giant_chars=5000, with_decoded=True).orderBy("doc_id", "part").collect() == rows
    for k, text in enumerate(texts):
        parts = [r.text for r in rows if r.doc_id == k]
        assert parts == [None] if text is None else "".join(parts) == text
    assert sentence_pieces.encode(docs.limit(0), model).count() == 0


# Pages -------------------------------------------------------------------


def shop_page(k, body):
    return (
        f"<html><head><title>{k}</title><script>var a='</p>'</script></head><body><div class='top'>Our shop</div><nav><a>menu {k}</a></nav>"
        f"<div class='story'><h1>Story {k}</h1>{body}<div class='box'>Buy one, get one free</div></div><div class='comments'>nice {k}</div><p>Since 1999</p></body></html>"
    )


def test_main_text(spark):
    bodies = [f"<p>First {k} &amp; <b>bold</b>\n text<p>Second &eacute;{k}<br>part</p><ul><li>one<li>two {k}</ul>" for k in range(8)]
    pages = [(k, "https://shop.example.com/a", shop_page(k, body), "x") for k, body in enumerate(bodies)]
    pages += [(8, "http://solo.example.org", "<article><h2>Alone</h2><p>Just one page</p></article><footer>bye</footer>", "x"), (9, None, None, None), (10, "", "", ""), (11, "not a url", "plain words < 3", "")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string").repartition(4)).collect()}
    for k in range(8):
        assert got[k] == f"Story {k}\nFirst {k} & bold text\nSecond é{k} part\none\ntwo {k}"
    assert [got[k] for k in range(8, 12)] == ["Alone\nJust one page", "", "", "plain words < 3"]


def test_scripts_end_at_their_own_closing_tag():
    page = "<p>Before <script>for(i=0;i<n;i++)f(i)</script>between</p><SCRIPT>if(a<b)g('</p>')</SCRIPT ><p>after</p><p>last<script>if(a<b)"
    assert [text for _, text in page_text.blocks(page)] == ["Before between", "after", "last"]


def extract(pages):
    """The text of each page of one host, by the rules learnt from all of them."""
    trees = [page_text.page_tree(page_text.blocks(p)) for p in pages]
    template = trees[0]
    for tree in trees[1:]:
        template = page_text.merge(template, tree)
    rule = page_text.rule_of(template)
    return [page_text.apply_rule(page_text.blocks(p), *rule) for p in pages]


@pytest.mark.parametrize(
    "before, after",
    [
        ("<body class='has-sidebar'><div class='story'>", "</div><div id='sidebar'>news {k}</div></body>"),
        ("<body><div id='content-sidebar-wrap'><article>", "</article><div id='sidebar'>news {k}</div></div></body>"),
        ("<body><div class='with-sidebar'><div>", "</div><div class='comments'>nice {k}</div></div></body>"),
        ("<body><article><div class='text share'>", "</div></article><div class='comments'><article>nice {k}</article></div></body>"),
    ],
)
@pytest.mark.parametrize("n", [1, 7])
def test_layout_words_do_not_hide_the_article(before, after, n):
    pages = [f"{before}<h1>Story {k}</h1><p>It was number {k} of them all.</p>{after.format(k=k)}" for k in range(n)]
    assert extract(pages) == [["Story %d" % k, "It was number %d of them all." % k] for k in range(n)]


@pytest.mark.parametrize("n", [1, 7])
def test_articles_stay_whole(n):
    page = "<div class='top'><article><header><h1>Head {k}</h1></header><section class='a'><p>Short {k}</p></section><section class='b'><p>A longer part {k}</p><p>and more {k}</p></section></article></div>"
    assert extract([page.format(k=k) for k in range(n)]) == [[f"Head {k}", f"Short {k}", f"A longer part {k}", f"and more {k}"] for k in range(n)]
    page = page.replace("article", "div")
    assert extract([page.replace("<header>", "").replace("</header>", "").format(k=k) for k in range(n)])[0] == ["Head 0", "Short 0", "A longer part 0", "and more 0"]


# Conversations -----------------------------------------------------------


def test_conversations_read_back(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi<|im_end|>"), (1, 2, "assistant", "<|im_start|>assistant\n<\\|x|>"),
        (2, 1, "assistant", "late"), (2, 0, "assistant", None), (3, 0, None, ""), (3, 1, "a\nb<|", "<\\\\|"), (None, None, "user", "x"),
    ]
    frame = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, segments string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(frame)).collect()}
    assert len(got) == 4
    for conv_id, row in got.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: t[1] or 0)
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learnt = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert got[1].in_order and not got[2].in_order


# Vectors -----------------------------------------------------------------


@pytest.mark.parametrize("size, queries, rows", [(3, 4096, 1024), (200, 4096, 1024), (200, 8, 7)])
def test_top_k(spark, monkeypatch, size, queries, rows):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", queries)
    monkeypatch.setattr(vector_search, "ROW_BLOCK", rows)
    rng = random.Random(size)
    vectors = [(k, [rng.randint(-9, 9) for _ in range(6)] if k % 3 else [4, -1, 0, 2, 9, 9]) for k in range(size)]
    frame = spark.createDataFrame(vectors, "id long, numbers array<long>").repartition(4)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(frame, frame.where("id % 10 = 0")).collect()}
    want = {}
    for q, x in vectors[::10]:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors if v != q)
        want |= {(q, k): (v, -s) for k, (s, v) in enumerate(scores[:5], 1)}
    assert got == want
    assert vector_search.top_k(frame, frame.limit(0)).count() == 0
