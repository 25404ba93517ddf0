"""Markup that once cost article text, and very long or deep pages; all made up for the tests."""

from __future__ import annotations

import time

import pytest

from basketlens.llm import page_text


def texts(page):
    return [text for _, text in page_text.blocks(page)]


@pytest.mark.parametrize(
    "page, kept",
    [
        ('<p title="a hidden gem">Pearls</p>', ["Pearls"]),
        ('<div class="overflow hidden md:block"><p>Wide</p></div>', ["Wide"]),
        ("<p><a title=it's href=/x>One</a> two</p><p>it's</p>", ["One two", "it's"]),
        ("<p hidden>no</p><p hidden=''>no</p><p style='color:red; display : none'>no</p><p data-x=hidden>yes</p>", ["yes"]),
        ('<p title="1 > 0">a</p><p title = \'"\'>b</p><p title=">c</p>', ["a", "b", "c"]),
        ("<p>5 < 6</p><!-- <p>no</p> --><p>end</p><!-- never closed", ["5 < 6", "end"]),
    ],
)
def test_attributes_hide_only_what_they_say(page, kept):
    assert texts(page) == kept


def test_headings_that_articles_share_stay(spark):
    words = "apple pear plum fig lime kiwi date nut".split()
    page = lambda n: f"<body><nav>Home</nav><article><h1>{words[n]} cake</h1><p>Take {words[n]} {n}.</p><h2>Ingredients</h2><ul><li>{words[-n]} {n}</li></ul></article></body>"
    rows = [(n, f"https://food.example/{n}", page(n), "x") for n in range(8)] + [(8, None, None, None)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    want = {n: f"{words[n]} cake\nTake {words[n]} {n}.\nIngredients\n{words[-n]} {n}" for n in range(8)} | {8: ""}
    assert {r.page_id: r.text for r in found} == want


@pytest.mark.parametrize("page", ["<a " * 350_000, "<a " * 350_000 + ">", "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>x", "<div>" * 90_000 + "</p>" * 90_000, '<a x="' * 150_000 + ">"])
def test_unclosed_and_nested_tags_take_seconds(page):
    start = time.process_time()
    tree = page_text.page_tree(page_text.blocks(page))
    page_text.rule_of(page_text.merge(tree, tree))
    assert time.process_time() - start < 10


def test_no_pages(spark):
    assert page_text.main_text(spark.createDataFrame([], "url string, html string")).count() == 0
