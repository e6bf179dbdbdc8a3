"""Odd layouts, very long texts and null or repeated ids. All pages, texts and numbers are made up for the tests."""

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from orchard.llm import html_text, personal_data, token_files, toxicity, vector_search

STORY = "".join(f"<p>Paragraph {i} of a story with some words.</p>" for i in range(6))
MENU = '<div class="sidebar"><ul><li>Home</li><li>Contact</li></ul></div>'


@pytest.mark.parametrize("layout", [
    '<div class="layout-sidebar-right"><article>{}</article>{}</div>', '<div class="entry-content share-enabled">{}</div>{}',
    '<div id="search-result-page"><main>{}</main>{}</div>', '<article class="news-alert">{}</article>{}',
    '<form id="aspnetForm"><article>{}</article>{}</form>', '<div class="comments-enabled">{}{}</div>'])
def test_names_around_an_article_do_not_hide_it(layout):
    text = html_text.main_text(layout.format(STORY, MENU), html_text.Weights())
    assert text.split("\n") == [f"Paragraph {i} of a story with some words." for i in range(6)]


def test_quotes_belong_to_a_value_only_after_an_equals_sign():
    weights = html_text.Weights()
    assert html_text.main_text("<p title=it's>Don't go there.</p>", weights) == "Don't go there."
    assert html_text.main_text('<p title="5" screen">All <span>of</span> it.</p>', weights) == "All of it."


def test_time_grows_with_length():
    """A million characters each; with the square of the length any of these would take minutes."""
    began = time.process_time()
    for page in ('<p title="' * 100_000, "<a " * 330_000, '<a x="' * 160_000, "<div class=menu>" * 60_000, "<!" * 500_000):
        html_text.main_text(page, html_text.Weights())
    for text in ("1" * 1_000_000 + ".", "a" * 1_000_000 + "@", "12345 " * 160_000, "a@" * 500_000, "w1234 x@y.zz " * 75_000):
        list(personal_data.mentions(text, personal_data.known_forms(text)))
    toxicity.Lexicon({" bad ": 2.0}, {" not bad "}).score("not bad bad word " * 60_000)
    assert time.process_time() - began < 60


def test_known_forms_equal_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    pick = random.Random(1)
    scraps = ["a", "b@", "@", "c.d", ".", "1", "23", "+1", " ", "-", "1.2.3.4", "x@y.zz", "@b.c", "999", "é"]
    for _ in range(20_000):
        text = "".join(pick.choices(scraps, k=pick.randint(0, 12)))
        found = personal_data.known_forms(text)
        assert [f[1:] for f in found if f[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [f[1:] for f in found if f[0] == "ip"] == [
            m.span() for m in ip.finditer(text) if all(int(part) < 256 for part in m[0].split("."))]


def test_exception_phrases_cover_what_they_hold():
    lexicon = toxicity.Lexicon({" bad ": 2.0, " wor": 1.0}, {" not bad ", " bad word "})
    assert lexicon.matches(" bad not bad word bad ") == {0: 2.0, 17: 2.0}


def test_null_and_repeated_ids(spark, tmp_dir):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.5, 0.25]), (None, [9.0, 9.0]), (3, [0.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_products(vectors, F.col("vec_id") == 1)
    scores = sorted((r["rank"], r.vec_id, r.score) for r in got.collect())
    assert scores == [(1, 2, 128 * 256), (1, 3, 128 * 256), (2, 2, 64 * 256), (2, 3, 0)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([(5, "a b"), (None, "c"), (None, None), (5, "")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_dir}/files", definition)
    back = token_files.read_token_files(spark, f"{tmp_dir}/files").orderBy("start").collect()
    assert [r.doc_id for r in back] == [None, None, 5, 5] and sum(r.n_tokens for r in back) == back[-1].start + back[-1].n_tokens
