"""Texts and pages with very many parts, and pages that leave out tags.  All contents are made up for the tests."""

import itertools
import random
import time

import pytest

from wordlake.llm.main_text import main_text, source_side
from wordlake.llm.secrets import find_secrets


def test_a_text_with_very_many_secrets(spark):
    text = "".join(f"token=abcdefgh{k:06d} é " for k in range(30_000))
    start = time.monotonic()
    spans = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert time.monotonic() - start < 60
    own = [s for s in spans if s["kind"] == "assign"]
    assert len(own) == 30_000 and all(text[s["start"] : s["end"]] == s["value"] for s in own[::997])
    assert own[-1]["value"] == "token=abcdefgh029999"


def test_a_page_with_very_many_blocks():
    article = "word " * 30
    page = "".join(f"<div><p>{article}</p></div><div class=nav><a>link {k}</a></div>" for k in range(10_000))
    start = time.monotonic()
    assert main_text(page) == " ".join([article.strip()] * 10_000)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("page", [
    "<p>Hello there.</p>",
    "<title>Name</title><p>Hello there.",
    "<head><title>Name</title><meta charset=utf-8><p>Hello there.</p>",
    "<head><title>Name</title></head><body><button>Send<div>Hello there.</div>",
])
def test_short_articles_and_omitted_tags(page):
    assert main_text(page).endswith("Hello there.") and "Name" not in main_text(page)


def test_cut_is_the_cheapest():
    rng = random.Random(1)
    for _ in range(100):
        n = rng.randint(1, 7)
        worth = [rng.choice([-3, -1, -0.5, 0, 0.5, 1, 3]) for _ in range(n)]
        links = [(a, b, rng.choice([0.1, 0.6, 2])) for a in range(n) for b in range(a) if rng.random() < 0.4]

        def cost(kept):
            apart = sum(w for a, b, w in links if kept[a] != kept[b])
            return apart + sum(abs(w) for w, k in zip(worth, kept) if (w > 0) != bool(k) and w)

        assert cost(source_side(worth, links)) == pytest.approx(min(map(cost, itertools.product([0, 1], repeat=n))))
