"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import html
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from rotorwatch.llm import queries
from rotorwatch.llm.html_extraction import TreeModel, extract_main_text
from rotorwatch.llm.html_starter import generate_synthetic_pages, starter_tree_model
from rotorwatch.llm.html_tree import KINDS, parse_pages
from rotorwatch.sources.tables import create_small_dataframe
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

FIRST, SECOND, OTHER = (f"{prose(seed, 25)}, {prose(-seed, 20)}." for seed in (1, 2, 3))
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in prose(4, 6).split())
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p>"
COMMENTS_HTML = (
    f'<article class="comment"><div class="content"><p>{OTHER}</p></div></article>' * 40
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><main><article>{ARTICLE_HTML}</article><aside><p>{OTHER}</aside></main>",
    "classes": f'<div id="topNav"><ul>{LINKS}</ul></div><div class="post">{ARTICLE_HTML}</div><div class=footer>{OTHER}</div>',
    "bare": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>&copy; 2020 Someone. All rights reserved.</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>We use cookies.</table>",
    "many comments": f'<article>{ARTICLE_HTML}</article><section id="comments">{COMMENTS_HTML}</section>',
    "misleading name": f'<article class="has-comments">{ARTICLE_HTML}</article><div class="replies">{COMMENTS_HTML}</div>',
    "comments inside": f'<article>{ARTICLE_HTML}<div class="comments">{COMMENTS_HTML}</div></article>',
    "advert inside": f'<article><h1>The title</h1><p>{FIRST}<div class="ad">{OTHER}</div><p>{SECOND}</article>',
    "form inside": f"<article>{ARTICLE_HTML}<form><p>{OTHER}</p><input><button>Go</button></form></article>",
    "wrapped": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</div></div></form>',
    "hidden": f'<main>{ARTICLE_HTML}<p style="display: none">{OTHER}</p><svg/><noscript>{OTHER}</noscript></main>',
    "own header": f"<article><header><h1>The title</h1></header><p>{FIRST}<p>{SECOND}</article>",
    "unnamed box": f"<main><article>{ARTICLE_HTML}</article><section><h3>Replies</h3><p>{OTHER}</p></section></main>",
    "only divs": f"<div><ul>{LINKS}</ul></div><div><div>The title</div><div>{FIRST}</div><div>{SECOND}</div></div>",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return starter_tree_model(spark)


def test_message_passing_matches_brute_force_marginals():
    pages = parse_pages(["<div><p>a</p>b<ul><li><a>c</a></ul></div>", "<p>d"])
    rng = np.random.default_rng(0)
    children = np.flatnonzero(pages.parent >= 0)
    model = TreeModel(
        rng.normal(size=pages.features.shape[1]) / 3,
        rng.normal(size=(len(KINDS), 2, 2)),
    )
    labellings = np.array(list(itertools.product((0, 1), repeat=len(pages.parent))))
    parent_labels = labellings[:, pages.parent[children]]
    child_labels = labellings[:, children]
    edge_scores = model.edges[pages.kind[children], parent_labels, child_labels].sum(
        axis=1
    )
    weights = np.exp(labellings @ (pages.features @ model.weights) + edge_scores)
    node_marginals, edge_marginals = model.marginals(pages)
    assert node_marginals == pytest.approx(weights @ labellings / weights.sum())
    assert edge_marginals[children, 1, 0] == pytest.approx(
        weights @ (parent_labels > child_labels) / weights.sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert model.main_texts([LAYOUTS[layout]]) == [f"The title {FIRST} {SECOND}"]


def test_exact_match_rate_on_held_out_pages(spark, model):
    result = extract_main_text(
        generate_synthetic_pages(spark, 200, first=10**6), model
    ).collect()
    assert sum(row.text == row.main_text for row in result) >= 0.9 * len(result)


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        ("<title>x</title><script>'</p>'</script><!-- <p>y", ""),
        (
            f"<article><p>a<b>b</b>\n c<br>d &lt;&amp;amp;&#233; 1 < 2 {FIRST}",
            f"ab c d <&amp;é 1 < 2 {FIRST}",
        ),
        (f'<ARTICLE><P title="a>b">{FIRST}</P></span></div>', FIRST),
        (f"<article><p>{FIRST} &#{'9' * 5000};<a href='", f"{FIRST} \ufffd"),
        ("<article>" + "<div>" * 3000 + FIRST, FIRST),
        *[("<article>" + f"<p>{FIRST}" * 4000, " ".join([FIRST] * 4000))] * 2,
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, cases, "html STRING, text STRING")
    )
    result = extract_main_text(pages, model).collect()
    assert [row[:2] for row in result] == cases and preserves_conflicting_columns(
        result
    )
    assert extract_main_text(pages.limit(0), model).collect() == []


def test_job_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = {}
    for page in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = page["url"], text, len(text)
    assert {
        row.page_id: row[1:]
        for row in queries.page_texts(spark, sample_tables).collect()
    } == expected
