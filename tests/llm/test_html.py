"""Tests for HTML parsing and main text extraction. All pages are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.html.dom import parse
from reelmart.llm.html.extraction import (
    extract_main_text,
    label_by_markup,
    main_texts,
    train_extractor,
)
from reelmart.llm.html.layouts import render_synthetic_page
from reelmart.llm.html.tree_model import TreeModel, TreeBatch
from reelmart.llm.queries import page_texts, read_table
from tests.comparison import fetch
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    random_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
A, B, C, REMARK = (
    random_text(seed, num_words) + "."
    for seed, num_words in enumerate([60, 35, 8, 150])
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">News</a><li><a href="/b">About us</a></ul>'
SITES = {
    "semantic": f"""<header><h1>The Site</h1><nav>{MENU}</nav></header><main><article><header><h1>Title</h1></header>
        <p>{A}<aside><p>{random_text(9, 30)}.</aside><h2>Part</h2><p>{B}<ul><li>{C}</ul><footer>Filed under x</footer>
        <section id="comments"><article><p>{REMARK}</article></section></article></main><footer>Site</footer>""",
    "classes": f"""<div id="cookieNotice"><p>{random_text(8, 40)}.</p></div><div class="top-menu">{MENU}</div>
        <div class="wrap has-sidebar"><div class="post"><h1>Title</h1><p>{A}</p>
        <div class="ad-slot">{random_text(7, 25)}.</div><h2>Part</h2><p>{B}</p><p>{C}</p></div>
        <div class="sidebar"><p>{random_text(6, 70)}.</p></div>
        <div class="comment-list"><div class="comment-content"><p>{REMARK}</p></div></div></div>
        <form><label>Your address</label><input></form><div id="foot">All rights reserved.</div>""",
    "table": f"""<table><tr><td>{MENU}</td><td><h1>Title</h1><p>{A}<h2>Part</h2><p>{B}<p>{C}</td></tr>
        <tr><td colspan=2><a href="/i">Imprint</a> | <a href="/c">Contact</a></td></tr></table>""",
    "unmarked": f"""<div>{MENU}</div><div><div><h1>Title</h1><div>{A}</div><h2>Part</h2><div>{B}</div><div>{C}</div>
        </div></div><div>Made by us</div>""",
    "comments as articles": f"""<main><article><h1>Title</h1><p>{A}<h2>Part</h2><p>{B}<p>{C}</article>
        <section><h2>Replies</h2>{2 * f"<article><header>Kim</header><p>{random_text(4, 30)}.</article>"}</section></main>""",
    "wrapped paragraphs": f"""<nav>{MENU}</nav><article class="tag-social"><header><h1>Title</h1></header>
        {"".join(f"<section><div><p>{line}</p></div></section>" for line in (A, "Part", B, C))}</article>""",
    "bare": f"<h1>Title</h1><p>{A}</p><h2>Part</h2><p>{B}</p><p>{C}</p>",
    "flat": f"<nav>{MENU}</nav><h1>Title</h1><p>{A}</p><h2>Part</h2><p>{B}</p><p>{C}</p><footer>{random_text(5, 9)}</footer>",
}


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_extractor(label_by_markup(read_table(spark, medium_dir, "pages")))


def blocks(html: str) -> list[str]:
    return [node.text for node in parse(html) if node.text]


def test_sum_product_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 1, 1, 0, 4, 0]
    page = {
        "parents": parents,
        "depths": [0, 1, 2, 2, 1, 2, 1],
        "features": [[node] for node in range(7)],
    }
    model = TreeModel(rng.standard_normal((7, 3)), rng.standard_normal((3, 3)))
    node_totals = np.zeros((7, 3))
    pair_totals = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[1:]], states[1:]
        weight = np.exp(
            model.weights[range(7), states].sum() + model.transitions[edge_states].sum()
        )
        node_totals[range(7), states] += weight
        np.add.at(pair_totals, edge_states, weight)
    marginals, pair_counts = model.marginals(TreeBatch([page, page]))
    assert marginals == pytest.approx(
        np.vstack([node_totals, node_totals]) / node_totals[0].sum()
    )
    assert pair_counts == pytest.approx(2 * pair_totals / node_totals[0].sum())


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d</p><p> &lt;e&gt; &amp;amp; &#233;&nbsp;",
            ["a bc d", "<e> &amp; é"],
        ),
        (
            '<title>t</title><script>s="</p><p>x"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ("<p><b>a<br><p>b<div>c</div>d", ["a", "b", "c", "d"]),
        (
            '<p hidden>x<p>a<span style="display: none">y</span>b<button>z</button>',
            ["ab"],
        ),
        ('<a title="1 > 0">a</a> < b</i><![if x]><svg><p>y</svg>', ["a < b"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["references", "code", "unclosed", "hidden", "stray", "deep"],
)
def test_parses_html_into_text_blocks(html, expected):
    assert blocks(html) == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <h1> <svg> </svg> </b> <b> <div/> <![ <!-- < > & x".split()
        )
    )
)
def test_parses_arbitrary_markup_into_valid_tree(fragments):
    nodes = parse("".join(fragments))
    assert all(node.depth == nodes[node.parent].depth + 1 for node in nodes[1:])


def test_page_texts_returns_article_text(spark, medium_dir):
    expected = Counter()
    for page_id, url, html in fetch(medium_dir, "SELECT page_id, url, html FROM pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_row_counts(page_texts(spark, medium_dir)) == expected


@pytest.mark.parametrize("site", SITES)
def test_extracts_main_text_from_unseen_site_layouts(model, site):
    assert main_texts([SITES[site].encode()], model) == [f"Title\n{A}\nPart\n{B}\n{C}"]


def test_precision_and_recall_on_held_out_texts_and_layouts(model, small_dir):
    texts = [text for (text,) in fetch(small_dir, "SELECT text FROM documents")]
    extracted = main_texts(
        [
            render_synthetic_page(text, -seed).encode()
            for seed, text in enumerate(texts)
        ],
        model,
    )
    expected_words, actual_words = (
        Counter(
            (page, word) for page, text in enumerate(corpus) for word in text.split()
        )
        for corpus in (texts, extracted)
    )
    assert (expected_words & actual_words).total() >= 0.98 * max(
        expected_words.total(), actual_words.total()
    )


def test_handles_edge_case_pages(spark, model):
    paragraphs = [random_text(seed, 30) for seed in range(3000)]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        (None, "u", A),
        (None, "u", A),
    ]
    rows += [
        (4, "u", f"<article><p>{'<p>'.join(paragraphs)}"),
        (5, "u", "<article><p>Hi</p></article>"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)), model
    ).select("page_id", "text")
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, A),
        (None, A),
        (4, "\n".join(paragraphs)),
        (5, "Hi"),
    ]
    assert collect_row_counts(result_df) == Counter(expected)


def test_trains_on_synthetic_layouts_without_labelled_pages(spark):
    empty_df = create_df(spark, [], PAGE_SCHEMA)
    model = train_extractor(label_by_markup(empty_df))
    assert extract_main_text(empty_df, model).count() == 0
    assert main_texts([SITES["semantic"].encode()], model) == [
        f"Title\n{A}\nPart\n{B}\n{C}"
    ]
