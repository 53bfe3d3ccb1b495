"""Tests for HTML parsing, tree model marginals and main-text extraction on held-out pages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tallyhouse.llm.page_tree import parse_page
from tallyhouse.llm.tree_model import TreeModel, Trees
from tallyhouse.operators.frames import create_small_df
from tests.llm import corpus

LABELLED_SCHEMA = "html string, content array<string>"


def made_up_page(seed: int) -> tuple[str, list[str]]:
    """Return a synthetic HTML page and the text blocks of its article."""
    rng = Random(seed)

    def generate_line(max_words: int) -> str:
        return " ".join(corpus.generate_text(rng, rng.randint(2, max_words)).split())

    title, *paragraphs = [
        generate_line(8),
        *(generate_line(rng.choice([4, 90])) for _ in range(5)),
    ]
    boilerplate = [
        f"<nav><a href='/'>{generate_line(2)}</a> <a href='/'>{generate_line(2)}</a></nav>",
        f"<header>{generate_line(6)}</header>",
        f"<div class='cookie-banner'>{generate_line(40)}</div>",
        f"<aside><p>{generate_line(80)}</aside>",
        f"<form><p>{generate_line(9)}</p><button>{generate_line(2)}</button></form>",
        f"<section id='comments'><article><p>{generate_line(150)}</p></article></section>",
        f"<footer>{generate_line(20)}</footer>",
        f"<div><a href='/'>{generate_line(5)}</a></div>",
    ]
    rng.shuffle(boilerplate)
    article_body = [f"<p>{text}</p>" for text in paragraphs]
    article_body.insert(
        rng.randint(0, 5), f"<div class='ad-slot'>{generate_line(30)}</div>"
    )
    article = f"<article><h1>{title}</h1>{''.join(article_body)}</article>"
    return f"<body>{''.join(boilerplate[:3])}{article}{''.join(boilerplate[4:])}", [
        title,
        *paragraphs,
    ]


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    rows = [*map(made_up_page, range(120)), (None, []), ("<p>unlabelled", None)]
    return train_extractor(create_small_df(spark, rows, LABELLED_SCHEMA))


def extract_page_texts(spark, model: TreeModel, pages: list[str | None]) -> list[str]:
    pages_df = corpus.with_colliding_columns(
        create_small_df(spark, enumerate(pages), "page_id long, html string")
    )
    result_df = extract_main_text(pages_df, model)
    corpus.assert_colliding_columns_preserved(result_df)
    return [text for _, text in sorted(result_df.select("page_id", "text").collect())]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p><b>one<br><p>two\n  <i>th</i>ree</p>", ["one", "two three"]),
        ("a &amp;amp; b &lt;p&gt; &#233;&#xE9;&nbsp;c &am", ["a &amp; b <p> éé c &am"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<P title='a > b'>1 < 2</P></div><ul><li>x<li>y</ul>", ["1 < 2", "x", "y"]),
        ("<div hidden><p>no</p></div><p style='display: none'>no<p>yes", ["yes"]),
        ("<svg><path d='m'/><text>no</text></svg>yes<script>never closed", ["yes"]),
        ("&#" + "1" * 5000 + "; <a href='", ["�"]),
    ],
)
def test_parses_blocks_from_malformed_and_escaped_html(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 4, 5, 7, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    features = rng.integers(0, 3, (9, 2))
    weights = rng.normal(size=(4, 3))
    labellings = np.array(list(product((0, 1), repeat=9)))
    parent_labels = labellings[:, parents] * (depths > 0)
    parent_weights, pair_weights = weights[2:, features[:, 0]]
    unary_weights = weights[0, features[:, 0]] + weights[1, features[:, 1]]
    potentials = np.exp(
        labellings @ unary_weights
        + parent_labels @ parent_weights
        + (parent_labels * labellings) @ pair_weights
    )
    node_marginals, edge_marginals = TreeModel(weights).marginals(
        Trees(parents, depths, features)
    )
    assert node_marginals == pytest.approx(potentials @ labellings / potentials.sum())
    assert edge_marginals == pytest.approx(
        potentials @ (parent_labels * labellings) / potentials.sum()
    )


def test_extracts_articles_from_held_out_pages(spark, model):
    pages, articles = zip(*map(made_up_page, range(1000, 1100)))
    actual = extract_page_texts(spark, model, list(pages))
    assert sum(text == " ".join(blocks) for text, blocks in zip(actual, articles)) >= 98


def test_edge_case_pages(spark, model):
    long_html = "<p>many words in a row</p>" * 20_000
    nested_html = "<div>" * 3_000
    pages = [
        None,
        "",
        "<p",
        "<nav><a href='/'>menu</a></nav>",
        f"<article>{long_html}</article>",
        nested_html,
    ]
    actual = extract_page_texts(spark, model, [*pages, pages[4]])
    full_text = " ".join(["many words in a row"] * 20_000)
    assert actual == ["", "", "", "", full_text, "", full_text]


def test_label_by_markup_labels_only_pages_with_an_article(spark):
    pages = [made_up_page(7), ("<div>no article</div>", []), (None, [])]
    labelled_df = label_by_markup(
        create_small_df(spark, pages, LABELLED_SCHEMA).drop("content")
    )
    assert labelled_df.collect() == pages[:1]


def test_extraction_and_training_handle_empty_input(spark, model):
    empty_df = create_small_df(spark, [], LABELLED_SCHEMA)
    assert extract_main_text(empty_df, model).collect() == []
    assert extract_page_texts(
        spark, train_extractor(empty_df), [made_up_page(0)[0]]
    ) == [""]
