"""Test sum-product inference against brute-force enumeration, and main text extraction on held-out synthetic pages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillhouse.llm.dom import parse_page
from tillhouse.llm.main_text import Forest, extract_main_text, train_content_model

PAGE_SCHEMA = "page_id long, url string, html string"


def make_labelled_page(rng):
    """Generate an (HTML, main text) pair.

    Comment and sidebar text resembles the article, so only the enclosing elements distinguish them.
    """
    blocks = [
        generate_text(rng, 5),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 6))),
    ]

    def make_boilerplate(open_tag, close_tag):
        return (
            f"{open_tag}<p>{generate_text(rng, rng.randint(5, 60))}</p>{close_tag}"
            * (rng.random() < 0.6)
        )

    paragraphs = "".join(
        f"<p>{block}</p>{make_boilerplate('<div class=advert>', '</div>')}"
        for block in blocks[1:]
    )
    article_template = rng.choice(
        ["<article>{}</article>", "<div class=story>{}</div>"]
    )
    sections = [
        article_template.format(f"<h1>{blocks[0]}</h1>{paragraphs}"),
        make_boilerplate("<aside>", "</aside>"),
        make_boilerplate("<section id=comments>", "</section>"),
        make_boilerplate("<footer>", "</footer>"),
    ]
    return (
        f"<body><nav><a href=/>home</a></nav>{''.join(rng.sample(sections, 4))}</body>",
        "\n".join(blocks),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *(make_labelled_page(Random(seed)) for seed in range(100)),
        (None, ""),
        ("<p>unlabelled", None),
    ]
    return train_content_model(
        with_conflicting_columns(
            spark.createDataFrame(rows, "html string, main_text string")
        )
    )


def test_marginals_match_brute_force():
    forest = Forest([[-1, 0, 1, 1, 3, 0], [-1], [-1, 0, 0]])
    potentials = np.random.default_rng(0).normal(0, 2, (10, 2, 2))
    expected = np.zeros((10, 2, 2))
    children = np.flatnonzero(forest.parent >= 0)
    total_weight = 0
    for assignment in product((0, 1), repeat=len(children)):
        states = np.zeros(10, int)
        states[children] = assignment
        indices = children, states[forest.parent[children]], states[children]
        total_weight += (weight := np.exp(potentials[indices].sum()))
        expected[indices] += weight
    assert np.allclose(forest.marginals(potentials), expected / total_weight)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\tb<b>c</b>&amp;&#233;&lt;p&gt; <br>d<p>e", ["a bc&é<p> d", "e"]),
        (
            '<title>t</title><style>p{}</style><script>x="</p><p>no"</script><!-- <p>no -->yes',
            ["yes"],
        ),
        ("<div>a<div>b</div>c</span></p>d", ["a", "b", "c", "d"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e",
            ["a", "b", "c", "d", "e"],
        ),
        (
            '<div hidden><div>no</div>no</div>a<span style="display: none">no</span><button>no</button>b',
            ["ab"],
        ),
        ("<![if x]>a<![strange]> 1 < 2", ["a 1 < 2"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_extracts_article_from_held_out_pages(spark, model):
    pages = [make_labelled_page(Random(seed)) for seed in range(1000, 1060)]
    pages_df = spark.createDataFrame(
        [(page_id, "url", html) for page_id, (html, _) in enumerate(pages)], PAGE_SCHEMA
    )
    expected = [text.replace("\n", " ") for _, text in pages]
    assert [
        row.text for row in extract_main_text(pages_df, model).collect()
    ] == expected


def test_handles_edge_case_pages(spark, model):
    html_prefix = "<body><article><h1>a title</h1>"
    sentence = generate_text(Random(0), 30)
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", "<body><nav><a href=/>home</a></nav>", ""),
        (3, "u", "<div>" * 5000, ""),
        *[
            (
                4,
                "u",
                f"{html_prefix}<p>{sentence} \U0001f600",
                f"a title {sentence} \U0001f600",
            )
        ]
        * 2,
        (
            5,
            "u",
            html_prefix + f"<p>{sentence}" * 8000,
            " ".join(["a title", *[sentence] * 8000]),
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert [
        tuple(row) for row in extract_main_text(pages_df, model).collect()
    ] == expected


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert (
        extract_main_text(spark.createDataFrame([], PAGE_SCHEMA), model).collect() == []
    )
    untrained_model = train_content_model(
        spark.createDataFrame([], "html string, main_text string")
    )
    assert (
        extract_main_text(
            spark.createDataFrame([(1, "u", "<p>text")], PAGE_SCHEMA), untrained_model
        )
        .first()
        .text
        == ""
    )
