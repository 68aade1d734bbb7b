"""Tests for HTML block parsing, the CRF and main-text extraction. All pages are synthetic."""

import random
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from foliolake.llm.block_features import extract_block_features
from foliolake.llm.crf import LinearChainCRF, compute_marginals, fit_crf
from foliolake.llm.html_blocks import parse_page
from foliolake.llm.main_text import extract_main_text, fit_extractor
from tests.builders import make_df, values
from tests.llm.texts import generate_text

LABELLED_PAGE_SCHEMA = {"html": "string", "main_text": "string"}
HTML_FRAGMENTS = "<p> </p> <a href> <h1> </div> <svg> <nav> <![ <!-- &# x < >".split()


def make_labelled_page(rng):
    def render_section(tag, css_class, content):
        variants = [
            f"<{tag}>{content}</{tag}>",
            f'<div class="{css_class}">{content}</div>',
        ]
        return rng.choice(variants if tag == "article" else [*variants, ""])

    def render_paragraphs(texts):
        return "".join(f"<p>{text}</p>" for text in texts)

    title, *body = (
        generate_text(rng, rng.randint(3, 60)) for _ in range(rng.randint(2, 7))
    )
    boilerplate = [generate_text(rng, rng.randint(3, 60)) for _ in range(4)]
    links = "".join(
        f"<li><a href='/'>{generate_text(rng, 2, 'south')}</a>" for _ in range(4)
    )
    advert = render_section("aside", "advert", render_paragraphs(boilerplate[:1]))
    article = f"<h1>{title}</h1>{render_paragraphs(body[:2])}{advert}{render_paragraphs(body[2:])}"
    html = (
        render_section("nav", "menu", f"<ul>{links}</ul>")
        + render_section("article", "post", article)
        + render_section("aside", "comments", render_paragraphs(boilerplate[1:3]))
        + render_section("footer", "footer", boilerplate[3])
    )
    return html, "\n".join([title, *body])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    pages = [make_labelled_page(rng) for _ in range(150)]
    return fit_extractor(
        make_df(
            spark,
            LABELLED_PAGE_SCHEMA,
            [*pages, *pages[:9], (None, ""), ("<p>x", None)],
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> \n c&amp;d&nbsp;&#233;<br>e<p>f", ["ab c&d é e", "f"]),
        ("<div>a<p>b</p>c</div>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><style>p{}</style>a<script>x="</p>"</script>b<!-- <p>c -->',
            ["ab"],
        ),
        ("<ul><li>a<li>b</ul></div></p><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
        (
            "<p>1 < 2 &lt;b&gt; &amp;lt;<![odd[x]]><svg><text>no</text></svg>",
            ["1 < 2 <b> &lt;"],
        ),
        ('<head><meta charset="utf-8"><p>cut <a href="/x', ["cut"]),
        (None, []),
    ],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_one_feature_set_per_block(fragments):
    page = parse_page(" ".join(fragments))
    assert len(extract_block_features(page)) == len(page.blocks)


def test_crf_decoding_and_expectations_match_brute_force():
    rng = np.random.default_rng(2)
    transitions = rng.normal(size=(2, 2))
    sequences = [rng.normal(size=n) for n in (1, 6, 3)]
    marginals = []
    transition_counts = np.zeros((2, 2))
    for scores in sequences:
        paths = np.array(list(product([0, 1], repeat=len(scores))))
        padded = np.pad(paths, ((0, 0), (1, 1)))
        weights = np.exp(
            paths @ scores + transitions[padded[:, :-1], padded[:, 1:]].sum(axis=1)
        )
        weights /= weights.sum()
        marginals.extend(weights @ paths)
        np.add.at(transition_counts, (padded[:, :-1], padded[:, 1:]), weights[:, None])
        assert LinearChainCRF({}, transitions.tolist()).decode(scores) == list(
            paths[weights.argmax()]
        )

    actual = compute_marginals(
        np.concatenate(sequences), np.array([1, 6, 3]), transitions
    )
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_ambiguous_block_gets_label_of_adjacent_blocks():
    sequence = [
        [feature] for feature in "link vague link prose vague prose link".split()
    ]
    labels = [False, False, False, True, True, True, False]
    model = fit_crf([sequence] * 20, [labels] * 20)
    assert model.decode(map(model.score, sequence)) == labels


def test_extracts_exact_article_text_from_unseen_pages(spark, model):
    rng = random.Random(2)
    pages_df = make_df(
        spark, LABELLED_PAGE_SCHEMA, [make_labelled_page(rng) for _ in range(100)]
    )
    assert extract_main_text(pages_df, model).filter("text = main_text").count() >= 98


def test_preserves_rows_and_blocks_for_edge_case_and_duplicate_pages(spark, model):
    lines = [f"Line {i} of a very long article" for i in range(5000)]
    long_html = f"<article>{'<div>' * 5000}<p>{'<p>'.join(lines)}"
    pages = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home", ""),
        (long_html, "\n".join(lines)),
    ] * 2
    pages_df = make_df(spark, LABELLED_PAGE_SCHEMA, pages).withColumn("text", lit(1))
    result_df = extract_main_text(pages_df, model)
    assert values(result_df, "text", "main_text") == sorted(
        (text, text) for _, text in pages
    )
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
    assert set(
        values(extract_main_text(pages_df, fit_extractor(pages_df.limit(0))), "text")
    ) == {""}


@pytest.mark.parametrize(
    "embedded",
    [
        "<video src=a.mp4>No player",
        "<select><option>One<option>Two",
        "<object><div>No plug-in</div>Get one",
        "<svg><path d=M0><text>Logo",
        "<canvas><div>Never closed</canvas>",
    ],
)
def test_unclosed_embedded_element_is_closed_with_its_parent(embedded):
    page = parse_page(f"<div>Before{embedded}</div>After<p>The story.</p>")
    assert [block.text for block in page.blocks] == ["Before", "After", "The story."]


def test_character_references_of_any_length_are_decoded():
    page = parse_page(f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#128512;")
    assert page.blocks[0].text == "A \N{REPLACEMENT CHARACTER} 😀"


@pytest.mark.parametrize(
    "html",
    [
        f"<title>{'t ' * 250_000}</title>{'<p>xy z' * 50_000}",
        f"<p>Related {'1' * 200_000}_ x",
    ],
    ids=["title", "label"],
)
def test_long_title_or_label_does_not_take_quadratic_time(html):
    start_time = time.process_time()
    assert len(extract_block_features(parse_page(html))) == html.count("<p>")
    assert time.process_time() - start_time < 5
