"""Tests for main text extraction from HTML. The inline pages are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from cityhum.llm import queries
from cityhum.llm.decision_tree import fit_tree, predict
from cityhum.llm.html_blocks import FEATURES, describe_blocks
from cityhum.llm.html_examples import generate_example_pages
from cityhum.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    main_texts,
    train_block_classifier,
)
from tests.llm.support import table
from tests.support import get_physical_plan, collect_sorted_rows

FIRST_PARAGRAPH = "The council met on Tuesday and agreed, after a long debate, to close the old bridge to heavy traffic."
SECOND_PARAGRAPH = "Residents had asked for this for years, because the noise at night kept many of them awake."
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">News</a><li><a href="/b">Contact us</a></ul>'
COMMENT = "I have lived next to that bridge for twenty years and I can only say that it was about time."
ARTICLE_HTML = f"<h1>Bridge closes</h1><p>{FIRST_PARAGRAPH}<p>Why?</p><h2>Reactions</h2><p>{SECOND_PARAGRAPH}</p>"
EXPECTED = (
    f"Bridge closes\n\n{FIRST_PARAGRAPH}\n\nWhy?\n\nReactions\n\n{SECOND_PARAGRAPH}"
)
LAYOUTS = {
    "tags": f"""<body><header><h1>The Gazette</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}
        <section id="comments"><article><p>{COMMENT * 9}</p></article></section></article>
        <aside><p>{COMMENT}</p></aside></main><form><p>Get our letter.</p></form><footer>All ours.</footer>""",
    "names": f"""<body class="has-sidebar"><div id="cookieBanner"><p>We use cookies on this site.</p></div>
        <div class="wrap content-sidebar"><div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy now, pay later.</div></div>
        <div class="sidebar"><p>About us.</p></div></div><div class="footer">All ours.</div>""",
    "bare": f"""<div><div>{LINKS}</div><div>We use cookies on this site.</div><div>{ARTICLE_HTML}{LINKS}</div>
        <div><h3>Replies</h3><div><a href="/u">Ann</a><p>{COMMENT * 3}</p></div></div><div>All ours.</div></div>""",
    "form": f"<body><form><div>{LINKS}</div><div>{ARTICLE_HTML}</div></form>",
    "table": f"<table><tr><td>{LINKS}<p>Our sponsor says hello.</p><td>{ARTICLE_HTML}<tr><td>All ours.</table>",
    "plain": ARTICLE_HTML,
    "flat": f"<div>We use cookies.</div>{LINKS}{ARTICLE_HTML}<h3>Read on</h3>{LINKS}<div>All ours, since 1990</div>",
    "divided": f"""<div class="q1">{LINKS}</div><div class="q2"><h1>Bridge closes</h1>
        <div class="q3"><p>{FIRST_PARAGRAPH}<p>Why?</div><div class="q3"><h2>Reactions</h2><p>{SECOND_PARAGRAPH}</div></div>
        <div class="q4"><div><b>Ann</b><p>{COMMENT * 2}</div><div><b>Bo</b><p>{COMMENT}</div></div><p>All ours.""",
    "misnamed sections": f"""<nav>{LINKS}</nav><article><h1>Bridge closes</h1>
        <div id="side-effects"><p>{FIRST_PARAGRAPH}<p>Why?</div><section id="discussion"><h2>Reactions</h2><p>{SECOND_PARAGRAPH}</section>
        <div class="share">Tell a friend{LINKS}</div>""",
    "state names": f"""<article class="post category-search tag-comments">
        {ARTICLE_HTML.replace("h1>", "h2>")}</article>{LINKS}""",
    "misnamed body": ARTICLE_HTML.replace(
        "</h1>", '</h1><div class="entry-content has-share-buttons">'
    )
    + f"</div>{LINKS}",
    "flat comments": f"{LINKS}{ARTICLE_HTML}<h3>3 Comments</h3><p>{COMMENT}</p><p>Copyright 2026 The Gazette.</p>",
    "flat imprint": f"{ARTICLE_HTML}<p>© 2026 The Gazette. All rights reserved.</p>",
    "boxed": f"""<div>{LINKS}</div><div><h1>Bridge closes</h1><div>{FIRST_PARAGRAPH}</div><div>Why?</div><h2>Reactions</h2>
        <div>{SECOND_PARAGRAPH}</div></div><div><h3>About</h3><div>{COMMENT}</div></div>""",
}


@pytest.fixture(scope="module")
def tree():
    return fit_block_classifier(generate_example_pages())


def extract(tree, *pages: str) -> list[str]:
    return main_texts(pa.array(pages), tree).field("text").to_pylist()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article_from_each_layout(tree, layout):
    assert extract(tree, LAYOUTS[layout]) == [EXPECTED]


def test_uses_word_count_and_neighbour_link_density_without_semantic_markup(tree):
    def make_link(text: str) -> str:
        return f'<a href="/">{text}</a>'

    teaser = "It was about time."
    citation = "Read the minutes of the meeting."
    menu = [
        make_link("Home"),
        make_link("News"),
        teaser,
        make_link(citation),
        make_link("Sport"),
    ]
    page = "<p>".join(
        [
            "",
            *menu,
            FIRST_PARAGRAPH,
            teaser,
            SECOND_PARAGRAPH,
            make_link(citation),
            COMMENT,
            "More",
            *menu,
        ]
    )
    assert extract(tree, page) == [
        "\n\n".join([FIRST_PARAGRAPH, teaser, SECOND_PARAGRAPH, citation, COMMENT])
    ]
    for citation_html in (
        make_link(citation),
        f"{make_link(citation[:-1])}.",
        citation.replace("the", make_link("the")),
    ):
        assert extract(
            tree,
            f"<article><p>{FIRST_PARAGRAPH}<p>{citation_html}<p>{SECOND_PARAGRAPH}",
        ) == [f"{FIRST_PARAGRAPH}\n\n{citation}\n\n{SECOND_PARAGRAPH}"]

    features = np.vstack(
        [describe_blocks(html)[1] for html, _ in generate_example_pages(200)]
    )
    for masked_names in (
        ["words"],
        [
            name
            for name in FEATURES
            if re.match("(previous|next|.*neighbour)_link", name)
        ],
    ):
        masked_features = features * [name not in masked_names for name in FEATURES]
        assert (predict(tree, masked_features) != predict(tree, features)).sum() >= 30


def test_exact_match_rate_on_held_out_example_pages(tree):
    pages, expected_texts = zip(*generate_example_pages(900)[600:])
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(extract(tree, *pages), expected_texts)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;p&gt; &amp;amp;",
            ["a & b é😀 <p> &amp;"],
        ),
        pytest.param(
            f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65; &#x{'f' * 5_000};",
            ["\ufffd A \ufffd"],
            id="huge",
        ),
        ("<p> one\n\ttwo<br>three <b>fo</b>ur </p>", ["one two three four"]),
        (
            '<script>var t="</p><p>no";</script><STYLE>p{}</STYLE><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        ('<p title="a > b">1 < 2</p>', ["1 < 2"]),
        ('<div hidden>no</div><p>a<span style="display: none">no</span>b</p>', ["ab"]),
        ("</div></p>a<div>b</span>c</div>d<script>never closed", ["a", "bc", "d"]),
        ("<svg/>a<button>no</button><p>cut off <a href=", ["a", "cut off"]),
    ],
)
def test_parses_markup_like_a_browser(page, blocks):
    assert describe_blocks(page)[0] == blocks


def test_extracts_headline_only_article(tree):
    page = '<nav><a href="/">Home</a></nav><div class="ad">Buy now.</div><article><h1>Short news</h1></article>'
    assert extract(tree, page) == ["Short news"]


def test_selects_first_container_on_tie(tree):
    containers = (
        f"<div><p>{FIRST_PARAGRAPH} {word}<p>{SECOND_PARAGRAPH}</div>"
        for word in ("One.", "Two.")
    )
    assert extract(tree, "".join(containers)) == [
        f"{FIRST_PARAGRAPH} One.\n\n{SECOND_PARAGRAPH}"
    ]


def test_block_features_include_neighbour_word_count_and_link_density():
    _, features = describe_blocks(
        '<p><a href="/">ab</a> cd<p>one two three<p><a href="/">x</a>'
    )
    assert dict(zip(FEATURES[:6], features[1])) == {
        "words": 3,
        "link_density": 0,
        "previous_words": 2,
        "previous_link_density": 0.5,
        "next_words": 1,
        "next_link_density": 1,
    }


def test_long_and_deeply_nested_pages_are_not_truncated(tree):
    long_text, nested_text = extract(
        tree,
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
        f"<article>{'<div>' * 20_000}{FIRST_PARAGRAPH}",
    )
    assert (long_text, nested_text) == (
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
    )


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 6) & (features[:, 2] < 4)
    assert (
        predict(fit_tree(features[:400], labels[:400], 3, 1), features[400:])
        == labels[400:]
    ).all()


def test_block_classifier_trains_on_custom_labelled_data(spark):
    rows = [
        (f"<nav>wanted {i}</nav><article>{FIRST_PARAGRAPH}</article>", f"wanted {i}")
        for i in range(20)
    ]
    training_df = table(
        spark, [*rows, (None, None)], html=pa.string(), text=pa.string()
    )
    assert extract(
        train_block_classifier(training_df),
        f"<nav>this one</nav><article>{SECOND_PARAGRAPH}</article>",
    ) == ["this one"]
    assert train_block_classifier(training_df.limit(0)) is True


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, tree):
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        (2, ARTICLE_HTML, "old"),
        (2, ARTICLE_HTML, "old"),
        (3, "<p>é😀</p>", None),
    ]
    pages_df = table(spark, rows, row=pa.int64(), html=pa.string(), TEXT=pa.string())
    extracted_df = extract_main_text(pages_df, tree)
    assert extracted_df.columns == ["row", "html", "text", "n_chars"]
    article_row = (2, EXPECTED, len(EXPECTED))
    assert collect_sorted_rows(extracted_df, "row", "text", "n_chars") == [
        (None, "", 0),
        (1, "", 0),
        article_row,
        article_row,
        (3, "é😀", 2),
    ]
    assert extract_main_text(pages_df.limit(0), tree).count() == 0


def test_extracts_sample_articles_without_a_shuffle(spark, sample_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    result_df = queries.page_texts(spark, sample_dir)
    pages = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (page_id, extract_expected_text(page)) for page_id, page in pages
    ]
    assert "Exchange" not in get_physical_plan(result_df)
