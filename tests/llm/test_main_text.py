"""Test the block labeller on held-out pages. The hand-written pages are fictitious."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from crawlmill.llm import lstm
from crawlmill.llm.html_blocks import leaf_blocks
from crawlmill.llm.main_text import (
    extract_main_text,
    predict_main_texts,
    train_labeller,
)
from crawlmill.llm.practice_pages import SyntheticPage
from crawlmill.llm.queries import page_texts
from tests.llm.corpus import make_pages_df, generate_text, read_stored_rows
from tests.support import assert_rows_equal, sample_tables_dir

ARTICLE_TEXTS = [
    "Harbour bridge reopens",
    "The harbour bridge reopened on Monday after eight months of repairs & a long winter.",
    "Engineers replaced all of its bearings, and the council says that the work stayed on budget.",
    "Yes.",
    "Cyclists get a lane of their own, which the city hopes will take traffic off the ring road.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_TEXTS[0]}</h1>" + "".join(
    f"<p>{html.escape(text)}</p>" for text in ARTICLE_TEXTS[1:]
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a><li><a href=/s>Sport</a></ul>"
COMMENT_HTML = "<p>I drove over it this morning and, to be honest, I cannot see any difference.</p>"

LAYOUTS = [
    f"""<header><h1>The Courier</h1><nav>{NAV_LINKS_HTML}</nav></header><div id="cookieBanner">This site
    stores cookies.</div><main><article>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside><footer>Filed under roads
    </footer></article><section id=comments><article>{COMMENT_HTML}</article></section></main>
    <form><label>Your name</label><button>Send</button></form><footer>{COMMENT_HTML}</footer>""",
    f"""<body class="has-sidebar"><form id=page><div class="top-menu">{NAV_LINKS_HTML}</div><div class="post
    category-social">{ARTICLE_HTML}<div class="ad-slot">{COMMENT_HTML}</div></div><div class=sidebar>{COMMENT_HTML}
    </div><ol class=comment-list><li>{COMMENT_HTML}</ol><div role=contentinfo>Imprint</div></form>""",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© The Courier</div>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(make_pages_df(spark, []))


def test_extracts_exact_article_text_from_every_sample_page(spark):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    sample_dir = sample_tables_dir("sf0.1")
    rows = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (*page, extract_article(markup), len(extract_article(markup)))
        for *page, markup in rows
    ]
    assert_rows_equal(page_texts(spark, sample_dir), expected)


def test_extracts_article_with_semantic_tags_class_names_or_neither(labeller):
    assert predict_main_texts(LAYOUTS, labeller) == ["\n".join(ARTICLE_TEXTS)] * len(
        LAYOUTS
    )


def test_accuracy_per_style_on_held_out_synthetic_pages(labeller):
    held_out = [SyntheticPage(number) for number in range(10_000, 10_600)]
    texts = predict_main_texts([page.html for page in held_out], labeller)
    exact_matches = (
        page for page, text in zip(held_out, texts) if text == "\n".join(page.main)
    )
    matches_by_style = Counter(page.style for page in exact_matches)
    assert (
        min(matches_by_style[style] for style in ("semantic", "named", "bare"))
        > 0.85 * 200
    )


def test_edge_case_pages(spark, labeller):
    paragraphs = [generate_text(n, 12) + "." for n in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        (" \n", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><script>1", ""),
    ]
    cases += [(LAYOUTS[0], "\n".join(ARTICLE_TEXTS))] * 2
    cases += [(f"<article><p>{'<p>'.join(paragraphs)}", "\n".join(paragraphs))]
    cases += [("<div>" * 5000 + f"<article>{ARTICLE_HTML}<p", "\n".join(ARTICLE_TEXTS))]
    pages_df = make_pages_df(
        spark, [(None, None, markup) for markup, _ in cases]
    ).selectExpr("*", "1 AS text")
    result_df = extract_main_text(pages_df, labeller)
    assert_rows_equal(
        result_df.select("label", "text"), [("clash", text) for _, text in cases]
    )
    assert_rows_equal(extract_main_text(pages_df.limit(0), labeller), [])


def test_leaf_blocks_decode_entities_collapse_whitespace_and_skip_hidden_content():
    markup = """<title>no</title><style>p{}</style><script>"</p>"</script><!-- no --><![if no]>
        <p> a&amp;lt;b <b>in</b>line&nbsp;&#233;<br>on </i><p hidden>no<div>x<hr>y</div>
        <table><tr><td>1<td style="display: none">no<tr><td>2</table>
        <svg><text>no</text></svg>3 < 4"""
    texts = [block.text for block in leaf_blocks(markup)]
    assert texts == ["a&lt;b inline é on", "x", "y", "1", "2", "3 < 4"]


def test_fuzzed_markup_yields_valid_blocks():
    parts = "<p> </p> <div </div> <li> <td> <tr> <a> </a> <b> </b> <h1> <br/>".split()
    parts += ["<svg/>", "<!--", "-->", "<![", "<?", "<", ">", "&", "&#" + "9" * 5000]
    parts += [" class=ad ", "<title>", " ", "x", "\0"]
    rng = np.random.default_rng(10)
    for _ in range(3000):
        for block in leaf_blocks(
            "".join(parts[n] for n in rng.integers(len(parts), size=25))
        ):
            assert block.text == " ".join(block.text.split()) != ""
            assert 0 < block.parent_share <= 1


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    weights = {
        name: 8 * w.astype(float) for name, w in lstm.init_weights(4, 3, rng).items()
    }
    features = rng.normal(size=(9, 4))
    lengths = np.array([3, 0, 5, 1])
    labels = np.array([1, 0, lstm.UNLABELLED, 0, 1, 1, 0, 1, 0])

    def compute_loss(name, delta):
        scores = lstm.logits(
            {**weights, name: weights[name] + delta}, features, lengths
        )
        return (np.logaddexp(0, scores) - labels * scores)[
            labels != lstm.UNLABELLED
        ].mean()

    for name, gradient in lstm.compute_gradients(
        weights, features, lengths, labels
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        expected = (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2
        assert (gradient * perturbation).sum() == pytest.approx(expected, rel=1e-5)


def test_lstm_learns_bidirectional_long_range_dependencies():
    rng = np.random.default_rng(9)

    def make_example():
        start, stop = np.sort(rng.choice(30, 2, replace=False))
        features = np.zeros((30, 1), np.float32)
        features[[start, stop]] = 1
        return features, ((np.arange(30) > start) & (np.arange(30) < stop)).astype(
            np.int8
        )

    weights = lstm.fit([make_example() for _ in range(480)], epochs=15)
    features, labels = map(np.concatenate, zip(*(make_example() for _ in range(50))))
    assert (
        (lstm.logits(weights, features, np.full(50, 30)) > 0) == labels
    ).mean() > 0.98
