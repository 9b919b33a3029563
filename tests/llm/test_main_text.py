"""Main text extraction tests. All pages are synthetic."""

from math import exp, sqrt
from statistics import pvariance

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billsentry.llm.main_text import (
    classify_content_lines,
    extract_main_text,
    high_cluster,
    main_text,
    gaussian_smooth,
)
from tests.builders import row_multiset
from tests.llm.corpus import add_conflicting_columns
from tests.llm.pages import ARTICLE_WORD_PATTERN, PageBuilder

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning it had reached the mill. " * 5
)
LAST_PARAGRAPH = (
    "Nobody in the village could remember a spring as wet as this one. " * 4
)
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>No.</p><h2>Later</h2><p>{LAST_PARAGRAPH}</p><p>The end.</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{BODY_HTML}"
EXPECTED_TEXT = f"Flood {FIRST_PARAGRAPH}No. Later {LAST_PARAGRAPH}The end."
MENU_HTML = "<ul>" + '<li><a href="/x">Section</a></li>' * 6 + "</ul>"
COMMENT_TEXT = (
    "I think this is a remarkable story and I have much more to say about it. " * 3
)

LAYOUTS = {
    "semantic": f"""<head><title>Flood</title><style>p {{}}</style><script>x = "</p>"</script>
        </head><header>The Daily Post</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{COMMENT_TEXT * 9}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; Post</footer>""",
    "classes": f"""<div class="site-header">Post</div><div class="cookieNotice">{COMMENT_TEXT}</div>
        <div class="text">{ARTICLE_HTML}</div><div class="user_comments"><p>{COMMENT_TEXT * 9}</p></div>""",
    "anonymous": f"""<div><div>The Daily Post</div><div>{MENU_HTML}</div><div>We use cookies.</div>
        <div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>Buy boots today.</p></div></div>
        <div><div><b>Ann</b><p>{COMMENT_TEXT}</p></div></div><div>All rights reserved.</div></div>""",
    "long thread": f"<article>{ARTICLE_HTML}</article><div>{f'<p>{COMMENT_TEXT}</p>' * 20}</div>",
    "replies": f"<div>{ARTICLE_HTML}</div>"
    + f'<div><a href="/">Ann</a><p>{COMMENT_TEXT}</p></div>' * 3,
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Buy boots<tr><td>Imprint</table>",
    "flat": f"<body><div>The Daily Post</div>{MENU_HTML}{ARTICLE_HTML}<div>Imprint</div></body>",
    "headline apart": f"<div>{MENU_HTML}</div><div><h1>Flood</h1><div>{BODY_HTML}</div></div><div>Bye</div>",
    "sections": f"""<div>{MENU_HTML}</div><div><h1>Flood</h1><div class="part"><p>{FIRST_PARAGRAPH}<p>No.
        <h2>Later</h2><p>{LAST_PARAGRAPH}</div><div class="part"><p>The end.</div></div><div>Bye</div>""",
    "wrapped": f'<body class="has-sidebar"><form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>',
    "furniture within": f"""<article><header><h1>Flood</h1></header><div class="ad">{COMMENT_TEXT}</div>
        <p hidden>Hidden</p><p style="display: none">Hidden</p><!-- note -->{BODY_HTML}{MENU_HTML}
        <form><label>Your mail</label><button>Send</button></form></article>""",
    "left open": f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML.replace('</p>', '<b>')}</i></span>",
    "tagged": f'<h1>Flood</h1><article class="post tag-social-media">{BODY_HTML}</article>',
    "qualified": f'<div class="content has-sidebar"><article><h2>Flood</h2>{BODY_HTML}</article></div>',
    "misnamed": f'<div>{MENU_HTML}</div><h1>Flood</h1><div class="widget">{BODY_HTML}</div>',
    "related work": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>No.</p><section id="related-work">
        <h2>Later</h2><p>{LAST_PARAGRAPH}<p>The end.</section></article>""",
    "headed comments": f"""<article>{ARTICLE_HTML}<section><h3>Comments</h3>
        <article><p>{COMMENT_TEXT}</p></article></section></article>""",
    "nested comments": f"<article>{ARTICLE_HTML}{f'<article><p>{COMMENT_TEXT}</p></article>' * 9}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize("marks", ["tags", "names", "numbers", "nothing"])
def test_removes_boilerplate_for_each_markup_style(marks):
    for seed in range(1000, 1100):
        html = PageBuilder(seed, marks).page()
        assert main_text(html).split() == ARTICLE_WORD_PATTERN.findall(html)


def test_keeps_article_sections_that_resemble_comments():
    sections = "".join(
        f"<div><div><b>Day {n}</b></div><p>{LAST_PARAGRAPH}</p></div>" for n in range(3)
    )
    html = f"<div>{MENU_HTML}</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{sections}</div><div>Imprint</div>"
    assert (
        main_text(html)
        == f"Flood {FIRST_PARAGRAPH}Day 0 {LAST_PARAGRAPH}Day 1 {LAST_PARAGRAPH}Day 2 {LAST_PARAGRAPH}".strip()
    )


def test_short_paragraphs_with_links_are_not_treated_as_teasers():
    for tag in ("p", "div"):
        texts = (FIRST_PARAGRAPH, 'See <a href="/">this</a> map.', LAST_PARAGRAPH)
        html = "".join(f"<{tag}>{text}</{tag}>" for text in texts)
        assert (
            main_text(f"<div>{html}</div>")
            == f"{FIRST_PARAGRAPH}See this map. {LAST_PARAGRAPH}".strip()
        )


def test_keeps_inline_spans_with_boilerplate_class_and_linked_list_items():
    price = '<p>It closed at <span class="share-price">ten dollars</span> today.</p>'
    list_items = '<li>See <a href="/">the report</a><li><a href="/">Maps</a><li>Notes'
    html = f"{MENU_HTML}<article>{ARTICLE_HTML}{price}<ul>{list_items}</ul></article>"
    assert (
        main_text(html)
        == f"{EXPECTED_TEXT} It closed at ten dollars today. See the report Maps Notes"
    )


def test_relies_on_clustering_without_markup_hints(monkeypatch):
    boilerplate = (
        "<div><div><b>Home</b></div><div><b>News</b><i>Sport</i></div></div>" * 3
    )
    html = f"<div>{boilerplate}<div>{ARTICLE_HTML}</div>{boilerplate}</div>"
    assert main_text(html) == EXPECTED_TEXT
    monkeypatch.setattr(
        "billsentry.llm.main_text.high_cluster", lambda values: values >= 0
    )
    assert "Home" in main_text(html) and "Section" in main_text(LAYOUTS["semantic"])


def test_selects_first_region_on_tie():
    original, uppercase = (
        f"<div><p>{text}</p><p>{text}</p></div>"
        for text in (LAST_PARAGRAPH, LAST_PARAGRAPH.upper())
    )
    assert main_text(original + MENU_HTML + uppercase) == (LAST_PARAGRAPH * 2).strip()
    assert (
        main_text(uppercase + MENU_HTML + original)
        == (LAST_PARAGRAPH * 2).strip().upper()
    )


@pytest.mark.parametrize("seed", range(20))
def test_content_lines_match_reference_smoothing_and_clustering(seed):
    rng = np.random.default_rng(seed)
    ratios = rng.uniform(0, np.repeat(rng.choice([3, 120], 8), 5))
    kernel = {offset: exp(-(offset**2) / 2) for offset in range(-3, 4)}
    smoothed = [
        sum(
            kernel.get(neighbor - line, 0) * ratio
            for neighbor, ratio in enumerate(ratios)
        )
        / sum(kernel.values())
        for line in range(40)
    ]
    ordered = sorted([0, *smoothed])

    def within_cluster_sse(split: int) -> float:
        return sum(
            len(p) * pvariance(map(sqrt, p)) for p in (ordered[:split], ordered[split:])
        )

    split = min(range(1, 41), key=within_cluster_sse)
    threshold = (ordered[split - 1] + ordered[split]) / 2 if split > 1 else 0
    is_high, is_content = classify_content_lines(ratios, 1.0)
    assert is_high.tolist() == [value >= threshold for value in smoothed]
    assert is_content.tolist() == [
        min(pair) >= threshold for pair in zip(ratios, smoothed)
    ]


def test_body_with_long_link_list_is_not_treated_as_sidebar():
    assert (
        main_text(f"<div><h1>Flood</h1><div>{BODY_HTML}{MENU_HTML * 3}</div></div>")
        == EXPECTED_TEXT
    )


def test_decodes_entities_and_normalizes_whitespace():
    html = '<p> A&amp;B\n\t&#233;t&eacute; <b>bo</b>ld <a href="/">link</a><br>next</p><p>&lt;p&gt;'
    assert main_text(html) == "A&B été bold link next <p>"


def test_heading_ids_and_code_classes_are_not_treated_as_boilerplate():
    html = f'<p>{FIRST_PARAGRAPH}<h2 id="related-work">Others</h2><pre>x <i class="comment"># why</i></pre>'
    assert main_text(html) == f"{FIRST_PARAGRAPH}Others x # why"


def test_smoothing_preserves_sum_and_clustering_splits_at_gap():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 9.0, 0, 0, 0]), 1.0)
    assert (
        smoothed.sum() == pytest.approx(9) and smoothed[2] == smoothed[4] < smoothed[3]
    )
    assert high_cluster(np.array([1, 9, 2, 8, 1.5])).tolist() == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert high_cluster(np.array([5.0, 5.0])).all()


TAGS = "<p> </p> <p/> <div> </div> <li> <td> <tr> <br> <b> <nav> </nav> <h1> <button> <article>"
HTML_FRAGMENTS = [*TAGS.split(), *"<![ ]> <!-- <script> </ < &#".split()]
HTML_FRAGMENTS += ["<a href=x>", "9" * 5000, "word "]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
@settings(deadline=None, max_examples=1000)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_input_row(spark):
    nested_html = "<div>" * 20_000 + "word " * 100_000
    rows = [
        (1, "a", LAYOUTS["semantic"]),
        (1, "a", LAYOUTS["semantic"]),
        (None, None, None),
    ]
    rows += [(2, "b", ""), (3, "c", MENU_HTML), (4, "d", nested_html)]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    assert row_multiset(
        extract_main_text(pages_df.selectExpr("*", "'extra' AS text"))
    ) == {
        (1, "a", EXPECTED_TEXT): 2,
        (None, None, ""): 1,
        (2, "b", ""): 1,
        (3, "c", ""): 1,
        (4, "d", ("word " * 100_000).strip()): 1,
    }
