"""Tests for main-text extraction across HTML layouts, using synthetic pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import documents, random_text
from tests.support import assert_same_rows, read_table_rows
from tracekiln.llm import html_content
from tracekiln.llm.html_content import extract_content_blocks, extract_main_text
from tracekiln.llm.queries import html_extraction

BLOCKS = [
    "A title",
    random_text(1, 60),
    "Short.",
    random_text(2, 90),
    "Next part",
    random_text(3, 40),
    "End.",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*BLOCKS)
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a></li>' for n in range(8))
BOILERPLATE_TEXT = random_text(9, 70)

LAYOUTS = {
    "semantic tags": f"""<head><title>Site</title><style>p {{}}</style></head><header>{BOILERPLATE_TEXT}
        </header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}<aside>{BOILERPLATE_TEXT}</aside></article>
        <section id="comments"><article><p>{BOILERPLATE_TEXT * 4}</p></article></section></main>
        <form><p>{BOILERPLATE_TEXT}</p></form><footer>{BOILERPLATE_TEXT}</footer><script>x = "<p>code</p>"</script>""",
    "class names": f"""<div class="cookieBanner">{BOILERPLATE_TEXT}</div><div class="page has-sidebar">
        <div class="post">{BODY}<div class="ad-slot">{BOILERPLATE_TEXT}</div></div>
        <div id="sidebar"><p>{BOILERPLATE_TEXT}</p></div>
        <div class="comment_list"><p>{BOILERPLATE_TEXT * 4}</div></div>""",
    "no hints": f"""<div class="a"><ul>{LINKS}</ul></div><div class="b">{BODY}</div>
        <div class="c"><ul>{LINKS}</ul><p>{random_text(4, 12)}</p></div><div class="d">Made here</div>""",
    "unmarked comments": f"<div class=a>{BODY}</div><div class=b>{f'<p>{BOILERPLATE_TEXT}' * 5}</div>",
    "wrapped blocks": "<div id=a>"
    + "".join(f"<div><p>{block}</div>" for block in BLOCKS),
    "layout table": f"""<table><tr><td class="l"><ul>{LINKS}</ul><td>{BODY}
        <tr><td class="f">Made here</table>""",
    "flat body": f"<body><ul>{LINKS}</ul>{BODY}<ul>{LINKS}</ul><div><b>Made</b> <i>here</i></div>",
    "form around all": f"<form><div class=menu><ul>{LINKS}</ul></div><div>{BODY}</div></form>",
    "title in the post's header": "<div class=post-header>"
    + BODY.replace("</h1>", "</h1></div><div class=post-body>"),
    "teasers": f"<div>{BODY}</div>"
    + f"<article><h3>More</h3><p>{random_text(5, 9)}</article>" * 3,
    "title in a header": "<article><header>"
    + BODY.replace("</h1>", "</h1><p>By someone</p></header>")
    + f"<p hidden>{BOILERPLATE_TEXT}<div style='display: none'>{BOILERPLATE_TEXT}</div><button>Like</button></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    assert extract_content_blocks(LAYOUTS[layout]) == BLOCKS


ONE = random_text(11, 70)
TWO = random_text(12, 80)
STORY = f"<h2>A title</h2><p>{ONE}</p><p>{TWO}</p>"
TOLD = ["A title", ONE, TWO]
WIDGET = (
    "<div><div><span><b><img src=x></b></span><span><i>Buy now</i></span></div></div>"
)
MISLEADING_LAYOUTS = {
    **{
        f"section {topic}": f'<article><h1>A title</h1><p>{ONE}<section id="{topic}"><p>{TWO}'
        for topic in ("discussion", "related-work", "social-impact")
    },
    "comments in the article": f"<article>{STORY}<section id=comments><p>{BOILERPLATE_TEXT}</section>",
    "named wrapper": f'<div class="content-sidebar-wrap"><article>{STORY}</article></div>',
    "title in the site's header": f"""<header><h1>Site</h1></header>
        <div class="layout sidebar-right">{STORY}<div class=sidebar><p>{BOILERPLATE_TEXT}</div></div>""",
    "unmarked site header": f"""<div><h1>Site</h1><p>{random_text(4, 6)}</div><ul>{LINKS}</ul>
        <div class="layout sidebar-right">{STORY}</div>""",
    "form around a lesser title": f"<form><div>{STORY}</div></form><div>Made here</div>",
    "densest block wrongly named": f"<div class=sidebar>{STORY}</div><footer>{BOILERPLATE_TEXT}</footer>",
    "long sidebar": f"<div>{STORY.replace('h2', 'h1')}</div><div class=sidebar-left>"
    + f"<p>{BOILERPLATE_TEXT}" * 40,
    "advert with a long name": f"<div>{STORY}<div class=js-inline-ad-slot-box>{BOILERPLATE_TEXT}</div></div>",
    "one teaser": f"<div class=post>{STORY.replace('h2', 'h1')}</div><article>Read this one too",
    "unnamed advert": f"<article>{STORY.replace('</p>', '</p>' + WIDGET, 1)}</article>",
    "unnamed advert as a paragraph": "<article>"
    + STORY.replace("</p>", f"</p><p>{WIDGET.replace('div', 'span')}</p>", 1),
}
SHORT_BLOCK_LAYOUT = (
    f"<article><p>{ONE}</p><div class=a>So it was.</div><p>{TWO}</p></article>"
)


@pytest.mark.parametrize("page", MISLEADING_LAYOUTS)
def test_text_density_overrides_misleading_or_missing_markup_hints(page):
    assert extract_content_blocks(MISLEADING_LAYOUTS[page]) == TOLD


def test_smoothing_is_required_to_keep_short_block_between_long_blocks(monkeypatch):
    assert extract_content_blocks(SHORT_BLOCK_LAYOUT) == [ONE, "So it was.", TWO]
    monkeypatch.setattr(html_content, "_smooth", lambda values, *_: values)
    assert extract_content_blocks(SHORT_BLOCK_LAYOUT) == [ONE, TWO]


def test_threshold_is_required_to_filter_ads(monkeypatch, data_dir):
    pages = [page["html"] for page in read_table_rows(data_dir, "pages")]
    pages += [
        MISLEADING_LAYOUTS["unnamed advert"],
        LAYOUTS["class names"],
        LAYOUTS["semantic tags"],
    ]
    articles = [extract_content_blocks(page) for page in pages]
    monkeypatch.setattr(html_content, "_threshold", lambda values: 0.0)
    assert all(
        len(extract_content_blocks(page)) > len(article)
        for page, article in zip(pages, articles, strict=True)
    )


@given(
    st.lists(st.tuples(st.floats(0, 9), st.integers(1, 30)), min_size=1, max_size=20)
)
def test_smoothing_and_threshold_match_reference_formulas(lines):
    values, gaps = map(np.array, zip(*lines, strict=True))
    distances = abs(np.subtract.outer(gaps.cumsum(), gaps.cumsum()))
    kernel = np.exp(-(distances**2) / 18) * (distances <= 9)
    assert html_content._smooth(values, gaps, 3) == pytest.approx(
        kernel @ values / kernel.sum(1)
    )
    if values.max() > 1:
        threshold = html_content._threshold(values)
        assert threshold == pytest.approx(values[values >= threshold].mean() / 2)


def test_keeps_wrapped_tables_and_lists_and_ignores_boilerplate_only_page():
    cells = [str(number) for number in range(30)]
    table_html = f"<div class=scroll><table><tr><td>{'<td>'.join(cells)}</table></div>"
    list_html = f"<div><ul><li>{'<li>'.join(cells)}</ul></div>"
    assert (
        extract_content_blocks(f"<div class=a>{STORY}{table_html}{list_html}</div>")
        == TOLD + cells + cells
    )
    assert (
        extract_content_blocks(
            f"<div class=ad>{ONE}</div><article></article><footer>{TWO}"
        )
        == []
    )


def test_prefers_short_article_over_long_comments():
    comments = f"<div id=comments>{f'<p>{BOILERPLATE_TEXT}' * 9}</div>"
    assert extract_content_blocks(f"<div><h1>Hi</h1><p>Short.</div>{comments}") == [
        "Hi",
        "Short.",
    ]
    assert extract_content_blocks(comments) == []


LEAD, REST = BODY.split("<p>Short.")
SPLIT_LAYOUTS = {
    "lead and body": f"<div class=lead>{LEAD}</div><div class=body><p>Short.{REST}</div>",
    "no hints": f"<div class=a>{LEAD}</div><div class=b><p>Short.{REST}</div>",
    "advert between": f"""<div><div class=a>{LEAD}</div></div><div class=advert>{BOILERPLATE_TEXT}</div>
        <p>Short.</p><div class=b>{REST}</div>""",
    "named continuation": "<div class=a>"
    + BODY.replace("<h2>", "</div><div class=story><h2>"),
}


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_different_containers(layout):
    page = f"{SPLIT_LAYOUTS[layout]}</div><ul>{LINKS}</ul><div class=z><p>{BOILERPLATE_TEXT}</div>"
    assert extract_content_blocks(page) == BLOCKS


@pytest.mark.parametrize(
    "lead", [BOILERPLATE_TEXT, f"<p>{BOILERPLATE_TEXT}</p>"], ids=["bare", "paragraph"]
)
def test_keeps_lead_before_top_scoring_region(lead):
    page = (
        f"<div class=lead>{lead}</div><div class=body>{REST}</div><div>Made here</div>"
    )
    assert extract_content_blocks(page) == [BOILERPLATE_TEXT, *BLOCKS[3:]]


def test_extends_complete_article_into_sibling_with_content_class():
    page = f"<div class=lead>{BODY}</div><div class=body><p>{BOILERPLATE_TEXT}</div>"
    assert extract_content_blocks(page) == [*BLOCKS, BOILERPLATE_TEXT]


def test_single_paragraph_article_excludes_siblings():
    page = f"<div><div class=a><p>{BOILERPLATE_TEXT}</p></div><div class=b>Made here</div></div>"
    assert extract_content_blocks(page) == [BOILERPLATE_TEXT]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = """<article><p>  Fish &amp; chips&#33;\n\tUn<b>believ</b>able <a href=x>link</a>
        &lt;p&gt;<!-- note --><br>same block<br> <br>new block<ul><li>one<li>two</ul>
        <pre>a\n   b</pre></article>"""
    first_block = "Fish & chips! Unbelievable link <p> same block"
    assert extract_content_blocks(page) == [
        first_block,
        "new block",
        "one",
        "two",
        "a b",
    ]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <article> </article> <header> <h1> "
            "<main> <form> <script> </script> <svg> </svg> <br> <br/> <p/> <![x <!-- < > &#x; "
            "&#99999999999; </html> word".split()
        )
    )
)
def test_arbitrary_markup_yields_normalized_nonempty_blocks(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_content_blocks("".join(fragments))
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [random_text(n, 30) for n in range(5000)]
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "plain text": "plain text",
        "<div>" * 20_000 + "deep": "deep",
        "<p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    rows = [(page_id, page) for page in expected_by_html for page_id in (1, 1, None)]
    pages_df = documents(spark, rows, "page_id long, html string")
    expected = [(page_id, expected_by_html[page]) for page_id, page in rows]
    assert_same_rows(pages_df.select("page_id", extract_main_text("html")), expected)
    assert pages_df.limit(0).select(extract_main_text("html")).isEmpty()


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert (
            "\n\n".join(
                extract_content_blocks(page["html"].replace("article>", "div>"))
            )
            == text
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(html_extraction(spark, data_dir), expected)
