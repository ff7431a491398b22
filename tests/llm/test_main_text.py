"""Tests for main text extraction from HTML. All pages are synthetic."""

import random

import pytest

from fundloom.llm.main_text import extract_main_text
from tests.llm.builders import get_executed_plan, with_conflicting_columns
from tests.llm.page_maker import LAYOUTS, make_page

PARAGRAPH_1 = "The river rose through the night, and by dawn the lower streets of the town stood under water."
PARAGRAPH_2 = "Volunteers filled sandbags at the school while engineers watched the old bridge for cracks."
PARAGRAPH_3 = "By evening the level had begun to fall, and the first families returned to look at their homes."
ARTICLE_HTML = f"<p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p><p>{PARAGRAPH_3}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = (
    '<div><a href="/u">reader</a><span>2 days ago</span><p>I saw it all, it was bad.</p><a>Reply</a></div>'
    * 4
)
COOKIE_NOTICE = "We store small files on your device to make this site work."

PAGES = {
    "semantic tags": (
        f"<head><title>Site</title><script>a='</p>'</script></head><header><h1>Site</h1></header><nav>{LINKS_HTML}</nav>"
        f"<article><header><h1>Flood</h1></header>{ARTICLE_HTML}<aside>{COOKIE_NOTICE}</aside><footer>Filed</footer></article>"
        f"<form><label>{COOKIE_NOTICE}</label></form><footer>{COOKIE_NOTICE}</footer>",
        ["Flood", PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3],
    ),
    "no names at all": (
        f"<div>{LINKS_HTML}</div><div>{COOKIE_NOTICE}</div><div><div><h1>Flood</h1>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS_HTML}</div>"
        f"<div>{COMMENTS_HTML}</div></div><div>All rights reserved. <a>Terms</a></div>",
        ["Flood", PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3],
    ),
    "comments longer than the story": (
        f'<div class="post"><p>{PARAGRAPH_1}</p></div><div id="readerComments">{ARTICLE_HTML * 5}</div>',
        [PARAGRAPH_1],
    ),
    "unnamed comments longer than the story": (
        f"<div><h1>Flood</h1><p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p></div><div>{f'<div><b>reader</b>{ARTICLE_HTML}</div>' * 3}</div>",
        ["Flood", PARAGRAPH_1, PARAGRAPH_2],
    ),
    "a notice longer than the story": (
        f"<div>{ARTICLE_HTML}</div><article><h1>Flood</h1><p>More soon.</p></article>",
        ["Flood", "More soon."],
    ),
    "unnamed widgets within an article element": (
        f'<article><h1>Flood</h1><div>Pass this story on by <a href="/m">mail</a> or <a href="/c">chat</a></div>'
        f'<div>{ARTICLE_HTML * 2}</div><div><p>See <a href="/map">the map</a> below.</p></div><div>The end.</div></article>',
        [
            "Flood",
            *[PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3] * 2,
            "See the map below.",
            "The end.",
        ],
    ),
    "furniture within the story": (
        f'<div><p>{PARAGRAPH_1}<div class="ad-slot">{COOKIE_NOTICE}</div><p>{PARAGRAPH_2}<div>{LINKS_HTML}</div><p hidden>x<p>{PARAGRAPH_3}</div>',
        [PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3],
    ),
    "a story in several parts": (
        f'<div>{LINKS_HTML}</div><h1>Flood</h1><div><div class="text">{ARTICLE_HTML}</div></div>'
        f'<div>{COOKIE_NOTICE}</div><div><div class="text"><p>{PARAGRAPH_1} {PARAGRAPH_2}</p></div></div>',
        [
            "Flood",
            PARAGRAPH_1,
            PARAGRAPH_2,
            PARAGRAPH_3,
            f"{PARAGRAPH_1} {PARAGRAPH_2}",
        ],
    ),
    "sections": (
        f"<main><h1>Flood</h1><section>{ARTICLE_HTML}</section>"
        "<section><h2 id='related-work'>Later</h2><p>Dry.</section></main>",
        ["Flood", PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3, "Later", "Dry."],
    ),
    "a table for layout": (
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{COOKIE_NOTICE}</table>",
        [PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3],
    ),
    "a form or a named wrapper around all": (
        f'<form><div class="sidebar-left"><div><h1>Flood</h1>{ARTICLE_HTML}</div></div></form>',
        ["Flood", PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3],
    ),
    "lists, quotes and links in the story": (
        f'<div>{ARTICLE_HTML}<ul><li>sand<li>rope</ul><blockquote>Stay <a href="#">home</a>.</blockquote></div>',
        [PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3, "sand", "rope", "Stay home."],
    ),
    "entities, white space and unclosed tags": (
        "<article><p><b>Fish &amp;\n\t chips&#33;<br>un<i>broken</i>"
        "<p> &lt;p&gt; &#x1F600; &amp;lt; <!-- no --></span>",
        ["Fish & chips! unbroken", "<p> 😀 &lt;"],
    ),
    "bare text": ("just  words <![odd[ x ]]>", ["just words"]),
    "cut off in tags": (f"<p>{PARAGRAPH_1}</p>" + "<a " * 100_000, [PARAGRAPH_1]),
    "cut off in comments": (f"<p>{PARAGRAPH_1}</p>" + "<!--" * 100_000, [PARAGRAPH_1]),
    "an endless entity": (f"<p>a&#{'9' * 9000};b", ["a\ufffdb"]),
    "deep and long": (
        "<div>" * 20_000 + f"<p>{PARAGRAPH_1}" * 20_000,
        [PARAGRAPH_1] * 20_000,
    ),
    "a tie": (
        f'<div class="a">{ARTICLE_HTML}</div><div class="b">{ARTICLE_HTML.upper()}</div>',
        [PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3],
    ),
    "furniture only": (
        f"<nav>{LINKS_HTML}</nav><div>{LINKS_HTML}</div><footer>{COOKIE_NOTICE}</footer>",
        [],
    ),
    "a site name only": (
        "<header><h1>The Daily River</h1></header><article></article>",
        [],
    ),
    "empty": ("", []),
    "null": (None, []),
}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (page_id, name, html) for page_id, (name, (html, _)) in enumerate(PAGES.items())
    ]
    return {
        row.url: row
        for row in extract_main_text(
            with_conflicting_columns(pages(spark, rows), "text", "n_chars")
        ).collect()
    }


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name].text == "\n\n".join(PAGES[name][1])
    assert extracted[name].n_chars == len(extracted[name].text)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_exact_match_rate_on_generated_pages(spark, layout):
    rng = random.Random(2)
    generated_pages = [make_page(rng, layout) for _ in range(300)]
    result_df = extract_main_text(
        pages(
            spark,
            [
                (page_id, None, html)
                for page_id, (html, _) in enumerate(generated_pages)
            ],
        )
    )
    assert sum(
        row.text.split("\n\n") == generated_pages[row.page_id][1]
        for row in result_df.collect()
    ) >= 0.97 * len(generated_pages)


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = extract_main_text(
        pages(spark, [(1, None, "<p>a"), (1, None, "<p>a"), (None, "u", "<p>b")])
    )
    assert [tuple(row) for row in result_df.collect()] == [(1, None, "a", 1)] * 2
    assert "Exchange" not in get_executed_plan(result_df)
    assert extract_main_text(pages(spark, [])).count() == 0
