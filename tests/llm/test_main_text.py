"""Tests for main text extraction on synthetic HTML pages with known article text."""

import html
import re

import pytest

from bookvalue.llm import queries
from bookvalue.llm.main_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    extract_main_text,
    propagate_labels,
    extract_page_text,
)
from tests.llm.corpora import make_partitioned_df, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
PROSE = " ".join(
    ["The river is wide at this point, and it was the only way to the sea."] * 4
)
KEYWORDS = " ".join(["cheap flights hotels deals"] * 9)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"


def test_uses_block_classification_without_semantic_markup():
    blocks = [
        MENU,
        "Hello!",
        KEYWORDS,
        "<h1>Rivers</h1>",
        PROSE,
        "It rained.",
        PROSE,
        "Top",
        MENU,
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page_text(page) == f"Rivers {PROSE} It rained. {PROSE}"


def test_extracts_article_element_and_removes_boilerplate():
    page = f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="sidebar">
    <header><h1>Site</h1></header><nav>{MENU}</nav><div id="cookieBar">{PROSE}</div>
    <div class="page has-sidebar"><article><header><h1><a href=/>Title</a></h1></header>
    <p>Fish &amp;amp; <b>ch</b>ips&nbsp;&#8364;5<br>here<script>var end = "</p>";</script>
    <div class="ad-slot">Buy now</div><p>{KEYWORDS}<!-- <p>unseen -->
    <p hidden>unseen<p>See <a href=/x>this</a> one,\n\t too.<form><label>Mail</label></form>
    {MENU}<section class="comments"><article><p>{PROSE}</article></section></article>
    <aside>{PROSE}</aside></div><p>{PROSE}<footer>{PROSE}"""
    assert (
        extract_page_text(page)
        == f"Title Fish &amp; chips €5 here {KEYWORDS} See this one, too."
    )


def test_short_blocks_inherit_label_from_nearest_dom_neighbour():
    notice = "By staying on this site you agree to the terms that are set out in the imprint."
    article = f"<div><p>Monday.<p>{PROSE}<p>The end.</div>"
    page = (
        f"<div>{MENU}<p>{notice}</div><div>Buy now</div>{article}<div>Since 1999</div>"
    )
    assert extract_page_text(page) == f"Monday. {PROSE} The end."


def test_removing_inline_ads_keeps_adjacent_paragraphs():
    paragraphs = ["Monday.", PROSE, KEYWORDS, PROSE[:100], "The end."]
    article = "".join(
        f'<p>{text}</p><div class="ad">Buy now</div>' for text in paragraphs
    )
    page = f"<nav>{MENU}</nav><div><h1>Rivers</h1>{article}</div><footer>Since 1999</footer>"
    assert extract_page_text(page).split() == " ".join(["Rivers", *paragraphs]).split()


def test_drops_text_outside_headline_and_body_container():
    unrelated_text = PROSE.replace("river", "shop")
    article = f"<div class=b1><h1>Rivers</h1><p>{PROSE}<p>{PROSE}</div>"
    page = f"<div class=a1>{unrelated_text * 3}</div><div>{article}<div class=b2><p>{unrelated_text}</div></div>"
    assert extract_page_text(page) == f"Rivers {PROSE} {PROSE}"


@pytest.mark.parametrize("box", ["<section>{}</section>", "<div class=part>{}</div>"])
def test_extracts_article_split_across_matching_containers(box):
    parts = [f"<h1>Rivers</h1><p>{PROSE}<p>{PROSE}", f"<h2>Later</h2><p>{PROSE}"]
    page = f"{MENU}{''.join(map(box.format, parts))}<p>© 1999 {PROSE}"
    assert extract_page_text(page) == f"Rivers {PROSE} {PROSE} Later {PROSE}"


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "heading", ["Comments (2)", "12 Replies", "Leave a reply", "Kommentare"]
)
def test_detects_comment_sections_by_heading(tag, heading):
    comments = f"<h3>{heading}</h3>" + f"<div><h3>Kim</h3><p>{PROSE * 2}</div>" * 2
    page = f"{MENU}<{tag}><h1>Rivers</h1><p>{PROSE}{comments}<h2>Later</h2><p>{PROSE}</{tag}>"
    assert extract_page_text(page) == f"Rivers {PROSE} Later {PROSE}"


def test_keeps_article_body_below_comment_count():
    assert PROSE in extract_page_text(
        f"<article><h1>Rivers</h1><h4>3 Comments</h4><p>{PROSE}</article>"
    )


def test_keeps_article_when_form_wraps_page():
    article = "<article><h1>Title</h1><p>Text.<aside>Also</aside></article>"
    assert (
        extract_page_text(f"<form><nav>Menu</nav>{article}</form><footer>End</footer>")
        == "Title Text."
    )


def test_ignores_teasers_in_article_tags():
    assert (
        extract_page_text(f"<p>{PROSE}</p>{MENU}<article>Read next</article>") == PROSE
    )


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([GOOD, SHORT, SHORT, GOOD], [GOOD] * 4),
        ([SHORT, GOOD, SHORT, BAD], [BAD, GOOD, BAD, BAD]),
        ([GOOD, SHORT, NEAR_GOOD, SHORT, BAD], [GOOD, GOOD, GOOD, BAD, BAD]),
        ([GOOD, BAD, NEAR_GOOD], [GOOD, BAD, BAD]),
        ([BAD, NEAR_GOOD, SHORT], [BAD, GOOD, BAD]),
        ([], []),
    ],
)
def test_propagates_neighbour_labels_to_ambiguous_blocks(labels, expected):
    assert propagate_labels(labels) == expected


# Intentionally malformed HTML.
@pytest.mark.parametrize(
    "damage",
    ["</div></b>", "<![x", "<![if a]>", "<div>" * 20_000, "<script>", "<!--"],
    ids=len,
)
def test_tolerates_malformed_html(damage):
    assert extract_page_text(
        f"<article><p>one < two &#{'9' * 5000};{damage}"
    ).startswith("one < two �")


def test_extracts_article_text_from_sample_pages(spark, medium_tables):
    pages_df = queries.read(spark, medium_tables, "pages")
    rows = (
        queries.page_texts(spark, medium_tables)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<main>😀</main>"),
    ]
    rows += [(3, "u", f"<p>{PROSE}" * 5_000)]
    actual = extract_main_text(
        with_conflicting_columns(make_partitioned_df(spark, rows, PAGES_SCHEMA))
    ).collect()
    assert [row[:2] for row in actual] == [row[:2] for row in rows]
    assert [row.n_chars for row in actual] == [0, 0, 0, 1, 5_000 * (len(PROSE) + 1) - 1]
    assert (
        extract_main_text(make_partitioned_df(spark, [], PAGES_SCHEMA)).collect() == []
    )
