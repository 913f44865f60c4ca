"""Tests for HTML article extraction. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest

from riskweave.llm import queries
from riskweave.llm.html_extraction import extract_articles, learn_host_paths
from riskweave.llm.html_outline import Outline
from riskweave.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    collect_by_id,
    collect_and_check_passthrough,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = "A story that is long enough to be the article of this page."
BOILERPLATE_TEXT = "Words that nobody wants in a corpus. " * 6


def extract_single_page_text(page: str) -> str:
    outline = Outline(page)
    return outline.text_in([best] if (best := outline.best()) else [])


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a &amp; <B>b</b>c&#233;&nbsp;\n\td<p>1 < 2 &lt;p&gt;<br>e",
            "a & bcé d\n1 < 2 <p>\ne",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            f"<header>{BOILERPLATE_TEXT}</header><nav>{BOILERPLATE_TEXT}</nav><p>{ARTICLE_TEXT}<aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
            ARTICLE_TEXT,
        ),
        (
            f'<div id=cookieBar>{BOILERPLATE_TEXT}</div><div class="x has-sidebar">{ARTICLE_TEXT}</div><div class=comments>{BOILERPLATE_TEXT}',
            ARTICLE_TEXT,
        ),
        (
            f'<article><p>{ARTICLE_TEXT}<div class="ad">{BOILERPLATE_TEXT}</div><form>{BOILERPLATE_TEXT}</form><p hidden>no<p>End',
            f"{ARTICLE_TEXT}\nEnd",
        ),
        (
            f"<article><header><h1>T</h1></header><div><p>{ARTICLE_TEXT}</div><ul><li>a<li>b</ul>",
            f"T\n{ARTICLE_TEXT}\na\nb",
        ),
        (
            f"<div><h1>T</h1><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div></div><div>Imprint</div>",
            f"T\n{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
        ),
        (
            f"<div><a>Home</a> | <a>Latest</a> | <a>Contact</a></div><p>{ARTICLE_TEXT} <a>More</a>",
            f"{ARTICLE_TEXT} More",
        ),
        (
            f'<form id="page"><div>{ARTICLE_TEXT}<button>Send</button><span class="share">Tweet</span></div></form>',
            ARTICLE_TEXT,
        ),
        (
            f"<table><tr><td><a>One</a><a>Two</a><a>Three</a><td><p>{ARTICLE_TEXT}</table></div></p>",
            ARTICLE_TEXT,
        ),
        (
            "<div>" * 20_000 + "deep" + "<a " * 20_000,
            "deep" + " ".join(["<a"] * 19_999),
        ),
        ("<html><body><script>never closed", ""),
    ],
    ids=range(12),
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_single_page_text(page) == expected


def test_host_consensus_extracts_short_articles_despite_longer_unmarked_comments(spark):
    rng = random.Random(0)
    articles = [prose(rng, 5 if page_id < 3 else 80) for page_id in range(10)]
    template = (
        '<div class="w p{}"><div class="k"><p>{}</div><div class="z"><p>{}</div></div>'
    )
    pages = [
        (
            page_id,
            f"https://{'WWW.' * (page_id % 2)}a.example/{page_id}",
            template.format(page_id, article, prose(rng, 30)),
        )
        for page_id, article in enumerate(articles)
    ]
    assert extract_single_page_text(pages[0][2]) != articles[0]
    pages_df = create_small_dataframe(
        spark,
        [*pages, (10, "http://a.example:80/other", f"<main>{ARTICLE_TEXT}</main>")],
        PAGE_SCHEMA,
    )
    assert learn_host_paths(pages_df).first().paths[0] == "body div.p.w div.k"
    assert [
        row.text for row in extract_articles(pages_df).orderBy("page_id").collect()
    ] == [*articles, ARTICLE_TEXT]


def test_handles_edge_case_rows(spark):
    expected = {
        None: "",
        "": "",
        " <p> </p>": "",
        "bare text": "bare text",
        "<p>x" * 50_000: "\n".join("x" * 50_000),
    }
    pages = [
        (None, url, page)
        for page in expected
        for url in (None, "no url", "http://b.example", "http://b.example")
    ]
    rows = collect_and_check_passthrough(
        extract_articles(
            with_clashing_columns(
                create_small_dataframe(spark, pages, PAGE_SCHEMA), "TEXT"
            )
        )
    )
    assert len(rows) == len(pages) and all(
        row["text"] == expected[row["html"]] for row in rows
    )
    assert (
        extract_articles(create_small_dataframe(spark, [], PAGE_SCHEMA)).collect() == []
    )


def test_report_matches_article_element_text(spark, small_dir):
    report = collect_by_id(queries.page_articles(spark, small_dir))
    for page in read_parquet_rows(small_dir, "pages"):
        article_html = re.sub(
            "</?b>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        assert report[page["page_id"]][1:] == (page["url"], text, len(text))
