"""Tests for main-text extraction on synthetic pages with a variety of layouts."""

import html
import re
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest

from arrearflow.llm import plans
from arrearflow.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    extract_page_text,
)
from arrearflow.llm.min_cut import find_source_side
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import make_dataframe, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

CONTENT_BLOCKS = [
    "The title",
    f"{generate_text(1, 40)}.",
    "Short.",
    f"{generate_text(2, 25)}.",
]
TITLE = "<h1>The title</h1>"
BODY = "".join(f"<p>{block}</p>" for block in CONTENT_BLOCKS[1:])
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(5))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(n, 60)}.</p></div>" for n in range(10, 16)
)
COMMENTS_WITH_AUTHORS_HTML = COMMENTS_HTML.replace("<p>", "<b>A reader</b><p>")
COOKIE_NOTICE_HTML = f"<p>We use cookies. {generate_text(3, 20)}.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{COOKIE_NOTICE_HTML}</header><nav>{LINKS_HTML}</nav><main><article>
        <header>{TITLE}</header>{BODY}<footer>{LINKS_HTML}</footer></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main><aside>{COMMENTS_HTML}</aside>""",
    "classes": f"""<div class="page has-sidebar"><div id="topMenu">{LINKS_HTML}</div>
        <div class="cookie-bar">{COOKIE_NOTICE_HTML}</div><div class="post">{TITLE}<div class="post-body">{BODY}
        </div></div><div class="comment-list">{COMMENTS_HTML}</div><div id=footer>{COOKIE_NOTICE_HTML}</div></div>""",
    "nameless": f"""<div class="x1">{LINKS_HTML}</div><div class="x2">{COOKIE_NOTICE_HTML}</div>
        <div class="x3">{TITLE}{BODY}</div><div class="x4">{COMMENTS_HTML}</div><div>© Site</div>""",
    "nameless, in one column": f"""<div><div class="x1">{LINKS_HTML}</div><div class="x2">{COOKIE_NOTICE_HTML}</div>
        <div class="x3">{TITLE}{BODY}</div><div class="x4">{COMMENTS_HTML * 3}</div></div>""",
    "nameless comments in main": f"<main><div>{TITLE}{BODY}</div><div>{LINKS_HTML}{COMMENTS_HTML}</div></main>",
    "table": f"""<table><tr><td>{LINKS_HTML}<td>{TITLE}{"<br><br>".join(CONTENT_BLOCKS[1:])}
        <tr><td colspan=2>© Site</table>""",
    "wrapped in a form": f"""<form id="page"><div class="content-sidebar-wrap">
        <article>{TITLE}{BODY}</article><div class="sidebar">{COMMENTS_HTML}</div></div></form>""",
    "interrupted": f"""<article>{TITLE}<p>{CONTENT_BLOCKS[1]}<div class="ad-slot">{COOKIE_NOTICE_HTML}</div><p>Short.
        <form><label>Mail</label>{COOKIE_NOTICE_HTML}<button>Go</button></form><p hidden>No<p>{CONTENT_BLOCKS[3]}
        <div style="display: none">{COOKIE_NOTICE_HTML}</div>{LINKS_HTML}</article>""",
    "among cards": f"<article>{COOKIE_NOTICE_HTML}</article><article>{TITLE}{BODY}</article><article>{COOKIE_NOTICE_HTML}",
    "in sections": f"""<div>{LINKS_HTML}</div><main><section>{TITLE}<p>{CONTENT_BLOCKS[1]}</section>
        <section><p>Short.<p>{CONTENT_BLOCKS[3]}</section></main>""",
    "nameless notices next door": f"""<nav>{LINKS_HTML}</nav><div>{generate_text(4, 30)}.</div>
        <article>{TITLE}{BODY}</article><div>{generate_text(5, 30)}.</div>""",
    "headline known by the title": f"""<title>The title | Site</title><div><h1>Site</h1>{LINKS_HTML}
        </div><div><h2><a href="/">The title</a></h2>{BODY}</div><div>{COOKIE_NOTICE_HTML * 9}</div>""",
    "headline above the body": f"<div>{LINKS_HTML}</div><div>{TITLE}</div><div>{BODY}</div>{LINKS_HTML}",
    "signed comments inside": f"<div>{LINKS_HTML}</div><div>{TITLE}{BODY}<div>{COMMENTS_WITH_AUTHORS_HTML}</div></div>",
    "nameless advert inside": f"""<div>{TITLE}<p>{CONTENT_BLOCKS[1]}</p><div><a href="/">Buy</a> now</div>
        <p>Short.</p><p>{CONTENT_BLOCKS[3]}</p></div>""",
    "misleading class": f"""{LINKS_HTML}<div class="post comments-open">{TITLE}{BODY}</div>""",
    "paragraphs as boxes": f"<div>{LINKS_HTML}</div><div>{TITLE}{BODY.replace('p>', 'div>')}</div>",
    "only the teasers are articles": f"""<div>{TITLE}{BODY}</div>
        <div class="sidebar"><article>{COOKIE_NOTICE_HTML * 4}</article></div>""",
    "bare": f"<title>Tab</title>{LINKS_HTML}{TITLE}{BODY}{LINKS_HTML}",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def classifier(request, spark, sample_dir):
    if request.param == "prior":
        return BlockClassifier()
    return BlockClassifier.fit(plans.read_corpus_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(classifier, layout):
    page = f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page, classifier).split("\n\n") == CONTENT_BLOCKS


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#x1F600;&eacute;<br>d ", "a bc &lt; 😀é d"),
        (
            "<p>a<script>if (a<b) x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c --> b",
            "a b",
        ),
        (
            """<p title="a>b" x='<p>'>1 < 2 <a href=/x/>and</a> 3 > 2""",
            "1 < 2 and 3 > 2",
        ),
        ("<p><b>a<br><p>b</i></span><li>c<li>d<hr>e", "a\n\nb\n\nc\n\nd\n\ne"),
        (
            "<p>a<svg><title>t</title><path/><text>x</text></svg>b<!-- never closed",
            "ab",
        ),
        (f"<p>a&#{'9' * 5000};", "a\ufffd"),
    ],
)
def test_strips_markup_and_decodes_character_references(classifier, source, text):
    assert extract_page_text(f"<article>{source}", classifier) == text


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{COOKIE_NOTICE_HTML}</header><nav>{LINKS_HTML}</nav>",
        f'{LINKS_HTML}<div class="sidebar">{COMMENTS_HTML}</div><footer>Site</footer>',
        f'<article></article><div id="comments">{COMMENTS_HTML}</div>',
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_page_text(page, BlockClassifier()) == ""


@pytest.mark.parametrize(
    "body", [BODY, f"<div>{BODY}</div>", f"<div><div>{BODY}</div></div>"]
)
def test_merges_header_and_lead_paragraph_with_body(body):
    lead_paragraph = f"{generate_text(6, 20)}."
    page = f"{LINKS_HTML}<div><div>{TITLE}<p>{lead_paragraph}</p></div>{body}</div><div>{COOKIE_NOTICE_HTML}</div>"
    assert extract_page_text(page, BlockClassifier()).split("\n\n") == [
        CONTENT_BLOCKS[0],
        lead_paragraph,
        *CONTENT_BLOCKS[1:],
    ]


def test_keeps_single_link_in_article_but_drops_consecutive_links(classifier):
    link = '<p><a href="/x">a link</a></p>'
    assert "a link" in extract_page_text(
        f"<article>{BODY}{link}{BODY}</article>", classifier
    )
    assert "a link" not in extract_page_text(
        f"<article>{BODY}{link * 4}{BODY}</article>", classifier
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<p>words.", "<b>x", "</p>", "<!--", '<a b="']
)
def test_handles_very_long_and_deeply_nested_pages(piece):
    text = extract_page_text(
        f"<article><p>Kept.</p>{piece * 30_000}", BlockClassifier()
    )
    assert text.startswith("Kept.") and text.count("words") == 30_000 * (
        "words" in piece
    )


def test_min_cut_matches_brute_force_optimum():
    for seed in range(200):
        random = Random(seed)
        unary_weights = [random.randint(-6, 6) for _ in range(7)]
        edges = [(*random.sample(range(7), 2), random.randrange(5)) for _ in range(10)]

        def compute_cost(labels):
            unary_cost = sum(
                abs(weight)
                for weight, label in zip(unary_weights, labels)
                if (weight > 0) != label
            )
            return unary_cost + sum(
                capacity for u, v, capacity in edges if labels[u] != labels[v]
            ), sum(labels)

        optimal_labels = min(product([False, True], repeat=7), key=compute_cost)
        assert tuple(find_source_side(unary_weights, edges)) == optimal_labels


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in article.split("<p>"))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(plans.extract_articles(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_edge_case_rows_and_empty_input(spark, copies):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, None, f"<nav>{LINKS_HTML}"),
        (3, "v", "Just 😀."),
    ]
    pages = with_clashing_columns(
        make_dataframe(spark, rows * copies, PAGES_SCHEMA)
    ).selectExpr("*", "1 AS text")
    extracted_df = extract_main_text(pages, BlockClassifier.fit(pages))
    expected = [(None, "", 0), (1, "", 0), (2, "", 0), (3, "Just 😀.", 7)]
    expected_with_duplicates = [row for row in expected for _ in range(copies)]
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_chars")
        == expected_with_duplicates
    )
