"""Tests for main-text extraction. All pages and hosts are synthetic."""

import html
import re

import pytest

from marketbars.llm import queries
from marketbars.llm.html_page import Page
from marketbars.llm.main_text import (
    extract_main_text,
    extract_host,
    select_content_paths,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import frame

SCHEMA = "page_id BIGINT, url STRING, html STRING"
MAIN_TEXT = "The tide came in early and the boats stayed out."
BOILERPLATE_TEXT = "Words that no reader came for. " * 20


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;lt; b&#233;&#x41; &am &copy</p>", "a &lt; béA &am ©"),
        (
            "<h1>One</h1><p>t<b>w</b>o\n\t three<br>four<p>five",
            "One two three four five",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a b c d e"),
        (
            '<p title="a > b" class=x>1 < 2</p><!-- <p>no</p> --><p>cut <a hre',
            "1 < 2 cut",
        ),
        ('<TITLE>t</TITLE><SCRIPT>x = "</p>"</SCRIPT><style>p{}</style>plain', "plain"),
        ("<article><b><div>in</b> side</div></span><p>too</article>out", "in side too"),
        (
            '<p>see <a href="/x">this link</a> here<svg><title/></svg>.',
            "see this link here.",
        ),
        ("<nav>menu</nav><div class=ad>buy</div><footer>end</footer>", ""),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_converts_html_to_plain_text(source, text):
    assert Page(source).main_text() == text


@pytest.mark.parametrize(
    "noise",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input></form>",
        '<div class="x cookieNotice">{}</div>',
        '<span class="ad-slot"><span>a</span>{}</span>',
        '<section id="comments"><article><p>{}</p></article></section>',
        '<div role="complementary">{}</div>',
        '<p style="display: none">{}',
        '<ul><li><a href="/1">{}</a><li><a href="/2">more</a></ul>',
    ],
)
def test_removes_boilerplate_inside_and_outside_article(noise):
    noise = noise.format(BOILERPLATE_TEXT)
    article = f"<article><header><h1>Tides</h1></header><p>{MAIN_TEXT}</p>{noise}<p>End.</p></article>"
    page = (
        f"<body class=sidebar><header>Site</header>{noise}<div>{article}</div>{noise}"
    )
    assert Page(page).main_text() == f"Tides {MAIN_TEXT} End."


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="sidebar-layout"', 'div class="has-menu"']
)
def test_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert (
        Page(f"<{wrapper}><nav>Home</nav><main><p>{MAIN_TEXT}</p></main>").main_text()
        == MAIN_TEXT
    )


@pytest.mark.parametrize("unit", ["<div>", "<b>", "</i>", "<", '<a b="c', "<p><span>"])
def test_parses_pathological_markup_in_linear_time(unit):
    assert (
        Page(f"<article>{MAIN_TEXT}</article>{unit * 30_000}").main_text(
            ["html>article"]
        )
        == MAIN_TEXT
    )


def test_host_majority_path_overrides_outlier_page(spark):
    def build_page(page_id: int, article: str, comment: str) -> str:
        return f'<body><div class="k{page_id} b"><p>{article}</div><div class="z"><p>{comment}</div>'

    rows = [
        (n, f"https://News.example/{n}", build_page(n, MAIN_TEXT, "Nice."))
        for n in range(5)
    ]
    rows += [
        (5, "http://kim@news.example:80/5", build_page(5, "Short.", BOILERPLATE_TEXT)),
        (6, "https://news.example/6", "<main>Another template.</main>"),
        (7, "https://alone.example/", build_page(7, "Short.", BOILERPLATE_TEXT)),
    ]
    pages_df = frame(spark, rows, SCHEMA)
    assert select_content_paths(pages_df).collect() == [
        ("news.example", ["html>body>div.b.k"])
    ]
    texts = [row.text for row in sorted(extract_main_text(pages_df).collect())]
    assert texts == [MAIN_TEXT] * 5 + [
        "Short.",
        "Another template.",
        BOILERPLATE_TEXT.strip(),
    ]


def test_tied_paths_sort_by_name_and_cover_each_template(spark):
    sources = ["<section>s</section>"] * 2 + ["<main>m</main>"] * 2
    pages_df = frame(
        spark, [(n, "//h", source) for n, source in enumerate(sources)], SCHEMA
    )
    assert select_content_paths(pages_df).first().paths == ["html>main", "html>section"]
    assert sorted(row.text for row in extract_main_text(pages_df).collect()) == list(
        "mmss"
    )


def test_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page in queries.read_corpus_table(spark, sample_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, None, None), (1, "no url", ""), *[(2, None, "<p>a")] * 2]
    rows.append((3, "//h", f"<p>{MAIN_TEXT}" * 50_000))
    pages_df = with_conflicting_columns(frame(spark, rows, SCHEMA))
    texts = ["", "", "a", "a", " ".join([MAIN_TEXT] * 50_000)]
    assert_same_rows(
        extract_main_text(pages_df),
        [(*row[:2], text) for row, text in zip(rows, texts)],
    )
    assert pages_df.filter(extract_host("url").isNull()).count() == 4
    assert extract_main_text(frame(spark, [], SCHEMA)).collect() == []
