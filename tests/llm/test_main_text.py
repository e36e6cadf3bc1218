"""Test article extraction on synthetic HTML pages."""

import html
import re

import pytest

from penstock.llm import queries
from penstock.llm.main_text import select_consensus_paths, extract_main_text
from penstock.llm.page_layout import Page
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.llm.corpus import generate_text, add_conflicting_columns

SCHEMA = "page_id long, url string, html string"
MENU = "<ul>" + "<li><a href='/'>Section</a></li>" * 4 + "</ul>"
FILLER = generate_text(9, 200)


def on_its_own(source):
    page = Page(source)
    return page.text_of(page.find(page.best_path()))


def extract(pages_df):
    return extract_main_text(pages_df, select_consensus_paths(pages_df))


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p> a \n\t<b>b</b>c<br>d&nbsp;e </p><P>f", "a bc d e\n\nf"),
        ("<p>&amp;lt; &#x1F30A; 1 < 2", "&lt; 🌊 1 < 2"),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><p>a<!-- <p>b -->c",
            "ac",
        ),
        (
            "<div title='a > b'>one<p>two</p>three<hr>four</div>",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e",
            "\n\n".join("abcde"),
        ),
        (
            "<article><p>See <a href=/x>this</a></p><p><a href=/y>Link</a></p>",
            "See this\n\nLink",
        ),
        (f"<nav>{MENU}</nav><footer>{FILLER}</footer><div class='ad'>Buy</div>", ""),
        ("plain text", "plain text"),
    ],
)
def test_extracts_text_blocks(source, text):
    assert on_its_own(source) == text


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><article>{}</article><aside>"
        + FILLER
        + "</aside>",
        "<div id=cookieBanner>Accept</div><main><div class='post post-17'>{}</div></main>",
        "<article>{}<div class='share-bar'>Share</div><p class=advert>Buy<form>Mail</form>",
        "<article>{}<section id=comments><article>"
        + FILLER
        + "</article></section></article>",
        "<article>{}<div hidden>x</div><svg><text>y</text></svg><button>Like</button>"
        + MENU,
        "<form><div class='page has-sidebar'><div class=content>{}</div><div class=sidebar>x</div>",
        "<div class='content sidebar-right'>{}<div><h3>See also</h3>"
        + MENU
        + "</div></div>",
        "<main>{}<template><p>Row</p></template><video><p>Cannot play</p></video></main>",
        "<table><tr><td>" + MENU + "<td>{}<tr><td>Imprint</table>",
    ],
)
def test_removes_boilerplate(layout):
    article = "<h1>Title</h1><p>The first paragraph.</p><section><p>And a second one.</p></section>"
    text = on_its_own(layout.format(article))
    assert text == "Title\n\nThe first paragraph.\n\nAnd a second one."


def test_keeps_only_headline_from_article_header():
    source = "<article><header><h1>Title</h1><p>3 min read</p></header><p>Text.</p></article>"
    assert on_its_own(source) == "Title\n\nText."


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section>{}</section><section>"
        + MENU
        + "</section><section>{}</section></main>",
        "<div><section>{}</section><section>{}</section></div><div><section>Imprint</section>",
        "<main><div>{}</div><div hidden>x</div><div>{}</div></main>",
        "<main><div><section>{}</div><div hidden><section>x</div><div><section>{}</div></main>",
    ],
)
def test_extracts_all_article_sections(spark, layout):
    sections = [
        (generate_text(seed, 100), generate_text(seed + 10, 60)) for seed in range(3)
    ]
    sources = [
        layout.format(f"<h1>Title</h1>{first}", second) for first, second in sections
    ]
    texts = [f"Title\n\n{first}\n\n{second}" for first, second in sections]
    assert list(map(on_its_own, sources)) == texts
    rows = [
        (page_id, "http://a.example", source) for page_id, source in enumerate(sources)
    ]
    result_df = extract(create_literal_table(spark, SCHEMA, rows))
    assert_rows(
        result_df.select("text", "by_consensus"), [(text, True) for text in texts]
    )


def test_parses_malformed_html_in_linear_time():
    fragments = (
        "<a ",
        "<!--",
        "<a b='",
        "<div>",
        "<script ",
        "</",
        "</div>",
        "<",
        "&#1",
        "9",
    )
    for fragment in fragments:
        assert on_its_own("<article>text &#" + fragment * 50_000).startswith("text")


def test_host_consensus_overrides_per_page_path(spark):
    def build_page(page_id, text, class_prefix="c"):
        return f"<div class='{class_prefix}-{page_id}'><p>{text}</p></div><div class=x>{FILLER}</div>"

    rows = [
        (n, f"https://A.example:8{n}/{n}", build_page(n, generate_text(n, 400)))
        for n in range(4)
    ]
    rows += [
        (n, "http://a.example/more", build_page(n, generate_text(n, 400), "d"))
        for n in (4, 5)
    ]
    rows += [(10, "http://user@a.example?short", build_page(10, "Short."))] * 30
    rows += [
        (
            11,
            "http://a.example/other-layout",
            build_page(11, "Brief.", "d").replace("=x", "=y"),
        )
    ]
    rows += [(12, "http://b.example/alone", build_page(12, "Short."))]
    rows += [(13, "http://a.example/new", "<main>New layout</main>")]
    result_df = extract(create_literal_table(spark, SCHEMA, rows)).where(
        "page_id >= 10"
    )
    assert_rows(
        result_df.select("page_id", "text", "by_consensus"),
        [(10, "Short.", True)] * 30
        + [(11, "Brief.", True), (12, FILLER, False), (13, "New layout", False)],
    )


def test_long_repeated_sidebar_counts_once_in_consensus(spark):
    texts = [generate_text(i, 600 if i < 2 else 10) for i in range(12)]
    layout = "<div class=a>{}</div><div class=b>" + FILLER + "</div>"
    rows = [
        (page_id, "http://a.example", layout.format(text))
        for page_id, text in enumerate(texts)
    ]
    result_df = extract(create_literal_table(spark, SCHEMA, rows))
    assert_rows(result_df.select("page_id", "text"), enumerate(texts))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "<p>no host"),
        (2, "::", None),
        (None, "http://a/", ""),
        (4, "//a", long_text),
    ]
    pages_df = add_conflicting_columns(
        create_literal_table(spark, SCHEMA, rows)
    ).withColumnRenamed("words", "text")
    expected = [(1, "no host"), (2, ""), (4, long_text), (None, "")]
    assert collect_rows(extract(pages_df), "page_id", "text") == expected
    assert extract(create_literal_table(spark, SCHEMA)).isEmpty()


def test_page_texts_query_matches_reference(spark, medium_dir):
    def extract_article(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<.*?>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = fetch_sql_rows("SELECT page_id, url, html FROM pages", medium_dir)
    assert_rows(
        queries.page_texts(spark, medium_dir).drop("by_consensus"),
        [
            (n, url, extract_article(source), len(extract_article(source)))
            for n, url, source in pages
        ],
    )
