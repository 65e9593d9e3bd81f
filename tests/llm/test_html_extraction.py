"""Tests for main text extraction on handwritten pages, synthetic sites with known articles, and the sample pages."""

import re
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtide.llm.html_extraction import extract_main_text
from railtide.llm.queries import page_texts
from railtide.llm.wrappers import Slot, extract_site_texts, count_tree_matches
from tests.llm.support import frame, generate_text
from tests.support import LazyTables, assert_same_rows, collect_rows

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
# Some of these pages are deliberately malformed.
SINGLE_PAGE_CASES = {
    "": "",
    "just text": "just text",
    "<P>a<B>b</b>\n c<br>d<p>e &amp;lt; &#x1F600;&nbsp;&copy 1 < 2": "ab c d e &lt; 😀 © 1 < 2",
    '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">seen': "seen",
    "<header>Site</header><article><header><h1>Title</h1></header>Text<footer>Tags</footer></article>": "Title Text",
    '<p>a</p><div class="cookie-notice">b</div><aside>c</aside><form><label>d</form><p hidden>e<p>f': "a f",
    '<main><p>Story<section id="comments"><article>A much longer reply</article></section></main>': "Story",
    "<form><div class=has-sidebar><h1>Title</h1><p>Text <span class=ad>Buy</span>here</div></form>": "Title Text here",
    "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul><p>See <a href=/y>this</a> page": "See this page",
    "<article><table><tr><td>a<td>b<tr><td>c</table><ol><li>d<li>e</ol></article><div>else</div>": "a b c d e",
    "<article><h1>Title</h1>Text<article>A far longer answer</article></article><article>Next</article>": "Title Text",
    "<div class=post-header><h1>Title</h1></div><div><p>The whole story</div><article>Ad": "Title The whole story",
    "<pre>x = 1 <span class=comment># one</span></pre><h2 id=social-life>Life</h2>": "x = 1 # one Life",
    "<div>" * 5000 + "deep": "deep",
    "</div></p>before<a href='never closed": "before",
    "&#" + "9" * 5000 + ";": "�",
}


def site_page(number: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text. The markup does not distinguish content from boilerplate."""
    title = generate_text(number, 5)
    paragraphs = [generate_text(f"{number}.{i}", 25) for i in range(2 + number % 5)]
    body = "".join(
        f"<p>{text}</p>"
        for text in [*paragraphs, "Thank you for reading, and do come again."]
    )
    parts = [
        "<div>The Daily Example, since this morning</div>",
        "<div><blockquote>We are closed on Sundays.</blockquote></div>" * (number % 2),
        f"<div><div><h1>{title}</h1>{body}</div><div><h3>Weather</h3><p>{generate_text(-number, 6)}</p></div></div>",
        f"<div><p>{generate_text('small print', 300)}</p></div>",
    ]
    return "".join(parts), " ".join([title, *paragraphs])


@pytest.mark.parametrize("html", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_text_from_single_page(html):
    assert extract_site_texts([html]) == [SINGLE_PAGE_CASES[html]]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <td> <tr> <h1> <b> </b> <nav> < ' x y".split()
            )
        )
    )
)
def test_handles_arbitrary_markup(pages):
    assert len(extract_site_texts(["".join(page) for page in pages])) == len(pages)


def test_simple_tree_matching_respects_hierarchy_and_order():
    def make_tree(label, *children):
        return Slot(label, label, list(children), [])

    a = make_tree(
        "r",
        make_tree("x", make_tree("1"), make_tree("2")),
        make_tree("y"),
        make_tree("z", make_tree("3")),
    )
    b = make_tree(
        "r",
        make_tree("y"),
        make_tree("x", make_tree("2"), make_tree("3"), make_tree("1")),
        make_tree("z"),
    )
    assert (
        count_tree_matches(a, a, {}),
        count_tree_matches(a, b, {}),
        count_tree_matches(a, make_tree("s", a), {}),
    ) == (7, 4, 0)


def test_infers_template_from_multiple_pages():
    pages, articles = zip(*map(site_page, range(1, 9)))
    assert extract_site_texts(pages) == list(articles)
    assert extract_site_texts(pages[:1]) != [articles[0]]


def test_handles_multiple_layouts_per_host():
    stories = [generate_text(f"story {number}", 900) for number in range(6)]
    table_pages = [
        (f"<table><tr><td>{generate_text(text, 9)}<td><p>{text}</table>", text)
        for text in stories
    ]
    pages, articles = zip(*table_pages, *map(site_page, range(1, 9)))
    assert extract_site_texts(pages) == list(articles)


def test_aligns_large_grids_of_identical_cells():
    row = "<div>" + "<div>cell</div>" * 20 + "</div>"
    grid = f"<div>{row * 20}</div>" * 20
    assert extract_site_texts([f"{grid}<p>page {number}" for number in range(3)]) == [
        "page 0",
        "page 1",
        "page 2",
    ]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    assert (
        extract_site_texts(
            [f"<p>The one story<script>{number}</script>" for number in range(9)]
        )
        == ["The one story"] * 9
    )


def test_handles_edge_cases_and_host_skew(spark):
    long_article = [generate_text(number, 8) for number in range(20_000)]
    rows = [
        *(
            (number, f"https://user@Hot.example:{number}/a", *site_page(number))
            for number in range(1, 400)
        ),
        (500, None, "<p>no address", "no address"),
        (501, "nonsense", None, ""),
        *[(None, "http://twice.example", "<p>é😀", "é😀")] * 200,
        (
            502,
            "http://long.example",
            "".join(f"<div><p>{text}</div>" for text in long_article),
            " ".join(long_article),
        ),
    ]
    pages_df = frame(
        spark, [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    expected = [
        {"page_id": page_id, "url": url, "text": text, "n_chars": len(text)}
        for page_id, url, _, text in rows
    ]
    assert_same_rows(
        collect_rows(extract_main_text(pages_df, cohort_size=30)), expected
    )
    assert collect_rows(extract_main_text(frame(spark, [], PAGE_SCHEMA))) == []


def test_removes_boilerplate_from_large_pages(spark):
    script, rows, articles = f"<script>{'x' * 900_000}</script>", [], {}
    for number in range(1, 13):
        html, article = site_page(number)
        long_word = f"{number:02}" * 450_000
        rows.append((number, "http://scripts.example", script + html))
        rows.append(
            (
                -number,
                "http://essays.example",
                html.replace("<p>Thank you", f"<p>{long_word}<p>Thank you"),
            )
        )
        articles |= {number: article, -number: f"{article} {long_word}"}
    result = collect_rows(
        extract_main_text(
            frame(
                spark, [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
            )
        )
    )
    assert sorted(
        row["page_id"] for row in result if row["text"] == articles[row["page_id"]]
    ) == sorted(articles)


def test_infers_rare_layout_across_cohorts_but_not_across_hosts_or_from_duplicates(
    spark,
):
    def make_page(page_id: int, host: str, article: str, has_notice: bool) -> dict:
        notice = "<blockquote>Prices may change.</blockquote>" * has_notice
        return {
            "page_id": page_id,
            "url": f"http://{host}.example",
            "html": f"<article><p>{article}</p>{notice}",
        }

    pages = [
        make_page(page_id, "large", generate_text(page_id, 20), page_id < 5)
        for page_id in range(200)
    ]
    pages += [
        make_page(page_id, "copies", "The one story.", True)
        for page_id in range(200, 230)
    ]
    texts = {
        row["page_id"]: row["text"]
        for row in collect_rows(extract_main_text(frame(spark, pages, PAGE_SCHEMA), 5))
    }
    assert [texts[page_id] for page_id in range(200)] == [
        generate_text(page_id, 20) for page_id in range(200)
    ]
    assert {texts[page_id] for page_id in range(200, 230)} == {
        "The one story. Prices may change."
    }


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = []
    for page in LazyTables(sample)["pages"]:
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(collect_rows(page_texts(spark, sample)), expected)
