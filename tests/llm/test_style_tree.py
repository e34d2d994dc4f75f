"""Tests for main-text extraction, using synthetic websites."""

import re
from html import unescape

import pytest

from flowsieve.llm import queries
from flowsieve.llm.page_outline import Outline
from flowsieve.llm.style_tree import extract_main_text
from flowsieve.sources.tables import read_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

_PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_non_semantic_page(seed):
    """Return HTML and expected text for a page whose markup does not identify boilerplate or reader comments."""
    title, first, second = (
        generate_text((seed, part), 5 + 20 * part) for part in range(3)
    )
    html = f"""{"<div>Sale today!</div>" * (seed % 3 == 0)}<div>{generate_text("welcome", 30)}</div>
        <div><h1>{title}</h1><p>{first}<div class=x1>{generate_text(seed % 2, 20)}</div><p>{second}<p>Said everywhere.</div>
        <div class=k7><p>{generate_text((seed, "comment"), 90 if seed == 1 else 15)}</div>
        <div>{generate_text("legal", 200)} Seen {seed} times.</div>"""
    return html, f"{title} {first} {second} Said everywhere."


def make_blog_page(seed):
    """Return HTML and expected text for a post with a numeric table and a video, where the h1 is the site name."""
    title = generate_text((seed, "title"), 5)
    text = generate_text((seed, "post"), 40)
    html = f"""<header><h1>Blog</h1></header><article><header><h2>{title}</h2></header><p>{text}
        <table><tr><td>{seed}0.5<td>{7 * seed}</table><video>Cannot be played.</video></article>"""
    return html, f"{title} {text} {seed}0.5 {7 * seed}"


SEMANTIC_PAGE = f"""<!DOCTYPE html><title>Title</title><body class="has-sidebar"><form><header>Site</header>
    <div><a href=/a>One</a> | <a href=/b>Two</a></div><div id=cookieNotice>We use cookies.</div>
    <main><article><header><h1>Head&shy;line</h1></header><p>{generate_text(1, 99)} <a href=/c>link</a>.<ul><li>a<li>b</ul>
    <div class="ad">Buy</div><form><label>Mail</label></form></article>
    <section class=comments><article><p>{generate_text(2, 50)}</article></section></main><footer>End</footer></form>"""


@pytest.mark.usefixtures("as_if_large")
def test_removes_boilerplate_and_keeps_articles_across_site_layouts(spark):
    duplicate_html = f"<div><h1>Only</h1><p>{generate_text(0, 40)}</p></div>"
    cases = [
        *(
            (f"https://Big.example:8080/{i}", *make_non_semantic_page(min(i, 20)))
            for i in range(30)
        ),
        *((f"http://blog.example/{i}", *make_blog_page(i)) for i in range(8)),
        (
            "http://single.example/",
            SEMANTIC_PAGE,
            f"Head\xadline {generate_text(1, 99)} link. a b",
        ),
        *(
            (
                f"http://copy.example/{i}",
                f"{duplicate_html}<nav>{generate_text(i, 3)}</nav>",
                f"Only {generate_text(0, 40)}",
            )
            for i in range(3)
        ),
        (
            "http://empty.example/",
            "<nav>Menu</nav><article></article><footer>End</footer>",
            "",
        ),
        *[
            (
                "http://deep.example/",
                "<div>" * 3_000 + generate_text(3, 20_000),
                generate_text(3, 20_000),
            )
        ]
        * 2,
        (None, "plain &lt;text&gt;", "plain <text>"),
        ("not a url", "", ""),
        (None, None, ""),
    ]
    pages_df = make_df(
        spark, _PAGES_SCHEMA, [(None, url, html) for url, html, _ in cases]
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "host", "layout")
    )
    expected = [(url, text, len(text), "clash") for url, _, text in cases]
    assert_same_rows(extracted_df.select("url", "text", "n_chars", "host"), expected)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e</b>f", ["ab c d", "ef"]),
        ('<script>var a = "</p>x";</script>a<!-- <p>b --><STYLE>p{}</style >', ["a"]),
        ('<a title="1 > 0" href=x>1 < 2 &amp;&#32;3</a>', ["1 < 2 & 3"]),
        (
            '<p hidden>a</p><p style="display: none">b</p><table><tr><td>c<td>d<tr><td>e</table>',
            ["c", "d", "e"],
        ),
        ("</div>a<div class=", ["a"]),
    ],
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [block.text for block in Outline(html).blocks] == blocks


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(html):
        return " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )

    expected = [
        (page.page_id, extract_article_text(page.html))
        for page in read_table(spark, sample_dir, "pages").collect()
    ]
    assert_same_rows(
        queries.main_texts(spark, sample_dir).select("page_id", "text"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, _PAGES_SCHEMA, [])).collect() == []
