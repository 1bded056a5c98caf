"""Main text of web pages. All pages are made up for the tests."""

import pytest

from pitwall.llm.main_text import extract, main_text

LONG = "This sentence is part of a made-up story, and it goes on for quite a while so that it reads as running text."
MENU = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(8))


def page(body: str, head: str = "<title>Never shown</title><style>p{}</style>") -> str:
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("no markup at all", "no markup at all"),
        (page(""), ""),
        # Menus, adverts, forms, footers and comments go; short lines of the article stay.
        (
            page(
                f"<nav><ul>{MENU}</ul></nav><div class='cookie-notice'>{LONG}</div><article><header><h1>Title &amp; more</h1><p>12 May</p></header>"
                f"<p>{LONG}<p>Short.</p><div class=ad>{LONG}</div><ul><li>one<li>two</ul><p>a<br>b &lt;c&gt; &#233;</p><form>Name <input></form>"
                f"<section id='comments'><article><p>{LONG}</p></article></section></article><aside>{LONG}</aside><footer>&copy; us</footer>"
            ),
            f"Title & more\n\n{LONG}\n\nShort.\n\none\n\ntwo\n\na b <c> é",
        ),
        # Without semantic elements the ratio of text to tags finds the article.
        (
            page(f"<div class='x1'>{MENU}</div><div class='x2'><h1>T</h1><p>{LONG}</p><p>Mid.</p><p>{LONG}</p></div><div><a href='/'>Home</a></div>"),
            f"T\n\n{LONG}\n\nMid.\n\n{LONG}",
        ),
        # A name on the element around everything says nothing.
        (page(f"<div class='page has-sidebar'><main><h1>T</h1><p>{LONG}</p></main><div class='sidebar'>{LONG}</div></div>"), f"T\n\n{LONG}"),
        # A comment within the article, inline adverts, and markup in a script.
        (page(f"<article><!-- <p>no</p> --><p>A <span class='ad'>buy <span>now</span></span>b {LONG}</p><script>'<p>no</p>'</script></article>"), f"A b {LONG}"),
        # Pages that end within a tag, a reference, or an open script.
        (f"<article><p>{LONG}</p><p>End &am</p", f"{LONG}\n\nEnd &am"),
        (f"<article><p>{LONG}</p><script>var a = '<p>", LONG),
        (f"<article><p>{LONG}</p></div></span></article></article><footer>x", LONG),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


def test_very_long_and_deep_pages():
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000).count("\n\n") == 19_999
    assert main_text("<div>" * 50_000 + LONG) == LONG


def test_rows(spark):
    """Odd rows: nulls in every column, a repeated row, and a column named like a result."""
    html = page(f"<article><p>{LONG} 😀</p></article>")
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (None, None, None, None), (2, None, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    text = f"{LONG} 😀"
    found = sorted(map(tuple, extract(pages).collect()), key=str)
    assert found == sorted([(1, "u", text, len(text))] * 2 + [(None, None, "", 0), (2, None, "", 0)], key=str)
    assert extract(pages.limit(0)).count() == 0
