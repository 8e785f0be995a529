"""Pages with odd markup, and articles that nothing marks. All pages are made up for the test."""

import pytest

from bankwatch.llm.page_text import extract_pages, main_text

LONG, MORE = "word " * 40, "more text " * 20
AD = "<div class=ad>Buy now</div><ul><li><a href=x>one</a><li><a href=y>two</a></ul><form>Your name</form>"


@pytest.mark.parametrize("page, lines", [
    # Three adverts in the middle of an article that nothing marks.
    (f"<body><nav>Home</nav><div><h2>Title</h2><p>{LONG}</p>{AD * 3}<p>Short.</p><p>{MORE}</p></div><div>Nearby: rain</div></body>",
     ["Title", LONG, "Short.", MORE]),
    (f"<p>{LONG}</p>{AD * 3}<p>{MORE}</p>", [LONG, MORE]),
    # The end of the head may be left out.
    (f"<html><head><title>t</title><meta charset=utf-8><body><article><p>{LONG}</p></article>", [LONG]),
    (f"<article><div class='entry-header'><h1>Title</h1></div><p>{LONG}</p></article><article class=comment><p>{MORE}</p></article>",
     ["Title", LONG]),
    (f"<main><article id=reply-7><p>{MORE}</p></article><p>{LONG}</p></main>", [LONG]),
    (f"<article><p>a &lt;b&gt;\n  c</p><script>if (a<b) '</p>'</script><p>{LONG}<svg>x</article>", ["a <b> c", LONG, "x"]),
    (f"<p>{LONG}<script>never closed <p>{MORE}", [LONG]),
    ("<nav><p>only a menu</p></nav>", []),
])
def test_article_lines(page, lines):
    assert main_text(page) == "\n".join(" ".join(x.split()) for x in lines)


def test_odd_rows_and_clashing_columns(spark):
    very_long = f"<p>{LONG * 20_000}</p>"
    rows = [(1, None, "a"), (1, "", "b"), (1, very_long, "c"), (None, "<p>tiny", "d"), (1, very_long, "c")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_pages(pages).collect()
    assert sorted((r.n_chars, len(r.text)) for r in found) == [(0, 0)] * 3 + [(4_000_000 - 1, 4_000_000 - 1)] * 2
    assert extract_pages(pages.limit(0)).columns == ["page_id", "text", "n_chars"]
