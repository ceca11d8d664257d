"""Main text of invented pages."""

from __future__ import annotations

import pytest

from starmart.llm.page_text import extract_text, main_text

LONG = "A long paragraph of the article that goes on for a while, with enough words to count as text."
PAGES = [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>", ""),
    (f"<head><title>T</title></head><body><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>Accept</div>"
     f"<article><header><h1>Head &amp; line</h1></header><p>Short.<br>Next<p><b>{LONG}</b> x</p><section id=comments><p>{LONG} I agree!</p></section></article>"
     f"<aside>{LONG}</aside><form>Name <input></form><footer>&copy; me</footer>", f"Head & line\n\nShort. Next\n\n{LONG} x"),
    (f"<div class=menu><a>a</a><a>b</a></div><div><a>x</a><a>y</a><a>z</a></div><div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n\n{LONG}"),
    *((f"<div class='{c}'><nav>Menu</nav><article><h1>Head</h1><p>{LONG}</p></article><div class=sidebar><p>{LONG}</p></div></div>", f"Head\n\n{LONG}")
      for c in ("layout has-sidebar", "content no-comments", "with-nav")),
    (f"<div class='page-widget'><p>{LONG}</p><p>{LONG}</p></div><div class=widget>{LONG}</div><div id=comments><p>{LONG * 9}</p></div>", f"{LONG}\n\n{LONG}"),
    (f"<article><p class=notice>{LONG}</p><p id=share-of-market>Half.</p><div class=share><p>Tell others</p></div></article>", f"{LONG}\n\nHalf."),
    (f"<div><a>x</a></div><div><h2>Head</h2>{3 * f'<p>{LONG}</p>'}<ul>{6 * '<li>item</li>'}</ul>{3 * f'<p>{LONG}</p>'}</div>",
     "\n\n".join(["Head", *[LONG] * 3, *["item"] * 6, *[LONG] * 3])),
    ("<article><h1>Tiny</h1><script>if (a < b) '</p>'</script><![CDATA[x]]><p>end &am", "Tiny\n\nend &am"),
]


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(i // 2, None, h, "kept out") for i, (h, _) in enumerate(PAGES)], "page_id bigint, url string, html string, text string")
    assert sorted(r["text"] for r in extract_text(pages).collect()) == sorted(t for _, t in PAGES)
    assert extract_text(pages.limit(0)).count() == 0


def test_many_unclosed_and_stray_tags_take_little_time():
    from time import process_time

    began = process_time()
    assert main_text("<b><div>" + "<i>" * 50_000 + "</b>" * 50_000 + LONG) == LONG
    assert main_text("<div>" * 100_000 + LONG + "</p>" * 100_000) == LONG
    assert process_time() - began < 5
