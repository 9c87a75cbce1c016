"""Block rules on made-up pages."""

from __future__ import annotations

import pytest

from matchday.llm.main_text import extract_main_text, main_text

LONG = "This is the story of a town and of the people who lived in it for as long as they could."

RUSSIAN = "Это история города и людей, которые жили в нём так долго, как только могли себе позволить."

PAGES = [
    (None, ""),
    ("", ""),
    ("<p>", ""),
    (f"<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{LONG}<br>More &amp; more&nbsp;text<p>End.</article><footer>&copy; me</footer>", f"Title {LONG} More & more text End."),
    (f"<div class='ad'>{LONG}</div><div><p>{LONG}</p><p>Short.</p></div><div id=comments><p>{LONG}</p></div>", f"{LONG} Short."),
    (f"<article><p>{LONG}</p><script>if (a<b) x('</p>')</script><ul><li><a href=1>one link</a><li><a href=2>two</a></ul><section class=comments>{LONG}</section></article>", LONG),
    ("<header>Site</header><article><header><h1>Only a headline</h1></header></article>", "Only a headline"),
    (f"<form><input><main>{LONG}</main></form><aside>{LONG}</aside>", LONG),
    (f"<div class='layout has-sidebar'><article><p>{LONG}</p></article><div class='sidebar'>{LONG}</div></div>", LONG),
    (f"<article><div class='post share-enabled'><p>{LONG}</p></div><div class='share'>Send it</div></article>", LONG),
    (f"<article><p>{RUSSIAN}</p><p><a href=x>Ещё</a></p><p>{RUSSIAN}</p></article>", f"{RUSSIAN} {RUSSIAN}"),
    ("<article><p>Коротко.</p><p><a href=x>Ещё</a></p><p>Ясно.</p></article>", "Коротко. Ясно."),
    (f"<p>{RUSSIAN}</p><nav>{RUSSIAN}</nav>", RUSSIAN),
    ("<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>", " ".join([LONG] * 20_000)),
    (f"<p hidden>{LONG}</p><article>a <b>b</b>\n\n c<!-- {LONG} --></article><style>p{{}}", "a b c"),
]


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_every_page_keeps_its_row_and_columns(spark):
    rows = [(i, html, "old", "u") for i, (html, _) in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, url string")
    found = extract_main_text(pages).collect()
    assert sorted((r.page_id, r.text, r.n_chars, r.url) for r in found) == sorted((i, t, len(t), "u") for i, (_, t) in enumerate(PAGES) for _ in range(2))
    assert extract_main_text(pages.limit(0)).count() == 0
