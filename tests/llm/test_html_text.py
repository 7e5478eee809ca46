import pytest

from barlake.llm.html_text import extract_main_text

# Made-up pages; each must give the same three blocks.
BODY = (
    "<p>The harbour wall was repaired on Monday after two winters of storms had opened a gap near the lighthouse.</p>"
    "<p>Fishermen said the new wall was higher than the one their grandparents had known.</p>"
)
WANTED = "Harbour\n\n" + BODY.replace("</p><p>", "\n\n").replace("<p>", "").replace("</p>", "")
COMMENT = "<article><h1>Me</h1><p>I walked there yesterday and the view is still as lovely as it was when I was a child.</p></article>"
PAGES = {
    "plain": f"<article><h1>Harbour</h1>{BODY}</article>",
    "all in a form": f"<form action=x><h1>Harbour</h1>{BODY}</form>",
    "wrapper named after its sidebar": f"<div class='layout has-sidebar'><article><h1>Harbour</h1>{BODY}</article><div class=sidebar><p>Five long reads for a quiet weekend.</p></div></div>",
    "headline in the article's header": f"<header><h1>The Daily Lantern</h1></header><article><header><h1>Harbour</h1></header>{BODY}</article>",
    "apostrophe in a value": f"<article><h1 title=don't>Harbour</h1>{BODY}</article>",
    "more comments than text": f"<article><h1>Harbour</h1>{BODY}</article><section class=comments>{COMMENT * 9}</section>",
}


@pytest.fixture(scope="session")
def texts(spark):
    rows = [(i, name, f"<body>{html}</body>", "x", 1) for i, (name, html) in enumerate(PAGES.items())]
    rows += [(90, "null", None, "x", 1), (91, "empty", "", None, 1), (None, None, "<p>", "x", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, blocks int")
    assert extract_main_text(pages.where("page_id < 0")).count() == 0
    return {r.url: r.text for r in extract_main_text(pages).collect()}


@pytest.mark.parametrize("layout", PAGES)
def test_common_layouts_keep_their_article(texts, layout):
    assert texts[layout] == WANTED


def test_pages_without_text(texts):
    assert texts["null"] == texts["empty"] == texts[None] == ""
