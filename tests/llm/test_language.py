import random

import pytest

from barlake.llm.language import identify_languages, train_languages

DOCS = "doc_id int, text string, lang string, declared string"
PAGES = "page_id int, url string, html string, declared string, scores int, host string"


@pytest.fixture(scope="session")
def pages(spark):
    rows = [(i, "http://a.example/x", html, "x", 1, "h") for i, html in enumerate([None, "", "<html lang=aa><p>abab abab</p>", "<p>" + "ab " * 50_000])]
    return spark.createDataFrame([*rows, (None, None, None, None, None, None)], PAGES)


def test_pages_without_labelled_documents_have_no_language(spark, pages):
    languages, likelihoods = train_languages(spark.createDataFrame([(1, "a text", None, "x"), (2, None, "aa", "x")], DOCS))
    found = identify_languages(pages, languages, likelihoods).collect()
    assert len(found) == 5 and {r.lang for r in found} == {None}
    assert [r.declared for r in found if r.page_id == 2] == ["aa"]


def test_odd_pages_get_a_language(spark, pages):
    model = train_languages(spark.createDataFrame([(1, "abab " * 40, "aa", "x"), (2, "cdcd " * 40, "bb", "x")], DOCS))
    found = {r.page_id: r.lang for r in identify_languages(pages, *model).collect()}
    assert len(found) == 5 and found[2] == found[3] == "aa" and set(found.values()) <= {"aa", "bb"}
    assert identify_languages(pages.where("page_id < 0"), *model).count() == 0


def test_every_label_that_occurs_is_learned(spark):
    # made-up languages, each with letters in an order of its own
    source = random.Random(4)
    texts = {f"l{i:03}": " ".join("".join(source.choices("abcdefghijklmnop", k=6)) for _ in range(12)) for i in range(230)}
    languages, likelihoods = train_languages(spark.createDataFrame([(i, text, lang, "x") for i, (lang, text) in enumerate(texts.items())], DOCS))
    assert languages == sorted(texts) and len(likelihoods) == 230
