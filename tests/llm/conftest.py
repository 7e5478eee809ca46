import pytest

# Made-up rows: a plain text, copies and near copies of it, odd white space, nulls and junk.
PLAIN = " ".join(f"word{i} the{i % 7} of{i % 5}" for i in range(60))


@pytest.fixture(scope="session")
def plain_text():
    return PLAIN


@pytest.fixture(scope="session")
def odd_rows():
    return [
        (5, PLAIN),
        (3, PLAIN.replace(" ", "\n ", 4)),
        (9, PLAIN.replace("word30", "changed")),
        (9, PLAIN.replace("word30", "changed")),
        (1, None),
        (2, ""),
        (4, " \t\n"),
        (None, "an id is missing here"),
        (6, "two words"),
        (7, "two words"),
        (8, "é " * 40_000),
        (10, "a <|endoftext|> b"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with columns whose names clash with those the operators use inside."""
    rows = [(i, text, None if i == 6 else "s", "x", 1, 2.0) for i, text in odd_rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, digest string, copies int, rate double").repartition(3)
