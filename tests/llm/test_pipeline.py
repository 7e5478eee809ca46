import os
from collections import Counter

import pytest

import corpus_pipeline


def test_stages_take_effect_in_turn(spark, tmp_path):
    """Good prose stays, one of each group of copies; the packed pieces cover what mixing chose."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # made-up documents: prose, an exact copy, a near copy, and junk, in two sources
    prose = {i: " ".join(f"Plain words {i} and {i * k} follow here." for k in range(40)) for i in range(60)}
    rows = [(i, text, f"s{i % 2}") for i, text in prose.items()]
    rows += [(100 + i, text.replace(" ", "  ", 3), "s0") for i, text in list(prose.items())[:20]]
    rows += [(200 + i, text + " One more.", "s1") for i, text in list(prose.items())[20:40]]
    rows += [(300 + i, "#$% " * (50 + i), "s0") for i in range(40)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 300)) for i, _, _ in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{number}")
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert number == 4 or docs.columns == before.columns
    good = [i for i, _, _ in rows if i < 300]
    assert ids[0] == sorted(good)
    assert ids[1] == [i for i in sorted(good) if not 100 <= i < 200]
    assert ids[2] == list(range(60))
    assert ids[3] and set(ids[3]) <= set(ids[2])
    tokens = Counter()
    for piece in docs.collect():
        tokens[piece.doc_id] += piece.length / piece.doc_tokens
    assert {i: round(n, 6) for i, n in tokens.items()} == Counter(ids[3])
