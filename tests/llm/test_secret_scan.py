import base64
import hashlib
import re

from pyspark.sql import functions as F

from barlake.llm.secret_scan import KINDS, document_secrets, matches, running_totals, scan_secrets, span_list

# Made-up keys; none of them opens anything.
KEY = base64.b64encode(hashlib.sha256(b"made up").digest()).decode()
TEXTS = {
    1: 'é💡 password = "abc12345" and Token:short and api-key="xxxxxxxxx" apikey= "yyyyyyyyy"',
    2: "token=api_key:longvalue12 secret: secret=abcdefghij",
    3: "AKIA" + "A" * 11 + " AKIA" + "A" * 12 + "b AKIAKIA0123456789AB",
    4: "0" * 31 + " " + "0123456789abcdef" * 3 + "g" + "f" * 32,
    5: f"the key {KEY} is set in application_configuration_loader and org/apache/commons/lang",
    6: None,
    7: "",
    8: "-" * 5000 + " " + "secret=aaaaaaaaaa\n" * 1500,
    9: "ab" * 40_000,
}


def known_spans(text: str) -> list[tuple]:
    """The known formats as Python's own regular expressions find them."""
    assigned = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def test_secrets_are_found_where_they_stand(spark):
    words = "the application of a configuration loader is set in common order and other words of the text are ordinary"
    rows = [(i, text, 1, "s") for i, text in TEXTS.items()] + [(100, words, 1, "s"), (None, TEXTS[1], 1, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, found int, spans string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_secrets(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text in TEXTS.items():
        assert [s for s in got[doc_id] if KINDS[s[1]] != "random"] == known_spans(text or "")
    at = TEXTS[5].index(KEY)
    assert got[5] == [(at, KINDS.index("random"), at + len(KEY))]
    assert got[100] == [] and got[None] == got[1]
    assert scan_secrets(docs.where("doc_id < 0")).collect() == []


def test_counts_of_each_kind(spark, tmp_path):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for row in document_secrets(spark, str(tmp_path)).collect():
        spans = known_spans(TEXTS[row.doc_id] or "")
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(kind == k for _, kind, _ in spans) for k in range(3)]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
        assert row.n_random == row.spans.count("random:")


def test_random_strings_and_identifiers_are_told_apart(spark):
    names = ["getElementsByClassName", "MAX_CONNECTIONS_PER_HOST", "user_profile_image_settings", "12345678901234567890", "=" * 40]
    keys = [hashlib.sha256(bytes([i])).hexdigest()[:24].upper() for i in range(40)] + [base64.b64encode(hashlib.md5(bytes([i])).digest()).decode().strip("=") for i in range(40)]
    words = " ".join("get elements by class name max connections per host user profile image settings the of and in to is for on with as at".split() * 50)
    docs = spark.createDataFrame([(i, v) for i, v in enumerate([*names, *keys, words])], "doc_id int, text string")
    found = {r.doc_id for r in scan_secrets(docs).where(F.exists("spans", lambda s: s["kind"] == KINDS.index("random"))).collect()}
    assert found.isdisjoint(range(len(names))) and len(names) + len(keys) not in found
    assert len(found) >= 0.95 * len(keys)


def test_running_totals_of_long_arrays(spark):
    lengths = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(2500)), lambda i: i % 7).cast("array<bigint>").alias("n"))
    row = lengths.select("n", running_totals(F.col("n")).alias("before"), running_totals(F.array().cast("array<bigint>")).alias("none")).first()
    assert row.before == [sum(row.n[:k]) for k in range(2500)] and row.none == []


def test_spans_as_text(spark):
    row = spark.createDataFrame([("xx AKIAAAAABBBBCCCC",)], "text string").select(matches(F.col("text"), "A+").alias("m")).first()
    assert [tuple(m) for m in row.m] == [(3, 4, "A"), (6, 11, "AAAAA")]
    one = spark.range(1).select(F.array(F.struct(F.lit(3).alias("start"), F.lit(1).alias("kind"), F.lit(9).alias("end"))).alias("s"))
    assert one.select(span_list(F.col("s"))).first()[0] == "access:3:9"
