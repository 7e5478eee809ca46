import hashlib
import random
import re

import pytest

from barlake.llm import exact_duplicates, shingles


def brute_force_components(rows, percent):
    sets = []
    for _, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return sets, [min(rows[k][0] for k in range(len(rows)) if root[k] == root[i]) for i in range(len(rows))]


def family_rows():
    """Made-up texts: a base with many edited copies, short texts and unrelated ones."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(80):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"Edit{i}"
        rows.append((i * 3, " ".join(words)))
    rows += [(1000 + i, " ".join(f"n{rng.randrange(60)}" for _ in range(i % 12))) for i in range(60)]
    return rows


def test_word_hashes_do_not_depend_on_place():
    one = shingles.shingle_set("a b c d e f")
    assert set(one) < set(shingles.shingle_set("zz  A B\tc d e f"))
    assert len(one) == 2


def test_exact_groups_of_odd_rows(odd_docs, odd_rows):
    groups = {}
    for i, text in odd_rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    wanted = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        wanted += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = [tuple(r) for r in exact_duplicates.exact_duplicate_groups(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    kept = exact_duplicates.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {w[0] for w in wanted if w[3]}


def test_one_row_is_kept_for_each_text(spark):
    # made-up rows: one delivered twice with its id, and equal texts without ids
    rows = [(1, "one"), (1, "one"), (2, "one"), (None, "two"), (None, "two"), (None, "three"), (4, "four")]
    kept = exact_duplicates.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "one"), (None, "two"), (None, "three"), (4, "four")], key=str)


def test_equal_digests_of_different_texts_fail(spark):
    rows = spark.createDataFrame([(1, "d", "one"), (2, "d", "other")], "doc_id bigint, digest string, content string")
    with pytest.raises(Exception, match="same digest"):
        exact_duplicates.repeated_texts(rows).collect()
