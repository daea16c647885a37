"""Exact duplicates against a plain grouping in Python."""

import hashlib
from collections import defaultdict

from tillroll.llm import exact_dedup
from tillroll.llm.exact_dedup import exact_duplicates

WHITE = str.maketrans("", "", " \t\n\x0b\x0c\r")
TEXTS = [
    (1, "one two"), (2, "one  two\n"), (3, "onetwo"), (4, "one two"), (5, None), (6, ""), (7, " \t"),
    (8, "é" * 40_000), (9, "é" * 40_000), (10, "é"), (11, "one two\r\n"), (12, "One two"), (0, "onetwo"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(WHITE)].append((-len(text or ""), doc_id))
    found = {}
    for content, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(content.encode()).hexdigest()
        found |= {doc_id: (keep, len(members), doc_id == keep, digest) for _, doc_id in members}
    return found


def test_groups_match_plain_python(spark):
    rows = TEXTS + [(100 + n, "copied text " * (n % 3 + 1)) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r[0]: tuple(r[1:]) for r in exact_duplicates(docs, salts=5).collect()}
    assert got == expected(rows)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(empty).count() == 0
    # columns named like the operator's own do not disturb it
    docs = spark.createDataFrame(
        [(1, "a", "x", 5, "y"), (1, "a", "x", 5, "y"), (None, "a", None, None, None)],
        "id long, body string, content string, size int, text_sha256 string",
    )
    got = exact_duplicates(docs, "id", "body").collect()
    assert [(r.keep_id, r.group_size) for r in got] == [(None, 3)] * 3
    assert sorted(r.kept for r in got) == [False, False, True]


def test_frequent_and_rare_groups_are_joined_alike(spark, monkeypatch):
    rows = [(n, "common" if n % 3 else f"text {n % 30}") for n in range(300)] + [(None, "common")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for share in (0.001, 0.5, 2):
        monkeypatch.setattr(exact_dedup, "FREQUENT", share)
        found.append(sorted(map(str, exact_dedup.exact_duplicates(docs).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 301
