"""Groups of similar documents against a comparison of all pairs."""

import random

import pytest

from tillroll.llm import jaccard
from tillroll.llm.jaccard import similar_documents


def all_pairs(rows, percent):
    sets, group = [], list(range(len(rows)))
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            common = len(one & other)
            if one and other and 100 * common >= percent * (len(one) + len(other) - common):
                group[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


def corpus(seed):
    """Made-up texts: copies of a few with some words changed, some with part of another text."""
    draw = random.Random(seed)
    names = [f"w{n}" for n in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "a b"), (4, "A  b"), (5, "b a"), (6, "x " * 900), (7, "x " * 30), (8, "É b c d e f"), (9, "é b c d e f")]
    texts = [draw.choices(names, k=draw.randint(3, 200)) for _ in range(15)]
    for doc_id in range(10, 400):
        words = list(draw.choice(texts))
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice([*names, "Q"])
        if draw.random() < 0.3:
            words += draw.choice(texts)[: draw.randint(0, 40)]
        rows.append((doc_id, " ".join(words)))
    return rows + draw.sample(rows, 9)  # whole rows repeat


@pytest.mark.parametrize("block_size", [2_000_000, 3_000, 300])
def test_equals_all_pairs(spark, monkeypatch, block_size):
    monkeypatch.setattr(jaccard, "BLOCK_SIZE", block_size)
    rows = corpus(block_size)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, size int").repartition(5)
    assert sorted(tuple(r) for r in similar_documents(docs).collect()) == all_pairs(rows, 80)


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "d"), (None, None)], "doc_id long, text string")
    got = sorted(similar_documents(docs).collect(), key=str)
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [(None, 1, 7), (7, 1, 7), (None, 1, None), (None, 0, None)]))
    assert similar_documents(docs.limit(0)).count() == 0


def test_a_long_text_and_its_near_copy(spark):
    words = [f"w{n % 7001}x{n % 13}" for n in range(120_000)]
    texts = [" ".join(words), " ".join(words[:60_000] + ["new"] + words[60_000:]), " ".join(words[:70_000])]
    got = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in got) == [0, 0, 2]
