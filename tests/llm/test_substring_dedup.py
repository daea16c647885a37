"""Repeated passages against a search of all windows in order."""

import random
import re

from tillroll.llm.substring_dedup import remove_repeats


def expected(rows, window):
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        found[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return found


def corpus(seed, vocabulary):
    """Made-up texts: fresh words mixed with passages of other texts, runs and whole copies."""
    draw = random.Random(seed)
    names = [f"w{n}" for n in range(vocabulary)]
    passages = [draw.choices(names, k=draw.randint(15, 90)) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "one"), (3, " \n\t"), (4, "a " * 500), (5, "a b " * 400), (6, "é\xa0ü " * 19), (7, "a b " * 30)]
    for doc_id in range(10, 130):
        words = []
        for _ in range(draw.randint(1, 6)):
            words += draw.choices(names, k=draw.randint(0, 60))
            passage = draw.choice(passages)
            cut = draw.randrange(len(passage))
            words += draw.choice([passage, passage[cut:], passage[:cut], passage[cut:] + passage, [draw.choice(names)] * 40])
        rows.append((doc_id, " \n".join(words)))
    rows += [(200 + n, text) for n, (_, text) in enumerate(draw.sample(rows, 20))]
    draw.shuffle(rows)
    return rows


def test_same_words_go_as_in_a_full_search(spark):
    for seed, vocabulary, window in ((1, 3000, 20), (2, 3, 20), (3, 50, 9)):
        rows = corpus(seed, vocabulary)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
        got = {r[0]: tuple(r[1:]) for r in remove_repeats(docs, window).collect()}
        want = expected(rows, window)
        assert {k: v for k, v in got.items() if v != want[k]} == {} and len(got) == len(want)
        assert sum(n for _, n, _ in want.values()) > 500


def test_odd_tables(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(map(str, range(30)))
    rows = [(1, text, 1), (1, text, 1), (1, "other", 1), (None, text, None), (None, None, None), (2, text + " x", 1)]
    docs = spark.createDataFrame(rows, "id long, body string, version int")
    got = sorted(remove_repeats(docs, id_col="id", text_col="body").collect(), key=str)
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 0), (1, 0), (1, 0), (1, 0), (2, 30)]


def test_many_texts_under_one_id(spark):
    """Texts of one id are told apart, however many there are and whatever their length."""
    words = [f"w{n}" for n in range(3000)]
    rows = [(5, " ".join(words[n : n + 1] * 3 + [f"x{n}-{k}" for k in range(n % 40)])) for n in range(1500)]
    passage = " ".join(words[:30])
    rows += [(5, passage), (6, "new " + passage), (7, passage + " end")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in got.where("n_removed > 0").collect()} == {6: 30, 7: 30}
    assert got.count() == len(rows)


def test_a_passage_in_most_documents(spark):
    passage = " ".join(f"p{n}" for n in range(60))
    rows = [(n, f"{n} a{n} {passage} b{n} {n}") for n in range(400)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert {(r.doc_id == 0, r.n_removed, r.text.count("p")) for r in got.collect()} == {(True, 0, 60), (False, 60, 0)}
