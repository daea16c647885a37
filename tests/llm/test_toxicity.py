"""Held-out accuracy of the toxicity classifier on made-up texts, and odd tables."""

import random

import numpy as np
import pyarrow as pa

from tillroll.llm.toxicity import score_toxicity, train, train_toxicity

# invented insults, so that the test needs no real ones
RUDE = ["grumblewort", "snotfink", "dungbrain"]
PLAIN = ["river", "stone", "brain", "worthy", "grumble", "finch", "market", "window", "sonnet", "dune", "green", "letter"]


def text(draw, rude):
    words = draw.choices(PLAIN, k=draw.randint(20, 80))
    for _ in range(3 if rude else 0):
        words[draw.randrange(len(words))] = draw.choice(RUDE)
    return " ".join(words)


def examples(n, seed):
    draw = random.Random(seed)
    labels = np.array([int(draw.random() < 0.3) for _ in range(n)])
    return [text(draw, label) for label in labels], labels


def test_held_out_texts_and_unseen_spellings():
    model = train(*examples(600, 1))
    texts, labels = examples(300, 2)
    assert ((model.scores(pa.array(texts)) >= 0.5) == labels).mean() > 0.97
    plain = " ".join(PLAIN * 3)
    scores = model.scores(pa.array([plain, f"{plain} SNOTFINKS!! snotfinck snott-fink", "", plain * 500]))
    assert scores[1] >= 0.5 > max(scores[0], scores[2], scores[3])


def test_repeated_ids_and_labels_count_once(spark, monkeypatch):
    texts, labels = examples(40, 4)
    copies = [(0, f"{n} {texts[0]}") for n in range(500)] + [(1, texts[1])] * 500
    docs = spark.createDataFrame([*enumerate(texts), *copies], "doc_id long, text string")
    known = spark.createDataFrame([(n, int(x)) for n, x in enumerate(labels)] * 3, "doc_id long, toxic int")
    seen = []
    monkeypatch.setattr("tillroll.llm.toxicity.train", lambda texts, labels, share: seen.append((len(texts), labels.sum(), share)))
    train_toxicity(docs, known)
    assert seen == [(40, labels.sum(), labels.mean())]


def test_tables(spark):
    texts, labels = examples(400, 3)
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (1000, ""), (1000, "")], "doc_id long, text string")
    known = spark.createDataFrame([(n, int(x)) for n, x in enumerate(labels)] + [(5000, 1), (None, 1), (1000, None)], "doc_id long, toxic int")
    scored = score_toxicity(docs, train_toxicity(docs, known)).collect()
    assert len(scored) == 403 and all(0 <= r.toxicity <= 1 for r in scored)
    assert sum((r.toxicity >= 0.5) == labels[r.doc_id] for r in scored if r.doc_id is not None and r.doc_id < 400) > 390
    model = train_toxicity(docs.limit(0), known.limit(0))
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert len({r.toxicity for r in score_toxicity(docs, model).collect()}) == 1
