"""Piece ids against SentencePiece, and round trips under merge-dropout."""

import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece

from tillroll.llm.pieces import decode_pieces, encode_pieces, piece_model

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "", " ", "  a  b ", "Hello world, it's   fine.\n\tNew line ", "\x00\x01 odd \x02", "漢字 かな 👍🏽", "é" * 300, "x" * 5000,
    " ".join(["internationalisation"] * 50), "ab" * 60 + " " * 40 + "end", "  　", "No\r\nfinal",
    "".join(map(chr, range(ord("\\")))),  # leaves no earlier character to split words at
]


def test_without_dropout_ids_are_those_of_sentencepiece():
    texts = TEXTS + [" ".join(random.Random(n).choices(" ".join(TEXTS).split(" "), k=40)) for n in range(40)]
    ids, counts = piece_model(FILE).encode(pa.array(texts), np.zeros(len(texts), np.uint64), 0, 0)
    want = sentencepiece.SentencePieceProcessor(model_file=FILE).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_long_and_short_words_merge_alike():
    model, draw = piece_model(FILE), random.Random(2)
    for n in range(200):
        word = " " + "".join(draw.choices("aeinrst", k=draw.randint(1, 40)))
        ids = model.char_ids[[ord(c) for c in word]]
        key = np.uint64(n)
        assert model.merge(ids.copy(), np.array([len(ids)]), np.array([key]), 0.3)[0].tolist() == model.merge_long(ids, key, 0.3).tolist()


def test_dropout_varies_and_decodes_to_the_same_texts(spark):
    texts = [*TEXTS, "▁ kept ▁apart", None]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts * 3)] + [(None, "a", "x")], "doc_id long, text string, ids string")
    runs = []
    for seed in (1, 1, 2):
        encoded = encode_pieces(docs.repartition(3), FILE, dropout=0.2, seed=seed)
        decoded = {r.doc_id: r.text for r in decode_pieces(encoded, FILE).collect()}
        assert decoded == {n: t or "" for n, t in enumerate(texts * 3)} | {None: "a"}
        runs.append({r.doc_id: bytes(r.ids) for r in encoded.collect()})
    assert runs[0] == runs[1] != runs[2]
    repeated = np.frombuffer(runs[0][8], "<u4")
    plain, _ = piece_model(FILE).encode(pa.array([TEXTS[8]]), np.zeros(1, np.uint64), 0, 0)
    assert len(repeated) > len(plain)
    assert encode_pieces(docs.limit(0), FILE).count() == 0


def test_each_occurrence_skips_its_own_merges(monkeypatch):
    model, texts = piece_model(FILE), pa.array(["internationalisation"] * 2000 + [" ".join(TEXTS)])
    keys = np.arange(len(texts), dtype=np.uint64) << np.uint64(20)
    ids, counts = model.encode(texts, keys, 0.1, 0)
    found = [tuple(part) for part in np.split(ids, np.cumsum(counts)[:-1])][:2000]
    assert len(set(found)) > 16
    monkeypatch.setattr("tillroll.llm.pieces.LONG_WORD", 0)  # merges every occurrence by itself
    alone, alone_counts = model.encode(texts, keys, 0.1, 0)
    assert ids.tolist() == alone.tolist() and counts.tolist() == alone_counts.tolist()
