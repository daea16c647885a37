"""Token ids against the tokenizer itself, and packings against their limits."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm.packing import pack, pack_documents, pack_lengths, sequences
from tillroll.llm.tokens import word_tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "", " \n ", "Hello, world. It's the end...", "ΑΣ ΣΑΣ. İstanbul ŒUVRE, Straße.", "ábc Å x y　z",
    "key=12345, (ok).,", "don't we'll 'tis", "漢字 かな 漢字.", "<|endoftext|> <|startoftext|>", "👍🏽 ok,ok", "A." * 5000, "ﬁ ǅ ᾳ ŉ",
]


def test_ids_are_those_of_the_tokenizer():
    texts = TEXTS + [" ".join(random.Random(n).choices(" ".join(TEXTS[:-2]).split(), k=60)) for n in range(50)]
    want = [e.ids for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
    ids, lengths = word_tokenizer(FILE).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == want


@pytest.mark.parametrize("seed", range(6))
def test_every_piece_is_packed_once(seed):
    draw = random.Random(seed)
    capacity = draw.choice([7, 50, 512])
    counts = {draw.randint(1, capacity): draw.randint(1, 3000) for _ in range(draw.choice([1, 3, 60]))}
    bins = pack_lengths(counts, capacity)
    packed = Counter()
    for lengths, count in bins:
        assert count > 0 and sum(lengths) <= capacity
        for length in lengths:
            packed[length] += count
    assert packed == counts


def test_exact_complements_fill_sequences():
    assert sum(b.count for b in pack_lengths({60: 5, 40: 5, 50: 4, 30: 2, 20: 2}, 100)) == 8
    assert pack_lengths({}, 100) == []
    draw = random.Random(1)
    counts = Counter(min(4096, int(draw.expovariate(1 / 900)) + 1) for _ in range(50_000))
    total = sum(n * c for n, c in counts.items())
    assert sum(b.count for b in pack_lengths(counts, 4096)) <= -(-total // 4096) * 1.001 + 1


def test_documents_round_trip(spark):
    texts = [*TEXTS, None, *["word " * n for n in range(1, 200)], "long text, " * 5000]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, length string").repartition(5)
    packed = pack_documents(docs, FILE, capacity=512, with_ids=True)
    rows = packed.toPandas()
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(packed).collect()}
    tokenizer = Tokenizer.from_file(FILE)
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        want = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1])
        assert pieces.piece.tolist() == list(range(len(pieces))) and set(pieces.length[:-1]) <= {512}
        got = np.concatenate([joined[p.sequence_id][p.offset : p.offset + p.length] for p in pieces.itertuples()])
        assert got.tolist() == want.tolist()
        assert all(zlib.crc32(want[p.start : p.start + p.length].astype("<u4").tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    assert rows.length.sum() == sum(map(len, joined.values())) and max(map(len, joined.values())) <= 512


def test_frequent_lengths_are_numbered_in_groups(spark):
    lengths = [8] * 300 + [1] * 200 + [5, 3] * 40
    rows = spark.createDataFrame([*enumerate(lengths)], "k long, length long").repartition(4)
    for group_rows in (3, 1000):
        places = {}
        for r in pack(rows, ["k"], capacity=8, group_rows=group_rows).collect():
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(places) == 300 + 40 + 25
        for pieces in map(sorted, places.values()):
            assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
            assert sum(n for _, n in pieces) == 8


def test_odd_tables(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id long, body string")
    got = pack_documents(docs, FILE, id_col="id", text_col="body").collect()
    assert sorted(r.offset for r in got) in ([0, 1, 3], [0, 2, 4]) and len({r.sequence_id for r in got}) == 1
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 5)], "k long, length long"), ["k"], capacity=4)
