"""SimHash links and groups against comparisons of all pairs."""

import random
import re

import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm import simhash
from tillroll.llm.simhash import near_duplicates, near_links


def plain_fingerprint(text, words):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, near):
    """Smallest member of each node's group, by repeated passes over all pairs."""
    label, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def signed(n):
    return n - (1 << 64) if n >> 63 else n


def test_links_connect_exactly_what_is_near(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(60)}
    for centre in list(values)[:6]:  # dense and chained neighbourhoods
        for _ in range(25):
            centre ^= sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 4, 5])))
            values.add(centre)
    values = sorted(map(signed, values | {0, (1 << 64) - 1}))
    table = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    links = near_links(table, 4)
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 4 for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = groups(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {v: got.get(v, v) for v in values} == want


def test_documents(spark):
    draw = random.Random(5)
    words = [f"w{n}" for n in range(500)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "A b"), (4, "a  B"), (5, "é É"), (6, "x " * 30_000)]
    for n in range(10, 40):
        text = draw.choices(words, k=200)
        rows.append((n, " ".join(text)))
        text[draw.randrange(200)] = "other"
        rows.append((n + 100, " ".join(text)))
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {doc_id: plain_fingerprint(text, 4) for doc_id, text in rows}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {k: r.component_id for k, r in got.items()} == want
    assert len(set(want.values())) < len(want) - 4  # some near copies were linked


def test_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(1, "a", 7), (1, "a", 7), (None, "a", 7)], "id long, body string, simhash int")
    got = near_duplicates(docs, id_col="id", text_col="body").collect()
    assert [r.component_id for r in got] == [1, 1, 1]


def test_frequent_and_rare_fingerprints_are_joined_alike(spark, monkeypatch):
    rows = [(n, "one common text of eight words in all" if n % 3 else f"text number {n % 30} is rare") for n in range(300)]
    docs, found = spark.createDataFrame(rows, "doc_id long, text string"), []
    for share in (0.001, 2):
        monkeypatch.setattr(simhash, "FREQUENT", share)
        found.append(sorted(map(str, simhash.near_duplicates(docs).collect())))
    assert found[0] == found[1] and len(found[0]) == 300
