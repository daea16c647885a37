"""Near duplicates of documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import stored
from tillroll.operators.joins import split_join

SEED = 42
#: A fingerprint with this share of all documents is joined in place, without a shuffle.
FREQUENT = 0.001
BYTES = 8


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's shingles of so many words, repeats included.

    A-Z count as a-z. Words are runs of anything but ASCII white space. A bit is set if
    it is set in over half of the shingles' XXH64 hashes. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    n = max(1, len(found) - words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    hashes = (xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends[-n:].tolist()))
    bits = np.fromiter(hashes, "<u8", n).view(np.uint8).reshape(n, BYTES)
    counts = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 14):
        counts += np.unpackbits(bits[part : part + (1 << 14)], axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, simhash``: each document's fingerprint as a signed 64-bit integer."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "simhash"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(each, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, simhash long")


def _links_in_list(values: np.ndarray, places: int, shared: int, max_bits: int) -> list[np.ndarray]:
    """Links that connect whatever lies within ``max_bits`` in one list of the index.

    ``values`` are distinct fingerprints with equal bytes at ``places``. Those near any
    one value are linked to it and leave the list, then those near these, and so on: a
    dense group costs a few comparisons per value and gives one link per value instead
    of one per pair.
    """
    links, rest, queue = [], values, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        value = queue.pop()
        near = _near(rest, value, places, shared, max_bits)
        found, rest = rest[near[0]], rest[~near[0]]
        queue.extend(found)
        links.append(np.stack([np.full(near[1].sum(), value), found[near[1][near[0]]]], axis=1))
    return links


def _near(a: np.ndarray, b: np.ndarray, places: int, shared: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are near, and which of these have ``places`` as their first equal bytes.

    Every list that two fingerprints share would repeat their link. It is kept in the
    first of these lists only, which alone connects all that the later ones would.
    """
    differ = np.ascontiguousarray(a ^ b)
    equal = differ.view(np.uint8).reshape(-1, BYTES) == 0
    tally = np.cumsum(equal, axis=1)
    near = (tally[:, -1] >= shared) & (np.bitwise_count(differ) <= max_bits)
    first = (equal & (tally <= shared)) @ (1 << np.arange(BYTES))
    return near, near & (first == places)


def near_links(values: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that connect all fingerprints differing in at most ``max_bits``.

    ``values`` has one column of distinct 64-bit integers. Fingerprints that differ in k
    bits have at least 8 - k of their 8 bytes in common. The index therefore has a list
    for each choice of so many byte positions and each content of these bytes; any two
    near fingerprints meet in a list. There the equal bytes of a pair are counted, pairs
    that reach the minimum are kept, and their bits compared. No near pair is missed.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must be from 0 to {BYTES - 1}")
    shared = BYTES - max_bits
    places = [sum(1 << p for p in chosen) for chosen in combinations(range(BYTES), shared)]
    masks = np.zeros(1 << BYTES, np.uint64)
    for mask in places:
        masks[mask] = sum(0xFF << 8 * p for p in range(BYTES) if mask >> p & 1)
    (name,) = values.columns
    value = F.col(name)
    content = F.element_at(
        F.create_map(*[F.lit(int(x)) for mask in places for x in (mask, masks[mask].astype(np.int64))]), F.col("places")
    ).bitwiseAND(F.col("value"))
    postings = values.select(value.alias("value"), F.explode(F.array(*map(F.lit, places))).alias("places"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_places, open_values = np.zeros(0, np.int32), np.zeros(0, np.uint64)

        def closed(place: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            key = value & masks[place]
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (place[1:] != place[:-1])])
            sizes = np.diff(np.r_[starts, len(key)])
            found = [np.zeros((0, 2), np.uint64)]
            for mask in places:
                pairs = starts[(sizes == 2) & (place[starts] == mask)]
                if len(pairs):
                    a, b = value[pairs], value[pairs + 1]
                    own = _near(a, b, mask, shared, max_bits)[1]
                    found.append(np.stack([a[own], b[own]], axis=1))
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                found += _links_in_list(value[start : start + size], int(place[start]), shared, max_bits)
            links = np.concatenate(found).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            place = np.r_[open_places, batch.column(1).to_numpy()]
            value = np.r_[open_values, batch.column(0).to_numpy().view(np.uint64)]
            # the last list may go on in the next batch
            last = np.flatnonzero((place != place[-1]) | ((value ^ value[-1]) & masks[place[-1]] != 0))
            cut = last[-1] + 1 if len(last) else 0
            open_places, open_values = place[cut:], value[cut:]
            if cut:
                yield closed(place[:cut], value[:cut])
        if len(open_values):
            yield closed(open_places, open_values)

    dealt = postings.withColumn("content", content).repartition("places", "content")
    return dealt.sortWithinPartitions("places", "content").select("value", "places").mapInArrow(each, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document.

    Documents are linked when the fingerprints of their shingles of ``words`` words
    differ in at most ``max_bits`` bits; ``component_id`` is the smallest id that links
    lead to. ``fingerprint`` is in hexadecimal. Documents with one fingerprint are one
    node of the graph, however many they are.

    Null, empty and blank texts have fingerprint 0, which is linked like any other. A
    null id is passed on, and names a component only if all of its ids are null. Each
    repeated row gets its own row. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, words, id_col, text_col))
    classes = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    parts = connected_components(near_links(classes.select("simhash"), max_bits))
    in_part = classes.join(parts, classes["simhash"] == parts["node"]).select("simhash", "least", "component")
    least = in_part.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = in_part.join(least, "component").select("simhash", "component_id")
    alone = classes.join(labels, "simhash", "left_anti").select("simhash", F.col("least").alias("component_id"))
    frequent = classes.where(F.col("copies") > FREQUENT * marked.count()).select("simhash")  # at most 1 / FREQUENT of them
    return split_join(marked, stored(labels.union(alone)), "simhash", hot=frequent).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )
