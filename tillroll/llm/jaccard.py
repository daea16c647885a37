"""Groups of documents with similar sets of word n-grams, by an exact T-occurrence search.

Two sets that are similar enough have many n-grams in common, which narrows the search
in three steps, none of which loses a link:

1. Of each set, a part with the smallest hashes is counted over the corpus. A document
   with too few of these n-grams in any other set has no partner and drops out; so do most.
2. The n-grams of what is left are put in order from rare to frequent. A document's rarest
   ones suffice to meet all of its partners; documents that meet so, directly or over
   others, form a *cell*.
3. Tasks take whole cells and search them by DivideSkip: inverted lists are merged as long
   as they are short, and the long ones are only probed for what the merge has found.

A document that was found is not searched for again, so that a group of near copies costs
a link per document and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.ragged import slices, starts_of
from tillroll.llm.storage import stored, stored_table
from tillroll.operators.joins import split_join

#: N-grams in a search by one task, about.
BLOCK_SIZE = 2_000_000
#: A class of equal sets with this share of all documents is joined in place.
FREQUENT = 0.001
#: Cost of a probe against that of merging a list entry, from which the long lists are chosen.
PROBE_COST = 0.01
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending hashes of the distinct shingles of each text, one text after the other, and their numbers.

    A-Z count as a-z, and words are runs of anything but ASCII white space. Fewer words are
    one shingle; a text without words has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    named = lists.flatten().dictionary_encode()
    distinct = named.dictionary.cast(pa.binary()).to_pylist()
    codes = np.fromiter((xxhash.xxh64_intdigest(w.lower()) for w in distinct), np.uint64, len(distinct))
    index = named.indices.to_numpy(zero_copy_only=False)
    filled = np.array([len(w) > 0 for w in distinct], bool)[index]
    own = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[filled]
    codes = codes[index[filled]]

    n_words = np.bincount(own, minlength=len(texts))
    n_shingles = np.where(n_words, np.maximum(n_words - words + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), n_shingles)
    first = np.arange(len(text)) + np.repeat(starts_of(n_words)[:-1] - starts_of(n_shingles)[:-1], n_shingles)
    hashes = np.zeros(len(text), np.uint64)
    for place in range(words):
        word = codes[np.minimum(first + place, len(codes) - 1)] if len(codes) else codes
        hashes = hashes * _BASE + np.where(place < n_words[text], word, np.uint64(0))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(texts))


def least_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many elements a set of this size shares with any similar set, at least."""
    return -(-percent * size // 100)


def _sampled(size: int | np.ndarray) -> int | np.ndarray:
    """Common elements that similar sets are sure to have among the first of both."""
    return size // 10 + 1


def _sets(docs: DataFrame, words: int, percent: int, whole: bool) -> DataFrame:
    """``doc_id, digest, size, hashes``: each document's set, whole or the part that is counted first."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, sizes = shingle_sets(batch.column(1), words)
            starts, values = starts_of(sizes), hashes.view(np.int64)
            digests = [xxhash.xxh128_digest(hashes[a:b]) for a, b in zip(starts, starts[1:])]
            if not whole:
                part = np.minimum(sizes, sizes - least_overlap(sizes, percent) + _sampled(sizes))
                values = values[np.arange(len(values)) - np.repeat(starts[:-1], sizes) < np.repeat(part, sizes)]
                starts = starts_of(part)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes), lists], ["doc_id", "digest", "size", "hashes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(each, f"doc_id {kind}, digest binary, size long, hashes array<long>")


def _with_partners(docs: DataFrame, parts: DataFrame, words: int, percent: int) -> DataFrame:
    """``digest, size, hashes``: the distinct sets that may be similar to another one."""
    need = F.ceil(F.col("size") * percent / 100)
    key = F.xxhash64("digest").alias("key")
    # an n-gram of one set only, whatever the number of its copies
    alone = parts.select(key, F.explode("hashes").alias("hash")).groupBy("hash").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    alone = alone.where("key = last").groupBy("key").agg(F.count("*").alias("alone"))
    known = parts.where("size > 0").groupBy(key).agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first(F.size("hashes")).alias("part"))
    shared = F.col("part") - F.coalesce("alone", F.lit(0))
    chosen = stored_table(known.join(alone, "key", "left").where(shared >= F.floor(need / 10) + 1).select(F.col("doc_id").alias("chosen")).distinct())
    again = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi")
    sets = _sets(again, words, percent, whole=True).where("size > 0")
    return stored_table(sets.groupBy("digest").agg(F.first("size").alias("size"), F.first("hashes").alias("hashes")))


def _cells(sets: DataFrame, percent: int) -> DataFrame:
    """``digest, rare, cell``: the rarest shared n-grams of each set, and where it meets others."""
    need = F.ceil(F.col("size") * percent / 100).cast("int")
    single = sets.select("digest", "size", F.explode("hashes").alias("hash"))
    counts = single.groupBy("hash").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = single.join(counts, "hash").groupBy("digest").agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("sets", "hash"))).alias("shared"))
    # all but the last need - 1 n-grams: a partner misses at most as many as the set can spare
    rare = F.slice("shared", 1, F.size("shared") - need + 1)["hash"]
    rare = stored_table(ordered.where(F.size("shared") >= need).select("digest", "size", rare.alias("rare")))
    meeting = rare.select("digest", F.explode("rare").alias("hash"))
    first = meeting.groupBy("hash").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = meeting.join(first, "hash").select("digest", "first").distinct()
    cells = connected_components(links)
    return rare.join(cells, rare["digest"] == cells["node"]).select("digest", "size", "rare", F.col("component").alias("cell"))


def _blocks(cells: DataFrame) -> DataFrame:
    """``digest, block, one, other``: which searches each set takes part in.

    Small cells are put together. The sets of a cell too large for one task meet by each of
    their rare n-grams instead. Where even these are too many, they are dealt into parts, and
    each part is searched together with each other one.
    """
    sizes = stored(cells.groupBy("cell").agg(F.sum("size").alias("total")))
    blocks = 1 + (sizes.where(F.col("total") <= BLOCK_SIZE).agg(F.sum("total")).first()[0] or 0) // BLOCK_SIZE
    bucket = F.struct(F.lit(0).alias("kind"), F.pmod(F.xxhash64("cell"), F.lit(blocks)).alias("number"))
    sized = cells.join(sizes, "cell")
    whole = sized.where(F.col("total") <= BLOCK_SIZE).select("digest", "size", bucket.alias("block"))
    split = sized.where(F.col("total") > BLOCK_SIZE).select("digest", "size", F.explode("rare").alias("number"))
    dealt = whole.union(split.select("digest", "size", F.struct(F.lit(1).alias("kind"), "number").alias("block")))
    parts = dealt.groupBy("block").agg(F.ceil(F.sum("size") / (2 * BLOCK_SIZE)).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return dealt.join(parts, "block").select("digest", "block", own.alias("own"), other).select(
        "digest", "block", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("other")
    )


class InvertedLists:
    """The sets of one block, by element: lists are numbered from the shortest to the longest."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.fromiter(map(len, sets), np.int64, len(sets))
        own = np.repeat(np.arange(len(sets)), self.sizes)
        _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        number = np.empty(len(count), np.int64)
        number[np.argsort(count, kind="stable")] = np.arange(len(count))
        self.lengths = np.sort(count)
        self.starts = starts_of(self.lengths)
        #: all list entries in order, each as list number and set in one integer
        self.entries = np.sort(number[element] * len(sets) + own)
        by_set = np.lexsort((number[element], own))
        self.lists = np.split(number[element][by_set], starts_of(self.sizes)[1:-1])

    def similar(self, one: int, wanted: np.ndarray) -> np.ndarray:
        """Which of the sets marked in ``wanted`` are similar to set ``one``."""
        count, lists, need = len(self.sizes), self.lists[one], least_overlap(int(self.sizes[one]), self.percent)
        lists = lists[np.searchsorted(lists, np.searchsorted(self.lengths, 2)) :]  # lists with other sets
        if len(lists) < need:
            return np.zeros(0, np.int64)
        n_long = min(need - 1, int(need / (PROBE_COST * log2(self.lengths[lists[-1]]) + 1)))
        short, long = np.split(lists, [len(lists) - n_long])
        merged = np.concatenate([self.entries[self.starts[x] : self.starts[x + 1]] for x in short]) % count
        overlap = np.bincount(merged, minlength=count)
        found = np.flatnonzero((overlap >= need - n_long) & wanted)
        found = found[(self.sizes[found] >= need) & (least_overlap(self.sizes[found], self.percent) <= self.sizes[one])]
        probes = long[:, None] * count + found
        at = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
        common = overlap[found] + (self.entries[at] == probes).sum(0)
        union = self.sizes[one] + self.sizes[found] - common
        return found[100 * common >= self.percent * union]


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that are connected, one for each set reached."""
    index, wanted, links = InvertedLists(sets, percent), np.ones(len(sets), bool), []
    for start in range(len(sets)):
        queue = [start] if wanted[start] else []
        wanted[start] = False
        while queue:
            one = queue.pop()
            found = index.similar(one, wanted)
            wanted[found] = False
            queue.extend(found)
            links.extend((one, other) for other in found)
    return links


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Documents are linked when the sets of their shingles of ``words`` words have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id that links lead to.
    Shingles are told apart by 64 bits of hash.

    Null, empty and blank texts have no shingles and are linked with nothing. A null id is
    passed on, and names a component only if all of its ids are null. Repeated rows and ids
    each get a row. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    parts = stored_table(_sets(docs, words, percent, whole=False))
    sets = _with_partners(docs, parts, words, percent)
    searches = _blocks(_cells(sets, percent)).join(sets, "digest")

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        links = links_within(frame["hashes"].tolist(), percent)
        digests = frame["digest"].to_numpy()
        return pd.DataFrame([(digests[a], digests[b]) for a, b in links], columns=["a", "b"])

    links = searches.groupBy("block", "one", "other").applyInPandas(search, "a binary, b binary")
    linked = connected_components(links)

    classes = parts.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    labelled = classes.join(linked, classes["digest"] == linked["node"], "left").select("digest", "least", "copies", F.coalesce("component", "digest").alias("component"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = stored(labelled.join(least, "component").select("digest", "component_id", "copies"))
    frequent = labels.where(F.col("copies") > FREQUENT * parts.count()).select("digest")  # at most 1 / FREQUENT of them
    found = split_join(parts.select("doc_id", "digest", "size"), labels.drop("copies"), "digest", hot=frequent)
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
