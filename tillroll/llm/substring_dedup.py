"""Removing passages that occur earlier in the corpus.

Texts are cut into factors, and stretches that can be copied from earlier text are
duplicates. Unlike in a greedy Lempel-Ziv parse, a text alone decides where it is cut, so
that equal passages meet in one shuffle. They are found by a few content-chosen places per
passage instead of every position:

- Of the 20-word windows of a text, neighbours mostly have the same *anchor*: the 6-word
  group in them with the smallest hash. A maximal run of windows with one anchor is a
  *factor*. Equal passages are cut into equal factors, save at their two ends.
- A factor whose words all occurred before is removed whole.
- A factor that is new, but whose anchor also occurs in other factors, may lie at the end
  of a copied passage. Its windows are then looked up one by one.

Texts are compared by 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored, stored_table

ANCHOR_WORDS = 6
#: Keys with this share of all repeated factors are frequent; their rows are dealt to so many tasks.
FREQUENT, SALTS = 0.001, 64
_BASE, _WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, as many as were needed yet."""

    def __init__(self, base: np.uint64):
        self.bases, self.tables = (base, np.uint64(pow(int(base), -1, 1 << 64))), [np.ones(1, np.uint64)] * 2

    def __call__(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << n.bit_length()
            self.tables = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b)])) for b in self.bases]
        return self.tables


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WORD_BASE)


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """A hash of ``codes[start:end]`` for each range, which does not depend on its place."""
    up, down = powers(len(codes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)])])
    return _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_ranges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space."""
    inside = np.concatenate([[False], ~_IS_SPACE[np.frombuffer(text, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _sliding_min(x: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each ``span`` neighbours."""
    width = 1
    while width * 2 <= span:
        x, width = np.minimum(x[:-width], x[width:]), width * 2
    return np.minimum(x[: len(x) - span + width], x[span - width :]) if span > width else x


class Parsed:
    """The words and windows of one text, by their hashes."""

    def __init__(self, text: bytes, window: int):
        starts, ends = word_ranges(text)
        self.window, self.n_words = window, len(starts)
        self.n_windows = max(0, self.n_words - window + 1)
        if self.n_windows:
            self.codes = _range_hashes(_BYTE_CODES[np.frombuffer(text, np.uint8)], starts, ends, _byte_powers)

    def windows(self, at: np.ndarray) -> np.ndarray:
        return _range_hashes(self.codes, at, at + self.window, _word_powers)

    def anchors(self) -> np.ndarray:
        """For each window the hash of its anchor, with the anchor's place in the lowest bits."""
        at = np.arange(self.n_words - ANCHOR_WORDS + 1)
        span = self.window - ANCHOR_WORDS + 1
        low = np.uint64((1 << span.bit_length()) - 1)
        groups = _range_hashes(self.codes, at, at + ANCHOR_WORDS, _word_powers)
        return _sliding_min(groups & ~low | at.astype(np.uint64) & low, span)

    def factors(self) -> tuple[np.ndarray, ...]:
        """First window, number of windows, anchor and content of each distinct factor."""
        if not self.n_windows:
            return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
        anchors = self.anchors()
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        size = np.diff(first, append=self.n_windows)
        content = _range_hashes(self.codes, first, first + size - 1 + self.window, _word_powers)
        own = np.unique(content, return_index=True)[1]
        return first[own], size[own], self.without_place(anchors[first[own]]), content[own]

    def without_place(self, anchors: np.ndarray) -> np.ndarray:
        return anchors >> np.uint64((self.window - ANCHOR_WORDS + 1).bit_length())


def _as_bytes(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    return (value.as_buffer().to_pybytes() for value in batch.column(column))


def _keys(batch: pa.RecordBatch) -> tuple[list, list]:
    return batch.column(0).to_pylist(), batch.column(1).to_pylist()


def _spans(first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """A window of a text and a number of windows from there on as one integer."""
    return (first << 16) + size


def _windows_of(spans: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each span."""
    spans = np.array(spans or [], np.int64)
    return spans >> 16, spans & 0xFFFF


def _dealt_join(rows: DataFrame, side: DataFrame, keys: list[str], how: str, frequent: DataFrame) -> DataFrame:
    """``rows`` joined with ``side``, which has one row per key, without a task that gets all rows of a key.

    ``frequent`` lists at most ``1 / FREQUENT`` keys. Their rows are dealt to ``SALTS`` tasks
    by a hash, each of which gets a copy of the key's row in ``side``.
    """
    marked = F.broadcast(frequent.withColumn("frequent", F.lit(True)))
    salt = F.when(F.col("frequent"), F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(F.col("frequent"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    rows = rows.join(marked, keys, "left").withColumn("salt", salt).drop("frequent")
    side = side.join(marked, keys, "left").withColumn("salt", F.explode(salts)).drop("frequent")
    return rows.join(side, [*keys, "salt"], how).drop("salt")


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, span``: runs of windows that occur in earlier documents.

    ``rows`` has ``doc_id long, version long, text string``; null ids are passed over.
    Repeats within one document are left to ``repeated_words``, which sees them anyway.

    ``rows`` is joined here as it is in ``remove_repeats``, so that Spark shuffles the texts
    once and uses them again. The cheap search for single windows runs twice for that.
    """

    def gathered(found: list[tuple], names: str) -> Iterator[pa.RecordBatch]:
        if found:
            columns = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, names.split())

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, version, text in zip(*_keys(batch), _as_bytes(batch, 2)):
                if doc_id is None:
                    continue
                first, size, anchor, content = Parsed(text, window).factors()
                found.append((np.full(len(first), doc_id), np.full(len(first), version), _spans(first, size), anchor, content))
            yield from gathered(found, "doc_id version span anchor content")

    every = rows.mapInArrow(factors, "doc_id long, version long, span long, anchor long, content long")
    shared = stored(every.groupBy("anchor").count().where("count > 1"))
    least = FREQUENT * (shared.agg(F.sum("count")).first()[0] or 0)
    frequent = shared.where(F.col("count") > least).select("anchor")
    # most factors have an anchor of their own and are new; the rest are few enough to keep
    known = stored_table(_dealt_join(every, shared.select("anchor"), ["anchor"], "left_semi", frequent))
    place = F.struct("doc_id", "version", "span")
    sources = stored_table(known.groupBy("anchor", "content").agg(F.min(place).alias("source"), F.count("*").alias("n")))
    again = sources.where("n > 1").select("anchor", "content", "source")
    copied = _dealt_join(known, again, ["anchor", "content"], "inner", sources.where(F.col("n") > least).select("anchor", "content"))
    copied = copied.where(place > F.col("source"))
    unsettled = sources.groupBy("anchor").count().where("count > 1").select("anchor")
    spans = _dealt_join(sources.select("anchor", "source"), unsettled, ["anchor"], "left_semi", frequent)
    spans = spans.select("source.*").groupBy("doc_id", "version").agg(F.collect_list("span").alias("spans"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, version, text, spans in zip(*_keys(batch), _as_bytes(batch, 2), batch.column(3).to_pylist()):
                if spans is None:
                    continue
                parsed = Parsed(text, window)
                at = np.sort(np.concatenate([np.arange(a, a + n) for a, n in zip(*_windows_of(spans))]))
                key, own = np.unique(parsed.windows(at), return_index=True)
                at = at[own]
                anchor = parsed.without_place(parsed.anchors()[at])
                found.append((np.full(len(at), doc_id), np.full(len(at), version), _spans(at, 1), anchor, key))
            yield from gathered(found, "doc_id version span anchor key")

    single = rows.join(spans, ["doc_id", "version"], "left").select("doc_id", "version", "text", "spans")
    single = single.mapInArrow(windows, "doc_id long, version long, span long, anchor long, key long")
    earliest = single.groupBy("anchor", "key").agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1")
    found = single.join(earliest, ["anchor", "key"]).where(place > F.col("source"))
    return copied.select("doc_id", "version", "span").union(found.select("doc_id", "version", "span"))


def repeated_words(text: bytes, window: int, spans: list[int] | None) -> np.ndarray:
    """Which words go, given the runs of windows that occur in earlier documents."""
    parsed = Parsed(text, window)
    edges = np.zeros(parsed.n_windows + 1, np.int64)
    first, size = _windows_of(spans)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + size, -1)
    copied = np.cumsum(edges)[:-1] > 0
    if parsed.n_windows:
        again = np.ones(parsed.n_windows, bool)
        again[np.unique(parsed.windows(np.arange(parsed.n_windows)), return_index=True)[1]] = False
        copied |= again
    edges = np.zeros(parsed.n_words + 1, np.int64)
    edges[: parsed.n_windows] += copied
    edges[window : window + parsed.n_windows] -= copied
    return np.cumsum(edges)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the passages that occur earlier in the corpus.

    Words are runs of anything but ASCII white space. A word goes if it lies in ``window``
    consecutive words of its document that also start earlier: in a document with a
    smaller id, or further up in the same one. Windows are judged on the texts as they
    came. Returns ``doc_id, n_words long, n_removed long, text string``, the text being
    the words that stay, joined by single spaces.

    Null, empty and short texts lose nothing; null counts as empty. Ids must be integers.
    A document without an id has no place in the order: it is compared with itself only.
    Equal rows are one document and lose the same words. Different texts under one id
    are ordered by a hash of the text. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )
    spans = repeated_windows(rows, window)
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list("span").alias("spans"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(_as_bytes(batch, 1), batch.column(2).to_pylist()):
                gone = repeated_words(text, window, spans)
                words = text.split()
                stay = [words[i] for i in np.flatnonzero(~gone)] if gone.any() else words
                found.append((len(words), len(words) - len(stay), b" ".join(stay).decode()))
            if found:
                columns = [batch.column(0), *map(pa.array, zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    joined = rows.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(each, "doc_id long, n_words long, n_removed long, text string")
