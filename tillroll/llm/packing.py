"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.ragged import slices, starts_of
from tillroll.llm.storage import stored
from tillroll.llm.tokens import word_tokenizer


class Bins(NamedTuple):
    """``count`` sequences that all hold pieces of these ``lengths``, in this order."""

    lengths: tuple[int, ...]
    count: int


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Bins]:
    """How to fill few sequences of ``capacity`` with so many pieces of each length.

    Longest pieces first: the gap beside a piece is filled exactly by one, two or three
    others if such are left, as many sequences at a time as these allow. An index of the
    sums of two lengths tells which gaps can be filled. What has no exact complement is
    packed by best fit, longest first, into the smallest gap that takes it.

    Works on counts per length, so time and memory depend on ``capacity`` alone and not
    on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    done, residual = [], Counter()
    have = (left > 0).astype(float)
    pair_sums = np.convolve(have, have)[: capacity + 1] > 0.5  # only ever too optimistic, as pieces get fewer

    def pair(gap: int) -> tuple[int, ...]:
        if not pair_sums[gap]:
            return ()
        larger = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (left[larger] > 0) & (left[gap - larger] > (larger == gap - larger))
        if fits.any():
            found = int(larger[fits.argmax()])
            return found, gap - found
        pair_sums[gap] = False
        return ()

    def triple(gap: int) -> tuple[int, ...]:
        firsts = np.arange(gap - 2, 0, -1)
        for first in firsts[(left[firsts] > 0) & pair_sums[gap - firsts]].tolist():
            left[first] -= 1
            rest = pair(gap - first)
            left[first] += 1
            if rest:
                return first, *rest
        return ()

    for length in range(capacity, 0, -1):
        while left[length]:
            gap = capacity - length
            left[length] -= 1
            others = (gap,) if gap and left[gap] else pair(gap) or triple(gap) if gap else ()
            left[length] += 1
            if gap and not others:
                residual[length], left[length] = int(left[length]), 0
                break
            need = Counter((length, *others))
            times = min(int(left[x]) // n for x, n in need.items())
            for x, n in need.items():
                left[x] -= times * n
            done.append(Bins((length, *others), times))
    return done + _best_fit(residual, capacity)


def _best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Longest pieces first, each into the smallest gap that takes it; equal bins move together."""
    gaps: dict[int, list[Bins]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        todo = counts[length]
        while todo:
            gap = min((g for g, bins in gaps.items() if g >= length and bins), default=None)
            if gap is None:
                each = min(capacity // length, todo)
                gaps[capacity - each * length].append(Bins((length,) * each, todo // each))
                todo %= each
                continue
            bins = gaps[gap].pop()
            each = min(gap // length, max(1, todo // bins.count))
            used = min(bins.count, todo // each)
            if used < bins.count:
                gaps[gap].append(Bins(bins.lengths, bins.count - used))
            gaps[gap - each * length].append(Bins(bins.lengths + (length,) * each, used))
            todo -= used * each
    return [b for bins in gaps.values() for b in bins]


def pack(pieces: DataFrame, order_cols: list[str], length_col: str = "length", capacity: int = 4096, group_rows: int = 1_000_000) -> DataFrame:
    """The rows of ``pieces`` with the ``sequence_id long`` and ``offset long`` that they get.

    Lengths are integers from 1 to ``capacity``. ``order_cols`` tell the rows apart and
    make the outcome repeatable. Pieces of one length are interchangeable: only counts
    come to the driver, and go back as a table of places. Pieces are numbered in groups of
    one length: 32, or more where these would hold over ``group_rows`` pieces each. So no
    task has to number all those of a frequent length. The driver holds a count for each group.
    """
    length = F.col(length_col).cast("int")
    totals = pieces.groupBy(length.alias("n")).count().toPandas()
    if len(totals) and not 1 <= totals["n"].min() <= totals["n"].max() <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    groups = np.full(capacity + 1, 32, np.int64)
    groups[totals["n"]] = np.maximum(32, totals["count"].to_numpy() // group_rows)
    first_group = np.cumsum(groups) - groups
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order_cols), F.get(F.lit(groups), length)).cast("int"))
    counted = salted.groupBy(length.alias("n"), "_salt").count().toPandas().sort_values(["n", "_salt"])
    rank_before = np.zeros(groups.sum(), np.int64)
    rank_before[first_group[counted["n"]] + counted["_salt"]] = counted.groupby("n")["count"].cumsum() - counted["count"]

    # per length: from which rank on pieces go to which run of sequences, and where in them
    places, sequences = defaultdict(list), 0
    ranks: Counter = Counter()
    for bins in pack_lengths(dict(zip(totals["n"], totals["count"])), capacity):
        offset = 0
        for length, each in Counter(bins.lengths).items():
            places[length].append((ranks[length], sequences, offset, each))
            ranks[length] += each * bins.count
            offset += each * length
        sequences += bins.count
    places = {length: np.array(runs, np.int64).T for length, runs in places.items()}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = frame.pop("_rank").to_numpy() - 1 + rank_before[first_group[frame[length_col]] + frame.pop("_salt")]
            frame["sequence_id"], frame["offset"] = 0, 0
            for length, rows in frame.groupby(length_col).indices.items():
                first, sequence, offset, each = places[length]
                run = np.searchsorted(first, rank[rows], side="right") - 1
                turn = rank[rows] - first[run]
                frame.iloc[rows, -2] = sequence[run] + turn // each[run]
                frame.iloc[rows, -1] = offset[run] + turn % each[run] * length
            yield frame

    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy(length_col, "_salt").orderBy(*order_cols)))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, "_salt", "_rank").mapInPandas(place, f"{kept}, sequence_id long, offset long")


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096,
    with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Each document's token ids, cut into pieces where they exceed ``capacity``.

    Returns ``doc_id, piece int, start long, length long, ids_crc32 long`` and, unless
    ``with_ids`` is false, ``ids binary``: little-endian unsigned 32-bit integers.
    ``end_id`` follows the ids of every document, so null and empty texts give one piece
    of length 1. ``tokenizer`` is a file that all executors can read.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in slices(batches):
            values, lengths = encoder.encode(batch.column(1))
            ids = np.insert(values, np.cumsum(lengths), end_id).astype("<u4")
            lengths = lengths + 1
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - starts_of(pieces)[row]
            start = piece * capacity
            length = np.minimum(capacity, lengths[row] - start)
            begin = starts_of(lengths)[row] + start
            data = [ids[b : b + n].tobytes() for b, n in zip(begin.tolist(), length.tolist())]
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length)]
            columns += [pa.array([zlib.crc32(x) for x in data], pa.int64())] + [pa.array(data, pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [rows.schema["doc_id"].dataType.simpleString(), "int", "long", "long", "long", "binary"]
    return rows.mapInArrow(each, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, with_ids: bool = False, **cols: str) -> DataFrame:
    """The pieces of ``token_pieces`` with the sequence and offset where each belongs.

    Sequences have no gaps, and only the last ones may be shorter than ``capacity``.
    Repeated rows are packed as often as they occur; a null id is passed on; an empty
    table gives an empty result. With ``with_ids`` the result can be written as training
    data by ``sequences``.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, with_ids, **cols))
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity=capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids binary``: the packed pieces joined into training sequences."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: F.hex(p["ids"]))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"))
