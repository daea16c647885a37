"""SentencePiece encoding with repeatable merge-dropout, and its exact reversal."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ragged import slices, starts_of, take_lists

SPACE = "▁"
#: Words of more characters are merged one by one and not side by side.
LONG_WORD = 48
#: Bytes that a task encodes or decodes at a time; merging takes some 40 times as much memory.
SLICE_BYTES = 2_000_000
_NEVER = np.int32(2**31 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _merge_codes(place: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return _mixed((place.astype(np.uint64) << np.uint64(32)) + ranks.astype(np.uint64))


def _skipped(codes: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
    return _mixed(key + codes) < np.uint64(min(dropout * 2.0**64, 2.0**64 - 2048))


class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        plain = {p: i for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)
        if not all(map(model.is_byte, self.byte_ids.tolist())) or any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("a model with byte fallback, whose pieces do not span words, is needed")
        self.char_ids = np.arange(0x110000, dtype=np.int32) + self.size  # characters without a piece
        singles = {ord(p): i for p, i in plain.items() if len(p) == 1}
        self.char_ids[list(singles)] = list(singles.values())
        self.char_ids[ord(SPACE)] = ord(SPACE) + self.size  # in a text it is no space
        self.char_ids[ord(" ")] = plain[SPACE]
        # merges in the order of their scores, best first
        order = sorted(plain.items(), key=lambda x: -model.get_score(x[1]))
        self.merged = np.array([i for _, i in order], np.int32)
        pairs = {
            plain[p[:k]] * self.size + plain[p[k:]]: rank
            for rank, (p, _) in enumerate(order) for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        # what each id stands for
        texts = [p.replace(SPACE, " ").encode() if p in plain else b"" for p in pieces]
        for byte, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([byte])
        self.text_lengths = np.array(list(map(len, texts)))
        self.text_starts = starts_of(self.text_lengths)[:-1]
        self.text = np.frombuffer(b"".join(texts), np.uint8)

    def candidates(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
        """The rank of the merge of each pair, or never if there is none or it is skipped.

        A merge is skipped if a hash of its key, place and piece is in the lowest
        ``dropout`` share of all hashes.
        """
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[at] == pair) & (left < self.size) & (right < self.size)
        ranks = np.where(known, self.ranks[at], _NEVER)
        if dropout:
            ranks[_skipped(_merge_codes(place, ranks), key, dropout)] = _NEVER
        return ranks

    def merge(
        self, ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float, made: list[tuple[np.ndarray, np.ndarray]] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merges the characters of many words; returns their piece ids and numbers of pieces.

        In each round every word makes its best merge, the leftmost of equals, until none
        is left. So each word goes through its merges in the order of an agenda. ``made``
        receives the words and codes of all merges.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(ids)) - starts_of(lengths)[word]
        key = keys[word]
        ranks = np.full(len(ids), _NEVER)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self.candidates(ids[inner], ids[inner + 1], place[inner], key[inner], dropout)
        done = []
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(starts, append=len(ids))
            best = np.minimum.reduceat(ranks, starts)
            going = np.repeat(best < _NEVER, sizes)
            if not going.all():
                done.append((word[~going], ids[~going]))
                ids, word, place, key, ranks = (x[going] for x in (ids, word, place, key, ranks))
                sizes, best = sizes[best < _NEVER], best[best < _NEVER]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            at = at[np.concatenate([[True], word[at[1:]] != word[at[:-1]]])]
            if made is not None:
                made.append((word[at], _merge_codes(place[at], best)))
            ids[at] = self.merged[best]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))  # one symbol went from each word before
            ids, word, place, key, ranks = (x[stay] for x in (ids, word, place, key, ranks))
            ranks[at] = _NEVER
            left = np.concatenate([at[at > 0] - 1, at])
            left = left[left + 1 < len(ids)]
            left = left[word[left] == word[left + 1]]
            ranks[left] = self.candidates(ids[left], ids[left + 1], place[left], key[left], dropout)
        if not done:
            return ids, lengths
        word, ids = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(lengths))

    def merge_long(self, ids: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
        """The same for one word of any length, by an agenda of candidate merges."""
        ids, after, before = ids.copy(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        place = np.arange(len(ids))
        ranks = self.candidates(ids[:-1], ids[1:], place[:-1], np.full(len(ids) - 1, key), dropout)
        agenda = [(r, i, i + 1, int(ids[i]), int(ids[i + 1])) for i, r in enumerate(ranks.tolist()) if r < _NEVER]
        heapq.heapify(agenda)
        while agenda:
            rank, i, j, left, right = heapq.heappop(agenda)
            if after[i] != j or ids[i] != left or ids[j] != right:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(ids):
                    b = after[a]
                    new = int(self.candidates(ids[[a]], ids[[b]], place[[a]], np.array([key]), dropout)[0])
                    if new < _NEVER:
                        heapq.heappush(agenda, (new, a, b, int(ids[a]), int(ids[b])))
        return ids[ids >= 0]

    def encode(self, texts: pa.Array, text_keys: np.ndarray, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids in order, and the number of ids of each text."""
        # words begin at the first space after another character; the text gets one in front. They are
        # split at a character that no text has, other than the backslash, which would need another
        mark = next(c for c in map(chr, range(0x110000)) if c not in " \\" and not pc.any(pc.match_substring(texts, c)).as_py())
        words = pc.split_pattern(pc.replace_substring_regex(texts, "([^ ]) ", r"\1" + mark), mark)
        counts = np.where(pc.utf8_length(texts).to_numpy() > 0, pc.list_value_length(words).to_numpy(), 0)
        coded = words.filter(pa.array(counts > 0)).flatten().dictionary_encode()
        index, distinct = coded.indices.to_numpy().astype(np.int64), [" " + w for w in coded.dictionary.to_pylist()]
        characters = self.char_ids[np.frombuffer("".join(distinct).encode("utf-32-le"), "<u4")]
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        starts = starts_of(lengths)

        # each distinct word without skipped merges; long words hardly ever stay so
        source, made = np.flatnonzero((lengths <= LONG_WORD) | (not dropout)), []
        ids, sizes = self._segment(characters, starts[source], lengths[source], np.zeros(len(source), np.uint64), 0, made)
        code = np.full(len(distinct), -1)
        code[source] = np.arange(len(source))
        code = code[index]
        if dropout:
            # an occurrence that skips none of these merges has the same pieces, others are merged anew
            at = np.arange(len(index)) - np.repeat(starts_of(counts)[:-1], counts)
            keys = _mixed(np.repeat(text_keys, counts) + np.uint64(seed) + _mixed(at.astype(np.uint64)))
            word, merges = map(np.concatenate, zip((np.zeros(0, np.int64), np.zeros(0, np.uint64)), *made))
            merges, n_merges = merges[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(source))
            known = np.flatnonzero(code >= 0)
            n = n_merges[code[known]]
            occurrence = np.repeat(known, n)
            skips = _skipped(take_lists(merges, starts_of(n_merges)[code[known]], n), keys[occurrence], dropout)
            code[occurrence[skips]] = -1
            anew = np.flatnonzero(code < 0)
            more, more_sizes = self._segment(characters, starts[index[anew]], lengths[index[anew]], keys[anew], dropout)
            code[anew] = len(sizes) + np.arange(len(anew))
            ids, sizes = np.concatenate([ids, more]), np.concatenate([sizes, more_sizes])
        length = sizes[code]
        return take_lists(ids, starts_of(sizes)[code], length), np.diff(starts_of(length)[starts_of(counts)])

    def _segment(
        self, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float,
        made: list[tuple[np.ndarray, np.ndarray]] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids and numbers of pieces of words; ``made`` receives the merges of those that are not long."""
        short, long = np.flatnonzero(lengths <= LONG_WORD), np.flatnonzero(lengths > LONG_WORD)
        ids, sizes = self.merge(take_lists(characters, starts[short], lengths[short]), lengths[short], keys[short], dropout, made)
        order, parts, all_sizes = [short], [ids], [sizes]
        for n in long:
            one = self.merge_long(characters[starts[n] : starts[n] + lengths[n]], keys[n], dropout)
            order.append([n]), parts.append(one), all_sizes.append([len(one)])
        order, ids, sizes = map(np.concatenate, (order, parts, all_sizes))
        ids, sizes = self._with_bytes(ids, sizes)
        if not len(long):
            return ids, sizes
        first, length = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        first[order], length[order] = starts_of(sizes)[:-1], sizes
        return take_lists(ids, first, length), length

    def _with_bytes(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the pieces of their UTF-8 bytes."""
        other = np.flatnonzero(ids >= self.size)
        if not len(other):
            return ids.astype(np.uint32), sizes.astype(np.int64)
        encoded = [chr(c).encode() for c in (ids[other] - self.size).tolist()]
        more = np.zeros(len(ids), np.int64)
        more[other] = [len(e) - 1 for e in encoded]
        out = np.repeat(ids, more + 1).astype(np.uint32)
        first = starts_of(more + 1)[other]
        lengths = more[other] + 1
        at = np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        out[at] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        word = np.repeat(np.arange(len(sizes)), sizes)
        return out, (sizes + np.bincount(word, more, len(sizes))).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of all texts in order, and the number of bytes of each text."""
        lengths = self.text_lengths[ids]
        text = take_lists(self.text, self.text_starts[ids], lengths)
        ends = starts_of(lengths)[starts_of(counts)]
        stay = np.ones(len(text), bool)
        stay[ends[:-1][counts > 0]] = False  # the space that was put in front
        return text[stay], np.diff(ends) - (counts > 0)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, read once per Python worker."""
    return PieceModel(path)


def encode_pieces(
    docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, ids binary``: each text's piece ids, little-endian unsigned 32-bit integers.

    Like SentencePiece's own encoding of a BPE model, but each candidate merge is skipped
    with probability ``dropout``, so that a model trained on the result sees a word in
    several segmentations. What is skipped follows from a hash of the seed, the document's
    id, the place and the piece, for each occurrence of a word apart: a task that runs again
    gives the same ids, and another ``seed`` gives others. With ``dropout`` 0 the ids are SentencePiece's, save that a text's own character U+2581 is kept apart from
    spaces.

    Null and empty texts have no ids. Null ids and repeated rows are passed on. ``model``
    is a file that all executors can read.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in slices(batches, size=SLICE_BYTES):
            keys = batch.column(2).to_numpy().view(np.uint64)
            ids, counts = pieces.encode(batch.column(1), keys, dropout, seed)
            yield pa.RecordBatch.from_arrays([batch.column(0), _binary(ids.astype("<u4"), counts * 4)], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(id_col).alias("key"))
    return rows.mapInArrow(each, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def _binary(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    offsets = starts_of(sizes).astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, ids, text``: the texts that ``encode_pieces`` was given; null ids give an empty text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in slices(batches, size=SLICE_BYTES):
            column = batch.column(1)
            counts = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 4
            ids = np.frombuffer(b"".join(column.to_pylist()), "<u4")
            text, sizes = pieces.decode(ids, counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(text, sizes, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(ids_col), F.lit(b"")).alias("ids"))
    return rows.mapInArrow(each, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
