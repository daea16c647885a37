"""Scoring texts for toxicity by the parts of their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ragged import SLICE_BYTES, slices, starts_of, take_lists

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
#: Words split at a time, to bound the memory of that step.
WORDS_AT_ONCE = 1 << 14
PUNCTUATION = ".,;:!?*%$#&|\"'()[]{}<>-_"
#: Averages of many word vectors are small; this brings them to the range a softmax needs.
GAIN = 30.0


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each word occurrence its text and its number among the distinct words."""
    lists = pc.utf8_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    trimmed = pc.utf8_trim(pc.utf8_lower(words.dictionary), PUNCTUATION).dictionary_encode()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    return text, trimmed.indices.to_numpy()[words.indices.to_numpy()], trimmed.dictionary


def subwords_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each group of 3 to 5 bytes in a word, ends marked, the word and the group's bucket."""
    parts = [_subwords(words.slice(n, WORDS_AT_ONCE), n) for n in range(0, max(len(words), 1), WORDS_AT_ONCE)]
    owners, buckets = zip(*parts)
    return np.concatenate(owners), np.concatenate(buckets)


def _subwords(words: pa.Array, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for a slice of the words, whose first has the number ``start``."""
    marked = pc.binary_join_element_wise("<", words, ">", "").cast(pa.large_string())
    data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)
    lengths = pc.binary_length(marked).to_numpy()
    word = np.repeat(np.arange(start, start + len(words), dtype=np.int32), lengths)
    left = np.repeat(np.cumsum(lengths, dtype=np.int32), lengths) - np.arange(len(word), dtype=np.int32)  # bytes from here to the word's end
    codes, owners, buckets = data[: len(word)].astype(np.uint64) + np.uint64(1), [], []
    key = codes
    for n in range(2, max(GRAMS) + 1):
        key = key[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in GRAMS:
            at = np.flatnonzero(left[: len(key)] >= n)
            owners.append(word[at])
            hashed = (key[at] ^ key[at] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
            buckets.append((hashed % np.uint64(BUCKETS)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class SubwordModel:
    """A trained classifier, reduced to what each bucket adds to the score of a text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text, word, words = words_of(texts)
        owner, bucket = subwords_of(words)
        parts = np.maximum(np.bincount(owner, minlength=len(words)), 1)
        by_word = np.bincount(owner, self.weights[bucket], len(words)) / parts
        n = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        logits = np.bincount(text, by_word[word], len(texts)) / n + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def _evidence(text: np.ndarray, word: np.ndarray, weight: np.ndarray, owner: np.ndarray, bucket: np.ndarray, part: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each bucket by how many standard errors its share of a text follows the label."""
    order = np.argsort(owner, kind="stable").astype(np.int32)
    per_word = np.bincount(owner, minlength=1 + word.max(initial=-1))
    first = starts_of(per_word)
    total, squares, moved = np.zeros((3, BUCKETS))
    ends = starts_of(np.bincount(text, minlength=len(labels)))
    for n in range(0, len(labels), 8):
        own = slice(ends[n], ends[min(n + 8, len(labels))])
        each = per_word[word[own]]
        at = take_lists(order, first[word[own]], each)
        place = np.repeat(text[own] - n, each) * BUCKETS + bucket[at]
        found = np.bincount(place, part[at] * np.repeat(weight[own], each), 8 * BUCKETS).reshape(8, BUCKETS)
        total += found.sum(0)
        squares += np.einsum("ij,ij->j", found, found)
        moved += (labels[n : n + 8] - labels.mean()) @ found[: len(labels[n : n + 8])]
    spread = (squares - total**2 / len(labels)) * labels.mean() * (1 - labels.mean())
    return np.abs(moved) / np.sqrt(np.maximum(spread, 1e-30))


def train(
    texts: list[str], labels: np.ndarray, share: float | None = None, width: int = 2, steps: int = 30, rate: float = 0.2,
    decay: float = 1e-5, evidence: float = 6.0, seed: int = 0,
) -> SubwordModel:
    """Learns embeddings of subwords and a linear softmax on their averages, together.

    A word is the mean of its subwords' vectors and a text the mean of its words. Only
    telling subwords get a vector: those whose share of a text differs between the labels
    by ``evidence`` standard errors. Without that, a few thousand long texts can be told
    apart by accidents. ``share`` is the share of label 1 where the model will be used, if
    it differs from that among ``labels``.
    """
    if not 0 < labels.sum() < len(labels):
        return SubwordModel(np.zeros(BUCKETS), 5.0 if labels.any() else -5.0)
    text, word, words = words_of(pa.array(texts, pa.string()))
    code, count = np.unique(text * len(words) + word, return_counts=True)
    text, word = code // len(words), code % len(words)
    weight = count / np.bincount(text, count, len(texts))[text]
    owner, bucket = subwords_of(words)
    part = (1 / np.maximum(np.bincount(owner, minlength=len(words)), 1)).astype(np.float32)[owner]
    seen = np.flatnonzero(_evidence(text, word, weight, owner, bucket, part, labels) > evidence)
    number = np.full(BUCKETS, -1)
    number[seen] = np.arange(len(seen))
    keep = number[bucket] >= 0
    owner, bucket, part = owner[keep], number[bucket[keep]], part[keep]
    used, owner = np.unique(owner, return_inverse=True)  # words without such subwords add nothing
    number = np.full(len(words), -1)
    number[used] = np.arange(len(used))
    keep = number[word] >= 0
    text, word, weight = text[keep], number[word[keep]], weight[keep]
    n_words, n_texts = len(used), len(texts)

    def spread(values: np.ndarray, source: np.ndarray, target: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(target, v[source] * weights, n) for v in values])

    draw = np.random.default_rng(seed)
    sides = np.stack([1 - labels, labels]).astype(float)
    balance = sides.mean(1, keepdims=True)
    state = [draw.normal(0, 0.1, (width, len(seen))), draw.normal(0, 0.5, (2, width)), np.log(np.maximum(balance, 1e-3))]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    for step in range(1, steps + 1):
        vectors, output, bias = state
        means = GAIN * spread(spread(vectors, bucket, owner, part, n_words), word, text, weight, n_texts)
        logits = output @ means + bias
        odds = np.exp(logits - logits.max(0))
        error = (odds / odds.sum(0) - sides) / n_texts
        back = GAIN * spread(spread(output.T @ error, text, word, weight, n_words), owner, bucket, part, len(seen))
        for x, (m, v), slope in zip(state, moments, (back + decay * vectors, error @ means.T + decay * output, error.sum(1, keepdims=True))):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            x -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    vectors, output, bias = state
    weights = np.zeros(BUCKETS)
    weights[seen] = GAIN * (output[1] - output[0]) @ vectors
    shift = 0.0
    if share is not None and 0 < share < 1:
        shift = np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))
    return SubwordModel(weights, float(bias[1, 0] - bias[0, 0] + shift))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 3000, id_col: str = "doc_id", text_col: str = "text") -> SubwordModel:
    """A model of ``labels`` (``doc_id, toxic``) from the texts of at most ``most`` of them.

    Half of these have label 1 if there are as many; a hash of the id chooses which. The
    model is corrected for the share that label 1 has among all labels. Labels other than
    0 and 1 and those without a document are ignored. Without any of either label, every
    text gets about the same score. Repeated labels count once, and so does an id that has
    several texts: with the first of them in alphabetical order.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).where("_toxic in (0, 1)").distinct()
    order = F.xxhash64("_id", F.lit(11))
    sides = [known.where(F.col("_toxic") == side).orderBy(order, "_id").limit(most // 2) for side in (0, 1)]
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = rows.join(F.broadcast(sides[0].union(sides[1])), "_id").groupBy("_id", "_toxic").agg(F.min("text").alias("text"))
    sample = sample.toPandas().sort_values(["_id", "text"])
    share = known.agg(F.avg("_toxic")).first()[0]
    return train(sample["text"].tolist(), sample["_toxic"].to_numpy(np.int64), share)


def score_toxicity(docs: DataFrame, model: SubwordModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with a column ``toxicity double`` from 0 to 1, which replaces any of that name.

    Whole texts are scored, each on its own. Null and empty texts get the score of a text
    without any telling word.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            table = pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])
            found = [sent.value.scores(part.column(0)) for part in slices([table], text=0, size=SLICE_BYTES // 2)]
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.withColumn("toxicity", score(F.col(text_col)))
