"""Token ids of whole texts by a word-end BPE tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillroll.llm.ragged import starts_of, take_lists

WORD_END = "</w>"
#: Punctuation that mostly ends a word; split off so that fewer distinct words remain.
TAIL = ",."
#: Letters that lower-case differently by library or by place in the word.
UNSETTLED = "[İΣ]"


class WordTokenizer:
    """Encodes texts word by word, each distinct word of a slice once.

    For tokenizers that lower-case, drop white space and never join letters with other
    characters, such as ``word_bpe_49k.json``. A text's ids are then those of its words,
    one after the other, exactly as the tokenizer gives them for the whole text.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        # plain lower-case words skip the normaliser and the pattern, which cost most
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.full.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith(WORD_END)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order as 32-bit integers, and the number of ids of each text."""
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        values, starts, lengths = self._words(words.dictionary)
        index = words.indices.to_numpy()
        ids = take_lists(values, starts[index], lengths[index])
        ends = starts_of(lengths[index])[starts_of(pc.list_value_length(lists).to_numpy())]
        return ids, np.diff(ends)

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: all values, and each word's start and length."""
        core = pc.utf8_rtrim(words, TAIL)
        settled = pc.and_(pc.equal(pc.utf8_normalize(core, "NFC"), core), pc.invert(pc.match_substring_regex(core, UNSETTLED)))
        simple = pc.and_(pc.utf8_is_alpha(core), settled)
        plain = pc.utf8_lower(core.filter(simple)).dictionary_encode()
        tails = pc.replace_substring_regex(words.filter(simple), f"[^{TAIL}]+", "")
        # the first of the others is the missing tail
        other = pa.concat_arrays([pa.array([""]), words.filter(pc.invert(simple)), tails]).dictionary_encode()

        names, count = plain.dictionary, len(plain.dictionary)
        lines = pa.ListArray.from_arrays(pa.array([*range(0, count, 50), count], pa.int32()), names)
        found = self.plain.encode_batch_fast(pc.binary_join(lines, " ").to_pylist(), add_special_tokens=False)
        first = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        rest = [e.ids for e in self.full.encode_batch_fast(other.dictionary.to_pylist(), add_special_tokens=False)]
        values = np.concatenate([first, np.fromiter(chain.from_iterable(rest), np.uint32)])
        lengths = np.concatenate([np.diff(np.flatnonzero(self.ends[first]), prepend=-1), np.fromiter(map(len, rest), np.int64)])

        is_simple, index = simple.to_numpy(zero_copy_only=False), count + other.indices.to_numpy()
        parts = np.full((len(words), 2), count)
        parts[is_simple, 0] = plain.indices.to_numpy()
        parts[~is_simple, 0], parts[is_simple, 1] = np.split(index[1:], [len(words) - len(tails)])
        both = parts.ravel()
        total = lengths[both].reshape(-1, 2).sum(1)
        return take_lists(values, starts_of(lengths)[both], lengths[both]), starts_of(total)[:-1], total


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once per Python worker."""
    if json.load(open(path, encoding="utf-8"))["model"].get("end_of_word_suffix") != WORD_END:
        raise ValueError(f"{path} is no tokenizer with word ends")
    return WordTokenizer(path)
