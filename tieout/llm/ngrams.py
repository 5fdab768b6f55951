"""Extract n-grams from texts as 64-bit hash keys, and count them by key.

Only A-Z are lowercased. Text is tokenised on ASCII whitespace, and an end token is appended. The
same token serves as the start token, giving the first word its context; starts and ends are equally
frequent, so they share one count. Unigram keys are odd and all other keys are even.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.batches import combine, find_run_starts, split_words, hash_strings

# A word is never a space, so the boundary token can't be mistaken for one.
_BOUNDARY_TOKEN = pa.array([" "])
_TOKEN_BIT = np.uint64(1)


class Ngrams(NamedTuple):
    """N-gram keys for concatenated texts, each made up of a start token, words and an end token.

    ``keys[n - 1][i]`` is the n-gram ending at position i, which is offset ``depths[i]`` in text
    ``owners[i]``. The n-gram lies entirely within that text if the offset is at least n - 1.
    """

    keys: list[np.ndarray]
    owners: np.ndarray
    depths: np.ndarray

    def whole(self, length: int) -> np.ndarray:
        """Return the positions of the tokens that end a complete n-gram of this length."""
        return np.flatnonzero(self.depths >= max(1, length - 1))

    def occurrences(self) -> np.ndarray:
        """Return all n-gram keys, including duplicates, ordered by length and then position."""
        keys_by_length = enumerate(self.keys, 1)
        return np.concatenate(
            [keys[self.whole(length)] for length, keys in keys_by_length]
        )


class CodedTexts(NamedTuple):
    """Concatenated, dictionary-encoded texts of ``n_words`` words each.

    The hash of word i is ``hashes[codes[i]]``.
    """

    n_words: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "CodedTexts":
        words = split_words(pc.ascii_lower(texts))
        n_words = np.bincount(words.owners, minlength=len(texts))
        codes = words.codes.astype(np.min_scalar_type(len(words.distinct)))
        return cls(n_words, hash_strings(words.distinct), codes)

    @classmethod
    def from_bytes(cls, n_words: bytes, hashes: bytes, codes: bytes) -> "CodedTexts":
        """Deserialize the encoded texts from the raw bytes of their three arrays."""
        word_hashes = np.frombuffer(hashes, np.uint64)
        code_dtype = np.min_scalar_type(len(word_hashes))
        return cls(
            np.frombuffer(n_words, np.int64),
            word_hashes,
            np.frombuffer(codes, code_dtype),
        )

    def ngrams(self, order: int) -> Ngrams:
        """Return the n-grams of length 1 to ``order``."""
        text_ids = np.arange(len(self.n_words))
        sizes = self.n_words + 2
        parent_ids = np.repeat(text_ids, sizes)
        tokens = np.repeat(hash_strings(_BOUNDARY_TOKEN), len(parent_ids))
        word_positions = (
            np.arange(len(self.codes)) + 2 * np.repeat(text_ids, self.n_words) + 1
        )
        tokens[word_positions] = self.hashes[self.codes]
        keys = [tokens | _TOKEN_BIT]
        for _ in range(1, order):
            keys.append(combine(np.roll(keys[-1], 1), keys[0]) & ~_TOKEN_BIT)
        return Ngrams(
            keys,
            parent_ids,
            np.arange(len(parent_ids)) - (np.cumsum(sizes) - sizes)[parent_ids],
        )


def extract_ngrams(texts: pa.Array, order: int) -> Ngrams:
    """Tokenise the texts and return their n-grams of length 1 to ``order``."""
    return CodedTexts.of(texts).ngrams(order)


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the unigram keys."""
    return (keys & _TOKEN_BIT).astype(bool)


class KeyCounter:
    """Accumulates counts by key, merging buffered entries whenever they double to bound memory."""

    def __init__(self):
        self._keys = [np.empty(0, np.uint64)]
        self._counts = [np.empty(0, np.int64)]
        self._n_entries = 0

    def __len__(self) -> int:
        return self._n_entries

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._keys.append(keys)
        self._counts.append(counts)
        self._n_entries += len(keys)
        if self._n_entries > 2 * len(self._keys[0]) + 2**19:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the buffered entries and return the sorted distinct keys and their counts."""
        keys = np.concatenate(self._keys)
        counts = np.concatenate(self._counts)
        sort_indices = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys := keys[sort_indices])
        self._keys, self._counts = [keys[starts]], [
            np.add.reduceat(counts[sort_indices], starts)
        ]
        self._n_entries = len(starts)
        return self._keys[0], self._counts[0]
