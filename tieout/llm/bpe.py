"""Exact byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that their concatenated text encodes to those same two tokens. The encoding of a prefix is
therefore determined by its last token, which is unique. An Aho-Corasick automaton lists the tokens
that are suffixes of each prefix, the one compatible with the preceding token is stored, and the
encoding is recovered by backtracking from the end. Merges are never replayed, and the running time
is linear in the length of the word.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

_NO_MERGE_RANK = float("inf")
_PAIR_CACHE_SIZE = 2**17


class PrefixEncoder:
    """A BPE encoder built from a vocabulary and its merges in rank order.

    ``end_of_word_suffix`` marks the last symbol of a word, if the vocabulary uses such a suffix.
    Each token must come from a single merge of earlier tokens. Words must contain only vocabulary
    symbols, which always holds after a byte-level pre-tokenizer.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ):
        # Each symbol is one character; word-final symbols map to a Unicode private use plane.
        token_texts = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        self._closing = {}
        for symbol in list(token_texts.values()) if end_of_word_suffix else ():
            self._closing[symbol] = chr(0xF0000 + len(self._closing))
            token_texts[vocabulary[symbol + end_of_word_suffix]] = self._closing[symbol]

        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._rank = dict.fromkeys(token_texts, -1)
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if token in self._rank or left not in self._rank or right not in self._rank:
                raise ValueError(
                    f"merge {rank} doesn't make a new token from two earlier ones"
                )
            # A token is unreachable if an earlier merge crosses the boundary between its halves.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
            self._rank_of_pair[left, right] = self._rank[token] = rank
            self._halves[token] = left, right

        self._suffixes = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._suffixes.add_word(token_text, (token, len(token_text)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Encode one pre-tokenized word as token ids."""
        if self._closing and word:
            word = word[:-1] + self._closing[word[-1]]
        is_compatible = self._compatible
        last_tokens: list[tuple[int, int]] = []
        prefix_length = 0
        for end, match in self._suffixes.iter(word):
            if end == prefix_length:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens.append(match)
                    prefix_length += 1
        if prefix_length < len(word):
            raise ValueError(f"the vocabulary has no symbol {word[prefix_length]!r}")

        token_ids = []
        while prefix_length:
            token, length = last_tokens[prefix_length - 1]
            token_ids.append(token)
            prefix_length -= length
        return token_ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens while they are being built.

        Their merges are undone in reverse order. At each step, the pair at the boundary must not
        merge earlier than the merge just undone. Ties in rank are resolved leftmost first.
        """
        min_allowed_rank = _NO_MERGE_RANK
        while self._rank_of_pair.get((left, right), _NO_MERGE_RANK) >= min_allowed_rank:
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            if left_rank > right_rank:
                min_allowed_rank = left_rank
                left = self._halves[left][1]
            elif right_rank >= 0:
                min_allowed_rank = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False
