"""Encode documents to token ids and decode them, using a ``tokenizers`` byte-level BPE file.

The library supplies the file's normaliser and pre-tokenizer. The ids come from ``PrefixEncoder``
and match the library's output with ``add_special_tokens=False``; a special token's string in the
input is encoded as that token. Ids are stored as one binary value per document, in the
little-endian uint32 format that training data loaders read.

Most words in a corpus repeat, so each task splits its texts into words, encodes only those missing
from its cache, and assembles the ids with Arrow. No shuffle is needed. Null or empty text produces
no ids, and rows are independent.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from tieout.llm.batches import to_binary, from_binary, split_batches
from tieout.llm.bpe import PrefixEncoder
from tieout.llm.corpus import document_id, text_or_empty
from tieout.shipping import ship_package

ID_TYPE = np.dtype("<u4")
_REMEMBERED_WORDS = 1_000_000
# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = "It's  1 2,345 ,. a--b Ünï camelCase, café \n\n two\t words' 's e.g. "


class Codec:
    """Codec for one tokenizer file. Serialised as JSON text; executors rebuild its tables."""

    def __init__(self, definition: str):
        self._definition = definition
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._idle_for = np.empty(0, np.int32)

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "Codec":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def __reduce__(self):
        return Codec, (self._definition,)

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast this codec. The payload is the size of the tokenizer file."""
        ship_package(spark)
        return spark.sparkContext.broadcast(self)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets, where text i has ``ids[offsets[i]:offsets[i + 1]]``."""
        content, text_offsets = from_binary(texts, np.uint8)
        word_offsets = self._word_encoder.cuts(content, text_offsets)
        ids = self._ids_of_words(to_binary(content, word_offsets).view(pa.string()))
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.flatten().to_numpy().astype(ID_TYPE, copy=False), offsets.astype(
            np.int64
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to texts, keeping special tokens and skipping out-of-vocabulary ids."""
        token_bytes, separator = self._spellings
        in_vocab = ids < len(token_bytes)
        offsets = np.append(0, np.cumsum(in_vocab))[offsets]
        tokens = pa.LargeListArray.from_arrays(offsets, token_bytes.take(ids[in_vocab]))
        joined = pc.binary_join(tokens, pa.scalar(separator, pa.binary()))
        return pa.array(
            [text.as_py().decode(errors="replace") for text in joined], pa.string()
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._known_words) > _REMEMBERED_WORDS:
            self._forget_idle_words()
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._known_words, dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        self._learn_words(dict_array.dictionary.take(misses))
        self._idle_for += 1
        self._idle_for[hits] = 0
        return self._known_ids.take(cache_indices[dict_array.indices.to_numpy()])

    def _learn_words(self, words: pa.Array) -> None:
        encoded = map(self._word_encoder.encode, words.to_numpy(zero_copy_only=False))
        ids = pa.array(encoded, self._known_ids.type)
        self._known_words = pa.concat_arrays([self._known_words, words])
        self._known_ids = pa.concat_arrays([self._known_ids, ids])
        self._idle_for = np.pad(self._idle_for, (0, len(words)))

    def _forget_idle_words(self) -> None:
        most_recent = np.argsort(self._idle_for, kind="stable")[
            : _REMEMBERED_WORDS * 3 // 4
        ]
        self._known_words = self._known_words.take(most_recent)
        self._known_ids = self._known_ids.take(most_recent)
        self._idle_for = self._idle_for[most_recent]

    @cached_property
    def _word_encoder(self) -> "_WordEncoder":
        return _WordEncoder(json.loads(self._definition))

    @cached_property
    def _spellings(self) -> tuple[pa.Array, bytes]:
        """Token bytes indexed by id, and the token separator (a space if there is no decoder)."""
        definition = json.loads(self._definition)
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        id_to_token |= {
            added["id"]: added["content"] for added in definition["added_tokens"]
        }
        tokens = [id_to_token[token_id] for token_id in range(len(id_to_token))]
        if definition["decoder"] is None:
            return pa.array(tokens, pa.binary()), b" "
        if definition["decoder"]["type"] != "ByteLevel":
            raise ValueError("the only decoder supported is the byte-level one")
        return pa.array(map(_token_to_bytes, tokens), pa.binary()), b""


def encode_documents(
    docs: DataFrame, codec: Codec, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document into doc_id, n_tokens, ids and, optionally, the ``decoded`` text."""
    broadcast_codec = codec.shared(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, offsets = broadcast_codec.value.encode(batch["text"])
            columns = {"n_tokens": np.diff(offsets), "ids": to_binary(ids, offsets)}
            if with_decoded:
                columns["decoded"] = broadcast_codec.value.decode(ids, offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return docs.select(document_id(), text_or_empty().alias("text")).mapInArrow(
        encode, schema
    )


def decode_documents(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, text). Null ids decode to an empty string."""
    broadcast_codec = codec.shared(encoded_df.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            texts = broadcast_codec.value.decode(*from_binary(batch["ids"], ID_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = coalesce("ids", lit(b"")).alias("ids")
    return encoded_df.select(document_id(), ids).mapInArrow(
        decode, "doc_id long, text string"
    )


class _WordEncoder:
    """Tokenization pipeline: special tokens, normaliser, pre-tokenizer, then BPE merges."""

    def __init__(self, definition: dict):
        model = definition["model"]
        added = definition["added_tokens"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, options)):
            raise ValueError(f"the model must be BPE without {', '.join(options)}")
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            " " in token["content"] or any(map(token.get, options)) for token in added
        ):
            raise ValueError(
                "added tokens must match as they are written, and hold no space"
            )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = PrefixEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self._added = {token["content"]: token["id"] for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        without_model = definition | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(without_model | {"added_tokens": []}))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        # Fast path: a plain word is a single pre-token, so its character mapping can be precomputed.
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(0x100)))
        self._symbols = {ord(letter): self._only_piece(letter) for letter in letters}
        self._symbols[ord(" ")] = self._only_piece(" a").removesuffix("a")
        punctuation = set(string.punctuation).difference(*self._added)
        self._ends_word = np.isin(np.arange(256), list(map(ord, punctuation)))

        probe = _PROBE_TEXT.encode()
        offsets = self.cuts(np.frombuffer(probe, np.uint8), np.array([0, len(probe)]))
        ids_per_word = (
            self.encode(probe[start:stop].decode()) for start, stop in pairwise(offsets)
        )
        if [token for ids in ids_per_word for token in ids] != self._by_all_steps(
            _PROBE_TEXT
        ):
            raise ValueError(
                "the pre-tokenizer must part words at spaces and punctuation only"
            )

    def cuts(self, content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return UTF-8 offsets no token spans: spaces before words, punctuation after letters."""
        current_bytes = content[:-1]
        next_bytes = content[1:]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = (current_bytes == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE.take(
            next_bytes
        )
        is_boundary[1:-1] |= _IS_LETTER.take(current_bytes) & self._ends_word.take(
            next_bytes
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, text: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(text) and not self._around_added.search(text):
            return self._merges.encode(text.translate(self._symbols))
        return self._by_all_steps(text)

    def _only_piece(self, text: str) -> str:
        ((pre_token, _),) = self._split(self._normalize(text))
        return pre_token

    def _by_all_steps(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split(self._normalize(part)):
                    ids += self._merges.encode(word)
        return ids


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes keep their code point; others count up from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    remapped = {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


_CHAR_TO_BYTE = _byte_alphabet()


def _token_to_bytes(token: str) -> bytes:
    in_alphabet = all(symbol in _CHAR_TO_BYTE for symbol in token)
    return bytes(map(_CHAR_TO_BYTE.get, token)) if in_alphabet else token.encode()
