import hashlib
import json
import os
from functools import cache
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tieout.llm import tokens
from tieout.llm.bpe import PrefixEncoder
from tieout.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_documents,
    token_round_trip,
)
from tieout.llm.tokens import Codec, decode_documents, encode_documents

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　́'sΣİß€",
    *("  ", "'ll", "aaaa", "the", "123", ".", ",", "-", "é", "</w>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def codec(name):
    return Codec.from_file(name)


def reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    decoded = library(name).decode(ids, skip_special_tokens=False)
    return len(ids), np.array(ids, "<u4").tobytes(), decoded


def assert_matches_reference(name, texts):
    ids, offsets = codec(name).encode(pa.array(texts, pa.string()))
    decoded = codec(name).decode(ids, offsets).to_pylist()
    actual = [
        (end - start, ids[start:end].tobytes(), text)
        for start, end, text in zip(offsets, offsets[1:], decoded)
    ]
    assert actual == [reference_round_trip(name, text) for text in texts]


def reference_bpe_encode(word, merges):
    subwords = list(word)
    while ranked_pairs := [
        (merges.index(p), n) for n, p in enumerate(pairwise(subwords)) if p in merges
    ]:
        _, index = min(ranked_pairs)
        subwords[index : index + 2] = [subwords[index] + subwords[index + 1]]
    return subwords


@pytest.mark.parametrize("seed", range(20))
def test_all_short_words_match_reference_bpe_with_random_merges(seed):
    rng, vocab, merges = Random(seed), ["a", "b"], []
    while len(merges) < 14:
        pair = rng.choice(vocab), rng.choice(vocab)
        if "".join(pair) not in vocab and len("".join(pair)) < 7:
            merges.append(pair)
            vocab.append("".join(pair))
    encoder = PrefixEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    for word in (
        "".join(letters) for n in range(10) for letters in product("ab", repeat=n)
    ):
        assert [
            vocab[token_id] for token_id in encoder.encode(word)
        ] == reference_bpe_encode(word, merges)


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_arbitrary_text_round_trip_matches_reference(name, texts):
    assert_matches_reference(name, texts)


@PARAMETRIZE_TOKENIZERS
def test_words_sampled_from_full_vocabulary_match_reference(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 1000)
    subwords = sorted(
        token.strip("Ġ").removesuffix("</w>") for token in library(name).get_vocab()
    )
    rng = Random(0)
    for _ in range(3):
        words = [
            "".join(rng.choices(subwords, k=rng.randint(1, 3))) for _ in range(3000)
        ]
        assert_matches_reference(name, [" ".join(words), " ".join(words[::7])])


@PARAMETRIZE_TOKENIZERS
def test_edge_case_documents_match_reference(spark, name):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS, 1))
    expected = [
        (doc_id, *reference_round_trip(name, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        encode_documents(docs_df, codec(name), with_decoded=True), expected
    )


def test_byte_tokenizer_round_trip_is_lossless(spark):
    for rows in (EDGE_CASE_ROWS, []):
        encoded_df = encode_documents(documents(spark, rows, 1), codec(BYTE_TOKENIZER))
        decoded_df = decode_documents(encoded_df, codec(BYTE_TOKENIZER))
        assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_rejects_tokenizer_config_with_dropout():
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER).read_text())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(json.dumps(config)).encode(pa.array(["text"]))


def test_token_round_trip_query_matches_reference(spark, tiny_data):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_documents(spark, tiny_data).select("doc_id", "text")
    ):
        n_tokens, ids, decoded = reference_round_trip(WORD_TOKENIZER, text)
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, decoded.encode())
        )
        expected.append((doc_id, n_tokens, *digests))
    assert_same_rows(token_round_trip(spark, tiny_data), expected)
