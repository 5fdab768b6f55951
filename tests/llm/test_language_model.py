import math
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tieout.llm.bloom import (
    CountFilter,
    BloomFilterSettings,
    build_shard,
    get_shard_ids,
)
from tieout.llm.language_model import (
    LanguageModelSettings,
    _process_lookup_requests,
    score_documents,
    train_language_model,
)
from tieout.llm.queries import language_model_scores, read_documents

BOUNDARY_TOKEN = None


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), BOUNDARY_TOKEN]


def ngrams_by_token(text, order):
    """Yield the n-grams ending at each token, shortest first."""
    tokens = [BOUNDARY_TOKEN, *tokenize(text)]
    for end in range(2, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]


def brute_force_scores(train_rows, rows, settings):
    """Yield the expected scores, assuming a Bloom filter with no false positives."""
    order = settings.order
    filter_settings = settings.filter
    counts = Counter(
        g
        for _, text in train_rows
        for ngrams in ngrams_by_token(text, order)
        for g in ngrams
    )
    total = sum(count + 0.5 for ngram, count in counts.items() if len(ngram) == 1) + 0.5
    levels = np.searchsorted(filter_settings.thresholds, list(counts.values()), "right")
    quantized = Counter(
        dict(zip(counts, filter_settings.typical_counts[levels].tolist()))
    )
    for doc_id, text in rows:
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order in ngrams_by_token(text, order):
            probability = min((quantized[unigram] + 0.5) / total, 1)
            for ngram in higher_order:
                context_count = quantized[ngram[:-1]]
                weight = (
                    settings.context_weight
                    * context_count
                    / (context_count + settings.context_half_count)
                )
                probability += weight * (
                    quantized[ngram] / max(context_count, 1) - probability
                )
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in counts)
            base_score += math.log10((counts[unigram] + 0.5) / total)
            score += math.log10(probability)
        yield doc_id, n_tokens, n_known, base_score, score


def assert_close(actual, expected):
    approx_rows = [
        (row[0], pytest.approx(row[1:], rel=1e-9))
        for row in collect_sorted_rows(expected)
    ]
    assert [(row[0], row[1:]) for row in collect_sorted_rows(actual)] == approx_rows


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    settings = BloomFilterSettings()
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    count_filter = CountFilter.of_shard(build_shard(keys, counts, settings), settings)
    errors = count_filter.levels(keys) - np.searchsorted(
        settings.thresholds, counts, "right"
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.015
    assert (count_filter.levels(absent_keys) > 0).mean() < 0.015
    ratios = (
        settings.typical_counts[count_filter.levels(keys)][errors == 0]
        / counts[errors == 0]
    )
    assert 0.8 < ratios.min() and ratios.max() < 1.25


def test_broadcast_and_shuffle_scores_match_brute_force(spark):
    rng = Random(0)
    train_rows = [
        (n, generate_random_text(rng, rng.randint(1, 80))) for n in range(100)
    ] + EDGE_CASE_ROWS
    rows = [
        *train_rows[90:],
        *((n, generate_random_text(rng, 30) + " Unseen") for n in range(200, 220)),
    ]
    exact_settings = BloomFilterSettings(bits_per_event=200, hashes=12)
    settings = LanguageModelSettings(
        order=3, shard_text_bytes=50_000, filter=exact_settings
    )
    model = train_language_model(
        with_conflicting_columns(documents(spark, train_rows)), settings
    )
    assert model.n_shards > 5
    docs = documents(spark, rows)
    expected = list(brute_force_scores(train_rows, rows, settings))
    assert_close(score_documents(docs, model).drop("perplexity"), expected)
    shuffle_scores = score_documents(docs, model, broadcast_bytes=0, frequent_tokens=40)
    assert_close(shuffle_scores.drop("perplexity"), expected)


def test_section_lookup_deduplicates_keys_across_requests(monkeypatch):
    keys = np.sort(np.random.default_rng(0).integers(2**63, 2**64, 60, np.uint64))
    counts = np.arange(1, 61)
    shards = get_shard_ids(keys, 4)
    exact_settings = BloomFilterSettings(bits_per_event=200, hashes=12)
    shard_bits = [
        build_shard(keys[shards == n], counts[shards == n], exact_settings)
        for n in (2, 3)
    ]
    input_columns = {
        "section": [1] * 502,
        "bundle": [None, None, *range(500)],
        "shard": [2, 3] + [None] * 500,
        "content": shard_bits + [keys[n % 7 :].tobytes() for n in range(500)],
    }
    lookup_sizes = []
    original_levels = CountFilter.levels

    def spy_levels(count_filter, lookup_keys):
        lookup_sizes.append(len(lookup_keys))
        return original_levels(count_filter, lookup_keys)

    monkeypatch.setattr(CountFilter, "levels", spy_levels)
    (responses,) = _process_lookup_requests(
        exact_settings, 4, [pa.record_batch(input_columns)]
    )
    levels = np.searchsorted(exact_settings.thresholds, counts, "right").tolist()
    assert responses["levels"].to_pylist() == [
        bytes(levels[n % 7 :]) for n in range(500)
    ]
    assert lookup_sizes == [60]


def test_vocabulary_counts_are_exact_around_uint8_limit(spark):
    counts = [1, 254, 255, 256, 70_000]
    text = "".join(f"w{count} " * count for count in counts)
    model = train_language_model(documents(spark, [(1, text)]))
    assert collect_sorted_rows(model.vocabulary.select("count")) == [(1,), *zip(counts)]


def test_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    scored = score_documents(documents(spark, [(1, "two words")]), model)
    assert collect_sorted_rows(scored) == [(1, 3, 0, 0.0, 0.0, 1.0)]


def test_query_computes_exact_baseline_and_outperforms_it_on_held_out_docs(
    spark, small_data
):
    rows = collect_sorted_rows(
        read_documents(spark, small_data).select("doc_id", "text")
    )
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for n, text in rows if n not in held_out for token in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = np.array([counts[token] for token in tokenize(text)])
        base_score = np.log10(
            (token_counts + 0.5) / (total + 0.5 * (len(counts) + 1))
        ).sum()
        metrics = len(token_counts), (token_counts > 0).sum(), total, base_score
        expected.append((doc_id, doc_id in held_out, *metrics))
    scored = language_model_scores(spark, small_data).collect()
    assert_close([row[:6] for row in scored], expected)
    assert (
        np.mean([row.base_score < row.score < 0 for row in scored if row.held_out])
        > 0.9
    )
