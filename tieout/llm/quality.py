"""Quality classifier using learned subword embeddings (based on Joulin et al., EACL 2017).

Words, their character n-grams and word bigrams are hashed to rows of an embedding table. A word's
vector is the mean of its own embedding and its n-gram embeddings, so out-of-vocabulary words still
get one. A document's vector is the mean over its words, its bigrams and an end-of-text token, and a
softmax layer maps it to the probabilities of labels 0 and 1. Both layers are trained with
stochastic gradient descent (SGD).

Training reads a sample of bounded size. Scoring is a single pass with no shuffle and depends only
on the text. A text with no words is scored on the end-of-text token alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from tieout.llm.batches import (
    TokenizedTexts,
    combine,
    from_binary,
    slice_by_bytes,
    split_words,
    hash_strings,
)
from tieout.llm.corpus import document_id, text_or_empty
from tieout.shipping import ship_package
from tieout.sources.scratch import materialize

THRESHOLD = 0.7
# Reserved rows that no feature hashes to. All bigrams of a repeated word share one row, so
# repetition is detected even for words not seen in training.
_END_ROW, _SAME_WORD_ROW, _RESERVED_ROWS = 0, 1, 2


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    Training data is sampled by a hash of the id. The sample holds at most ``sample_rows``
    untruncated texts and ``sample_bytes`` in total, which bounds training memory. Scoring
    broadcasts one float for each of the ``table_rows``.
    """

    table_rows: int = 2**19
    dimensions: int = 16
    longest_ngram: int = 4
    sample_rows: int = 6_000
    sample_bytes: int = 24 * 2**20
    steps: int = 12_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """The embedding table, and the weights and biases of the softmax layer."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (doc_id, label).

    Other labels and null ids are ignored. An id with both labels is treated as 0, and an id with
    several texts uses the lexicographically largest. With no training examples, the model scores
    every text 0.5.
    """
    labels_by_id = labels.filter(col("label").isin(0, 1)).groupBy(document_id())
    sampled_labels = (
        labels_by_id.agg(F.min("label").cast("int").alias("label"))
        .join(docs.select(document_id()), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id", lit(settings.seed)))
        .orderBy("draw", "doc_id")
        .limit(settings.sample_rows)
    )
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    sample = materialize(
        texts.join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= settings.sample_bytes)
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    sizes = sorted(sample.select("draw", octet_length("text").alias("size")).collect())
    cumulative_bytes = accumulate(row.size for row in sizes)
    hashes_in_budget = [
        row.draw
        for row, total in zip(sizes, cumulative_bytes)
        if total <= settings.sample_bytes
    ]
    examples = (
        sorted(sample.filter(col("draw") <= hashes_in_budget[-1]).collect())
        if hashes_in_budget
        else []
    )
    return fit(
        [row.text for row in examples], [row.label for row in examples], settings
    )


def fit(
    texts: Sequence[str], labels: Sequence[int], settings: QualitySettings
) -> QualityModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.table_rows, settings.dimensions), np.float32)
    output_weights = rng.standard_normal((settings.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    feature_bags = [_bag_of_features(text, settings) for text in texts]
    n_epochs = -(-settings.steps // len(feature_bags)) if feature_bags else 0
    shuffled_indices = (
        index for _ in range(n_epochs) for index in rng.permutation(len(feature_bags))
    )
    for step, index in zip(range(settings.steps), shuffled_indices):
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        rows, feature_weights = feature_bags[index]
        vectors = embeddings.take(rows, axis=0)
        doc_vector = feature_weights @ vectors
        error = _softmax(doc_vector @ output_weights + bias)
        error[labels[index]] -= 1
        vectors -= np.outer(feature_weights, output_weights @ (learning_rate * error))
        embeddings[rows] = vectors
        output_weights -= np.outer(doc_vector, learning_rate * error)
        bias -= learning_rate * error
    return QualityModel(settings, embeddings, output_weights, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1."""
    return docs.withColumn("score", _score(docs.sparkSession, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(_score(docs.sparkSession, model) >= threshold)


def _score(spark: SparkSession, model: QualityModel) -> Column:
    """Build the score column.

    Averaging commutes with the output layer, so only each embedding's contribution to the log-odds
    needs to be broadcast.
    """
    ship_package(spark)
    settings = model.settings
    intercept = float(model.bias[1] - model.bias[0])
    logit_weights = model.output[:, 1] - model.output[:, 0]
    contributions = spark.sparkContext.broadcast(model.embeddings @ logit_weights)

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        log_odds = np.full(len(texts), intercept)
        for batch_slice in slice_by_bytes(texts):
            log_odds[batch_slice] += _mean_logit_contributions(
                texts[batch_slice], contributions.value, settings
            )
        return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

    return predict_probability(text_or_empty())


class _Features(NamedTuple):
    """Embedding row indices for each distinct word and its n-grams, and for each word bigram."""

    words: TokenizedTexts
    subword_rows: np.ndarray
    subword_words: np.ndarray
    pair_rows: np.ndarray
    pair_owners: np.ndarray


def _extract_features(texts: pa.Array, settings: QualitySettings) -> _Features:
    def to_row_indices(hashes: np.ndarray) -> np.ndarray:
        scaled = (hashes >> 32) * (settings.table_rows - _RESERVED_ROWS) >> 32
        return scaled.view(np.int64) + _RESERVED_ROWS

    words = split_words(texts.cast(pa.string()))
    word_hashes = hash_strings(words.distinct)
    padded_words = pc.binary_join_element_wise("<", words.distinct, ">", "")
    utf32_bytes = (
        from_binary(padded_words, np.uint8)[0].tobytes().decode().encode("utf-32-le")
    )
    code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
    char_to_word = np.repeat(
        np.arange(len(padded_words)), pc.utf8_length(padded_words).to_numpy()
    )

    rows = [to_row_indices(word_hashes)]
    word_indices = [np.arange(len(padded_words))]
    ngram_hashes = np.zeros_like(code_points)
    for offset in range(settings.longest_ngram):
        last_chars = code_points[offset:]
        ngram_hashes = combine(ngram_hashes[: len(last_chars)], last_chars)
        within_word = char_to_word[: len(last_chars)] == char_to_word[offset:]
        rows.append(to_row_indices(ngram_hashes[within_word]))
        word_indices.append(char_to_word[offset:][within_word])

    bigram_ends = np.flatnonzero(words.owners[:-1] == words.owners[1:]) + 1
    left_hashes = word_hashes[words.codes[bigram_ends - 1]]
    right_hashes = word_hashes[words.codes[bigram_ends]]
    bigram_rows = np.where(
        left_hashes == right_hashes,
        _SAME_WORD_ROW,
        to_row_indices(combine(left_hashes, right_hashes)),
    )
    subwords = np.concatenate(rows), np.concatenate(word_indices)
    return _Features(words, *subwords, bigram_rows, words.owners[bigram_ends])


def _bag_of_features(
    text: str, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct embedding row indices and their weights in the document vector."""
    features = _extract_features(pa.array([text]), settings)
    subword_weights = np.bincount(features.words.codes) / np.bincount(
        features.subword_words
    )
    all_rows = np.concatenate([features.subword_rows, features.pair_rows, [_END_ROW]])
    weights = np.concatenate(
        [subword_weights[features.subword_words], np.ones(len(features.pair_rows) + 1)]
    )
    unique_rows, inverse = np.unique(all_rows.astype(np.int32), return_inverse=True)
    return unique_rows, (np.bincount(inverse, weights) / weights.sum()).astype(
        np.float32
    )


def _mean_logit_contributions(
    texts: pa.Array, contributions: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    features = _extract_features(texts, settings)
    word_indices = features.subword_words
    word_contributions = np.bincount(
        word_indices, contributions[features.subword_rows]
    ) / np.bincount(word_indices)
    doc_indices = np.concatenate(
        [features.words.owners, features.pair_owners, np.arange(len(texts))]
    )
    end_contributions = np.full(len(texts), contributions[_END_ROW])
    terms = np.concatenate(
        [
            word_contributions[features.words.codes],
            contributions[features.pair_rows],
            end_contributions,
        ]
    )
    return np.bincount(doc_indices, terms) / np.bincount(doc_indices)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
