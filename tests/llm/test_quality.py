from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tieout.llm import quality
from tieout.llm.quality import (
    QualitySettings,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tieout.llm.queries import quality_scores
from tieout.sources.tables import Tables, create_small_df

SMALL_MODEL_SETTINGS = QualitySettings(table_rows=2**14, steps=2_000)


def labelled(seed, n_rows):
    """Yield labelled synthetic texts, corrupting every third with symbols or repeated words."""
    rng = Random(seed)
    for doc_id in range(n_rows):
        words = generate_random_text(rng, rng.randint(10, 60)).split()
        if doc_id % 3 == 0:
            words = [
                f"{word}$$$" if doc_id % 2 else f"{word} {word} {word}"
                for word in words
            ]
        yield doc_id, " ".join(words), int(doc_id % 3 > 0)


def make_labels_df(spark, rows):
    return create_small_df(
        spark, [(row[0], row[-1]) for row in rows], "doc_id long, label int"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = list(labelled(0, 150))
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    )
    edge_case_labels = [
        (9001, 1),
        (9005, 1),
        (9005, 1),
        (9006, 1),
        (9004, None),
        (9002, 7),
        (None, 0),
    ]
    return train_quality_model(
        docs, make_labels_df(spark, rows + edge_case_labels), SMALL_MODEL_SETTINGS
    )


def test_classifies_unseen_texts_correctly(spark, model):
    rows = list(labelled(1, 150))
    docs = with_conflicting_columns(documents(spark, [row[:2] for row in rows]))
    filtered = filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id", "text"), [row[:2] for row in rows if row[2]]
    )


def test_scores_match_softmax_of_projected_mean_embedding(spark, model):
    scored = score_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    for row in scored:
        feature_ids, weights = quality._bag_of_features(
            row.text or "", SMALL_MODEL_SETTINGS
        )
        exp_logits = np.exp(
            weights @ model.embeddings[feature_ids] @ model.output + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_training_sample_is_bounded_and_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda texts, labels, settings: texts)
    rows = [(n, f"{n:010}", n % 2) for n in range(100)]

    def sample(rows, **limits):
        docs = documents(spark, [row[:2] for row in rows])
        return train_quality_model(
            docs, make_labels_df(spark, rows), replace(SMALL_MODEL_SETTINGS, **limits)
        )

    row_limited = sample(rows, sample_rows=20)
    assert (
        len(row_limited) == 20
        and sample(rows[::-1], sample_bytes=75) == row_limited[:7]
    )


def test_empty_input(spark):
    model = train_quality_model(
        documents(spark, []), make_labels_df(spark, []), SMALL_MODEL_SETTINGS
    )
    assert score_quality(documents(spark, []), model).isEmpty()
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "text")]), model)
    ) == [(1, "text", 0.5)]


def test_query_is_accurate_on_held_out_labels(spark, small_data):
    scored = quality_scores(spark, small_data).join(
        Tables(spark, small_data)["labels"], "doc_id"
    )
    held_out = scored.filter("held_out").collect()
    assert (
        len(held_out) > 50
        and np.mean([row.predicted == row.quality for row in held_out]) > 0.97
    )
