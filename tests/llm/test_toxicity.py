"""Tests for training the toxicity classifier and scoring held-out documents."""

import numpy as np
import pytest

from stormledger.llm.queries import toxicity_scores
from stormledger.llm.toxicity import (
    TrainingConfig,
    load_model,
    save_model,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, create_df, edge_case_documents, text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxicity_text(doc_id: int) -> str:
    """Generate synthetic text with "utter" and "clod" one word apart in every fifth document, far apart otherwise."""
    if doc_id % 5:
        return f"clod {text(doc_id, 60)} utter"
    return f"{text(doc_id, 30)} utter {text(-doc_id - 1, 1)} clod {text(doc_id + 10_000, 30)}"


@pytest.fixture(scope="module")
def corpus():
    return [(doc_id, generate_toxicity_text(doc_id)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (1, None), (0, 0), (5, 1), (9999, 1)]
    return create_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + edge_cases,
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, corpus, labels):
    return train_toxicity(create_df(spark, corpus), labels)


def test_learns_skip_gram_with_sparse_weights(spark, corpus, model):
    scores = score_toxicity(create_df(spark, corpus[300:]), model).collect()
    assert all((row.score > 0.5) == (row.doc_id % 5 == 0) for row in scores)
    assert 0 < len(model.features) < 30


def test_detects_insult_with_unseen_suffix(spark, labels):
    # The insult is synthetic and has a different suffix in every toxic document.
    rows = [(n, text(n, 40) + ("" if n % 5 else f" Blörgh{n}")) for n in range(300)]
    model = train_toxicity(create_df(spark, rows), labels)
    unseen_df = create_df(
        spark, [(1, f"{text(900, 40)} blörghesten"), (2, f"{text(900, 40)} blöken")]
    )
    assert {
        row.doc_id: row.score > 0.5
        for row in score_toxicity(unseen_df, model).collect()
    } == {1: True, 2: False}


def test_save_and_load_preserves_scores(spark, corpus, model, tmp_path):
    path = str(tmp_path / "model")
    docs = create_df(spark, corpus[300:])
    save_model(spark, model, path)
    assert set(score_toxicity(docs, load_model(spark, path)).collect()) == set(
        score_toxicity(docs, model).collect()
    )


def test_scoring_does_not_truncate_long_text(spark, model):
    docs = create_df(spark, [(1, "calm " * 300_000 + "UTTER old clod!")])
    assert score_toxicity(docs, model).first().score > 0.5


def test_training_is_invariant_to_partitioning_and_duplicates(
    spark, corpus, labels, model
):
    retrained = train_toxicity(
        create_df(spark, corpus[::-1] + corpus[:50], partitions=7),
        labels.repartition(5),
    )
    assert np.array_equal(retrained.features, model.features) and np.array_equal(
        retrained.weights, model.weights
    )


def test_downsampling_preserves_class_prior(spark, labels):
    null_text_df = create_df(spark, [(doc_id, None) for doc_id in range(300)])
    model = train_toxicity(
        null_text_df, labels, TrainingConfig(rows_per_class=50, alpha=0.05)
    )
    assert score_toxicity(null_text_df, model).first().score == pytest.approx(
        0.2, abs=0.05
    )


def test_edge_case_documents_get_valid_probabilities(spark, model):
    docs = create_df(
        spark,
        [(*row, "old") for row in edge_case_documents()],
        f"{DOCUMENT_SCHEMA}, score string",
    )
    scores = [
        row.score for row in score_toxicity(docs, model).select("score").collect()
    ]
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score <= 1 for score in scores
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_scores_default_to_one_half_without_labels(spark):
    docs = create_df(spark, [(1, "some text"), (2, None)])
    assert {
        row.score
        for row in score_toxicity(
            docs, train_toxicity(docs, create_df(spark, [], LABEL_SCHEMA))
        ).collect()
    } == {0.5}


def test_held_out_accuracy_on_sample_tables(spark, samples):
    input_dir = str(samples / "sf0.1")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, input_dir).filter("held_out").join(labels, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
