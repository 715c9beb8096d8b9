"""Tests for the additive model and the quality classifier, based on held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm import queries
from cartwright.llm.additive_model import fit_additive_model
from cartwright.llm.quality import score_quality, train_quality_model
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, (6_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return ((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:]).mean()

    pairwise_model = fit_additive_model(features[:4_000], labels[:4_000], pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(pairwise_model) > 0.95
    assert accuracy(fit_additive_model(features[:4_000], labels[:4_000], pairs=0)) < 0.6


def test_predicted_probabilities_fit_nonlinear_target():
    rng = np.random.default_rng(2)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1 - np.sin(2 * features[:, 1])))
    model = fit_additive_model(
        features, (rng.random(len(features)) < true_probs).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scores = queries.quality_scores(spark, large_dir)
    rows = scores.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == 10_000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for quality in (0, 1):
        correct = [
            row.predicted == quality
            for row in rows
            if row.held_out and row.quality == quality
        ]
        assert np.mean(correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = queries.read_table(spark, sample_dir, "labels")
    flipped_label = F.col("quality").bitwiseXOR(
        queries.is_held_out("doc_id").cast("int")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = queries.read_table(spark, sample_dir, "documents")
    baseline_df, flipped_df = (
        queries.with_quality_score(spark, docs, str(d)) for d in (sample_dir, tmp_path)
    )
    assert baseline_df.select("score").collect() == flipped_df.select("score").collect()


def test_handles_edge_case_rows_and_labels(spark):
    examples = [
        (100 + n, generate_text(n, 40) if n % 2 else "BUY $$$ " * (n + 5))
        for n in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples]
    labels += [labels[0], (0, 0), (3, None), (None, 1), (4, 0), (4, 1), (999, 1)]
    docs = make_corpus(spark, [*make_edge_case_rows(), *examples])
    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=40
    )
    rows = score_quality(docs, model).collect()
    scores = {row.text: row.score for row in rows}
    assert [row[:2] for row in rows] == [*make_edge_case_rows(), *examples]
    assert all(0 <= row.score == scores[row.text] <= 1 for row in rows)
    assert scores[None] == scores[""]
    assert all(round(scores[text]) == doc_id % 2 for doc_id, text in examples)
    assert_other_columns_preserved(rows)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1)], 0.6, 1)]
)
def test_handles_empty_or_single_class_labels(spark, labels, low, high):
    docs = make_corpus(spark, [(1, "some text")])
    model = train_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert low <= score_quality(docs, model).first().score <= high
    assert score_quality(make_corpus(spark, []), model).collect() == []
