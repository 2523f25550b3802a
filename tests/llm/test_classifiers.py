"""Tests for the quality and toxicity classifiers, using held-out labels and synthetic data."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from batledger.llm import quality, queries, recurrent, toxicity
from batledger.llm.corpus import sample_labelled_documents, read_labels
from batledger.llm.logistic import fit_logistic, sigmoid
from batledger.llm.rule_ensemble import fit_rule_ensemble
from tests.llm.texts import (
    assert_passes_columns_through,
    count_rows_by,
    make_documents_df,
    assign_ids,
    edge_case_documents,
    generate_text,
)


def make_labels_df(spark, label_col, rows):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int")


def make_toxic_text(seed, num_words, suffix):
    """Generate text containing one synthetic insult: a fixed stem plus the given suffix."""
    words = generate_text(seed, num_words).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), f"grxbl{suffix}")
    return " ".join(words)


def assert_scores_every_row(scores_df, rows):
    scored_rows = scores_df.collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (-1, -2)}) == 1
    assert len({row.score for row in scored_rows if row.doc_id == -8}) == 1


@pytest.mark.parametrize(
    "query, label, fold, folds, threshold, recall",
    [
        (queries.quality_classifier, "quality", 2, 4, 0.7, 0.99),
        # About 6% of texts labelled toxic contain no insult, which caps the achievable recall.
        (queries.toxicity_classifier, "toxic", 0, 5, 0.5, 0.95 * 0.94),
    ],
)
def test_accuracy_on_held_out_labels(
    spark, data_root, query, label, fold, folds, threshold, recall
):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_labels(spark, data_dir).select("doc_id", label).collect())
    confusion = Counter()
    for row in query(spark, data_dir).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= threshold)
        if row.held_out and row.doc_id in true_labels:
            confusion[true_labels[row.doc_id], row.predicted] += 1
    assert confusion[0, 0] >= 0.98 * (confusion[0, 0] + confusion[0, 1]) > 0
    assert confusion[1, 1] >= recall * (confusion[1, 0] + confusion[1, 1]) > 0


@pytest.mark.parametrize(
    "query, fold, folds",
    [(queries.quality_classifier, 2, 4), (queries.toxicity_classifier, 0, 5)],
)
def test_held_out_labels_are_excluded_from_training(
    spark, tmp_path, query, fold, folds
):
    make_documents_df(
        spark, assign_ids(generate_text(i, 30) for i in range(60))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = [
        (i, 1, 1) for i in range(60) if zlib.crc32(str(i).encode()) % folds == fold
    ]
    labels_df = spark.createDataFrame(held_out, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert count_rows_by(query(spark, str(tmp_path)), "score") == {(0.5,): 60}


def test_sampling_respects_limit_and_handles_null_and_conflicting_labels(spark):
    doc_rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (None, "c"),
        (5, "d"),
    ]
    label_rows = [(1, 1), (2, 0), (3, 1), (4, 0), (4, 1), (None, 1), (5, None), (6, 1)]
    docs_df = make_documents_df(spark, doc_rows)
    labels_df = make_labels_df(spark, "quality", label_rows)
    sample_df = sample_labelled_documents(docs_df, labels_df, "quality", 9)
    assert dict(sample_df.collect()) == {"a": 1, "b": 0.5, "": 0.5}
    assert sample_labelled_documents(docs_df, labels_df, "quality", 1).count() == 1


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 12)) < 0.4
    labels = 1.0 * (rng.random(2000) < sigmoid(features[:, :3] @ [2.0, -2.0, 1.0]))
    intercept, weights = fit_logistic(features, labels, lasso=30)
    gradient = features.T @ (sigmoid(intercept + features @ weights) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx(-30 * np.sign(weights[:3]), abs=0.5)
    assert np.abs(gradient[3:]).max() < 30


def test_sparse_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.4) & (features[:, 1] <= 0.7)
    model = fit_rule_ensemble("abcd", features[:2000], 1.0 * labels[:2000])
    assert len(model.weights) <= 20

    columns = dict(zip("abcd", features[2000:].T))
    scores = sigmoid(
        model.intercept + sum(w * r.holds(columns) for r, w in model.weights.items())
    )
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.99
    df = spark.createDataFrame(features[2000:].tolist(), list("abcd")).selectExpr(
        "struct(*) s"
    )
    assert [row[0] for row in df.select(model.score(df.s)).collect()] == pytest.approx(
        scores
    )


def test_quality_model_filters_documents_and_handles_edge_cases(spark, no_documents):
    texts = [
        generate_text(i, 20 + i).replace(" ", " ### " if i % 4 == 0 else " ")
        for i in range(240)
    ]
    labels_df = make_labels_df(
        spark, "quality", ((i, int(i % 4 > 0)) for i in range(0, 240, 3))
    )
    docs_df = make_documents_df(spark, assign_ids(texts))
    model = quality.fit_quality_model(docs_df, labels_df)

    filtered_df = quality.keep_good_documents(docs_df, model)
    assert count_rows_by(filtered_df, "doc_id") == Counter(
        (i,) for i in range(240) if i % 4
    )
    assert_passes_columns_through(filtered_df, docs_df)
    rows = edge_case_documents()
    assert_scores_every_row(
        quality.score_quality(make_documents_df(spark, rows), model), rows
    )
    untrained_model = quality.fit_quality_model(no_documents, labels_df)
    assert quality.score_quality(no_documents, untrained_model).collect() == []


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 4, rng)
    weights = {
        name: rng.normal(0, 0.6, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(6, 3, 4))
    d_outputs = rng.normal(size=4)
    is_word = np.arange(6)[:, None] < [6, 3, 1, 0]
    gradients, d_inputs = recurrent.forward(weights, inputs, is_word)[1](d_outputs)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        delta = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for step in (delta, -2 * delta):
            values += step
            losses.append(d_outputs @ recurrent.forward(weights, inputs, is_word)[0])
        values += delta
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_toxicity_model_handles_unseen_word_forms_long_texts_and_edge_cases(
    spark, no_documents
):
    texts = [
        make_toxic_text(i, 80, "aeiou"[i % 5]) if i % 4 == 0 else generate_text(i, 80)
        for i in range(400)
    ]
    labels_df = make_labels_df(
        spark, "toxic", ((i, int(i % 4 == 0)) for i in range(400))
    )
    model = toxicity.fit_toxicity_model(
        make_documents_df(spark, assign_ids(texts)), labels_df
    )

    long_text = generate_text(900, 5000)
    test_texts = [
        long_text,
        f"{long_text} Grxbly!",
        make_toxic_text(901, 300, "oid"),
        "“grxbla”",
    ]
    scores = sorted(
        toxicity.score_toxicity(
            make_documents_df(spark, assign_ids(test_texts)), model
        ).collect()
    )
    assert [row.predicted for row in scores] == [0, 1, 1, 1]
    assert 5000 - toxicity.WINDOW < scores[1].worst_word <= 5000
    rows = edge_case_documents()
    assert_scores_every_row(
        toxicity.score_toxicity(make_documents_df(spark, rows), model), rows
    )
    untrained_model = toxicity.fit_toxicity_model(no_documents, labels_df)
    assert toxicity.score_toxicity(no_documents, untrained_model).collect() == []
