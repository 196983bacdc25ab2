"""Tests for quality and toxicity scoring: held-out accuracy, exact neighbours and edge cases."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    values,
)
from tillwork import Tables
from tillwork.llm.block_max import BlockMaxIndex
from tillwork.llm.quality import (
    _fit_svm,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from tillwork.llm.queries import quality_scores, toxicity_scores
from tillwork.llm.toxicity import (
    CONTEXT_WEIGHT,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tillwork.llm.training import (
    Calibration,
    SampleLimits,
    is_held_out,
    sample_labelled_documents,
)

MODELS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]

# Made-up words that stand in for insults.
INSULTS = ["grok", "snarf", "blort"]


def labels(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, label int")
    )


@pytest.fixture(scope="module")
def marked_rows():
    """Return (doc_id, text, label) rows; every fifth text contains insults and is labelled 1."""
    insults = [
        generate_text(n, (2 + n % 3) * (n % 5 == 0), INSULTS) for n in range(200)
    ]
    return [
        (n, f"{generate_text(n, 30)} {insult}", int(bool(insult)))
        for n, insult in enumerate(insults)
    ]


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)],
)
def test_classifies_held_out_documents_of_both_classes(
    spark, data_root, query, label, recall
):
    tables = Tables(spark, data_root / "sf0.1")
    held_out_df = (
        query(spark, tables).filter("held_out").join(tables["labels"], "doc_id")
    )
    y_true, y_pred, scores = np.array(
        values(held_out_df, label, "predicted", "score")
    ).T
    assert y_pred[y_true == 1].mean() >= recall and y_pred[y_true == 0].mean() <= 0.03
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, sample, query
):
    tables = Tables(spark, sample)
    flipped_labels = {
        name: F.abs(is_held_out().cast("int") - F.col(name))
        for name in ("quality", "toxic")
    }
    modified_tables = {
        "documents": tables["documents"]
        .withColumn("source", F.lit("same"))
        .repartition(3),
        "labels": tables["labels"].withColumns(flipped_labels),
    }
    assert values(query(spark, modified_tables)) == values(query(spark, tables))


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_handles_edge_case_documents_and_labels(spark, marked_rows, fit, score):
    rows = [row[:2] for row in marked_rows] + make_edge_case_rows()
    label_rows = [row[::2] for row in marked_rows]
    label_rows += [
        (None, 1),
        (9000, 0),
        (9001, None),
        (9003, 0),
        (9003, 0),
        (9006, 0),
        (777, 1),
    ]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    actual = values(
        score(documents_df, fit(documents_df, labels(spark, label_rows))),
        "doc_id",
        "score",
    )
    assert sort_rows(row[:1] for row in actual) == sort_rows(row[:1] for row in rows)
    scores = dict(actual)
    assert all(0 <= value <= 1 for _, value in actual) and scores[9000] == scores[9001]
    assert all((scores[doc_id] >= 0.5) == label for doc_id, _, label in marked_rows)


@pytest.mark.parametrize(
    ("fit", "score", "default"), [(*MODELS[0], 0.5), (*MODELS[1], 0.0)]
)
def test_handles_empty_tables(spark, fit, score, default):
    model = fit(create_documents_df(spark, []), labels(spark, []))
    assert score(create_documents_df(spark, []), model).isEmpty()
    assert values(score(create_documents_df(spark, [(1, "text")]), model), "score") == [
        (default,)
    ]


def test_evidence_contains_nearest_neighbours_by_tf_idf_cosine(spark, marked_rows):
    rows = [row[:2] for row in marked_rows] + [
        (500, "Grok grok, SNARF"),
        (501, "blort"),
        (502, None),
    ]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    model = fit_toxicity_model(
        documents_df, labels(spark, [row[::2] for row in marked_rows])
    )
    terms = [*INSULTS, "snar", "blor"]
    term_freqs = {
        n: Counter({term: (text or "").lower().count(term) for term in terms})
        for n, text in rows
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in +tf)

    idf = [1 + math.log((1 + len(rows)) / (1 + doc_freqs[term])) for term in terms]
    weights = {
        n: np.sqrt(list(tf.values())) * idf for n, tf in term_freqs.items() if +tf
    }
    unit_vectors = {n: vector / np.linalg.norm(vector) for n, vector in weights.items()}

    for doc_id, score, evidence in score_toxicity(documents_df, model).collect():
        vote = 0.0
        if doc_id in unit_vectors:
            vector = unit_vectors[doc_id]
            cosines = sorted(
                (vector @ unit_vectors[n] for n in range(0, 200, 5)), reverse=True
            )[:10]
            assert [example.cosine for example in evidence] == pytest.approx(cosines)
            assert all(
                e.cosine == pytest.approx(vector @ unit_vectors[e.doc_id])
                for e in evidence
            )
            assert doc_id >= 500 or evidence[0].cosine == pytest.approx(1)
            squared_norm = (weights[doc_id] ** 2).sum()
            n_words = len(dict(rows)[doc_id].split())
            vote = np.mean(cosines) * math.sqrt(
                squared_norm / (squared_norm + CONTEXT_WEIGHT * n_words)
            )
        assert score == pytest.approx(model.calibration(np.sqrt([0, vote])))

    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert {n for (n,) in values(filtered_df, "doc_id")} == {
        n for n in range(200) if n % 5
    } | {502}


def test_toxicity_depends_on_insult_density_not_text_length(spark, marked_rows):
    train_rows = marked_rows + [
        (n, f"{generate_text(n, 300)} {INSULTS[n % 3]}", 0) for n in range(200, 206)
    ]
    train_df = create_documents_df(spark, [row[:2] for row in train_rows])
    model = fit_toxicity_model(
        train_df, labels(spark, [row[::2] for row in train_rows])
    )
    toxic_text = f"{generate_text(600, 30)} grok snarf blort\n"
    benign_text = generate_text(601, 30_000)
    texts = [
        toxic_text,
        toxic_text * 5000,
        f"{benign_text} {toxic_text * 5}",
        f"{benign_text} snarf",
    ]
    scored_df = score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    short, repeated, passage, single_insult = (
        score for _, score in values(scored_df, "doc_id", "score")
    )
    assert repeated == pytest.approx(short) and single_insult < 0.5 <= min(
        short, passage
    )


def test_coordinate_descent_matches_dense_solver():
    rng, cost = np.random.default_rng(0), 0.1
    classes = rng.integers(0, 2, 300)
    features = rng.random((300, 60)) < rng.random((2, 60))[classes] * 0.15 + 0.1
    examples = [np.flatnonzero(row) for row in features]
    ratios = log_count_ratios(examples, classes)[:60]
    feature_rates = [
        (features[classes == c].sum(0)) / ((classes == c).sum() + 1) for c in (0, 1)
    ]
    smoothing = 1 / (np.bincount(classes).min() + 1)
    assert ratios == pytest.approx(
        np.log((feature_rates[1] + smoothing) / (feature_rates[0] + smoothing)), 1e-5
    )

    inputs = np.column_stack((features * ratios, np.ones(300)))
    signed_inputs = inputs * (2 * classes[:, None] - 1)
    gram = signed_inputs @ signed_inputs.T
    duals = np.zeros(300)
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(20_000):
        duals = np.clip(duals - step_size * (gram @ duals - 1), 0, cost)
    weights, bias = _fit_svm(examples, classes, cost)
    assert features @ weights[:60] + bias == pytest.approx(
        inputs @ (duals @ signed_inputs), abs=0.1
    )


def test_block_max_pruning_returns_exact_neighbours():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 5, (3000, 40)) ** 3 * (rng.random((3000, 40)) < 0.02) / 64
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0])
    for query in matrix[:200]:
        dot_products = matrix @ query
        expected_rows = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row]
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (rows.tolist(), scores.tolist()) == (
            expected_rows,
            dot_products[expected_rows].tolist(),
        )


def test_sampling_respects_limits_and_deduplicates_texts(spark):
    rows = [(n, f"text {n % 30:05}") for n in range(60)]
    labels_df = labels(spark, [(n, int(n == 0)) for n in range(60)])
    limits = (SampleLimits(), SampleLimits(rows=7), SampleLimits(text_bytes=95))
    assert [
        sample_labelled_documents(
            create_documents_df(spark, rows), labels_df, limit
        ).count()
        for limit in limits
    ] == [29, 7, 9]


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=(20_000, 1))
    outcomes = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * raw_scores[:, 0]))
    assert Calibration.fit(raw_scores, outcomes.astype(int)).weights == pytest.approx(
        [2, -1], abs=0.1
    )
