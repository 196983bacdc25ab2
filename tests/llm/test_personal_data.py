"""Tests for PII patterns and the skip-chain tagger. All personal data and keys are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.annotated_texts import parse_annotated_texts
from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    values,
)
from tillwork import Tables
from tillwork.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    fit_tagger,
    find_pattern_spans,
    redact_personal_data,
)
from tillwork.llm.queries import personal_data
from tillwork.llm.skip_chain import EDGE_KINDS, propagate_beliefs
from tillwork.llm.training import softmax

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(
                sum(map(int, str(digit * (1 + i % 2))))
                for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return fit_tagger(Tables(spark, sample)["documents"])


def extract_entities(tagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end]) for kind, start, end in tagger.tag([text.encode()])[0]
    ]


def test_linear_scans_match_reference_regexes():
    rng = Random(0)
    fragments = [
        *"@@..-+ (_é٣a0",
        "b.c",
        "25",
        "256",
        "1.2.",
        "007",
        "4111 1111 1111 1111",
        "+12 345",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert find_pattern_spans(text) == find_reference_spans(text), text


def test_long_inputs_do_not_cause_excessive_backtracking():
    for text in (
        "a" * 300_000 + " @b.c",
        "1" * 300_000,
        "9" * 5000 + ".1.1.1",
        " @b.c" * 100_000,
    ):
        assert find_pattern_spans(text) == []


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 4))
    weights = rng.normal(size=(2, 3, 3)) / 2
    edges = np.array([[0, 1, 2, 0], [1, 2, 3, 3]])
    kinds = np.array([0, 0, 1, 1])
    for num_edges, tolerance in ((3, 0.005), (4, 0.03)):
        exact = np.zeros((3, 4))
        for labels in map(np.array, product(range(3), repeat=4)):
            edge_score = weights[kinds, labels[edges[0]], labels[edges[1]]][
                :num_edges
            ].sum()
            exact[labels, range(4)] += np.exp(
                scores[labels, range(4)].sum() + edge_score
            )
        beliefs, _ = propagate_beliefs(
            scores, edges[:, :num_edges], kinds[:num_edges], weights
        )
        assert softmax(beliefs, 0) == pytest.approx(exact / exact.sum(0), abs=tolerance)


def test_context_cue_labels_distant_mentions_only_within_same_document(tagger):
    filler = generate_text(1, 5000).lower()
    no_cue_text = f"we asked Okafor about {filler}"
    assert (
        extract_entities(tagger, f"{no_cue_text} and then Dr. Okafor said")
        == [("name", "Okafor")] * 2
    )
    assert extract_entities(tagger, f"{no_cue_text} in the city of Okafor today") == []
    assert tagger.tag([b"and then Dr. Okafor said", no_cue_text.encode()])[1] == []


def test_tags_names_without_cues_and_ignores_cues_without_names(tagger):
    assert extract_entities(tagger, "there John Smith met Maria Garcia") == [
        ("name", "John Smith"),
        ("name", "Maria Garcia"),
    ]
    assert extract_entities(tagger, "ask Dr. J. R. Okafor, as okafor knows") == [
        ("name", "J. R. Okafor"),
        ("name", "okafor"),
    ]
    assert extract_entities(tagger, "Dear Customer, please contact Support today") == []


def test_skip_edges_improve_recall_on_hand_annotated_text(tagger):
    texts, gold_spans = zip(*parse_annotated_texts())

    def compute_precision_recall(model) -> tuple[float, float]:
        predictions = list(map(set, model.tag([text.encode() for text in texts])))
        true_positives = sum(
            len(predicted & gold) for predicted, gold in zip(predictions, gold_spans)
        )
        return true_positives / sum(map(len, predictions)), true_positives / sum(
            map(len, gold_spans)
        )

    is_chain = np.isin(EDGE_KINDS, ["joined", "parted"])[:, None, None]
    precision, recall = compute_precision_recall(tagger)
    _, baseline_recall = compute_precision_recall(
        replace(tagger, edge_weights=tagger.edge_weights * is_chain)
    )
    assert precision >= 0.9 and recall >= 0.55 and recall > baseline_recall


def test_redacts_both_tagger_and_pattern_spans(spark, tagger):
    text = 'É 🙂 Dear Émile Varga, use token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" or call 555 0142'
    rows = [(1, f"{text} or write to Varga@example.com from 10.0.0.1")]
    (actual,) = values(
        redact_personal_data(create_documents_df(spark, rows), tagger), "text"
    )
    assert actual == (
        'É 🙂 Dear [NAME], use token = "[SECRET]" or call [PHONE] or write to [EMAIL] from [IP]',
    )


def test_edge_case_rows_and_empty_input_return_no_spans(spark):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    actual = values(find_personal_data(documents_df, fit_tagger(documents_df)))
    assert actual == sort_rows((doc_id, []) for doc_id, _ in make_edge_case_rows())
    assert personal_data(spark, {"documents": create_documents_df(spark, [])}).isEmpty()


def test_learns_new_entity_kind_from_annotated_examples(spark):
    examples = [
        (f"her passport X{n}Y was lost", [("passport", 13, 19)])
        for n in range(1000, 1050)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = fit_tagger(
        create_documents_df(spark, []),
        spark.createDataFrame(examples, schema),
        max_examples=200,
    )
    assert extract_entities(tagger, "his passport K7777Z is new") == [
        ("passport", "K7777Z")
    ]


def test_audit_table_matches_reference_on_sample_data(spark, sample):
    texts = dict(values(Tables(spark, sample)["documents"], "doc_id", "text"))
    rows = personal_data(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == texts[row.doc_id].lower().count('token = "')
    assert sum("name" in row.spans for row in rows) < 0.005 * len(rows)
