"""Tests that data mixing meets per-source word targets and follows curriculum schedules."""

from __future__ import annotations

from collections import Counter
from itertools import cycle
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    split_words,
    values,
)
from tests.plan_guard import assert_plan_scales, guarded_writes
from tillwork import Tables
from tillwork.llm.mixing import (
    Budget,
    assign_cyclic_schedules,
    plan_mix,
    build_training_order,
)
from tillwork.llm.queries import source_mix

BUDGET = Budget(share=1.5, max_epochs=2)


def create_corpus_df(spark, rows):
    return create_documents_df(spark, rows, source=pa.string())


def create_schedules_df(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, schedule array<double>")


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
        shares = {
            name: remaining * w / sum(uncapped_weights.values())
            for name, w in uncapped_weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


def test_targets_are_redistributed_and_met_regardless_of_row_order(spark, as_if_large):
    rng = Random(0)
    names = ["", "B", "a10", "a2", "hot", "idle", "é", "￿", "🙂", None]
    sources = rng.choices(names, (1, 9, 9, 2, 30, 0, 9, 1, 9, 5), k=900)
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    rows.append((900, None, "idle"))
    documents_df = add_conflicting_columns(create_corpus_df(spark, rows))
    schedules_df = assign_cyclic_schedules(documents_df, [[7, 5, 3], [2], [0, 2]])
    actual = values(plan_mix(documents_df, schedules_df, BUDGET))
    assert actual == values(
        plan_mix(
            create_corpus_df(spark, rows[::-1]).repartition(5), schedules_df, BUDGET
        )
    )

    sizes = {
        name: sum(len(split_words(r[1])) for r in rows if r[2] == name)
        for name in names
    }
    targets = compute_reference_targets(sizes, dict(zip(names, [5, 2, 1] * 4)))
    sampled_words = dict.fromkeys(names, 0)
    assert len(actual) == len(rows)
    for doc_id, size, source_size, target, word_count, _ in actual:
        _, text, source = rows[doc_id]
        assert (size, source_size) == (len(split_words(text)), sizes[source])
        assert target == pytest.approx(targets[source]) and word_count in (
            0,
            size,
            2 * size,
        )
        sampled_words[source] += word_count
    assert sampled_words == pytest.approx(targets, abs=20)


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    rows = [(n, "word", ("rising", "late", "flat")[n % 3]) for n in range(300)]
    schedules_df = create_schedules_df(
        spark, ("rising", [0.0, 2.0]), ("late", [0.0, 0.0, 4.0]), ("flat", [1.0])
    )
    ordered_rows = build_training_order(
        create_corpus_df(spark, rows), schedules_df
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    quantiles = (np.arange(100) + 0.5) / 100
    for source, expected in (
        ("rising", quantiles**0.5),
        ("late", (1 + quantiles**0.5) / 2),
        ("flat", quantiles),
    ):
        assert [
            row.position for row in ordered_rows if row.source == source
        ] == pytest.approx(expected)


def test_repeats_edge_case_rows_with_all_columns_and_excludes_unscheduled_sources(
    spark,
):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (1, "word", "unlisted"),
        (2, "word", "zero"),
    ]
    documents_df = add_conflicting_columns(create_corpus_df(spark, rows))
    schedules_df = create_schedules_df(
        spark, (None, [1.0]), ("zero", [0.0, None]), ("unlisted", None)
    )
    ordered_df = build_training_order(
        documents_df, schedules_df, Budget(share=3, max_epochs=2)
    )
    assert set(ordered_df.columns) == {*documents_df.columns, "epoch"}
    expected = [
        (*row, "own", epoch)
        for row in make_edge_case_rows()
        if split_words(row[1])
        for epoch in (0, 1)
    ]
    assert values(ordered_df, "doc_id", "text", "size", "epoch") == sorted(
        expected, key=repr
    )


def test_empty_input_returns_empty_mix(spark):
    documents_df = create_corpus_df(spark, [])
    assert plan_mix(
        documents_df, assign_cyclic_schedules(documents_df, [[1]])
    ).isEmpty()


def test_source_mix_meets_targets_without_python_udfs(spark, sample):
    with guarded_writes():
        mix_df = source_mix(spark, sample)
    assert_plan_scales(mix_df)

    rows = mix_df.join(Tables(spark, sample)["documents"], "doc_id").collect()
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += len(split_words(row.text))
        sampled_words[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = compute_reference_targets(sizes, dict(zip(names, cycle([5, 2, 1]))))
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    assert all(row.taken <= 2 * row.size for row in rows)
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in names
    )
