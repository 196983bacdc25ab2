"""Test winnowing-based decontamination against a brute-force search of all benchmark n-grams."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    values,
)
from tillwork.llm import decontamination
from tillwork.llm.decontamination import compute_benchmark_overlap, drop_contaminated

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def brute_force_overlap(rows, items) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    expected = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                contaminated,
            )
        )
    return sort_rows(expected)


def benchmark(spark, items):
    return add_conflicting_columns(
        create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    )


@pytest.mark.parametrize(
    "filter_bits", [2**28, 64], ids=["roomy filter", "overfull filter"]
)
def test_overlap_matches_brute_force_for_long_and_short_items(
    spark, monkeypatch, as_if_large, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    items = [
        (n, generate_text(n, length))
        for n, length in enumerate((2, 5, 6, 7, 12, 13, 14, 40, 90), 5)
    ]
    items += [
        (1, "ONE"),
        (2, None),
        (3, "?!"),
        (4, "la " * 20),
        (None, generate_text(50, 20)),
    ]
    items += [items[7], (100, items[7][1]), (100, generate_text(51, 20))]
    rng, texts = Random(1), ["la " * 12, "la, " * 30]
    for seed in range(200, 400):
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, rng.randrange(len(words) + 1)])
        excerpt = rng.choice([" ", ", ", "_\n"]).join(
            words[start : start + rng.randint(10, 30)]
        )
        texts.append(
            f"{generate_text(seed, seed % 3)} {excerpt} {generate_text(seed * 9, rng.choice([0, 9, 400]))}"
        )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    overlap_df = compute_benchmark_overlap(
        add_conflicting_columns(create_documents_df(spark, rows)),
        benchmark(spark, items),
    )
    assert values(overlap_df, *COLUMNS) == brute_force_overlap(rows, items)


def test_shared_prompt_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    hit_count = spark.sparkContext.accumulator(0)
    extend_hits = decontamination._extend_hits

    def extend_hits_spy(winnowing, hits):
        hit_count.add(len(hits))
        return extend_hits(winnowing, hits)

    monkeypatch.setattr(decontamination, "_extend_hits", extend_hits_spy)
    prompt = "please read the following question and then choose one answer"
    texts = [
        f"{generate_text(n, n % 9)} {prompt} {generate_text(n + 5000, n % 11)}"
        for n in range(3000)
    ]
    rows = list(enumerate(texts[:2000]))
    items = list(enumerate([*texts[1990:], *["la"] * 20]))
    actual = values(
        compute_benchmark_overlap(
            create_documents_df(spark, rows), benchmark(spark, items)
        ),
        *COLUMNS,
    )
    assert actual == brute_force_overlap(rows, items)
    assert hit_count.value < 30 * len(rows)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    rows = [
        (1, f"{item} {'x ' * 247}"),
        (2, f"{item} {'x ' * 248}"),
        (None, item),
        (1, None),
    ]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = drop_contaminated(documents_df, benchmark(spark, [(7, item)]))
    assert filtered_df.columns == documents_df.columns
    assert values(filtered_df, "doc_id", "text") == [rows[3], rows[1]]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "some words")]
    assert compute_benchmark_overlap(
        create_documents_df(spark, []), benchmark(spark, rows)
    ).isEmpty()
    overlap_df = compute_benchmark_overlap(
        create_documents_df(spark, rows), benchmark(spark, [])
    )
    assert values(overlap_df, *COLUMNS, "spans") == [(1, 2, 0, [], False, [])]
