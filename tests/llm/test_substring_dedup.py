"""Tests that seed-and-extend deduplication matches brute-force sliding-window counting."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
    values,
)
from tillwork.llm.substring_dedup import remove_repeated_passages


def brute_force_substring_dedup(rows, size: int) -> list[tuple]:
    word_lists = [split_words(text) for _, text in rows]
    windows = [
        [tuple(doc_words[i : i + size]) for i in range(len(doc_words) - size + 1)]
        for doc_words in word_lists
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for (doc_id, _), words, doc_windows in zip(rows, word_lists, windows):
        removed_indices = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        expected.append((doc_id, len(words), len(removed_indices), remaining_words))
    return sort_rows(expected)


@pytest.mark.parametrize(("size", "crowd"), [(35, 16), (35, 1), (12, 1000)])
def test_matches_brute_force_for_variable_length_excerpts_and_repetitive_text(
    spark, size, crowd
):
    rng = Random(size)
    passage = generate_text(0, 300).split()
    texts = [
        *(generate_text(seed, 300, "ab") for seed in range(5)),
        "ha " * size,
        "ho " * (size + 1),
        f"{generate_text(1, size)} between {generate_text(1, size)}",
        *[generate_text(2, size - 1)] * 2,
        *[generate_text(3, size + 5)] * 20,
        f"{generate_text(3, size)} differently",
    ]
    for seed in range(100, 220):
        start = rng.choice([0, rng.randrange(250)])
        excerpt = " ".join(passage[start : start + size + rng.randint(-4, 6)])
        texts.append(
            f"{generate_text(seed, rng.randrange(3))}\n{excerpt}\t {generate_text(-seed * 7, seed % 40)}"
        )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    deduplicated_rows = remove_repeated_passages(
        add_conflicting_columns(create_documents_df(spark, rows)), size, crowd
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated_rows
    ]
    assert sort_rows(actual) == brute_force_substring_dedup(rows, size)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark, as_if_large):
    rows = [
        (1, " keep\tthis a b c d e\nand  that\n"),
        (2, "a b c d e"),
        (3, "A B C d e"),
    ]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_words=3
    )
    assert values(deduplicated_df, "doc_id", "spans", "text") == [
        (1, [(2, 7)], " keep\tthis and  that\n"),
        (2, [(0, 5)], ""),
        (3, [], "A B C d e"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
