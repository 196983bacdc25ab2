"""Tests that near-duplicate groups match a brute-force pairwise Jaccard comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
    values,
)
from tillwork.llm import set_tiles
from tillwork.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_near_duplicates(rows, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = []
    shingle_size = similarity.shingle_words
    for _, text in rows:
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        intersection = len(shingle_sets[i] & shingle_sets[j])
        union = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection
        if intersection and Fraction(intersection, union) >= Fraction(
            str(similarity.threshold)
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    expected = []
    for (doc_id, _), shingles, doc_group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, group in zip(rows, groups)
            if group == doc_group and row[0] is not None
        ]
        expected.append(
            (doc_id, len(shingles), min_id := min(ids, default=None), doc_id == min_id)
        )
    return sort_rows(expected)


def generate_edited_copies(
    seed: int, length: int, count: int, most_edits: int
) -> list[str]:
    rng, copies = Random(seed), []
    for _ in range(count):
        words = generate_text(seed, length).split()
        for _ in range(rng.randint(1, most_edits)):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choices(["x", "y"], k=rng.randint(0, 2))
        copies.append(" ".join(words))
    return copies


def generate_edit_chain(seed: int, length: int, count: int) -> list[str]:
    """Generate sliding-window texts in which only nearby windows are near-duplicates."""
    words = generate_text(seed, length + 6 * count).split()
    return [" ".join(words[6 * step : 6 * step + length]) for step in range(count)]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.85), SimilarityConfig(5, 0.8, crowd=1)],
    ids=["short and crowded lists", "every list crowded"],
)
def test_groups_match_brute_force_for_edited_copies_and_chains(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(set_tiles, "_BLOCK_SETS", 16)
    monkeypatch.setattr(set_tiles, "_SLAB_COLUMNS", 64)
    texts = [
        *generate_edited_copies(1, 150, 120, most_edits=8),
        *generate_edited_copies(2, 30, 40, most_edits=2),
        *generate_edited_copies(3, 900, 5, most_edits=30),
        *generate_edit_chain(4, 100, 40),
        *(f"{generate_text(5, 80)} {generate_text(100 + n, n)}" for n in range(40)),
        *[generate_text(6, 50)] * 30,
        *(generate_text(7, n) for n in (1, 2, 2, 3, 4, 5)),
    ]
    rows = [
        *zip(Random(0).sample(range(1000), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    groups_df = find_near_duplicate_groups(
        add_conflicting_columns(create_documents_df(spark, rows)), similarity
    )
    assert values(groups_df) == brute_force_near_duplicates(rows, similarity)


def test_similarity_threshold_is_inclusive(spark, as_if_large):
    words = [f"w{n}" for n in range(40)]
    rows = [(1, words[:20]), (2, words[:17]), (3, words[20:]), (4, words[20:36])]
    documents_df = create_documents_df(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    )
    groups_df = find_near_duplicate_groups(documents_df, SimilarityConfig(1, 0.85))
    assert values(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (4, None),
        (5, ""),
        (2, "other"),
    ]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id", "text") == sort_rows(
        [(2, text), (2, "other"), (4, None), (5, "")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_lower_miss_probability_relaxes_candidate_cutoff():
    strict, lenient = (
        SimilarityConfig(miss_probability=p).least_shared for p in (1e-3, 1e-10)
    )
    assert 0 < lenient < strict < 0.8 * 64
    assert SimilarityConfig(threshold=1).least_shared == 64
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
