"""Test line deduplication via the edit-distance join against brute-force pairwise comparison."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    values,
)
from tillwork.llm import edit_join
from tillwork.llm.edit_distance import bounded_edit_distance
from tillwork.llm.edit_join import LineMatchConfig
from tillwork.llm.line_dedup import deduplicate_lines, drop_repeated_lines


def levenshtein(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def edited(line: str, n_edits: int, rng: Random) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(rows, config: LineMatchConfig) -> list[tuple]:
    def is_duplicate(left: str, right: str) -> bool:
        if min(len(left), len(right)) < config.min_chars:
            return left == right
        return bounded_edit_distance(left, right, config.max_edits) <= config.max_edits

    seen_lines, expected = set(), []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                is_duplicate(line.strip(), seen) for seen in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.add(line.strip())
        n_lines = sum(bool(line.strip()) for line in lines)
        expected.append(
            (
                doc_id,
                n_lines,
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sort_rows(expected)


def test_bounded_edit_distance_matches_levenshtein_up_to_limit():
    rng = Random(0)
    for _ in range(3000):
        left = "".join(rng.choices("ab é", k=rng.randint(0, 25)))
        right = edited(left, rng.randint(0, 6), rng)
        limit = rng.randint(0, 5)
        assert bounded_edit_distance(left, right, limit) == min(
            levenshtein(left, right), limit + 1
        )


@pytest.mark.parametrize(
    ("match", "tile_lines"),
    [(LineMatchConfig(), 2048), (LineMatchConfig(3, 4), 1), (LineMatchConfig(1, 2), 2)],
)
def test_matches_brute_force_for_edits_at_any_position(
    spark, monkeypatch, match, tile_lines
):
    monkeypatch.setattr(edit_join, "_TILE_LINES", tile_lines)
    rng = Random(tile_lines)
    base_lines = [generate_text(seed, rng.randint(1, 12)) for seed in range(25)] + [
        "aaaaaaaaaaaaaaa",
        "",
    ]
    lines = [edited(rng.choice(base_lines), rng.randint(0, 5), rng) for _ in range(800)]
    lines = [rng.choice(["{}", " {}", "{}\r"]).format(line) for line in lines]
    rows = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    assert values(
        deduplicate_lines(create_documents_df(spark, rows), match)
    ) == brute_force_line_dedup(rows, match)


def test_deduplicates_numbered_lines_without_verifying_all_pairs(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)

    def edit_distance_spy(*args):
        comparison_count.add(1)
        return bounded_edit_distance(*args)

    monkeypatch.setattr(edit_join, "bounded_edit_distance", edit_distance_spy)
    page_numbers = Random(0).sample(range(10_000), 5000)
    rows = [
        (n, f"You are reading page {page:04} of our site")
        for n, page in enumerate(page_numbers)
    ]
    assert values(
        deduplicate_lines(create_documents_df(spark, rows))
    ) == brute_force_line_dedup(rows, LineMatchConfig())
    assert 0 < comparison_count.value < 20 * len(rows)


def test_finds_sparse_matches_across_tiles(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(edit_join, "_TILE_LINES", 10)
    rng = Random(0)
    names = [f"{rng.getrandbits(32):08x}" for _ in range(300)]
    names += [edited(name, 2, rng) for name in names[:30]]
    rows = [
        (n, f"This comment was kindly left here by {name}")
        for n, name in enumerate(names)
    ]
    actual = values(deduplicate_lines(create_documents_df(spark, rows)))
    assert actual == brute_force_line_dedup(rows, LineMatchConfig())
    assert sum(n_removed for _, _, n_removed, _ in actual) == 30


def test_lines_within_max_edits_share_a_segment_key_for_any_split_points():
    rng, config = Random(0), LineMatchConfig()

    def get_segment_keys(line: str, split_points: list[int], substrings) -> set[int]:
        batch = pa.record_batch(
            {"node": [0], "text": [line.encode()], "cuts": [split_points]}
        )
        return set(
            edit_join._compute_segment_keys(config, substrings, batch)["segment"]
        )

    for _ in range(2000):
        line = "".join(rng.choices("abcdefgh", k=rng.randint(14, 20)))
        shorter, longer = sorted([line, edited(line, 2, rng)], key=len)
        split_points = sorted(rng.sample(range(1, len(shorter)), 2))
        index_keys = get_segment_keys(shorter, split_points, config.segments())
        assert all(
            index_keys & get_segment_keys(probe, split_points, config.probes())
            for probe in (shorter, longer)
        )


def test_verification_scales_near_linearly_for_templated_lines(spark, monkeypatch):
    tiled_line_count = spark.sparkContext.accumulator(0)
    verify_tiles = edit_join._verify_tiles

    def verify_tiles_spy(config, batch):
        tiled_line_count.add(len(batch["lines"].flatten()))
        return verify_tiles(config, batch)

    def count_tiled_lines(n_lines: int) -> int:
        rng = Random(n_lines)
        initial_count = tiled_line_count.value
        names = [f"{rng.getrandbits(48):012x}" for _ in range(n_lines)]
        names += [edited(name, 2, rng) for name in names[:50]]
        rows = [
            (n, f"This comment was kindly left here by {name}")
            for n, name in enumerate(names)
        ]
        duplicates_df = deduplicate_lines(create_documents_df(spark, rows)).filter(
            "n_removed = 1"
        )
        assert values(duplicates_df, "doc_id") == sort_rows(
            (n,) for n in range(n_lines, n_lines + 50)
        )
        return tiled_line_count.value - initial_count

    monkeypatch.setattr(edit_join, "_verify_tiles", verify_tiles_spy)
    assert count_tiled_lines(40_000) < 5 * count_tiled_lines(10_000)


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = make_edge_case_rows()[-1][1]
    rows = [
        *make_edge_case_rows(),
        (9007, f"?{long_line[1:]}!"),
        (9008, f"#{long_line[1:]}##"),
        (None, "one"),
    ]
    actual = values(
        deduplicate_lines(add_conflicting_columns(create_documents_df(spark, rows))),
        "doc_id",
        "n_removed",
        "text",
    )
    duplicate_rows = [rows[-3], rows[-1]]
    assert actual == sort_rows(
        (row[0], 1, "") if row in duplicate_rows else (row[0], 0, row[1])
        for row in rows
    )


def test_drops_document_only_when_all_lines_are_removed(spark, as_if_large):
    rows = [
        (1, "menu\nfirst"),
        (2, "menu\n\nsecond"),
        (3, "first\n\nmenu"),
        (4, None),
        (5, "\n"),
    ]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_repeated_lines(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "\nsecond"),
        *rows[3:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).isEmpty()
