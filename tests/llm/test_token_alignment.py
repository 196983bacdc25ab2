"""Tests for token alignment against a naive reference that runs both tokenizers on full texts."""

from __future__ import annotations

import json
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    generate_edge_case_texts,
    add_conflicting_columns,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    sha256_hex,
    values,
)
from tillwork.llm import token_alignment
from tillwork.llm.arrays import sizes_to_offsets
from tillwork.llm.galloping import galloping_search
from tillwork.llm.queries import BYTE_LEVEL_FILE, PIECE_FILE, tokenizer_alignment
from tillwork.llm.token_alignment import (
    align_tokens,
    compute_link_statistics,
    build_translation_table,
    explode_token_groups,
)
from tillwork.llm.vocabularies import ByteLevelModel, PieceModel, get_tokenizer_path

# Printable bytes that a byte-level vocabulary maps to the same Unicode code point.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ReferenceAligner:
    def __init__(self) -> None:
        self.a = Tokenizer.from_file(str(get_tokenizer_path(BYTE_LEVEL_FILE)))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_FILE)))
        remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
        self.byte_of = {chr(byte): byte for byte in VISIBLE_BYTES}
        self.byte_of |= {chr(256 + n): byte for n, byte in enumerate(remapped_bytes)}

    def tokens(self, text: str | None) -> list[list[tuple[int, int, int]]]:
        """Return a list of (token ID, start byte, end byte) tuples for each tokenizer."""
        if not text:
            return [[], []]
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = self.b.encode(text)
        a_bytes = [bytes(map(self.byte_of.get, self.a.id_to_token(n))) for n in a_ids]
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(n)
                else piece.replace("▁", " ").encode()
            )
            for n, piece in zip(b_ids, self.b.id_to_piece(b_ids))
        ]
        if {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            return [[], []]
        offsets_by_side = (
            list(accumulate(map(len, side), initial=0)) for side in (a_bytes, b_bytes)
        )
        return [
            list(zip(ids, offsets, offsets[1:]))
            for ids, offsets in zip((a_ids, b_ids), offsets_by_side)
        ]

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        sides = self.tokens(text)
        shared_boundaries = set.intersection(
            *({end for *_, end in side} for side in sides)
        )
        groups_by_side = [[[]], [[]]]
        for side, groups in zip(sides, groups_by_side):
            for token_id, _, end in side:
                groups[-1].append(token_id)
                if end in shared_boundaries:
                    groups.append([])
        return list(zip(*groups_by_side))[:-1]

    def statistics(self, rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
        """Return per-document link statistics and the translation table of linked token pairs."""
        groups_by_doc = [self.groups(text) for _, text in rows]
        links_by_doc = [Counter() for _ in rows]
        for groups, link_counts in zip(groups_by_doc, links_by_doc):
            for a_ids, b_ids in groups:
                for (a, m), (b, n) in product(
                    Counter(a_ids).items(), Counter(b_ids).items()
                ):
                    link_counts[a, b] += m * n
        doc_freq = Counter(pair for link_counts in links_by_doc for pair in link_counts)
        max_doc_freq = Counter()
        for (a, _), count in doc_freq.items():
            max_doc_freq[a] = max(max_doc_freq[a], count)
        is_best = {
            pair: count == max_doc_freq[pair[0]] for pair, count in doc_freq.items()
        }

        def build_statistics_row(
            doc_id: int | None, groups: list, link_counts: Counter
        ) -> tuple:
            serialized_groups = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            )
            return (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                link_counts.total(),
                sum(count for pair, count in link_counts.items() if is_best[pair]),
                sum(count * doc_freq[pair] for pair, count in link_counts.items()),
                serialized_groups and sha256_hex(serialized_groups),
            )

        return (
            sort_rows(
                map(
                    build_statistics_row,
                    (doc_id for doc_id, _ in rows),
                    groups_by_doc,
                    links_by_doc,
                )
            ),
            sort_rows(
                (*pair, count, is_best[pair]) for pair, count in doc_freq.items()
            ),
        )


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def models():
    return ByteLevelModel(get_tokenizer_path(BYTE_LEVEL_FILE)), PieceModel(
        get_tokenizer_path(PIECE_FILE)
    )


@given(
    st.lists(st.tuples(*[st.sets(st.integers(0, 300), max_size=120)] * 2), max_size=5)
)
def test_galloping_search_matches_binary_search(pairs):
    arrays = [np.array([*sorted(side), 301]) for pair in pairs for side in pair]
    offsets = sizes_to_offsets([len(side) for side in arrays])
    a_starts = offsets[:-1:2]
    b_starts = offsets[1::2]
    b_last_indices = offsets[2::2] - 1
    actual = galloping_search(
        np.concatenate([[], *arrays]),
        a_starts,
        b_starts - a_starts,
        b_starts,
        b_last_indices,
    )
    expected = [
        start + np.searchsorted(b, a)
        for start, a, b in zip(b_starts, arrays[::2], arrays[1::2])
    ]
    assert actual.tolist() == np.concatenate([[], *expected]).tolist()


def test_groups_and_overlaps_match_reference_when_either_side_is_shorter(
    spark, plain, models, monkeypatch
):
    monkeypatch.setattr(token_alignment, "_REMEMBERED_WORDS", 10)
    rows = list(enumerate([*generate_edge_case_texts(3, 600), "a▁b", None, ""]))
    aligned_df = align_tokens(
        add_conflicting_columns(create_documents_df(spark, rows)),
        *models,
        overlaps=True,
    )
    assert values(explode_token_groups(aligned_df)) == sort_rows(
        (n, group_index, *group)
        for n, text in rows
        for group_index, group in enumerate(plain.groups(text))
    )

    length_diff_signs = set()
    for row in aligned_df.collect():
        a, b = plain.tokens(rows[row.doc_id][1])
        length_diff_signs.add(np.sign(len(a) - len(b)))
        assert list(map(tuple, row.overlaps)) == [
            (i, j)
            for i, j in product(range(len(a)), range(len(b)))
            if a[i][1] < b[j][2] and b[j][1] < a[i][2]
        ]
    assert length_diff_signs == {-1, 0, 1}


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2000, 2**24], ids=["none", "some", "all"]
)
def test_link_statistics_match_reference_regardless_of_broadcast_size(
    spark, plain, models, broadcast_bytes
):
    rows = [
        *enumerate([*generate_edge_case_texts(4, 200), "a▁b"]),
        *make_edge_case_rows(),
    ]
    statistics_df = compute_link_statistics(
        add_conflicting_columns(create_documents_df(spark, rows)),
        *models,
        broadcast_bytes,
    )
    assert values(statistics_df) == plain.statistics(rows)[0]


def test_translation_table_matches_reference(spark, plain, models):
    rows = list(enumerate(generate_edge_case_texts(5, 100)))
    assert (
        values(build_translation_table(create_documents_df(spark, rows), *models))
        == plain.statistics(rows)[1]
    )


def test_handles_empty_input_and_documents_without_tokens(spark, models):
    assert compute_link_statistics(create_documents_df(spark, []), *models).isEmpty()
    blank_df = create_documents_df(spark, [(1, None), (2, "▁")])
    assert values(align_tokens(blank_df, *models, overlaps=True)) == [
        (n, *[[]] * 5) for n in (1, 2)
    ]
    assert values(compute_link_statistics(blank_df, *models)) == [
        (n, 0, 0, 0, 0, 0, 0, "") for n in (1, 2)
    ]


def test_rejects_byte_level_tokenizer_with_normalizer(tmp_path):
    spec = json.loads(get_tokenizer_path(BYTE_LEVEL_FILE).read_text("utf-8"))
    (tmp_path / "lower.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level tokenizer"):
        ByteLevelModel(get_tokenizer_path("lower.json", tmp_path))


def test_audit_table_matches_reference_on_sample_data(spark, sample, plain):
    rows = values(spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text")
    assert values(tokenizer_alignment(spark, sample)) == plain.statistics(rows)[0]
