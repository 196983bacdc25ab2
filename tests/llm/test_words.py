"""Tests that the vectorized array helpers match pure-Python equivalents."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwork.llm.anchors import Winnowing
from tillwork.llm.arrays import Vocabulary, merge_spans
from tillwork.llm.words import ALPHANUMERIC, NON_WHITESPACE, Words, hash_ngrams, mix64

texts = st.lists(
    st.text("aAb \n\x0b.é\x00", max_size=60).map(str.encode), min_size=1, max_size=5
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def is_one_to_one(keys: list, hashes: list) -> bool:
    return (
        len(set(keys)) == len(set(hashes)) == len(set(zip(keys, hashes, strict=True)))
    )


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [(NON_WHITESPACE, rb"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, rb"[a-z0-9\x80-\xff]+")],
    ids=["between spaces", "alphanumeric"],
)
@hypothesis_settings
@given(texts=texts)
def test_word_splitting_matches_regex_and_hashes_are_one_to_one(rule, pattern, texts):
    words = Words(texts, rule, lower=True)
    expected = [re.findall(pattern, text.lower()) for text in texts]
    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert is_one_to_one(sum(expected, []), words.hashes.tolist())


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * i + b"b" + b"a" * (40 - i) for i in range(41)]
    assert len(set(Words([b" ".join(variants)], NON_WHITESPACE).hashes.tolist())) == 41


@hypothesis_settings
@given(st.lists(st.integers(1, 2), max_size=80), st.integers(1, 13))
def test_ngram_hashes_are_one_to_one(words, length):
    ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    assert is_one_to_one(
        ngrams, hash_ngrams(mix64(np.array(words, np.uint64)), length).tolist()
    )


@hypothesis_settings
@given(texts, st.integers(2, 9))
def test_winnowing_selects_leftmost_minimum_hash_per_window(texts, window):
    winnowing = Winnowing(window)
    words = Words(texts, NON_WHITESPACE)
    ngram_hashes = hash_ngrams(words.hashes, winnowing.gram)
    window_starts, selected, _ = winnowing.picks(words)
    assert len(window_starts) == sum(
        max(0, count - window + 1) for count in words.counts
    )
    assert selected.tolist() == [
        i + ngram_hashes[i : i + winnowing.reach + 1].argmin() for i in window_starts
    ]


def test_merges_overlapping_and_adjacent_spans_per_document():
    spans = np.array([(1, 0, 2), (0, 5, 6), (0, 0, 4), (0, 1, 2), (0, 6, 9)]).T
    assert np.array(merge_spans(*spans)).T.tolist() == [[0, 0, 4], [0, 5, 9], [1, 0, 2]]


def test_vocabulary_lookup_ignores_unknown_hashes():
    hashes = np.array([7, 2**64 - 1, 8, 2**63], np.uint64)
    positions, vocab_ids = Vocabulary(hashes[[3, 0]]).find(hashes)
    assert (positions.tolist(), vocab_ids.tolist()) == ([0, 3], [0, 1])
    assert Vocabulary(hashes[:0]).find(hashes)[0].tolist() == []
