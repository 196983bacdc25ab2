"""Substring deduplication: remove long repeated passages using seed-and-extend matching.

Documents are joined on their winnowed anchors; every repeat of the minimum length contains one.
An anchor that occurs more than once is a seed. Its occurrences are compared word by word in both
directions, and matches of sufficient length are merged into each document's maximal repeats.

Frequent seeds, such as those in boilerplate shared by a third of the corpus, skip the pairwise
comparison. Each occurrence is extended to every minimum-length window that selects this anchor, and
identical extensions are counted. This finds the same words in time linear in the occurrence count.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.anchors import Winnowing, extend
from tillwork.llm.arrays import from_lists, merge_spans, to_list_array
from tillwork.llm.corpus import (
    KEY,
    Columns,
    describe,
    join_findings,
    select_keyed_text,
    map_chunks,
    with_duplicate_stats,
    with_group_totals,
    join_texts,
)
from tillwork.llm.words import NON_WHITESPACE, Words, hash_ngrams
from tillwork.operators.checkpoints import ScratchTables, materialize


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, frequency_threshold: int = 16
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first. Seeds with more than ``frequency_threshold`` occurrences are treated as frequent,
    which affects performance but not the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal repeats as
    ``spans`` of word indices (zero-based, end exclusive), and the remaining ``text`` with its
    whitespace preserved. Null text is treated as empty. Ids do not affect matching and may be null;
    duplicate rows count as repeats of each other. Other columns are ignored, and texts of any
    length are searched in full. Empty input returns no rows.
    """
    winnowing = Winnowing(min_words)
    with ScratchTables() as scratch:
        anchored = describe(
            select_keyed_text(documents),
            partial(_compute_anchors, winnowing),
            "n_words int, digest binary, anchors array<struct<anchor: bigint, place: int>>",
        )
        candidates = with_duplicate_stats(anchored, scratch).filter(
            F.col("n_words") >= min_words
        )
        matches = _find_matches(
            candidates.filter("node = first"),
            documents,
            winnowing,
            frequency_threshold,
            scratch,
        )
        matches = matches.groupBy("node").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end"))
        )
        exact_duplicates = (
            candidates.filter("copies > 1")
            .select(*KEY, full_span.alias("spans"))
            .distinct()
        )
        partial_duplicates = (
            candidates.filter("copies = 1").join(matches, "node").select(*KEY, "spans")
        )
        repeats = materialize(exact_duplicates.union(partial_duplicates))
    return map_chunks(
        join_findings(select_keyed_text(documents), repeats, "left").drop(*KEY),
        _remove_matched_spans,
        "doc_id bigint, n_words bigint, n_removed bigint,"
        " spans array<struct<start: int, end: int>>, text binary",
    ).withColumn("text", F.col("text").cast("string"))


def _find_matches(
    distinct_docs: DataFrame,
    documents: DataFrame,
    winnowing: Winnowing,
    frequency_threshold: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return possibly overlapping spans (``node``, ``start``, ``end``) that cover all repeats."""
    seeds = with_group_totals(
        distinct_docs.select("node", F.inline("anchors")),
        "anchor",
        [F.count("*").alias("occurrences")],
        spread=["node", "place"],
        having="occurrences > 1",
    )
    is_frequent = F.col("occurrences") > frequency_threshold
    seeds = seeds.groupBy("node").agg(
        F.collect_list(F.when(~is_frequent, F.col("place"))).alias("rare"),
        F.collect_list(F.when(is_frequent, F.col("place"))).alias("crowded"),
    )
    docs_with_seeds = scratch.keep(
        join_texts(distinct_docs.select(*KEY, "node").join(seeds, "node"), documents)
    )

    def select_seeds(seed_col: str) -> DataFrame:
        return docs_with_seeds.filter(F.size(seed_col) > 0).select(
            "node", "text", F.col(seed_col).alias("seeds")
        )

    seeds_with_context = map_chunks(
        select_seeds("rare"),
        partial(_extract_seeds_with_context, winnowing),
        "anchor bigint, node bigint, place int, flanks binary",
    )
    rare_matches = map_chunks(
        seeds_with_context.groupBy("anchor").agg(
            F.collect_list(F.struct("node", "place", "flanks")).alias("occurrences")
        ),
        partial(_extend_rare_seed_pairs, winnowing),
        "node bigint, start int, end int",
    )

    extensions = map_chunks(
        select_seeds("crowded"),
        partial(_extend_frequent_seeds, winnowing),
        "anchor bigint, extension bigint, node bigint, start int",
    )
    frequent_matches = with_group_totals(
        scratch.keep(extensions),
        ["anchor", "extension"],
        [F.count("*").alias("occurrences")],
        spread=["node", "start"],
        having="occurrences > 1",
    )
    return rare_matches.union(
        frequent_matches.select("node", "start", F.col("start") + winnowing.window)
    )


def _compute_anchors(winnowing: Winnowing, texts: list[bytes]) -> Columns:
    words = Words(texts, NON_WHITESPACE)
    starts, hashes = winnowing.anchors(words)
    anchors = {"anchor": hashes, "place": words.places(starts)}
    return {
        "n_words": words.counts,
        "digest": [blake2b(text, digest_size=16).digest() for text in texts],
        "anchors": to_list_array(anchors, words.owners[starts], len(texts)),
    }


def _find_seed_starts(chunk: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Return the chunk's words and the word index at which each seed starts."""
    words = Words(chunk["text"].to_pylist(), NON_WHITESPACE)
    positions, row_indices = from_lists(chunk["seeds"])
    return words, words.offsets[row_indices] + positions.to_numpy()


def _extract_seeds_with_context(winnowing: Winnowing, chunk: pa.RecordBatch) -> Columns:
    words, starts = _find_seed_starts(chunk)
    return {
        "anchor": hash_ngrams(words.hashes, winnowing.gram)[starts].view(np.int64),
        "node": chunk["node"].take(words.owners[starts]),
        "place": words.places(starts),
        "flanks": winnowing.flanks(words, starts, starts + winnowing.gram),
    }


def _extend_rare_seed_pairs(winnowing: Winnowing, chunk: pa.RecordBatch) -> Columns:
    """Extend each rare seed's occurrences pairwise and keep matches reaching the minimum length."""
    occurrences, seed_indices = from_lists(chunk["occurrences"])
    flanks = winnowing.unpack(occurrences.field("flanks"))
    max_extensions = np.zeros((2, len(seed_indices)), np.int64)
    for offset in range(1, np.bincount(seed_indices).max()):
        left = np.flatnonzero(seed_indices[offset:] == seed_indices[:-offset])
        extensions = np.array(extend(flanks[left], flanks[left + offset]))
        extensions *= extensions.sum(axis=0) >= winnowing.reach
        for side in (left, left + offset):
            max_extensions[:, side] = np.maximum(max_extensions[:, side], extensions)
    matched = np.flatnonzero(max_extensions.any(axis=0))
    positions = occurrences.field("place").to_numpy()[matched]
    return {
        "node": occurrences.field("node").take(matched),
        "start": positions - max_extensions[0, matched],
        "end": positions + winnowing.gram + max_extensions[1, matched],
    }


def _extend_frequent_seeds(winnowing: Winnowing, chunk: pa.RecordBatch) -> Columns:
    """Return every minimum-length window whose selected anchor is a frequent seed."""
    words, starts = _find_seed_starts(chunk)
    windows, anchor_starts, anchors = winnowing.picks(words)
    has_seed_anchor = np.isin(anchor_starts, starts)
    windows = windows[has_seed_anchor]
    return {
        "anchor": anchors[has_seed_anchor],
        "extension": hash_ngrams(words.hashes, winnowing.window)[windows].view(
            np.int64
        ),
        "node": chunk["node"].take(words.owners[windows]),
        "start": words.places(windows),
    }


def _remove_matched_spans(chunk: pa.RecordBatch) -> Columns:
    """Merge each text's matches into maximal repeats and remove them with trailing whitespace."""
    texts = chunk["text"].to_pylist()
    words = Words(texts, NON_WHITESPACE)
    spans, row_indices = from_lists(chunk["spans"])
    row_indices, starts, ends = merge_spans(
        row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )

    text_ends = words.text_starts[1:] - 1
    word_starts = np.append(words.starts, len(words.data))
    removed_starts = word_starts[words.offsets[row_indices] + starts]
    removed_ends = np.minimum(
        word_starts[words.offsets[row_indices] + ends], text_ends[row_indices]
    )
    retained_starts = np.sort(np.append(words.text_starts[:-1], removed_ends))
    retained_ends = np.sort(np.append(removed_starts, text_ends))
    segments: list[list[bytes]] = [[] for _ in texts]
    for row, start, end in zip(
        np.searchsorted(text_ends, retained_starts), retained_starts, retained_ends
    ):
        segments[row].append(words.data[start:end])

    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(row_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "spans": to_list_array({"start": starts, "end": ends}, row_indices, len(texts)),
        "text": [b"".join(row_segments) for row_segments in segments],
    }
