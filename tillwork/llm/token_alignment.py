"""Token alignment between two tokenizers, for label transfer or distillation.

Both tokenizers encode the same bytes, so each yields a sorted list of token end offsets per text.
A galloping search locates each offset of the shorter list in the longer one. Shared offsets split
the tokens into groups, and the ranks of consecutive offsets give the range of tokens that a token
overlaps.
"""

from __future__ import annotations

from array import array
from functools import partial
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.llm.arrays import (
    get_binary_buffers,
    count_pairs,
    expand_list_indices,
    from_lists,
    sizes_to_offsets,
    mark_run_starts,
    to_list_array,
)
from tillwork.llm.corpus import Columns, describe, build_frequency_filter
from tillwork.llm.galloping import galloping_search
from tillwork.llm.vocabularies import ByteLevelModel, PieceModel
from tillwork.operators.checkpoints import ScratchTables

Model = ByteLevelModel | PieceModel

BROADCAST_BYTES = 16 * 2**20

# Each task caches the token ids of about this many words per tokenizer.
_REMEMBERED_WORDS = 400_000

# Two token ids and the row's index in its chunk are packed into one integer, this many bits each.
_ID_BITS = 21
_PAIR_ROW_BYTES = 32


def align_tokens(
    documents: DataFrame, a: Model, b: Model, overlaps: bool = False
) -> DataFrame:
    """Tokenize each full text, prefixed with a space, with both tokenizers and align the tokens.

    Returns one row per input row, with its ``doc_id``. ``a_ids`` and ``b_ids`` are the token ids.
    ``a_cuts`` and ``b_cuts`` hold each side's cumulative token count at the end of every group.
    With ``overlaps``, an extra column of that name lists the zero-based indices of every
    ``a_token`` and ``b_token`` that share a byte.

    All lists are empty if the text is null or empty, or if either tokenization is lossy. Duplicate
    rows are preserved, ``doc_id`` may be null or non-unique, other columns are ignored, and empty
    input returns no rows. No shuffle is required.
    """
    schema = "a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
    if overlaps:
        schema += ", overlaps array<struct<a_token: int, b_token: int>>"
    align = partial(_align, _CachedEncoder(a), _CachedEncoder(b), overlaps=overlaps)
    return describe(
        documents.select(F.col("doc_id").cast("bigint"), "text"), align, schema
    )


def explode_token_groups(aligned: DataFrame) -> DataFrame:
    """Explode :func:`align_tokens` output to one row of ids per ``doc_id`` and ``group_no``."""

    def split_into_groups(side: str) -> Column:
        def slice_group(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(f"{side}_cuts", index - 1), F.lit(0))
            return F.slice(f"{side}_ids", start + 1, end - start)

        return F.transform(f"{side}_cuts", slice_group).alias(f"{side}_ids")

    groups = F.posexplode(
        F.arrays_zip(split_into_groups("a"), split_into_groups("b"))
    ).alias("group_no", "ids")
    return aligned.select("doc_id", groups).select("doc_id", "group_no", "ids.*")


def build_translation_table(documents: DataFrame, a: Model, b: Model) -> DataFrame:
    """Build a translation table between two vocabularies from the :func:`align_tokens` groups.

    Two tokens are linked if they share a group. Returns each linked ``a_id`` and ``b_id``, the
    pair's document frequency (``documents``), and ``is_best``, which is true if no other pair with
    that ``a_id`` has a higher document frequency.
    """
    pair = F.col("pair")
    return _count_pairs(_extract_links(documents, a, b)).select(
        F.shiftright(pair, _ID_BITS).cast("int").alias("a_id"),
        (pair % 2**_ID_BITS).cast("int").alias("b_id"),
        "documents",
        "is_best",
    )


def compute_link_statistics(
    documents: DataFrame, a: Model, b: Model, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Align rows as in :func:`align_tokens` and join the links to :func:`build_translation_table`.

    Returns ``doc_id``; the token, group and link counts; ``n_best``, the number of links whose pair
    is best, ties included; ``count_sum``, the pairs' document frequencies summed over all links;
    and ``groups_sha256``, a digest of the groups serialized as ``a1,a2|b1;a3|b2,b3``. A row without
    tokens has zero counts and an empty digest. Duplicate rows count as separate documents.

    The most frequent pairs would be hot keys in a shuffle, so as many as fit in ``broadcast_bytes``
    are broadcast. Only the links of the remaining pairs are shuffled.
    """
    scratch = ScratchTables()
    links = scratch.keep(_extract_links(documents, a, b))
    pairs = scratch.keep(_count_pairs(links))
    is_frequent = build_frequency_filter(
        pairs, "documents", F.lit(_PAIR_ROW_BYTES), broadcast_bytes
    )
    frequent = F.broadcast(pairs.filter(is_frequent))
    rare = pairs.filter(~is_frequent)

    joined = links.join(frequent, "pair")
    if not rare.isEmpty():
        joined = joined.unionByName(
            links.join(frequent, "pair", "left_anti").join(rare, "pair")
        )
    occurrences = F.col("occurrences")
    totals = joined.groupBy("node").agg(
        F.sum(occurrences).alias("n_links"),
        F.sum(F.when(F.col("is_best"), occurrences)).alias("n_best"),
        F.sum(occurrences * F.col("documents")).alias("count_sum"),
    )
    documents = links.filter(F.col("document").isNotNull()).select("node", "document.*")
    statistics = documents.join(totals.hint("merge"), "node", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        *map(or_zero, ("n_links", "n_best", "count_sum")),
        "groups_sha256",
    )
    statistics = scratch.keep(statistics)
    scratch.discard(links, pairs)
    return statistics


class _Tokens(NamedTuple):
    """Tokens for a batch of texts. ``ends`` are batch-wide byte offsets into ``spelling``."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    spelling: pa.Array


class _CachedEncoder:
    """A tokenizer wrapper that caches token ids by word and segments only on a cache miss."""

    def __init__(self, model: Model) -> None:
        self._model = model
        self._known: dict[bytes, bytes] = {}

    def encode(self, prefixed_texts: list[bytes]) -> _Tokens:
        """Tokenize a batch of texts, each of which must be empty or start with a space."""
        texts = (
            [text[1:] for text in prefixed_texts]
            if self._model.adds_space
            else prefixed_texts
        )
        words, word_offsets = self._model.words(texts)
        byte_offsets, packed = get_binary_buffers(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        offsets = byte_offsets[word_offsets] // 4
        ids = np.frombuffer(packed, np.int32, offsets[-1])
        byte_offsets, decoded_bytes = get_binary_buffers(
            self._model.token_bytes.take(ids)
        )
        buffers = [None, pa.py_buffer(byte_offsets[offsets]), decoded_bytes]
        decoded_texts = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
        return _Tokens(ids, byte_offsets[1:], offsets, decoded_texts)

    def _packed_ids(self, unique_words: pa.Array) -> pa.Array:
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        words = unique_words.to_numpy(False).tolist()
        uncached = [word for word in words if word not in self._known]
        for word, ids in zip(uncached, self._model.segment(uncached)):
            self._known[word] = array("i", ids).tobytes()
        return pa.array(list(map(self._known.__getitem__, words)), pa.large_binary())


def _align(
    first: _CachedEncoder, second: _CachedEncoder, texts: list[bytes], overlaps: bool
) -> Columns:
    prefixed_texts = [text and b" " + text for text in texts]
    a = first.encode(prefixed_texts)
    b = second.encode(prefixed_texts)
    expected = pa.array(prefixed_texts, pa.large_binary())
    lossless = pc.and_(
        pc.equal(a.spelling, expected), pc.equal(b.spelling, expected)
    ).to_pylist()
    if not all(lossless):
        prefixed_texts = [
            text if is_lossless else b""
            for text, is_lossless in zip(prefixed_texts, lossless)
        ]
        a = first.encode(prefixed_texts)
        b = second.encode(prefixed_texts)

    ends = np.concatenate([a.ends, b.ends])
    starts = np.stack([a.offsets[:-1], len(a.ends) + b.offsets[:-1]])
    sizes = np.stack([np.diff(a.offsets), np.diff(b.offsets)])
    rows = np.arange(len(texts))
    shorter = sizes.argmin(axis=0)
    probe_starts = starts[shorter, rows]
    counts = sizes[shorter, rows]
    search_starts = starts[1 - shorter, rows]
    found = galloping_search(
        ends,
        probe_starts,
        counts,
        search_starts,
        search_starts + sizes[1 - shorter, rows] - 1,
    )

    row_indices, positions = expand_list_indices(counts)
    ranks = found - search_starts[row_indices]
    is_shared = ends[found] == ends[probe_starts[row_indices] + positions]

    def to_ab_positions(
        tokens: np.ndarray, search_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_positions = positions[tokens]
        a_is_probe = shorter[row_indices[tokens]] == 0
        return np.where(a_is_probe, probe_positions, search_positions), np.where(
            a_is_probe, search_positions, probe_positions
        )

    boundaries = np.flatnonzero(is_shared)
    a_last, b_last = to_ab_positions(boundaries, ranks[boundaries])
    columns = {
        "a_ids": pa.ListArray.from_arrays(a.offsets, a.ids),
        "b_ids": pa.ListArray.from_arrays(b.offsets, b.ids),
        "a_cuts": to_list_array(a_last + 1, row_indices[boundaries], len(texts)),
        "b_cuts": to_list_array(b_last + 1, row_indices[boundaries], len(texts)),
    }
    if overlaps:
        overlap_starts = np.where(positions == 0, 0, np.roll(ranks + is_shared, 1))
        tokens, offsets = expand_list_indices(ranks - overlap_starts + 1)
        pairs = dict(
            zip(
                ("a_token", "b_token"),
                to_ab_positions(tokens, overlap_starts[tokens] + offsets),
            )
        )
        columns["overlaps"] = to_list_array(pairs, row_indices[tokens], len(texts))
    return columns


def _extract_links(documents: DataFrame, a: Model, b: Model) -> DataFrame:
    """Return one row per ``node`` and linked ``pair``, with its ``occurrences``.

    Only the first row of each node has ``document`` set. Groups are summarised in the same step
    that computes them, since they are larger than the source texts.
    """
    encoders = _CachedEncoder(a), _CachedEncoder(b)
    id_strings = [f"{token_id}," for token_id in range(max(a.size, b.size))]
    id_strings = pa.array(id_strings, pa.large_binary())
    summaries = describe(
        documents.select(F.col("doc_id").cast("bigint"), "text"),
        lambda texts: _summarise(_align(*encoders, texts, overlaps=False), id_strings),
        """n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>,
        occurrences array<bigint>""",
    )
    is_first = F.coalesce("place", F.lit(0)) == 0
    return (
        summaries.withColumn("node", F.monotonically_increasing_id())
        .select("*", F.posexplode_outer("pairs").alias("place", "pair"))
        .select(
            "node",
            F.when(is_first, F.struct(*summaries.columns[:-2])).alias("document"),
            "pair",
            F.get("occurrences", "place").alias("occurrences"),
        )
    )


def _count_pairs(links: DataFrame) -> DataFrame:
    # Each window partition has at most one row per id in the second vocabulary.
    max_frequency = F.max("documents").over(
        Window.partitionBy(F.shiftright("pair", _ID_BITS))
    )
    return (
        links.filter(F.col("pair").isNotNull())
        .groupBy("pair")
        .agg(F.count("*").alias("documents"))
        .withColumn("is_best", F.col("documents") == max_frequency)
    )


class _AlignmentSide(NamedTuple):
    """One tokenizer's side of an aligned chunk: token ids, and each group's size and row index."""

    ids: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray


def _get_alignment_side(aligned: Columns, name: str) -> _AlignmentSide:
    group_ends, row_indices = from_lists(aligned[f"{name}_cuts"])
    group_ends = group_ends.to_numpy()
    sizes = np.where(
        mark_run_starts(row_indices), group_ends, group_ends - np.roll(group_ends, 1)
    )
    return _AlignmentSide(
        aligned[f"{name}_ids"].flatten().to_numpy(), sizes, row_indices
    )


def _summarise(aligned: Columns, id_strings: pa.Array) -> Columns:
    a = _get_alignment_side(aligned, "a")
    b = _get_alignment_side(aligned, "b")
    n_rows = len(aligned["a_ids"])
    row_indices, pairs, occurrences = _count_distinct_links(a, b)
    return {
        "n_a": aligned["a_ids"].value_lengths(),
        "n_b": aligned["b_ids"].value_lengths(),
        "n_groups": aligned["a_cuts"].value_lengths(),
        "groups_sha256": _hash_groups(a, b, n_rows, id_strings),
        "pairs": to_list_array(pairs, row_indices, n_rows),
        "occurrences": to_list_array(occurrences, row_indices, n_rows),
    }


def _count_distinct_links(
    a: _AlignmentSide, b: _AlignmentSide
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed pair and link count for each distinct pair in a row.

    Identical tokens in a group are aggregated before pairing: in a long run of one character, the
    two sides may never share a token boundary and so form one very large group.
    """
    groups = np.arange(len(a.sizes))
    a_groups, a_ids, a_counts = count_pairs(np.repeat(groups, a.sizes), a.ids)
    b_groups, b_ids, b_counts = count_pairs(np.repeat(groups, b.sizes), b.ids)
    b_ids_per_group = np.bincount(b_groups)
    left, offsets = expand_list_indices(b_ids_per_group[a_groups])
    right = sizes_to_offsets(b_ids_per_group)[a_groups][left] + offsets

    keys = ((a.owners[a_groups] << _ID_BITS | a_ids) << _ID_BITS)[left] | b_ids[right]
    order = np.argsort(keys)
    keys = keys[order]
    link_counts = (a_counts[left] * b_counts[right])[order]
    run_starts = np.flatnonzero(mark_run_starts(keys))
    return *np.divmod(keys[run_starts], 4**_ID_BITS), np.add.reduceat(
        link_counts, run_starts
    )


def _hash_groups(
    a: _AlignmentSide, b: _AlignmentSide, count: int, id_strings: pa.Array
) -> list[str]:
    """Serialize ids with trailing commas, swap in side and group delimiters, and hash each row."""
    sizes = np.column_stack([a.sizes, b.sizes]).ravel()
    token_offsets = sizes_to_offsets(sizes)
    is_b = np.repeat(np.tile([False, True], len(a.sizes)), sizes)
    ids = np.empty(len(is_b), np.int32)
    ids[~is_b], ids[is_b] = a.ids, b.ids

    byte_offsets, buffer = get_binary_buffers(id_strings.take(ids))
    serialized = np.frombuffer(buffer, np.uint8, byte_offsets[-1]).copy()
    serialized[byte_offsets[token_offsets[1::2]] - 1] = ord("|")
    serialized[byte_offsets[token_offsets[2::2]] - 1] = ord(";")

    row_offsets = byte_offsets[
        token_offsets[2 * np.searchsorted(a.owners, np.arange(count + 1))]
    ].tolist()
    return [
        sha256(serialized[start : end - 1]).hexdigest() if end > start else ""
        for start, end in pairwise(row_offsets)
    ]
