"""Detect benchmark contamination in training documents using winnowing.

Both sides keep the minimum k-gram hash of every sliding window, so any shared span of a window's
length produces the same fingerprint on both. The two sides are joined on fingerprint, and each hit
is extended through the surrounding words to check that it reaches the window length.

Benchmark items often share a prompt, and a document that quotes it must not be joined to all of
them. For hot fingerprints, both sides are first expanded to full windows and then joined on the
window hash.

No text is shuffled. A size-bounded Bloom filter drops, map-side, nearly all fingerprints that are
absent from the benchmark. Saturating the filter only lets more false positives reach the join.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.llm.anchors import Winnowing, extend
from tillwork.llm.arrays import from_lists, merge_spans, to_list_array
from tillwork.llm.corpus import (
    KEY,
    Columns,
    describe,
    join_findings,
    select_keyed_text,
    map_chunks,
    assign_node_ids,
    pack_documents,
    with_group_totals,
)
from tillwork.llm.words import ALPHANUMERIC, Words, hash_ngrams
from tillwork.operators.checkpoints import ScratchTables, materialize
from tillwork.operators.joins import join_many_to_many, join_dimension

# A fingerprint with more occurrences than this among the benchmark items is a hot key.
_HOT_KEY_THRESHOLD = 16

_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BITS = 2**28

_FINGERPRINTS_SCHEMA = (
    "n_words bigint,"
    " prints array<struct<fingerprint: bigint, start: int, end: int, flanks: binary>>"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Compute each document's word overlap with the ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word
    is a hit if it is part of a span that matches ``window`` consecutive words of an item, or the
    whole of a shorter item.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` as word
    offsets (zero-based, end exclusive), the distinct ``item_ids`` as sorted strings, and
    ``contaminated``, which is true if there are hits and they cover at least ``min_share`` of the
    document's words.

    Null and empty texts have no words on either side. An item with a null id can match but is not
    listed. Duplicate documents get the same result, and duplicate items count once. Other columns
    are ignored, and texts are never truncated. Empty ``documents`` yield no rows, and an empty
    ``benchmark`` yields no hits.
    """
    return _compute_overlap(documents, benchmark, window, min_share).drop(*KEY)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Drop rows that :func:`compute_benchmark_overlap` flags as contaminated, keeping all columns.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. A document
    exactly at ``min_share`` is dropped. If the benchmark is empty, all rows are kept.
    """
    contaminated = _compute_overlap(documents, benchmark, window, min_share).filter(
        "contaminated"
    )
    keys_to_drop = materialize(contaminated.select(*KEY).distinct())
    return join_findings(pack_documents(documents), keys_to_drop, "left_anti").select(
        "document.*"
    )


def _compute_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int, min_share: float
) -> DataFrame:
    winnowing = Winnowing(window)
    scratch = ScratchTables()
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = describe(
        items, partial(_fingerprint_items, winnowing), _FINGERPRINTS_SCHEMA
    )
    min_words = F.least("n_words", F.lit(window)).alias("needed")
    items = scratch.keep(
        items.select("item_id", min_words, F.inline("prints")).drop("start", "end")
    )

    count, lengths = items.agg(F.count("*"), F.collect_set("needed")).first()
    fingerprint_texts = partial(
        _fingerprint_documents,
        winnowing,
        set(lengths) - {window},
        _build_bloom_filter(items, count),
    )
    fingerprinted_docs = assign_node_ids(
        describe(select_keyed_text(documents), fingerprint_texts, _FINGERPRINTS_SCHEMA),
        scratch,
    )

    hits = _find_matching_spans(
        winnowing, fingerprinted_docs.select("node", F.inline("prints")), items, scratch
    )
    hits_by_doc = hits.groupBy("node").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hits_by_doc = map_chunks(
        hits_by_doc,
        _merge_hits,
        f"node bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>",
    )

    numerator, denominator = (
        Fraction(min_share).limit_denominator(10**6).as_integer_ratio()
    )
    n_hit = or_zero("n_hit")
    return fingerprinted_docs.join(hits_by_doc, "node", "left").select(
        *KEY,
        "doc_id",
        "n_words",
        n_hit,
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * denominator >= F.col("n_words") * numerator)).alias(
            "contaminated"
        ),
    )


def _find_matching_spans(
    winnowing: Winnowing, prints: DataFrame, items: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return ``node``, ``item_id``, ``start`` and ``end`` of each sufficiently long shared span."""
    aggs = [F.count("*").alias("holders")]
    salt_cols = ("node", "item_id")
    items = scratch.keep(
        with_group_totals(items.distinct(), "fingerprint", aggs, "item_id")
    )
    # A short item's fingerprint covers the whole item, so a match needs no window expansion.
    is_hot = (F.col("holders") > _HOT_KEY_THRESHOLD) & (
        F.col("needed") == winnowing.window
    )
    hot_items = items.filter(is_hot)
    regular_items = items.filter(~is_hot).withColumnRenamed("flanks", "item_flanks")

    candidates = join_many_to_many(
        prints, regular_items, "fingerprint", spread=salt_cols
    )
    schema = "node bigint, item_id string, start int, end int"
    hits = map_chunks(candidates, partial(_extend_hits, winnowing), schema)
    if hot_items.isEmpty():
        return hits

    hot_keys = hot_items.select("fingerprint").distinct()
    prints = join_dimension(prints, hot_keys, "fingerprint", "left_semi", spread="node")
    doc_windows = scratch.keep(_expand_windows(winnowing, prints, "node"))
    item_windows = _expand_windows(
        winnowing, hot_items.withColumn("start", F.lit(0)), "item_id"
    )
    item_windows = scratch.keep(item_windows.drop("start").distinct())
    window_hits = join_many_to_many(
        doc_windows, item_windows, "window", spread=salt_cols
    )
    return hits.union(
        window_hits.select(*salt_cols, "start", F.col("start") + winnowing.window)
    )


def _expand_windows(winnowing: Winnowing, prints: DataFrame, owner: str) -> DataFrame:
    """Return the ``owner`` column, hash and ``start`` of every window around each fingerprint."""
    owner_type = dict(prints.dtypes)[owner]

    def expand_chunk(chunk: pa.RecordBatch) -> Columns:
        rows, offsets, hashes = winnowing.windows(
            chunk["fingerprint"].to_numpy(), chunk["flanks"]
        )
        starts = chunk["start"].to_numpy()[rows] - offsets
        return {owner: chunk[owner].take(rows), "window": hashes, "start": starts}

    return map_chunks(
        prints, expand_chunk, f"{owner} {owner_type}, window bigint, start int"
    )


def _build_bloom_filter(items: DataFrame, count: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the fingerprints as 64-bit words, capped at 32 MB."""
    target_bits = min(max(count, 1) * _FILTER_BITS_PER_FINGERPRINT, _MAX_FILTER_BITS)
    size = 1 << (target_bits // 64 - 1).bit_length()
    nonzero_words = (
        items.groupBy(F.shiftright("fingerprint", 6).bitwiseAND(size - 1).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _fingerprint_items(winnowing: Winnowing, texts: list[bytes]) -> Columns:
    """Fingerprint benchmark items. An item shorter than a window is hashed as a whole."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    groups = [(*winnowing.anchors(words), winnowing.gram)]
    for length in set(words.counts.tolist()) & set(range(1, winnowing.window)):
        starts = words.offsets[:-1][words.counts == length]
        groups.append(
            (starts, hash_ngrams(words.hashes, length)[starts].view(np.int64), length)
        )
    return _build_fingerprint_lists(winnowing, words, groups)


def _fingerprint_documents(
    winnowing: Winnowing,
    short_lengths: set[int],
    bit_filter: np.ndarray,
    texts: list[bytes],
) -> Columns:
    """Return fingerprints that pass the Bloom filter, checking for short items at every word."""
    words = Words(texts, ALPHANUMERIC, lower=True)

    def apply_bloom_filter(
        starts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mask = bit_filter[hashes >> 6 & len(bit_filter) - 1] >> (hashes & 63) & 1 == 1
        return starts[mask], hashes[mask]

    groups = [(*apply_bloom_filter(*winnowing.anchors(words)), winnowing.gram)]
    for length in short_lengths:
        starts = words.runs(length)
        hashes = hash_ngrams(words.hashes, length)[starts].view(np.int64)
        groups.append((*apply_bloom_filter(starts, hashes), length))
    return _build_fingerprint_lists(winnowing, words, groups)


def _build_fingerprint_lists(
    winnowing: Winnowing, words: Words, found: list[tuple[np.ndarray, np.ndarray, int]]
) -> Columns:
    """Build ``_FINGERPRINTS_SCHEMA`` columns from (start offsets, hashes, n-gram length) groups."""
    table = np.hstack(
        [(starts, starts + length, hashes) for starts, hashes, length in found]
    )
    starts, ends, hashes = table[:, np.argsort(table[0])]
    positions = words.places(starts)
    fingerprints = {
        "fingerprint": hashes,
        "start": positions,
        "end": positions + ends - starts,
        "flanks": winnowing.flanks(words, starts, ends),
    }
    fingerprint_lists = to_list_array(
        fingerprints, words.owners[starts], len(words.counts)
    )
    return {"n_words": words.counts, "prints": fingerprint_lists}


def _extend_hits(winnowing: Winnowing, hits: pa.RecordBatch) -> Columns:
    left, right = extend(
        winnowing.unpack(hits["flanks"]), winnowing.unpack(hits["item_flanks"])
    )
    starts = hits["start"].to_numpy() - left
    ends = hits["end"].to_numpy() + right
    valid_indices = np.flatnonzero(ends - starts >= hits["needed"].to_numpy())
    return {
        "node": hits["node"].take(valid_indices),
        "item_id": hits["item_id"].take(valid_indices),
        "start": starts[valid_indices],
        "end": ends[valid_indices],
    }


def _merge_hits(found: pa.RecordBatch) -> Columns:
    spans, row_indices = from_lists(found["spans"])
    row_indices, starts, ends = merge_spans(
        row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    return {
        "node": found["node"],
        "n_hit": np.bincount(row_indices, ends - starts, len(found)).astype(np.int64),
        "spans": to_list_array({"start": starts, "end": ends}, row_indices, len(found)),
        "item_ids": found["item_ids"],
    }
