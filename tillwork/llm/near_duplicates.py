"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Sketch each document as the k smallest hashes of its word shingles, using a single hash function.
   Documents with identical shingle sets are deduplicated before the next step.
2. Generate candidate pairs with prefix filtering. Each sketch is indexed by just enough of its
   rarest values to share a bucket with every similar sketch, and small buckets are self-joined.
3. Estimate each pair's similarity from the sketch of its union, and drop unlikely pairs.
4. Verify the remaining pairs with exact Jaccard similarity, and compute connected components.

Hot buckets, such as those caused by thousands of slightly edited copies, are not self-joined. Their
members are re-indexed by the rarest shingles of their full sets, which gives exact overlap bounds.
Each member is compared with the hub (most central member) of its buckets. Members that remain
outside the hub's component but could still meet the threshold are passed to
:mod:`tillwork.llm.set_tiles`, so that no edge between two components is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.llm.arrays import sort_unique_by_group, to_list_array
from tillwork.llm.corpus import (
    KEY,
    Columns,
    describe,
    join_findings,
    select_keyed_text,
    pack_documents,
    with_duplicate_stats,
    with_group_totals,
    join_texts,
)
from tillwork.llm.set_tiles import find_connecting_edges
from tillwork.llm.words import NON_WHITESPACE, Words, hash_ngrams
from tillwork.operators.checkpoints import ScratchTables, materialize
from tillwork.operators.graphs import connected_components
from tillwork.operators.joins import join_dimension


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words; a shorter document forms a single shingle. Two shingle sets match when their
    Jaccard similarity is at least ``threshold``. The sketches miss such a pair with a probability
    below ``miss_probability``. A bucket with more than ``crowd`` sketches is treated as hot.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_probability: float = 1e-10
    crowd: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and sizes must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact comparisons at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def least_shared(self) -> int:
        """High-probability lower bound on a matching pair's overlap in a full union sketch."""
        k, p = self.sketch_size, Fraction(*self.ratio)
        binomial_pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(
            1, sum(tail <= self.miss_probability for tail in accumulate(binomial_pmf))
        )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when
    it equals ``doc_id``. Null or blank texts have no shingles and match nothing. Duplicate rows get
    the same result. Null ids sort last. Other columns are ignored, and texts are never truncated.
    Empty input returns no rows.
    """
    return _assign_groups(documents, config).select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Texts without words are retained. Rows with the same id and text are deduplicated.
    """
    canonical_keys = (
        _assign_groups(documents, config).filter("node = leader.node").select(*KEY)
    )
    canonical_docs = join_findings(
        pack_documents(documents), canonical_keys, "left_semi"
    )
    return canonical_docs.dropDuplicates(list(KEY)).select("document.*")


def _assign_groups(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Annotate each row with its component's canonical document, as ``leader``."""
    with ScratchTables() as scratch:
        sketches = with_duplicate_stats(_compute_sketches(documents, config), scratch)
        distinct_sketches = sketches.filter("node = first AND n_shingles > 0")
        roots = _find_components(distinct_sketches, documents, config, scratch).toDF(
            "first", "root"
        )
        has_words = F.col("n_shingles") > 0
        group_id = F.when(has_words, F.coalesce("root", "first")).otherwise(
            F.col("node")
        )
        members = join_dimension(sketches, roots, "first", spread="node")
        members = materialize(
            members.select(
                *KEY, "doc_id", "node", "n_shingles", group_id.alias("group")
            )
        )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "node"
    )
    return with_group_totals(
        members, "group", [F.min(sort_key).alias("leader")], "node"
    )


def _find_components(
    sketches: DataFrame,
    documents: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``node`` and its component ``root`` for each distinct shingle set with a match."""
    postings = scratch.keep(_build_sketch_postings(sketches, config, scratch))
    candidates = sketches.join(postings.select("node", "crowded").distinct(), "node")
    shingle_sets = describe(
        join_texts(
            candidates.select(*KEY, "node", "crowded", "n_shingles", "sketch"),
            documents,
        ),
        lambda texts: {"shingles": compute_shingle_sets(texts, config.shingle_words)},
        "shingles array<bigint>",
    )
    shingle_sets = scratch.keep(shingle_sets)
    hot_postings = scratch.keep(
        _build_hot_bucket_postings(shingle_sets.filter("crowded"), config, scratch)
    )

    pairs = scratch.keep(
        _generate_short_list_pairs(postings)
        .union(_generate_hub_pairs(hot_postings))
        .distinct()
    )
    roots = connected_components(_verify_candidate_pairs(pairs, shingle_sets, config))

    unmerged_buckets = scratch.keep(_find_unmerged_buckets(hot_postings, roots))
    if unmerged_buckets.isEmpty():
        return roots
    edges = scratch.keep(
        find_connecting_edges(unmerged_buckets, shingle_sets, config.ratio, scratch)
    )
    return roots if edges.isEmpty() else connected_components(edges.union(roots))


def compute_shingle_sets(texts: list[bytes], shingle_words: int) -> pa.ListArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words(texts, NON_WHITESPACE, lower=True)
    hashes = np.zeros(len(words), np.uint64)
    is_start = np.zeros(len(words), bool)
    ngram_hashes = hash_ngrams(words.hashes, shingle_words)
    hashes[: len(ngram_hashes)], is_start[words.runs(shingle_words)] = (
        ngram_hashes,
        True,
    )
    for word_count in set(words.counts.tolist()) & set(range(1, shingle_words)):
        starts = words.offsets[:-1][words.counts == word_count]
        word_hashes = words.hashes[(starts[:, None] + np.arange(word_count)).ravel()]
        hashes[starts], is_start[starts] = (
            hash_ngrams(word_hashes, word_count)[::word_count],
            True,
        )
    return to_list_array(
        *sort_unique_by_group(hashes[is_start].view(np.int64), words.owners[is_start]),
        len(texts),
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> Columns:
        shingle_sets = compute_shingle_sets(texts, config.shingle_words)
        doc_shingles = np.split(
            shingle_sets.values.to_numpy(), shingle_sets.offsets.to_numpy()[1:-1]
        )
        return {
            "n_shingles": shingle_sets.value_lengths(),
            "digest": [
                blake2b(shingles, digest_size=16).digest() for shingles in doc_shingles
            ],
            "sketch": pc.list_slice(shingle_sets, 0, config.sketch_size),
        }

    schema = "n_shingles bigint, digest binary, sketch array<bigint>"
    return describe(select_keyed_text(documents), sketch_batch, schema)


def _apply_prefix_filter(
    sets: DataFrame, values_col: str, min_overlap: Column
) -> DataFrame:
    """Build postings so that any two sets with ``min_overlap`` common values share a bucket.

    With values ordered by ascending frequency, each set can omit its last ``min_overlap - 1``,
    which keeps boilerplate out of the index. ``rest`` is the suffix length, including this value.
    """
    postings = sets.select(
        "node",
        "n_shingles",
        min_overlap.alias("overlap"),
        F.explode(values_col).alias("value"),
    )
    aggregations = [F.count("*").alias("holders")]
    shared_postings = with_group_totals(
        postings, "value", aggregations, "node", having="holders > 1"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "value")
    return (
        shared_postings.withColumn(
            "rest", F.row_number().over(frequency_window).cast("bigint")
        )
        .filter("rest >= overlap")
        .select("value", "node", "n_shingles", "rest")
    )


def _build_sketch_postings(
    sketches: DataFrame, config: SimilarityConfig, scratch: ScratchTables
) -> DataFrame:
    """Index sketch values, flagging small buckets (``short``) and hot-bucket nodes (``crowded``)."""
    numerator, denominator = config.ratio
    # A set this small and all its matches fit entirely in their sketches, so the bound is exact.
    fits_in_sketch = F.col("n_shingles") * denominator <= config.sketch_size * numerator
    min_overlap = F.when(fits_in_sketch, _min_overlap(config)).otherwise(
        F.least(F.lit(config.least_shared), _min_overlap(config))
    )
    postings = scratch.keep(
        _apply_prefix_filter(sketches, "sketch", min_overlap).select("value", "node")
    )
    aggregations = [F.count("*").alias("members")]
    postings = with_group_totals(
        postings, "value", aggregations, "node", having="members > 1"
    )
    is_small_bucket = F.col("members") <= config.crowd
    in_hot_bucket = F.bool_or(~is_small_bucket).over(Window.partitionBy("node"))
    return postings.select(
        "value", "node", is_small_bucket.alias("short"), in_hot_bucket.alias("crowded")
    )


def _min_overlap(config: SimilarityConfig) -> Column:
    """Return the minimum number of shingles that a set must share with any match."""
    numerator, denominator = config.ratio
    return F.expr(f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}")


def _generate_short_list_pairs(postings: DataFrame) -> DataFrame:
    """Self-join small buckets into candidate pairs, skipping those the hot-bucket index covers."""
    small_buckets = postings.filter("short")
    return (
        small_buckets.alias("a")
        .join(small_buckets.alias("b"), "value")
        .filter("a.node < b.node AND NOT (a.crowded AND b.crowded)")
        .select(F.col("a.node").alias("one"), F.col("b.node").alias("other"))
    )


def _build_hot_bucket_postings(
    shingle_sets: DataFrame, config: SimilarityConfig, scratch: ScratchTables
) -> DataFrame:
    """Index hot-bucket documents by their rarest shingles and select a ``hub`` for each bucket.

    In the first bucket that two sets share, either set's ``rest`` is an upper bound on their
    overlap. This caps the size of a matching set at ``reach``. The hub has the largest ``reach``.
    """
    numerator, denominator = config.ratio
    max_match_size = F.expr(
        f"rest * {numerator + denominator} DIV {numerator} - n_shingles"
    )
    postings = _apply_prefix_filter(shingle_sets, "shingles", _min_overlap(config))
    postings = scratch.keep(
        postings.select("value", "node", "n_shingles", max_match_size.alias("reach"))
    )
    aggregations = [
        F.count("*").alias("members"),
        F.min("n_shingles").alias("smallest"),
        F.max(F.struct("reach", "node", "n_shingles")).alias("hub"),
    ]
    postings = with_group_totals(
        postings, "value", aggregations, "node", having="members > 1"
    )
    candidates = postings.filter("smallest <= reach AND n_shingles <= hub.reach")
    return candidates.drop("members", "smallest")


def _generate_hub_pairs(hot_postings: DataFrame) -> DataFrame:
    candidates = hot_postings.filter("node != hub.node AND hub.n_shingles <= reach")
    return candidates.select(
        F.col("node").alias("one"), F.col("hub.node").alias("other")
    )


def _find_unmerged_buckets(hot_postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return non-hub members of buckets that span multiple components, in one ``group`` per hub."""
    members = join_dimension(hot_postings, roots, "node", spread="value")
    members = members.withColumn("root", F.coalesce("root", "node"))
    aggregations = [
        F.max(F.when(F.col("node") == F.col("hub.node"), F.col("root"))).alias(
            "hub_root"
        ),
        (F.min("root") < F.max("root")).alias("divided"),
    ]
    return (
        with_group_totals(members, "value", aggregations, "node", having="divided")
        .filter("node != hub.node")
        .groupBy(F.col("hub.node").alias("group"), "node", "n_shingles", "root")
        .agg(F.expr("bool_or(NOT root <=> hub_root) AS outside"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter pairs by estimated, then exact, Jaccard similarity. Return ``high``/``low`` edges."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        for join_key, other_key, alias in (
            ("one", "other", "a"),
            ("other", "one", "b"),
        ):
            lookup = shingle_sets.select(
                F.col("node").alias(join_key), F.col(column).alias(alias)
            )
            df = join_dimension(
                df, lookup, join_key, "inner", spread=other_key, profile=pairs
            )
        return df

    union_sketch = F.slice(F.sort_array(F.array_union("a", "b")), 1, config.sketch_size)
    sketch_overlap = F.size(
        F.array_intersect(union_sketch, F.array_intersect("a", "b"))
    )
    likely_pairs = join_both_sides(pairs, "sketch").filter(
        sketch_overlap * config.sketch_size
        >= F.size(union_sketch) * config.least_shared
    )

    numerator, denominator = config.ratio
    intersection_size = F.size(F.array_intersect("a", "b")).cast("bigint")
    total_size = F.size("a").cast("bigint") + F.size("b")
    verified_pairs = join_both_sides(
        likely_pairs.select("one", "other"), "shingles"
    ).filter(intersection_size * (numerator + denominator) >= total_size * numerator)
    return verified_pairs.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
