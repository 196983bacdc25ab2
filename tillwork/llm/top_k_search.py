"""Exact top-k inner-product search with MaxScore.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
runs one query block against the inverted index of one shard. For a query, terms whose combined
upper bounds cannot reach the known k-th best score are non-essential. Only the posting lists of
essential terms are traversed; non-essential terms are probed in descending upper-bound order until
a candidate is pruned. The per-shard results are then merged. See Turtle and Flood,
"Query Evaluation: Strategies and Optimizations" (1995).
"""

from __future__ import annotations

import math
from copy import copy
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import from_lists, mark_run_starts
from tillwork.operators.checkpoints import ScratchTables
from tillwork.operators.ranking import get_top_rows_per_key

# Number of candidates per requested result that are fully scored to seed the pruning threshold.
_SEEDS_PER_RESULT = 4

# Queries whose sum of products may exceed this are scored with arbitrary-precision integers.
_MAX_SAFE_SUM = 2.0**61
_MAX_SCORE = 2**63 - 1


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize (``vec_id``, ``embedding``) rows into search vectors using ``floor(scale * x)``.

    Rows are dropped if the vector is null or contains a null or non-finite component. A weight
    that overflows 64 bits raises an error.
    """

    def is_finite(vector: Column) -> Column:
        return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        error_msg = F.format_string(
            "vector %s has a weight that does not fit 64 bits", "vec_id"
        )
        quantized = F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))
        return quantized.when(is_finite(F.col("embedding")), F.raise_error(error_msg))

    return embeddings.filter(is_finite(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", lambda _, dimension: dimension).alias("terms"),
        F.transform("embedding", quantize).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = False,
    shard_size: int = 2**20,
    block_size: int = 2**21,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product, breaking ties by lowest id.

    Both inputs are sparse integer vectors: ``vec_id``, distinct ``terms`` and matching ``weights``
    of any sign. Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, with fewer than
    ``k`` rows per query if there are fewer candidates. Scores are exact; a result whose score
    overflows 64 bits raises an error.

    Each task loads a shard and a block of about ``shard_size`` and ``block_size`` values, counting
    each vector's id and weights. Each input is shuffled once per partition of the other, so set
    these as high as task memory allows.

    Missing terms have weight 0, so vectors may be empty or differ in length. Rows with a null value
    or array element in these columns are dropped, and other columns are ignored. Duplicate
    candidates each get their own rank. Duplicate queries are deduplicated, and different queries
    with the same id share a ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scratch = ScratchTables()
    queries, candidates = (
        scratch.keep(_deduplicate_vectors(df)) for df in (queries, candidates)
    )
    num_blocks = _get_num_partitions(queries, block_size)
    num_shards = _get_num_partitions(candidates, shard_size)
    queries = queries.withColumn("block", _hash_partition_id(num_blocks)).withColumn(
        "shard", _explode_partition_ids(num_shards)
    )
    candidates = candidates.withColumn("shard", _hash_partition_id(num_shards))
    candidates = candidates.withColumn("block", _explode_partition_ids(num_blocks))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    shard_results = (
        queries.groupBy("shard", "block")
        .cogroup(candidates.groupBy("shard", "block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k = get_top_rows_per_key(
        shard_results, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    error_msg = F.format_string("a score of query %s does not fit 64 bits", "query_id")
    score = F.when(F.abs("score") < _MAX_SCORE, F.col("score"))
    score = score.otherwise(F.raise_error(error_msg)).alias("score")
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", score)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate the rest, counting occurrences in ``copies``."""
    vectors = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("terms").cast("array<bigint>"),
        F.col("weights").cast("array<bigint>"),
    )
    has_no_nulls = F.forall(
        F.concat("terms", "weights"), lambda value: value.isNotNull()
    )
    valid_vectors = vectors.dropna().filter(
        has_no_nulls & (F.size("terms") == F.size("weights"))
    )
    return valid_vectors.groupBy(*valid_vectors.columns).agg(
        F.count("*").alias("copies")
    )


def _get_num_partitions(vectors: DataFrame, partition_size: int) -> int:
    (num_values,) = vectors.agg(F.sum(F.size("terms") + 1)).first()
    return math.ceil((num_values or 1) / partition_size)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "terms", "weights"), F.lit(num_partitions)).cast(
        "int"
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    copies = shard["copies"].to_numpy()
    index = MaxScoreIndex(
        shard["terms"].combine_chunks(), shard["weights"].combine_chunks()
    )
    results = [np.empty((3, 0), np.int64)]
    for query_id, terms, weights in zip(
        block["vec_id"].to_numpy(), block["terms"], block["weights"]
    ):
        row_mask = (ids != query_id) | (not skip_own_id)
        rows, scores = index.search(
            terms.values.to_numpy(), weights.values.to_numpy(), k, row_mask
        )
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        hits = np.array([np.full(len(rows), query_id), ids[rows], scores])
        results.append(np.repeat(hits, np.minimum(copies[rows], k), axis=1)[:, :k])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


class MaxScoreIndex:
    """An inverted index over sparse vectors that stores each term's minimum and maximum weight."""

    def __init__(self, terms: pa.ListArray, weights: pa.ListArray) -> None:
        self._size = len(terms)
        terms, rows = from_lists(terms)
        order = np.argsort(terms.to_numpy(), kind="stable")
        terms = terms.to_numpy()[order]
        self._rows = rows[order]
        self._weights = weights.flatten().to_numpy()[order]
        is_run_start = mark_run_starts(terms)
        starts = np.flatnonzero(is_run_start)
        self._terms = terms[starts]
        self._offsets = np.append(starts, len(terms))
        self._postings = (np.cumsum(is_run_start) - 1) * self._size + self._rows
        # A row without the term has weight 0, so the range always includes 0.
        self._lowest = np.minimum(np.minimum.reduceat(self._weights, starts), 0)
        self._highest = np.maximum(np.maximum.reduceat(self._weights, starts), 0)
        self._heaviest = np.abs(self._weights, dtype=float).max(initial=0)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows in ``row_mask`` and their scores, with ties in row order."""
        if np.abs(weights, dtype=float).sum() * self._heaviest > _MAX_SAFE_SUM:
            return self._widened._search(terms, weights.astype(object), k, row_mask)
        return self._search(terms, weights, k, row_mask)

    @cached_property
    def _widened(self) -> MaxScoreIndex:
        """A copy of the index backed by Python integers, which are slow but cannot overflow."""
        widened = copy(self)
        widened._weights, widened._lowest, widened._highest = (
            values.astype(object)
            for values in (self._weights, self._lowest, self._highest)
        )
        return widened

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        list_ids, weights, upper_bounds = self._by_falling_bound(terms, weights)
        # Suffix sums bound the score that the remaining terms can add. Floats avoid overflow, and
        # rounding up keeps the bound conservative.
        max_remaining = np.append(
            np.cumsum(upper_bounds[::-1].astype(float))[::-1], 0
        ) * (1 + 1e-9)

        scores = np.zeros(self._size, self._weights.dtype)
        rows = np.flatnonzero(row_mask)
        split = len(list_ids) // 3
        self._traverse(list_ids[:split], weights[:split], scores)
        threshold = self._first_threshold(
            list_ids[split:], weights[split:], scores, rows, k
        )
        if threshold is None:
            self._traverse(list_ids[split:], weights[split:], scores)
            scores = scores[rows]
        else:
            num_essential = max(
                split, np.count_nonzero(max_remaining[:-1] >= threshold)
            )
            self._traverse(
                list_ids[split:num_essential], weights[split:num_essential], scores
            )
            scores = scores[rows]
            for i in range(num_essential, len(list_ids)):
                competitive = np.flatnonzero(threshold - scores <= max_remaining[i])
                rows = rows[competitive]
                scores = scores[competitive] + weights[i] * self._probe(
                    list_ids[i], rows
                )
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query's posting list ids, weights and upper bounds, by descending bound."""
        list_ids = np.searchsorted(self._terms, terms)
        term_mask = (np.searchsorted(self._terms, terms, "right") > list_ids) & (
            weights != 0
        )
        list_ids = list_ids[term_mask]
        weights = weights[term_mask]
        upper_bounds = np.maximum(
            weights * self._lowest[list_ids], weights * self._highest[list_ids]
        )
        order = np.argsort(-upper_bounds)
        return list_ids[order], weights[order], upper_bounds[order]

    def _first_threshold(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> int | None:
        """Return a lower bound on the k-th best score, or None if there are too few rows to prune.

        The bound comes from fully scoring the rows with the highest partial scores.
        """
        num_seeds = _SEEDS_PER_RESULT * k
        if len(rows) <= num_seeds:
            return None
        seeds = rows[np.argpartition(scores[rows], -num_seeds)[-num_seeds:]]
        seed_scores = scores[seeds] + weights @ self._find(
            list_ids[:, None] * self._size + seeds
        )
        return np.sort(seed_scores)[-k]

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for start, end, weight in zip(
            self._offsets[list_ids], self._offsets[list_ids + 1], weights
        ):
            rows = slice(None) if end - start == self._size else self._rows[start:end]
            scores[rows] += weight * self._weights[start:end]

    def _probe(self, list_id: int, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows`` in one posting list. Dense lists are indexed directly."""
        start, end = self._offsets[list_id : list_id + 2]
        if end - start == self._size:
            return self._weights[start + rows]
        return self._find(list_id * self._size + rows)

    def _find(self, postings: np.ndarray) -> np.ndarray:
        positions = np.minimum(
            np.searchsorted(self._postings, postings), len(self._postings) - 1
        )
        return np.where(
            self._postings[positions] == postings, self._weights[positions], 0
        )
