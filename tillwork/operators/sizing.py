"""DataFrame size estimation and hot key detection."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero

# Hot keys are detected from a small sample of the key column. Sampling affects only partitioning:
# every row is still processed.
PROFILED_SHARE = 0.01
MIN_PROFILED_ROWS = 20
MAX_HOT_KEYS = 1000

# Spark estimates sizes from compressed files and scales them down for projections. In-memory rows
# can easily be ten times larger, so an estimate is trusted only if below a limit by this factor.
_ESTIMATE_SAFETY_FACTOR = 32

# Approximate per-row overhead of a broadcast hash table: the key, two pointers and unused slots.
# For a single id column, this is three times the size of the rows themselves.
_HASH_ENTRY_BYTES = 48

# Target rows per task for high-cardinality aggregations, where nearly every row is its own group.
GROUPED_ROWS_PER_TASK = 400_000

# Profiles are cached by the key column's plan and size. Stale ones may cause skew, never data loss.
_MAX_CACHED_PROFILES = 256
_profile_cache: dict[tuple, list[tuple[int | None, int]]] = {}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(frame: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame automatically."""
    return estimate_size_bytes(frame) <= get_broadcast_threshold(frame.sparkSession)


def is_safely_broadcastable(frame: DataFrame) -> bool:
    """Return whether the DataFrame can be broadcast even if Spark greatly underestimates it."""
    return estimate_size_bytes(
        frame
    ) * _ESTIMATE_SAFETY_FACTOR <= get_broadcast_threshold(frame.sparkSession)


def proves_small(frame: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast a flat DataFrame and it actually fits.

    Runs one job to measure the size if the estimate is inconclusive.
    """
    return is_small(frame) and (
        is_safely_broadcastable(frame) or measured_size_fits_broadcast(frame)
    )


def measured_size_fits_broadcast(frame: DataFrame) -> bool:
    """Run one job to check whether a flat DataFrame's actual size fits the broadcast threshold."""
    rows, size = frame.agg(F.count("*"), or_zero(F.sum(row_bytes(frame)))).first()
    return fits_broadcast(frame.sparkSession, rows, size)


def fits_broadcast(spark: SparkSession, rows: int, size: int) -> bool:
    """Return whether ``size`` bytes plus per-row hash table overhead fit the broadcast limit."""
    return size + rows * _HASH_ENTRY_BYTES <= get_broadcast_threshold(spark)


def row_bytes(frame: DataFrame) -> Column:
    """Estimate a flat row's size in memory: 8 bytes per column, 8 for null flags, plus strings."""
    string_sizes = (
        or_zero(F.octet_length(name))
        for name, dtype in frame.dtypes
        if dtype == "string"
    )
    return sum(string_sizes, F.lit(8 * (len(frame.columns) + 1)))


def repartition_by_row_count(frame: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition by keys of a subsequent aggregation, scaling partitions with the row count.

    AQE sizes partitions by compressed bytes, which would give each task millions of narrow rows.
    """
    tasks = ceil(max_rows / GROUPED_ROWS_PER_TASK)
    if tasks <= 1:
        return frame
    return frame.repartition(
        max(tasks, frame.sparkSession.sparkContext.defaultParallelism), *keys
    )


def find_hot_key_hashes(
    frame: DataFrame, keys: Sequence[str], with_nulls: bool = True
) -> list[int]:
    """Return the ``xxhash64`` of each key that fills at least half an average shuffle partition.

    Runs one job over the key columns, unless the DataFrame is too small for skew to matter or
    its key profile is already cached.
    """
    if is_small(frame):
        return []
    if not with_nulls:
        frame = frame.dropna(subset=list(keys))
    key_counts = _heaviest(frame.select(F.xxhash64(*keys).alias("key")))
    if not key_counts:
        return []
    (_, total), *candidates = key_counts
    threshold = max(
        MIN_PROFILED_ROWS, total / (2 * get_shuffle_partitions(frame.sparkSession))
    )
    return [key for key, count in candidates if count >= threshold]


def _heaviest(hashes: DataFrame) -> list[tuple[int | None, int]]:
    """Return sampled row counts: the total under a null key, then the most frequent keys."""
    cache_key = (hashes.semanticHash(), estimate_size_bytes(hashes), PROFILED_SHARE)
    profile = _profile_cache.get(cache_key)
    if profile is None:
        counts = (
            hashes.sample(PROFILED_SHARE, seed=0)
            .rollup("key")
            .agg(F.count("*").alias("rows"))
        )
        profile = counts.orderBy(F.desc("rows"), F.asc_nulls_first("key")).take(
            1 + MAX_HOT_KEYS
        )
        if len(_profile_cache) >= _MAX_CACHED_PROFILES:
            _profile_cache.clear()
        _profile_cache[cache_key] = profile
    return profile
