"""Shared Spark helpers for corpus operators: text batching, row keys and skew handling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwork.functions.columns import Names, as_names
from tillwork.llm.arrays import mark_run_starts
from tillwork.operators.checkpoints import ScratchTables
from tillwork.operators.sizing import is_small

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Composite key for joining results back to their documents. Unlike ``doc_id``, these hashes are
# never null, and they distinguish different texts that share an id.
KEY = ("id_key", "text_key")

# Approximate input size that a task processes at a time. Keeps its arrays bounded and in CPU cache.
_CHUNK_BYTES = 512 * 1024

# Number of salt buckets per group: one for each bit of a bigint mask.
_SLICES = 64


def key_columns() -> list[Column]:
    """Return the expressions that compute ``KEY`` from ``doc_id`` and ``text``."""
    return [
        F.xxhash64(F.col("doc_id").cast("bigint")).alias("id_key"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
    ]


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select only ``KEY``, ``doc_id`` and ``text`` to avoid conflicts with other columns."""
    return documents.select(*key_columns(), F.col("doc_id").cast("bigint"), "text")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select ``KEY`` and nest the whole row in a ``document`` struct to avoid name collisions."""
    return documents.select(*key_columns(), F.struct("*").alias("document"))


def hint_hash_join(build_df: DataFrame) -> DataFrame:
    """Hint a narrow DataFrame as the hash join build side to avoid sorting the joined texts."""
    return build_df if is_small(build_df) else build_df.hint("shuffle_hash")


def join_findings(df: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join texts to a narrow DataFrame that has at most one row per ``KEY``."""
    return df.join(hint_hash_join(findings), list(KEY), how)


def join_texts(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace ``KEY``, which must be unique in ``df``, with the matching document's ``text``."""
    texts = select_keyed_text(documents).drop("doc_id")
    return join_findings(texts, df, "inner").dropDuplicates(list(KEY)).drop(*KEY)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk to any number of rows. A ``text`` column is passed as non-null bytes."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    if "text" in df.columns:
        df = df.withColumn("text", _text_as_binary())
    return df.mapInArrow(process_batches, schema)


def describe(
    df: DataFrame, func: Callable[[list[bytes]], Columns], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``func`` computes from it."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def describe_chunk(chunk: pa.RecordBatch) -> Columns:
        return {name: chunk[name] for name in passthrough_cols} | func(
            chunk["text"].to_pylist()
        )

    return map_chunks(
        df,
        describe_chunk,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def make_score_column(func: Callable[[list[bytes]], np.ndarray]) -> Column:
    """Return a column that scores ``text`` with ``func``, usable alongside any other columns."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch({"text": texts}))
        return pa.array(
            np.concatenate([[], *(func(chunk["text"].to_pylist()) for chunk in chunks)])
        )

    return score(_text_as_binary())


def assign_node_ids(df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add a unique ``node`` id that is cheap to shuffle, and materialize the result."""
    return scratch.keep(df.withColumn("node", F.monotonically_increasing_id()))


def with_duplicate_stats(df: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add node ids, plus the row count (``copies``) and lowest id (``first``) per ``digest``."""
    df = assign_node_ids(df, scratch)
    aggs = [F.min("node").alias("first"), F.count("*").alias("copies")]
    return scratch.replace(
        df, with_group_totals(df, "digest", aggs, "node").drop("digest")
    )


def with_group_totals(
    df: DataFrame,
    keys: Names,
    aggs: Sequence[Column],
    spread: Names,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    A window function would send a whole group to one task. Instead, the aggregates are computed
    first and joined back on a key salted by the ``spread`` columns. They are replicated only to the
    salt buckets in which the group has rows, so rare keys cost nothing extra and hot keys need not
    be known in advance. Both join sides come directly from a shuffle, which lets adaptive query
    execution split a skewed bucket further.
    """
    keys = as_names(keys)
    salted = df.withColumn("_slice", F.pmod(F.hash(*as_names(spread)), F.lit(_SLICES)))
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_SLICES - 1)),
        lambda bit: F.bit_get("_slice", bit) == 1,
    )
    group_totals = (
        salted.groupBy(*keys)
        .agg(*aggs, F.bit_or(F.expr("shiftleft(1L, _slice)")).alias("_slice"))
        .where(having)
        .withColumn("_slice", F.explode(used_salts))
    )
    return salted.join(group_totals, [*keys, "_slice"]).drop("_slice")


def build_frequency_filter(
    df: DataFrame, count_col: str, size: Column, limit: int
) -> Column:
    """Build a filter for the top rows by ``count_col`` whose ``size`` sums to at most ``limit``.

    Counts are bucketed on a log scale, four buckets per doubling, so at most 256 sums are collected.
    """
    bucket_expr = F.floor(4 * F.log2(count_col))
    for bucket, total in sorted(
        df.groupBy(bucket_expr).agg(F.sum(size)).collect(), reverse=True
    ):
        limit -= total
        if limit < 0:
            return bucket_expr > bucket
    return F.lit(True)


def _text_as_binary() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    if "text" in batch.schema.names:
        row_sizes = pc.binary_length(batch["text"]).to_numpy()
    else:
        row_sizes = np.full(len(batch), batch.nbytes // max(len(batch), 1))
    chunk_starts = np.flatnonzero(mark_run_starts(np.cumsum(row_sizes) // chunk_bytes))
    for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
        yield batch[start:end]
