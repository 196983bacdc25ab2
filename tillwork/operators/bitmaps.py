"""Bitmap filtering for id sets that are too large to broadcast as rows.

Sequential ids are dense, so one bit per possible id takes far less memory than a hash table of the
selected ids. Unlike a Bloom filter, the bitmaps are exact.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwork.operators.sizing import fits_broadcast

# Each bitmap covers a bucket of 1,024 consecutive ids in 64-bit words. Its row has five words of
# overhead: the null flags, the bucket number, and the array's offset, length and null flags.
_STRETCH_BITS, _WORD_BITS = 10, 6
_WORDS = 1 << (_STRETCH_BITS - _WORD_BITS)
_BITMAP_BYTES = 8 * (_WORDS + 5)


def filter_by_bitmaps(
    facts: DataFrame, ids: DataFrame, key: str, how: Literal["left_semi", "left_anti"]
) -> DataFrame | None:
    """Semi- or anti-join ``facts`` to ``ids`` without shuffling ``facts``. ``ids`` is read twice.

    Returns ``None`` if the keys are not integers, or are so sparse that even their bitmaps would be
    too large to broadcast.
    """
    if not all(
        isinstance(df.schema[key].dataType, IntegralType) for df in (facts, ids)
    ):
        return None
    key_value = F.col(key).cast("bigint")
    bucket, word_index, bit_offset = _bit_position(key_value)

    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    words = F.array(
        *(
            F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
            for i in range(_WORDS)
        )
    )
    bitmaps = (
        ids.dropna(subset=key)
        .groupBy(bucket.alias("_stretch"))
        .agg(words.alias("_words"))
    )
    bucket_count = bitmaps.count()
    if not fits_broadcast(
        facts.sparkSession, bucket_count, bucket_count * _BITMAP_BYTES
    ):
        return None
    if how == "left_anti":
        return facts.join(F.broadcast(bitmaps), _is_bit_set(key_value), how)
    # Spark pushes a filter down through computed columns to the scans, but not a semi join.
    has_match = (
        F.broadcast(bitmaps).filter(_is_bit_set(F.col("_number").outer())).exists()
    )
    return facts.withColumn("_number", key_value).filter(has_match).drop("_number")


def _bit_position(key_value: Column) -> tuple[Column, Column, Column]:
    """Return an id's bucket, its word index in that bucket, and its bit offset in that word."""
    word_index = F.pmod(F.shiftright(key_value, _WORD_BITS), _WORDS).cast("int")
    bit_offset = F.pmod(key_value, 1 << _WORD_BITS).cast("int")
    return F.shiftright(key_value, _STRETCH_BITS), word_index, bit_offset


def _is_bit_set(key_value: Column) -> Column:
    bucket, word_index, bit_offset = _bit_position(key_value)
    return (bucket == F.col("_stretch")) & (
        F.bit_get(F.get("_words", word_index), bit_offset) == 1
    )
