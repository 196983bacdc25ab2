"""Sending small tables down the code paths that large ones take."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tillwork.operators import sizing

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Nothing is small enough to broadcast, and a key is hot as soon as it is frequent."""
    threshold = spark.conf.get(BROADCAST_THRESHOLD)
    spark.conf.set(BROADCAST_THRESHOLD, -1)
    try:
        with patch.multiple(sizing, PROFILED_SHARE=1.0, MIN_PROFILED_ROWS=2):
            yield
    finally:
        spark.conf.set(BROADCAST_THRESHOLD, threshold)
