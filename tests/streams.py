"""Test helpers for running streaming jobs in the background and simulating crashes."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tillwork.streaming.live_table import LiveTable


@contextmanager
def running(
    spark, job, source: str, out: str, **options: object
) -> Iterator[Callable[[], None]]:
    """Run a streaming job in a background thread until the block exits.

    Yields a function that blocks until all available input has been processed.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, source, out, interval="100 milliseconds", **options
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        try:
            yield spark.streams.active[0].processAllAvailable
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()


@contextmanager
def crashing_after_publishing() -> Iterator[None]:
    """Fail the stream after its first micro-batch is published but before it is committed."""
    original_upsert = LiveTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise OSError("crash")

    with (
        patch.object(LiveTable, "upsert", upsert_and_crash),
        pytest.raises(StreamingQueryException, match="crash"),
    ):
        yield
