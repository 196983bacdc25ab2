"""Heartbeat sources that advance a stream's time when no new data arrives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.sources.releases import OutDir
from tillwork.streaming.live_table import LiveTable


class BusinessClock:
    """The business time of a live table. Each tick writes a small file that triggers a micro-batch.

    Any session can advance it, even while the stream runs, and a replayed batch sees the same time.
    """

    def __init__(self, spark: SparkSession, table: LiveTable, out_dir: OutDir) -> None:
        self._spark = spark
        self._folder = table.folder(spark, out_dir) / "clock"

    def advance(self, now: datetime) -> None:
        tick_file = self._folder / f"{now:%Y%m%dT%H%M%S%f}.txt"
        if not tick_file.exists():
            tick_file.create_text(now.isoformat(" "))

    def readings(self) -> DataFrame:
        """Stream one row per clock tick, with its timestamp in ``now``."""
        lines = self._spark.readStream.text(f"{self._folder.uri}/*.txt")
        return lines.select(F.col("value").cast("timestamp_ntz").alias("now"))


def batch_time_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that forces a micro-batch on each trigger, with its local time in ``now``."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().select(F.localtimestamp().alias("now"))
