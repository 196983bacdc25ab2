"""Materialize intermediate results to storage so that they survive executor loss."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwork.session import temporary_settings
from tillwork.sources.locations import OwnedFolder, get_shared_folder

# Upstream shuffle files are no longer needed once the result is written. By default, Spark keeps
# them on the executors' disks until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchTables:
    """Manage a computation's intermediate tables. Exiting a ``with`` block deletes them all.

    Each table is read back in its DataFrame's session, unless ``read_in`` specifies another.
    """

    def __init__(self, read_in: SparkSession | None = None) -> None:
        self._session = read_in
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def keep(self, frame: DataFrame) -> DataFrame:
        """Write a DataFrame to the shared folder and read it back, truncating its lineage.

        Uses Parquet rather than ``checkpoint()`` so that downstream steps benefit from column
        pruning and are planned with accurate size statistics.
        """
        spark = frame.sparkSession
        folder = OwnedFolder(get_shared_folder(spark), "tillwork-scratch")
        folder.remove_at_exit()
        path = f"{folder.uri}/rows"
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            frame.write.parquet(path, compression="zstd")
        materialized = (self._session or spark).read.schema(frame.schema).parquet(path)
        self._folders[materialized] = folder
        return materialized

    def discard(self, *frames: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`. They must not be read again."""
        for frame in frames:
            self._folders.pop(frame).remove()

    def replace(self, previous: DataFrame, frame: DataFrame) -> DataFrame:
        """Materialize the next iteration's result and delete the one it was computed from."""
        materialized = self.keep(frame)
        self.discard(previous)
        return materialized

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._folders)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in the shared folder until the application exits."""
    return ScratchTables().keep(frame)
