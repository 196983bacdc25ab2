"""Path utilities for any Hadoop-compatible file system configured on the cluster."""

from __future__ import annotations

import os
import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self._spark = spark
        unqualified = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
        self._file_system = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(unqualified)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self.uri}/{child}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """The sorted names in this folder; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(
                f"{self.uri} was written by another run in the meantime"
            )


class OwnedFolder(Location):
    """A uniquely named folder created by this run. Only these folders are ever deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Without the setting, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwork-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | os.PathLike | None
) -> Location:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    if out_dir is not None:
        return Location(spark, out_dir)
    return get_shared_folder(spark) / f"tillwork-output-{uuid4().hex}"
