"""Tracking of processed files, so that incremental runs read only new ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tillwork.sources.schemas import declared_schema
from tillwork.sources.tables import Tables, read_paths


class FileCursor:
    """Finds new files in the given tables by comparing them with those in ``checkpoint_table``.

    Files are identified by path, size and modification time, so any added, appended or rewritten
    file counts as new, regardless of the dates in its rows. Rows are returned as stored.
    """

    def __init__(self, tables: Tables, checkpoint_table: str, *names: str) -> None:
        self._tables = tables
        self._record = checkpoint_table
        paths = tables.paths()
        self._parts = {name: paths[name] for name in names if paths.get(name)}
        self.has_started = checkpoint_table in paths
        # List files before reading rows, so a file arriving in between is read twice, not missed.
        file_reader = tables.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        self._files = {
            name: file_reader.load(parts).drop("content")
            for name, parts in self._parts.items()
        }

    def all_rows(self, name: str) -> DataFrame:
        if name not in self._parts:
            return self._tables.stored(name)
        return read_paths(self._tables.spark, self._parts[name], declared_schema(name))

    def new_rows(self, name: str) -> DataFrame:
        if name not in self._parts or not self.has_started:
            return self.all_rows(name)
        new_files = self._files[name].subtract(self._tables[self._record]).collect()
        return read_paths(
            self._tables.spark, [file.path for file in new_files], declared_schema(name)
        )

    def advanced(self) -> dict[str, DataFrame]:
        """Return the updated checkpoint table to publish with the output. Empty for DataFrame sources."""
        return (
            {self._record: reduce(DataFrame.union, self._files.values())}
            if self._files
            else {}
        )
