"""A common interface for reading input tables from any supported source."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwork.functions.text import normalize_text
from tillwork.scope import Period
from tillwork.sources.layout import is_landed, partition_may_match
from tillwork.sources.locations import Location
from tillwork.sources.manifests import Manifest, manifest_pattern, read_manifest
from tillwork.sources.schemas import (
    LETTER_CODE_COLUMNS,
    SCHEMAS,
    check_schema,
    declared_schema,
)


class Tables:
    """A consistent snapshot of the tables.

    The source is a folder with a ``<table>.parquet`` file or folder per table, a folder that a job
    has published to, or DataFrames by table name (from a catalog or a JDBC read, for instance).
    """

    def __init__(
        self, spark: SparkSession, source: str | os.PathLike | Mapping[str, DataFrame]
    ) -> None:
        self.spark = spark
        self.frames = dict(source) if isinstance(source, Mapping) else {}
        self._folder = None if isinstance(source, Mapping) else Location(spark, source)
        manifest = read_manifest(self._folder) if self._folder else Manifest()
        self._published = manifest.tables
        self.jobs = manifest.jobs
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table for reporting, with only declared columns and normalized letter codes."""
        if name not in SCHEMAS:
            return self._read(name, schema=None)
        if name not in self._opened:
            df = self._read(name, declared_schema(name))
            extra_columns = set(df.columns) - set(declared_schema(name).names)
            self._opened[name] = normalize_letter_codes(name, df.drop(*extra_columns))
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return name in self.frames or name in self.paths()

    def reopened(self) -> Tables:
        """Return a fresh snapshot that includes files added since this one was opened."""
        return Tables(self.spark, self._folder.uri) if self._folder else self

    def published(self, name: str) -> list[str] | None:
        """Return a table's data paths in arrival order, or ``None`` if it is not published."""
        return self._published.get(name)

    def is_landed(self, name: str) -> bool:
        """Return whether a document table is partitioned by destination and month."""
        return any(map(is_landed, self._published.get(name, [])))

    def covering(self, name: str, period: Period, live_only: bool) -> DataFrame:
        """Read a table, pruning landed partitions before file listing. Rows are not filtered."""
        paths = self._published.get(name, [])
        matching_paths = [
            path for path in paths if partition_may_match(path, period, live_only)
        ]
        if matching_paths == paths:
            return self[name]
        return normalize_letter_codes(
            name, read_paths(self.spark, matching_paths, declared_schema(name))
        )

    def stored(self, name: str) -> DataFrame:
        """Validate a table's schema and return the raw table, for jobs that rewrite it."""
        df = self._read(name, schema=None)
        check_schema(name, df.schema)
        return df

    def check(self, *names: str) -> None:
        """Raise :class:`SchemaError` unless these tables have their declared columns."""
        for name in names:
            self.stored(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's folder as a file stream, with normalized letter codes."""
        if self._folder is None:
            return self[name]
        if name in self._published:
            raise ValueError(
                f"{name} is a published snapshot; stream from the folder where files arrive,"
                " or follow the changes that record_document_changes has the jobs publish"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can be either a single file or a folder.
        return normalize_letter_codes(
            name, reader.parquet(f"{self._folder.uri}/{{{name}.parquet}}")
        )

    def stream_releases(
        self, name: str, releases_per_batch: int | None = None
    ) -> DataFrame:
        """Stream one row per release, with the table's number of data paths in ``parts``.

        The stream reads manifests, so it sees a job's files only after all of them are committed.
        """
        reader = self.spark.readStream.schema(f"tables struct<{name}: array<string>>")
        if releases_per_batch:
            reader = reader.option("maxFilesPerTrigger", releases_per_batch)
        manifests = reader.json(manifest_pattern(self._folder), multiLine=True)
        return manifests.selectExpr(f"array_size(tables.{name}) AS parts")

    def is_arriving(self, name: str) -> bool:
        """Return whether a table is a plain folder that :meth:`stream` can use as a file source."""
        return self._folder is not None and name not in self._published

    def lie_in(self, folder: str | os.PathLike | None) -> bool:
        """Return whether these tables were opened from ``folder``."""
        if self._folder is None or folder is None:
            return False
        return Location(self.spark, folder).uri == self._folder.uri

    def paths(self) -> dict[str, list[str]]:
        """Return each table's data paths. Tables passed as DataFrames are omitted."""
        if self._folder is None:
            return {}
        listed_paths = {
            entry.removesuffix(".parquet"): [f"{self._folder.uri}/{entry}"]
            for entry in self._folder.names()
            if entry.endswith(".parquet")
        }
        return listed_paths | self._published

    def _read(self, name: str, schema: StructType | None) -> DataFrame:
        if self._folder is None:
            if name not in self.frames:
                raise KeyError(
                    f"this job needs the table {name}; given: {', '.join(self.frames)}"
                )
            return self.frames[name]
        paths = self._published.get(name, [f"{self._folder.uri}/{name}.parquet"])
        return read_paths(self.spark, paths, schema if paths else declared_schema(name))


Source = str | os.PathLike | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a source's tables. Pass the result to other jobs to share the same snapshot."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def normalize_letter_codes(name: str, df: DataFrame) -> DataFrame:
    """Uppercase the table's top-level letter code columns and trim trailing spaces."""
    code_columns = LETTER_CODE_COLUMNS.get(name)
    return (
        df.withColumns({c: normalize_text(c) for c in code_columns})
        if code_columns
        else df
    )


def read_paths(
    spark: SparkSession, paths: list[str], schema: StructType | None = None
) -> DataFrame:
    """Read and union Parquet paths. The first may be partitioned and sets the default schema."""
    if not paths:
        return spark.range(0).to(schema)
    first, *others = paths
    df = (spark.read.schema(schema) if schema else spark.read).parquet(first)
    return (
        df.unionByName(spark.read.schema(df.schema).parquet(*others)) if others else df
    )
