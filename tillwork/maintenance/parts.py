"""Rewrite only the partitions of a document table that are affected by a change.

A landed table has one partition per state and month, and each import adds another. Repairing
recent documents therefore rewrites a month or two and leaves the files for all other periods
untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import (
    join_clustered_selection,
    join_selection,
    anti_join_keys,
)
from tillwork.sources.change_sets import RECORD_CHANGES_JOB
from tillwork.sources.layout import partition_columns_from_path
from tillwork.sources.locations import Location
from tillwork.sources.releases import Release
from tillwork.sources.schemas import DOCUMENT_KEYS
from tillwork.sources.tables import Tables, read_paths

_FILE_COLUMN = "_file"


def find_rows(
    tables: Tables, table_name: str, ids: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Read and materialize ``required_columns`` of the stored rows for the given document IDs.

    The result is meant to be reused by :func:`edit_rows`, so it includes each row's file path if
    the table is partitioned, and all columns if the source has change capture enabled.
    """
    rows = tables.stored(table_name)
    columns = rows.columns if RECORD_CHANGES_JOB in tables.jobs else required_columns
    if _is_partitioned(tables, table_name):
        rows = _scan_with_file_path(tables, tables.paths()[table_name], rows.schema)
        columns = [*columns, F.col("_metadata.file_path").alias(_FILE_COLUMN)]
    return materialize(
        _filter_by_ids(
            rows.select(*columns), ids, ["doc_id"], DOCUMENT_KEYS[table_name]
        )
    )


def edit_rows(
    tables: Tables,
    release: Release,
    table_name: str,
    ids: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str] = ("doc_id",),
    found: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to the result of :func:`get_rows_to_rewrite`.

    The transform must process each row independently and modify only rows matching ``ids``. With
    change capture enabled, the release also applies it to just the matching rows, which avoids
    diffing the old and new partitions.
    """
    rows = get_rows_to_rewrite(tables, release, table_name, ids, columns, found)

    def get_before_and_after() -> tuple[DataFrame, DataFrame]:
        before = found
        if before is None:
            before = materialize(
                _filter_by_ids(rows, ids, columns, DOCUMENT_KEYS[table_name])
            )
        return before, transform(before)

    release.edited[table_name] = get_before_and_after
    return transform(rows)


def get_rows_to_rewrite(
    tables: Tables,
    release: Release,
    table_name: str,
    ids: DataFrame,
    columns: Sequence[str] = ("doc_id",),
    found: DataFrame | None = None,
) -> DataFrame:
    """Return all stored rows of the partitions that contain any of ``ids`` in any of ``columns``.

    The release's next write to this table overwrites only those partitions. Rows of a landed table
    include their destination and month, which are used to partition them on write. Pass the result
    of :func:`find_rows` as ``found`` to avoid scanning the table for the IDs again.
    """
    stored, partitions = tables.stored(table_name), tables.paths().get(table_name, [])
    if not _is_partitioned(tables, table_name):
        return stored
    scan = _scan_with_file_path(tables, partitions, stored.schema)
    if found is None:
        folders = {
            folder
            for column in columns
            for folder in _find_folders_with_ids(scan, column, ids)
        }
    else:
        folders = _collect_folders(found)
    affected = {
        path
        for folder in folders
        for path in _find_partitions_for_folder(folder, partitions)
    }

    release.replace_only(table_name, affected)
    partitions = [path for path in partitions if path in affected]
    if not tables.is_landed(table_name):
        return read_paths(tables.spark, partitions, stored.schema)
    rows = (
        _scan_with_file_path(tables, partitions, stored.schema)
        if partitions
        else scan.filter(F.lit(False))
    )
    return rows.withColumns(partition_columns_from_path(F.col("_metadata.file_path")))


def _is_partitioned(tables: Tables, table_name: str) -> bool:
    return len(tables.paths().get(table_name, [])) > 1 or tables.is_landed(table_name)


def _scan_with_file_path(
    tables: Tables, partitions: list[str], schema: StructType
) -> DataFrame:
    """Read the partitions in a single scan so that ``_metadata.file_path`` is available."""
    return (
        tables.spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*partitions)
    )


def _filter_by_ids(
    rows: DataFrame, ids: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return rows matching ``ids`` in any of ``columns``, once each even if several match."""
    column, *other_columns = columns
    matched = join_clustered_selection(
        rows, ids.toDF(column), column, "left_semi", spread=keys
    )
    if not other_columns:
        return matched
    return matched.unionByName(
        anti_join_keys(_filter_by_ids(rows, ids, other_columns, keys), ids.toDF(column))
    )


def _find_folders_with_ids(scan: DataFrame, column: str, ids: DataFrame) -> list[str]:
    """Return the folders whose files contain any of ``ids``. Reads only ``column``."""
    id_paths = scan.select(column, F.col("_metadata.file_path").alias(_FILE_COLUMN))
    matched = join_selection(
        id_paths, ids.toDF(column), column, "left_semi", spread=_FILE_COLUMN
    )
    return _collect_folders(matched)


def _collect_folders(found: DataFrame) -> list[str]:
    files = found.select(_FILE_COLUMN).distinct()
    folders = files.select(
        F.regexp_replace(_FILE_COLUMN, "/[^/]*$", "").alias("uri")
    ).distinct()
    return [
        Location(found.sparkSession, unquote(row.uri)).uri for row in folders.collect()
    ]


def _find_partitions_for_folder(folder: str, partitions: list[str]) -> list[str]:
    """Return the partition at or above ``folder``, or else the individual files directly in it."""
    matches = [path for path in partitions if f"{folder}/".startswith(f"{path}/")]
    matches = matches or [path for path in partitions if dirname(path) == folder]
    if not matches:
        raise RuntimeError(
            f"rows were read from {folder}, which belongs to no part of the table"
        )
    return matches
