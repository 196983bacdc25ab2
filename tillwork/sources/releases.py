"""Atomic publishing of multiple tables.

A job writes Parquet to its own folder, then commits a small manifest listing the new files.
Readers use the latest manifest, so they never see partial writes, an interrupted job leaves the
tables unchanged, and no input is ever overwritten.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from hashlib import sha256
from itertools import chain
from posixpath import dirname

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.diffs import row_digest
from tillwork.sources.change_sets import (
    HEADER_CHANGES,
    RECORD_CHANGES_JOB,
    EditedRows,
    build_change_set,
    diff_releases,
)
from tillwork.sources.layout import (
    PARTITION_COLUMNS,
    SECTION_COLUMN,
    is_landed,
    list_month_partitions,
    list_section_partitions,
)
from tillwork.sources.locations import Location, OwnedFolder, resolve_output_folder
from tillwork.sources.manifests import Manifest, read_manifest, write_manifest
from tillwork.sources.schemas import SCHEMAS
from tillwork.sources.tables import Tables, read_paths

logger = logging.getLogger(__name__)

OutDir = str | os.PathLike | None

_CONCURRENT_WRITES = 6


class Release:
    """The staged table writes of one run, to be committed together."""

    def __init__(
        self, spark: SparkSession, files: OwnedFolder, previous: Manifest
    ) -> None:
        self._spark = spark
        self._files = files
        self.name = files.name
        self.folder = dirname(files.uri)
        self.inherited = dict(previous.tables)
        self.jobs = previous.jobs
        self.replaced: dict[str, list[str]] = {}
        self.edited: dict[str, EditedRows] = {}
        self._outdated: dict[str, set[str]] = {}
        self._appended: dict[str, list[str]] = {}
        self._sections: dict[str, str] = {}

    def paths(self) -> dict[str, list[str]]:
        """Return each table's data paths, including the writes staged in this release."""
        paths = self.inherited | self.replaced
        return paths | {
            name: paths.get(name, []) + added for name, added in self._appended.items()
        }

    def previous(self, name: str) -> DataFrame | None:
        """Read a table as it was before this release, or return ``None`` if it did not exist."""
        return (
            read_paths(self._spark, self.inherited[name])
            if name in self.inherited
            else None
        )

    def keep_previous(self, name: str) -> None:
        """Roll back a table's staged overwrite, unless it has no previous version."""
        if name in self.inherited:
            del self.replaced[name]

    def claim(self, name: str) -> str:
        """Register and return an output path for a non-Parquet artifact, such as a model."""
        path = f"{self._files.uri}/{name}"
        self.replaced[name] = [path]
        return path

    def workspace(self) -> str:
        """Return a staging folder for sub-jobs, hidden until this release lists their files."""
        return f"{self._files.uri}/steps"

    def replace_only(self, name: str, paths: set[str]) -> None:
        """Limit the next overwrite of a table to these paths, preserving the others.

        For a landed table, the written rows must include ``PARTITION_COLUMNS``.
        """
        self._outdated[name] = paths

    def divide(self, name: str, section: str) -> None:
        """Partition subsequent writes to a table by the SQL expression ``section``."""
        self._sections[name] = section

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read the written rows back to avoid recomputation downstream."""
        path = f"{self._files.uri}/{name}.parquet"
        old_paths = self.inherited[name] if name in self._outdated else []
        by_month = any(map(is_landed, old_paths))
        new_paths = self._save(
            name, rows, path, PARTITION_COLUMNS if by_month else partition_by
        )
        if by_month:
            new_paths = list_month_partitions(Location(self._spark, path))
        if old_paths:
            path_groups = (
                new_paths if p in self._outdated[name] else [p] for p in old_paths
            )
            new_paths = list(
                dict.fromkeys(chain(*path_groups, new_paths if by_month else []))
            )
        self.replaced[name] = new_paths
        return self._spark.read.schema(rows.schema).parquet(path)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table without rewriting its existing files."""
        self._appended[name] = self._save(
            name, rows, f"{self._files.uri}/{name}-added.parquet"
        )

    def write_all(
        self,
        replace: Mapping[str, DataFrame],
        append: Mapping[str, DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read back the overwritten ones."""

        def submit(func, *args):
            return pool.submit(inheritable_thread_target(self._spark)(func), *args)

        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            write_futures = {
                name: submit(self.write, name, df, partition_by)
                for name, df in replace.items()
            }
            append_futures = [
                submit(self.append, name, df) for name, df in (append or {}).items()
            ]
        for future in append_futures:
            future.result()
        return {name: future.result() for name, future in write_futures.items()}

    def _save(
        self, name: str, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> list[str]:
        if name not in self._sections:
            rows.write.parquet(path, partitionBy=list(partition_by) or None)
            return [path]
        output_df = rows.withColumn(SECTION_COLUMN, F.expr(self._sections[name]))
        output_df.hint("rebalance", SECTION_COLUMN).write.parquet(
            path, partitionBy=SECTION_COLUMN
        )
        return list_section_partitions(Location(self._spark, path))


@contextmanager
def publish(
    spark: SparkSession, out_dir: OutDir, batch_id: int | None = None
) -> Iterator[Release]:
    """Yield a release and commit it on success. Other tables in the folder are preserved.

    A folder supports one writer at a time: if another run commits first, this commit fails.
    """
    folder = resolve_output_folder(spark, out_dir)
    previous = read_manifest(folder)
    release_folder = OwnedFolder(folder, f"release-{previous.number + 1:08d}")
    release = Release(spark, release_folder, previous)
    try:
        yield release
    except Exception:
        release_folder.remove()
        raise
    write_manifest(
        folder, Manifest(previous.number + 1, release.paths(), batch_id, release.jobs)
    )
    logger.info("published release %d of %s", previous.number + 1, folder.uri)


@contextmanager
def next_snapshot(
    tables: Tables, out_dir: OutDir, job: str, *given: DataFrame | str | None
) -> Iterator[Release]:
    """Publish a complete snapshot of the tables, which the next job can use as its source.

    Unchanged tables are not copied: the manifest references their existing files. Only those
    passed as DataFrames, which have no files, are written out.

    A ``job`` never overwrites changes made by another job, or by itself with different ``given``
    inputs. It fails if the output folder has such changes and the source does not, or if it
    updates in place and the tables have been modified since it opened them.

    If the source has change data capture enabled, the document changes are published as well.
    """
    run_name = _build_run_name(job, given)
    with publish(tables.spark, out_dir) as release:
        if conflicting_jobs := release.jobs - tables.jobs - {run_name}:
            raise FileExistsError(
                f"{job} would undo the changes by {', '.join(sorted(conflicting_jobs))} in {out_dir};"
                " take that folder as the source, or publish to another"
            )
        release.jobs = tables.jobs | {run_name}
        paths = tables.paths()
        if tables.lie_in(out_dir):
            stale_tables = [
                name
                for name in SCHEMAS.keys() & release.inherited
                if release.inherited[name] != paths.get(name)
            ]
            if stale_tables:
                raise FileExistsError(
                    f"another run has changed {', '.join(sorted(stale_tables))} in the meantime"
                )
        release.inherited.update(paths)
        yield release
        release.write_all(
            {
                name: df
                for name, df in tables.frames.items()
                if name not in release.replaced
            }
        )
        # A composite job already includes the change sets of its sub-jobs.
        if (
            RECORD_CHANGES_JOB in tables.jobs
            and paths[HEADER_CHANGES] == release.paths()[HEADER_CHANGES]
        ):
            if diffs := diff_releases(
                tables.spark, paths, release.paths(), release.edited
            ):
                release.write_all({}, build_change_set(diffs, release.name, job, paths))


def publish_table(name: str, rows: DataFrame, out_dir: OutDir) -> DataFrame:
    """Publish one table and read it back."""
    with publish(rows.sparkSession, out_dir) as release:
        return release.write(name, rows)


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: OutDir
) -> dict[str, DataFrame]:
    """Publish independent tables atomically and read them back."""
    with publish(spark, out_dir) as release:
        return release.write_all(tables)


def _build_run_name(job: str, given: Sequence[DataFrame | str | None]) -> str:
    """Return the job name, suffixed with a hash of the ``given`` inputs if there are any."""

    def checksum(rows: DataFrame) -> object:
        digests = rows.select(row_digest(rows).cast("decimal(38,0)").alias("digest"))
        return digests.agg(F.sum("digest")).first()[0]

    fingerprints = [
        str(checksum(arg) if isinstance(arg, DataFrame) else arg)
        for arg in given
        if arg
    ]
    return (
        f"{job} ({sha256(' '.join(fingerprints).encode()).hexdigest()[:16]})"
        if fingerprints
        else job
    )
