"""Change sets: before and after images of the document rows changed by one job or export.

Each change set is appended as one part to both ``doc_header_changes`` and ``doc_line_changes``.
Consumers can therefore list the change sets from the manifest and read only those they have not
yet processed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.diffs import diff_rows, compact_diffs
from tillwork.operators.sizing import is_small
from tillwork.sources.schemas import CHANGE_TABLES, DOCUMENT_KEYS, declared_schema
from tillwork.sources.tables import Tables, read_paths

TablePaths = Mapping[str, list[str]]

# Lazily returns (before, after) DataFrames covering every row of a table that a job may have changed.
EditedRows = Callable[[], tuple[DataFrame, DataFrame]]

HEADER_CHANGES = CHANGE_TABLES["doc_headers"]

# Running this job on a source enables change capture: all later jobs publish their changes.
RECORD_CHANGES_JOB = "record_document_changes"


class ChangeSets:
    """Some or all of the change sets in a source."""

    def __init__(self, tables: Tables, names: Sequence[str] | None = None) -> None:
        if names is None and HEADER_CHANGES not in tables:
            raise ValueError(
                "this source has no change sets; record_document_changes starts them"
            )
        self._tables, self._chosen = tables, names

    @cached_property
    def names(self) -> list[str]:
        """The change set names, oldest first."""
        if self._chosen is not None:
            return list(self._chosen)
        if (parts := self._tables.published(HEADER_CHANGES)) is not None:
            return list(map(_get_change_set_name, parts))
        headers, lines = (
            self._tables[name].select("sequence", "change_set")
            for name in CHANGE_TABLES.values()
        )
        return [name for _, name in sorted(headers.union(lines).distinct().collect())]

    def __len__(self) -> int:
        return len(self.names)

    def __getitem__(self, index: slice) -> ChangeSets:
        return ChangeSets(self._tables, self.names[index])

    def rows(self, table: str) -> DataFrame:
        """Return the uncompacted change records for a document table in these change sets."""
        change_table = CHANGE_TABLES[table]
        selected_names = set(self.names)
        if (parts := self._tables.published(change_table)) is None:
            return self._tables[change_table].filter(
                F.col("change_set").isin(self.names)
            )
        parts = [part for part in parts if _get_change_set_name(part) in selected_names]
        return read_paths(
            self._tables.spark, parts, None if parts else declared_schema(change_table)
        )

    def net(self, table: str) -> DataFrame:
        """Compact the changes to a document table into a single net diff."""
        changes = self.rows(table)
        if len(self) > 1:
            return compact_diffs(changes, DOCUMENT_KEYS[table], "sequence")
        return changes.drop("change_set", "sequence", "job")

    def doc_ids(self) -> DataFrame:
        """Return the distinct IDs of documents with a header or line in these change sets."""
        headers, lines = (self.rows(table).select("doc_id") for table in DOCUMENT_KEYS)
        return headers.union(lines).distinct()

    def not_in(self, tables: Tables, checkpoint_table: str) -> ChangeSets:
        """Return the change sets missing from ``checkpoint_table`` (one small row per processed set)."""
        processed = (
            {name for (name,) in tables[checkpoint_table].collect()}
            if checkpoint_table in tables
            else set()
        )
        return ChangeSets(
            self._tables, [name for name in self.names if name not in processed]
        )

    def added_to(self, tables: Tables, checkpoint_table: str) -> DataFrame:
        """Return the rows of ``checkpoint_table`` with these change sets added as processed."""
        names = F.explode(F.lit(self.names).cast("array<string>")).alias("change_set")
        new_rows = tables.spark.range(1, numPartitions=1).select(names)
        return (
            new_rows.union(tables[checkpoint_table]).coalesce(1)
            if checkpoint_table in tables
            else new_rows
        )


def build_change_set(
    diffs: Mapping[str, DataFrame], name: str, job: str, previous_paths: TablePaths
) -> dict[str, DataFrame]:
    """Build the rows to append to the change tables from the diffs of both document tables."""
    metadata_columns = (
        F.lit(name).alias("change_set"),
        F.lit(len(previous_paths.get(HEADER_CHANGES, [])) + 1)
        .cast("bigint")
        .alias("sequence"),
        F.lit(job).alias("job"),
    )
    return {
        CHANGE_TABLES[table]: diffs[table].select(*metadata_columns, "*")
        for table in CHANGE_TABLES
    }


def diff_releases(
    spark: SparkSession,
    before: TablePaths,
    after: TablePaths,
    edited_rows: Mapping[str, EditedRows] | None = None,
) -> dict[str, DataFrame] | None:
    """Diff the document tables of two releases, or return ``None`` if their paths are identical.

    Shared parts are skipped, so an import scans only its own rows and a repair of landed documents
    only the months it rewrote. If both sides are large and the job provides ``edited_rows``, only
    those rows are compared.
    """

    def read_unshared_parts(
        paths: TablePaths, other_paths: TablePaths, table: str
    ) -> DataFrame:
        other_parts = set(other_paths[table])
        schema = declared_schema(table)
        parts = [part for part in paths[table] if part not in other_parts]
        return read_paths(spark, parts, schema).select(*schema.names)

    def diff_table(table: str, keys: Sequence[str]) -> DataFrame:
        old = read_unshared_parts(before, after, table)
        new = read_unshared_parts(after, before, table)
        use_edited_rows = table in (edited_rows or {}) and not (
            is_small(old) or is_small(new)
        )
        if use_edited_rows:
            old, new = (
                df.select(*declared_schema(table).names) for df in edited_rows[table]()
            )
        return diff_rows(old, new, keys, use_edited_rows)

    if all(before[table] == after[table] for table in DOCUMENT_KEYS):
        return None
    return {table: diff_table(table, keys) for table, keys in DOCUMENT_KEYS.items()}


def _get_change_set_name(part: str) -> str:
    """Return a part's change set name, which is the name of its release directory."""
    return part.split("/")[-2]
