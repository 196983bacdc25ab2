"""Change data capture (CDC): detect row-level document changes and apply them to other tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import to_quantity
from tillwork.maintenance.datasets import with_partition_columns
from tillwork.maintenance.parts import get_rows_to_rewrite
from tillwork.operators.checkpoints import materialize
from tillwork.operators.diffs import apply_diff, diff_rows
from tillwork.operators.joins import join_clustered_selection, shuffle_if_large
from tillwork.operators.updates import update_rows
from tillwork.sources.change_sets import (
    RECORD_CHANGES_JOB,
    ChangeSets,
    build_change_set,
)
from tillwork.sources.layout import PARTITION_COLUMNS, partition_columns_from_path
from tillwork.sources.releases import OutDir, Release, next_snapshot, publish
from tillwork.sources.schemas import CHANGE_TABLES, DOCUMENT_KEYS, QUARANTINE_TABLE
from tillwork.sources.tables import Source, Tables, normalize_letter_codes, open_tables

APPLIED_CHANGE_SETS_TABLE = "applied_change_sets"


def diff_document_snapshots(
    spark: SparkSession, source: Source, previous: Source, out_dir: OutDir = None
) -> DataFrame:
    """Diff two full document exports into a change set of inserts, updates and deletes.

    Rows are compared as stored, on every column, regardless of ``changed_at``. The change set holds
    the full old and new rows and is appended to those in ``out_dir``. Returns one row per changed
    header or line, with the header's freight or the line's quantity before and after.
    """
    old_tables = open_tables(spark, previous)
    new_tables = open_tables(spark, source)
    diffs = {
        table: diff_rows(old_tables.stored(table), new_tables.stored(table), keys)
        for table, keys in DOCUMENT_KEYS.items()
    }
    with publish(spark, out_dir) as release:
        if RECORD_CHANGES_JOB in release.jobs:
            raise ValueError(
                f"{out_dir} records the changes of its own jobs; publish to another"
            )
        change_set = build_change_set(
            diffs, release.name, "diff_document_snapshots", release.inherited
        )
        release.write_all({}, change_set)
    published = ChangeSets(Tables(spark, release.folder), [release.name])

    def select_changes(
        table: str, value_col: str, line_no: Column, product_id: Column
    ) -> DataFrame:
        return published.rows(table).select(
            F.lit(table).alias("table_name"),
            "doc_id",
            line_no.alias("line_no"),
            "action",
            product_id.alias("product_id"),
            *(
                to_quantity(f"{side}.{value_col}").alias(f"{side}_value")
                for side in ("old", "new")
            ),
        )

    line_changes = select_changes(
        "doc_lines", "quantity", F.col("line_no"), F.coalesce("new", "old").product_id
    )
    return select_changes("doc_headers", "freight", F.lit(None), F.lit(None)).union(
        line_changes
    )


def record_document_changes(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Enable change capture, so that every later job also publishes its document changes.

    This includes each step of the nightly run, and costs each job a diff of the parts it rewrote.
    Returns the inserted, updated and deleted row counts for each change set recorded so far.
    """
    tables = open_tables(spark, source)
    tables.check(*DOCUMENT_KEYS)
    with next_snapshot(tables, out_dir, RECORD_CHANGES_JOB) as release:
        release.replaced |= {
            name: tables.published(name) or [] for name in CHANGE_TABLES.values()
        }
    return _count_rows(ChangeSets(Tables(spark, release.folder)))


def apply_change_sets(
    spark: SparkSession, source: Source, changes: Source, out_dir: OutDir = None
) -> DataFrame:
    """Apply pending change sets, including deletes, to the document tables.

    Applied change sets are tracked in ``applied_change_sets``, so a rerun applies only new ones.
    For landed tables, only the affected month partitions are rewritten. Lines move with their
    header: they are quarantined if it is deleted and restored when it arrives. Returns row counts
    by action for each change set.
    """
    tables = open_tables(spark, source)
    pending = ChangeSets(open_tables(spark, changes)).not_in(
        tables, APPLIED_CHANGE_SETS_TABLE
    )
    with next_snapshot(tables, out_dir, "apply_change_sets", *pending.names) as release:
        if pending:
            applied = {
                APPLIED_CHANGE_SETS_TABLE: pending.added_to(
                    tables, APPLIED_CHANGE_SETS_TABLE
                )
            }
            release.write_all(
                _build_changed_partitions(tables, release, pending) | applied
            )
    return _count_rows(pending)


def _build_changed_partitions(
    tables: Tables, release: Release, pending: ChangeSets
) -> dict[str, DataFrame]:
    """Build the new contents of the document partitions affected by the pending change sets."""
    doc_ids = materialize(pending.doc_ids())
    diffs = {table: materialize(pending.net(table)) for table in DOCUMENT_KEYS}
    headers, lines = (
        get_rows_to_rewrite(tables, release, table, doc_ids) for table in DOCUMENT_KEYS
    )
    headers = apply_diff(headers, diffs["doc_headers"], DOCUMENT_KEYS["doc_headers"])
    if not tables.is_landed("doc_headers"):
        lines = apply_diff(lines, diffs["doc_lines"], DOCUMENT_KEYS["doc_lines"])
        return {"doc_headers": headers, "doc_lines": lines}

    if not tables.is_landed("doc_lines"):
        lines = lines.withColumns(partition_columns_from_path(F.lit("")))
    lines = lines.unionByName(tables.stored(QUARANTINE_TABLE), allowMissingColumns=True)
    lines = apply_diff(lines, diffs["doc_lines"], DOCUMENT_KEYS["doc_lines"])
    headers = with_partition_columns(normalize_letter_codes("doc_headers", headers))
    doc_partitions = join_clustered_selection(
        headers.select("doc_id", *PARTITION_COLUMNS), doc_ids, "doc_id", spread="doc_id"
    )
    doc_partitions = materialize(doc_ids.join(doc_partitions, "doc_id", "left"))
    partition_updates = {name: F.col(f"change.{name}") for name in PARTITION_COLUMNS}
    lines = normalize_letter_codes("doc_lines", lines)
    lines = update_rows(
        lines,
        shuffle_if_large(doc_partitions),
        "doc_id",
        partition_updates,
        spread="line_no",
    )

    has_header = F.col("destination").isNotNull()
    partitioned = {"doc_headers": headers, "doc_lines": lines.filter(has_header)}
    return {
        table: (
            df.hint("rebalance", *PARTITION_COLUMNS)
            if tables.is_landed(table)
            else df.drop(*PARTITION_COLUMNS)
        )
        for table, df in partitioned.items()
    } | {QUARANTINE_TABLE: lines.filter(~has_header).drop(*PARTITION_COLUMNS)}


def _count_rows(change_sets: ChangeSets) -> DataFrame:
    headers, lines = (
        change_sets.rows(table).select(
            "sequence", "job", F.lit(table).alias("table_name"), "action"
        )
        for table in DOCUMENT_KEYS
    )
    return (
        headers.union(lines)
        .groupBy(*headers.columns)
        .agg(F.count("*").alias("row_count"))
    )
