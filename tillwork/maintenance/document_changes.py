"""Incrementally update the stored documents from change sets, without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import first_label, or_zero
from tillwork.functions.money import sum_amount
from tillwork.maintenance.datasets import with_partition_columns
from tillwork.maintenance.parts import get_rows_to_rewrite
from tillwork.model.documents import LINE_KEY, is_live
from tillwork.operators.checkpoints import materialize
from tillwork.operators.diffs import diff_rows
from tillwork.operators.joins import (
    join_clustered_selection,
    join_selection,
    join_dimension,
)
from tillwork.operators.ranking import get_first_per_key
from tillwork.sources.layout import PARTITION_COLUMNS
from tillwork.sources.releases import OutDir, Release, next_snapshot
from tillwork.sources.schemas import DOCUMENT_KEYS, QUARANTINE_TABLE, declared_schema
from tillwork.sources.tables import (
    Source,
    Tables,
    normalize_letter_codes,
    open_tables,
    read_paths,
)


def apply_document_changes(
    spark: SparkSession, source: Source, changes: Source, out_dir: OutDir = None
) -> DataFrame:
    """Upsert whole documents and move cancelled ones to the archive.

    ``changes`` contains the ``doc_headers`` and all ``doc_lines`` of the changed documents. Lines
    with no header in ``changes`` are ignored, and headers are deduplicated by latest ``changed_at``.
    For landed tables, only the affected month partitions are rewritten. If the change set is
    already stored, no table is modified. Returns every document read back from the output, with the
    ``action`` taken on it.
    """
    tables = open_tables(spark, source)
    changes = open_tables(spark, changes)
    headers = get_first_per_key(
        changes.stored("doc_headers"), ["doc_id"], [F.desc("changed_at")]
    )
    headers = materialize(with_partition_columns(headers))
    lines = changes.stored("doc_lines").dropDuplicates(list(LINE_KEY))
    lines = join_dimension(
        lines,
        headers.select("doc_id", *PARTITION_COLUMNS),
        "doc_id",
        "inner",
        spread="line_no",
    )
    doc_ids = headers.select("doc_id")
    incoming = {"doc_headers": headers, "doc_lines": materialize(lines)}
    incoming = {
        table: normalize_letter_codes(table, df) for table, df in incoming.items()
    }

    with next_snapshot(
        tables, out_dir, "apply_document_changes", *incoming.values()
    ) as release:
        actions = _classify_actions(tables, headers)
        if all(
            _matches_stored_rows(tables, table, df, doc_ids)
            for table, df in incoming.items()
        ):
            actions = actions.limit(0)
        else:
            updated_tables = _replace_document_rows(
                tables, release, incoming, doc_ids
            ) | {"document_changes": actions}
            actions = release.write_all(updated_tables)["document_changes"]

    headers, lines = (
        read_paths(spark, release.paths()[table], declared_schema(table))
        for table in ("doc_headers", "doc_lines")
    )
    totals = lines.groupBy("doc_id").agg(
        F.count("*").alias("line_count"), sum_amount("amount").alias("amount")
    )
    return (
        with_partition_columns(headers)
        .join(actions, "doc_id", "left")
        .join(totals, "doc_id", "left")
        .fillna({"action": "keep"})
        .select(
            "doc_id",
            "action",
            "destination",
            "total",
            *map(or_zero, ("line_count", "amount")),
        )
    )


def _matches_stored_rows(
    tables: Tables, table: str, df: DataFrame, doc_ids: DataFrame
) -> bool:
    """Check whether the table's stored rows for ``doc_ids`` exactly match ``df``."""
    stored = join_clustered_selection(
        tables.stored(table), doc_ids, "doc_id", spread=DOCUMENT_KEYS[table]
    )
    return diff_rows(
        stored, df.drop(*PARTITION_COLUMNS), DOCUMENT_KEYS[table]
    ).isEmpty()


def _replace_document_rows(
    tables: Tables, release: Release, incoming: dict[str, DataFrame], doc_ids: DataFrame
) -> dict[str, DataFrame]:
    """Rebuild the parts containing ``doc_ids``, replacing those documents with the incoming rows."""
    updated_tables = {}
    for table, df in incoming.items():
        unchanged = get_rows_to_rewrite(tables, release, table, doc_ids).join(
            doc_ids, "doc_id", "left_anti"
        )
        df = unchanged.unionByName(df, allowMissingColumns=True)
        is_landed = tables.is_landed(table)
        updated_tables[table] = (
            df.hint("rebalance", *PARTITION_COLUMNS)
            if is_landed
            else df.drop(*PARTITION_COLUMNS)
        )
    if QUARANTINE_TABLE in tables:
        updated_tables[QUARANTINE_TABLE] = tables.stored(QUARANTINE_TABLE).join(
            doc_ids, "doc_id", "left_anti"
        )
    return updated_tables


def _classify_actions(tables: Tables, headers: DataFrame) -> DataFrame:
    stored = tables["doc_headers"].select("doc_id", is_live().alias("was_live"))
    stored = join_selection(stored, headers.select("doc_id"), "doc_id", spread="doc_id")
    was_live = F.col("was_live")
    action = first_label(
        {"insert": was_live.isNull(), "archive": was_live & ~is_live()}, "update"
    )
    return headers.join(stored, "doc_id", "left").select(
        "doc_id", action.alias("action")
    )
