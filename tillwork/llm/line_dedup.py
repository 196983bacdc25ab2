"""Fuzzy line deduplication: remove lines within a small edit distance of an earlier line.

Exact duplicates are reduced to their first occurrence with partial aggregation, so a footer on
every page costs one row per task. The distinct lines are matched by :mod:`tillwork.llm.edit_join`,
and the retained line numbers are then joined back to each document.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.corpus import (
    KEY,
    join_findings,
    select_keyed_text,
    assign_node_ids,
    pack_documents,
)
from tillwork.llm.edit_join import LineMatchConfig, find_duplicate_lines
from tillwork.operators.checkpoints import ScratchTables, materialize

_WHITE_SPACE = " \t\r\x0b\x0c"
_MAX_SORT_KEY = 2**63 - 1


def deduplicate_lines(
    documents: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove every line that matches an earlier line, even if the earlier line is also removed.

    Lines are split on ``\\n``, compared after trimming ASCII whitespace, and ordered by ``doc_id``
    (nulls last), then by position. Blank lines are neither counted nor removed.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed`` and the remaining
    ``text``. Null text stays null. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. Other columns are ignored,
    and lines and texts are never truncated for comparison. Empty input returns no rows.
    """
    doc_id = F.col("document.doc_id").cast("bigint").alias("doc_id")
    return _remove_duplicate_lines(documents, config).select(
        doc_id, "n_lines", "n_removed", "text"
    )


def drop_repeated_lines(
    documents: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_lines`, preserving all other columns.

    Documents that had non-blank lines and lose all of them are dropped.
    """
    remaining = _remove_duplicate_lines(documents, config).filter(
        "n_lines = 0 OR n_removed < n_lines"
    )
    updated_document = F.col("document").withField("text", F.col("text"))
    return remaining.select(updated_document.alias("document")).select("document.*")


def _remove_duplicate_lines(documents: DataFrame, config: LineMatchConfig) -> DataFrame:
    with ScratchTables() as scratch:
        lines = assign_node_ids(_find_first_occurrences(documents), scratch)
        retained_line_numbers = (
            lines.join(
                find_duplicate_lines(lines, config, scratch), "node", "left_anti"
            )
            .groupBy(*(F.col("place")[name].alias(name) for name in KEY))
            .agg(F.collect_list("place.line_no").alias("staying"))
        )
        retained_line_numbers = materialize(retained_line_numbers)

    joined = join_findings(
        pack_documents(documents), retained_line_numbers, "left"
    ).select(
        "document",
        F.split("document.text", "\n").alias("lines"),
        F.coalesce("staying", F.array()).alias("staying"),
    )
    blank_line_numbers = F.transform(
        "lines", lambda line, i: F.when(_trim_line(line) == "", i)
    )
    joined = joined.withColumn("blank", F.array_compact(blank_line_numbers))
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blank"), F.lit(0)).cast(
        "bigint"
    )
    retained_lines = F.transform(
        F.sort_array(F.concat("staying", "blank")), lambda i: F.get("lines", i)
    )
    return joined.select(
        "document",
        n_lines.alias("n_lines"),
        (n_lines - F.size("staying")).alias("n_removed"),
        F.array_join(retained_lines, "\n").alias("text"),
    )


def _trim_line(line: Column) -> Column:
    """Trim only lines that start or end with whitespace, since trimming scans every character."""
    needs_trim = reduce(
        or_, (line.startswith(space) | line.endswith(space) for space in _WHITE_SPACE)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(_WHITE_SPACE))).otherwise(line)


def _find_first_occurrences(documents: DataFrame) -> DataFrame:
    """Return each distinct line as ``text``, with its first position as ``place``."""
    lines = select_keyed_text(documents).select(
        *KEY, "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    position = F.struct(
        F.coalesce("doc_id", F.lit(_MAX_SORT_KEY)).alias("turn"), *KEY, "line_no"
    )
    return (
        lines.select(_trim_line(F.col("line")).alias("text"), position.alias("place"))
        .filter("text != ''")
        .groupBy("text")
        .agg(F.min("place").alias("place"))
    )
