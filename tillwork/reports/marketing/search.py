"""Batch substring search that matches a table of fragments to customers and instalments.

Each fragment has a ``field`` from ``SEARCH_FIELDS`` and matches records that contain it in that
field. Matching is case-insensitive but sensitive to accents, spaces and punctuation. Null and empty
fragments are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.operators.checkpoints import materialize
from tillwork.operators.fragments import (
    candidates,
    gram_length,
    build_postings,
    verified,
    with_index_entry,
)
from tillwork.operators.joins import join_clustered_selection
from tillwork.sources.releases import OutDir, publish
from tillwork.sources.tables import Source, Tables, open_tables

# Maps each searchable field to its source table, key column and text columns.
SEARCH_FIELDS = {
    "name": ("partners", "partner_id", ("name",)),
    "tax_id": ("partners", "partner_id", ("tax_id",)),
    "phone": ("partners", "partner_id", ("phone", "phone2")),
    "bank_reference": ("instalments", "entry_id", ("bank_reference",)),
}


def match_search_fragments(
    spark: SparkSession,
    source: Source,
    fragments: DataFrame,
    index: Source | None = None,
) -> DataFrame:
    """Return the match count and min and max record id for each distinct field and fragment.

    Pass the output directory of :func:`index_search_texts` as ``index`` to search that snapshot
    without a full scan. Otherwise, an index is built for these fragments only.
    """
    queries, candidate_matches, records = _search(spark, source, fragments, index)
    aggregations = (
        F.sum("matches").alias("matches"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
    initial_stats = {
        "matches": F.lit(1),
        "first_id": F.col("record_id"),
        "last_id": F.col("record_id"),
    }
    entry_stats = materialize(
        records.withColumns(initial_stats)
        .groupBy("entry", "field", "texts")
        .agg(*aggregations)
    )
    match_stats = (
        verified(candidate_matches, entry_stats, spread="first_id")
        .groupBy(*queries.columns)
        .agg(*aggregations)
    )
    return queries.join(match_stats, queries.columns, "left").withColumn(
        "matches", or_zero("matches")
    )


def list_search_matches(
    spark: SparkSession,
    source: Source,
    fragments: DataFrame,
    index: Source | None = None,
) -> DataFrame:
    """Return one row per field, fragment and matching partner or instalment id."""
    _, candidate_matches, records = _search(spark, source, fragments, index)
    return verified(candidate_matches, records, spread="record_id").select(
        "field", "fragment", "record_id"
    )


def index_search_texts(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Build an n-gram index of all searchable fields, so small searches read only a few pages.

    Publishes ``search_records`` and ``search_postings``, each sorted by its lookup key.
    Returns the number of indexed records and distinct index ``entries`` per field.
    """
    with publish(spark, out_dir) as release:
        records = materialize(
            _build_search_records(open_tables(spark, source), SEARCH_FIELDS)
        )
        release.write(
            "search_postings", materialize(build_postings(records)).sort("gram")
        )
        records = release.write("search_records", records.sort("entry"))
    return records.groupBy("field").agg(
        F.count("*").alias("records"), F.count_distinct("entry").alias("entries")
    )


def _search(
    spark: SparkSession, source: Source, fragments: DataFrame, index: Source | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the deduplicated fragments, their candidate entries, and those entries' records."""
    queries = fragments.select("field", F.upper("fragment").alias("fragment"))
    queries = materialize(queries.filter(F.col("fragment") != "").distinct())
    if invalid_query := queries.filter(
        F.col("field").isNull() | ~F.col("field").isin(*SEARCH_FIELDS)
    ).first():
        raise ValueError(
            f"{invalid_query.field} cannot be searched; choose from {', '.join(SEARCH_FIELDS)}"
        )

    if index is None:
        records, postings = _build_index_for_fragments(
            open_tables(spark, source), queries
        )
    else:
        index_tables = open_tables(spark, index)
        records = index_tables["search_records"]
        postings = index_tables["search_postings"]
    candidate_matches = candidates(postings, queries)
    entries = candidate_matches.select("entry").distinct()
    return (
        queries,
        candidate_matches,
        join_clustered_selection(records, entries, "entry", spread="record_id"),
    )


def _build_index_for_fragments(
    tables: Tables, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build records and postings for only the fields and n-gram lengths used by ``queries``."""
    lengths_by_field: dict[str, list[int]] = {}
    for field, length in queries.select("field", gram_length()).distinct().collect():
        lengths_by_field.setdefault(field, []).append(length)
    length_exprs = (
        F.when(F.col("field") == field, F.lit(lengths))
        for field, lengths in lengths_by_field.items()
    )
    records = materialize(_build_search_records(tables, lengths_by_field))
    postings = build_postings(
        records, F.coalesce(*length_exprs, F.array().cast("array<int>"))
    )
    return records, materialize(postings)


def _build_search_records(tables: Tables, fields: Iterable[str]) -> DataFrame:
    def select_field_records(field: str) -> DataFrame:
        table, key, columns = SEARCH_FIELDS[field]
        texts = F.array_compact(F.array(*map(F.upper, columns)))
        return (
            tables[table]
            .dropna(how="all", subset=columns)
            .select(F.lit(field), key, texts)
        )

    empty_df = tables.spark.range(0).selectExpr("''", "id", "array('')")
    records = reduce(DataFrame.union, map(select_field_records, fields), empty_df)
    return with_index_entry(records.toDF("field", "record_id", "texts"))
