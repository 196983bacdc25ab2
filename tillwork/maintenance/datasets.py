"""Full-table loads: land raw documents and copy production data to staging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import first_label
from tillwork.functions.dates import start_of_day, month_of
from tillwork.functions.money import sum_amount
from tillwork.model.documents import is_live
from tillwork.model.pricing import MEASUREMENT_KINDS
from tillwork.operators.joins import join_dimension
from tillwork.scope import DEFAULT_AS_OF
from tillwork.sources.layout import PARTITION_COLUMNS, list_month_partitions
from tillwork.sources.locations import Location
from tillwork.sources.releases import OutDir, next_snapshot, publish_tables
from tillwork.sources.schemas import (
    BACK_OFFICE_SCHEMAS,
    QUARANTINE_TABLE,
    conform_to_schema,
)
from tillwork.sources.tables import Source, normalize_letter_codes, open_tables

# Code list kinds that connect an environment to real storefronts and carriers.
CONFIGURATION_KINDS = ("STORE", "LABEL_RANGE")


def load_document_tables(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Land raw headers and lines: validate schemas, normalize codes and partition by month.

    Live and archived documents are written to separate partitions, and lines inherit their header's
    partition. Orphaned lines go to ``quarantined_lines`` and are reprocessed the next time this
    output is loaded. Returns row counts and amounts read back from the output, for reconciliation
    with the source system.
    """
    tables = open_tables(spark, source)
    headers = tables.stored("doc_headers")
    lines = tables.stored("doc_lines")
    if QUARANTINE_TABLE in tables.paths():
        lines = lines.unionByName(
            tables.stored(QUARANTINE_TABLE), allowMissingColumns=True
        )
    headers = with_partition_columns(headers)
    doc_partitions = headers.select("doc_id", *PARTITION_COLUMNS)
    lines = join_dimension(lines, doc_partitions, "doc_id", spread="line_no").fillna(
        {"destination": "quarantine"}
    )

    # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    partitioned = {"doc_headers": headers, "doc_lines": lines}
    partitioned = {
        table: normalize_letter_codes(table, df).hint("rebalance", *PARTITION_COLUMNS)
        for table, df in partitioned.items()
    }
    with next_snapshot(tables, out_dir, "load_document_tables") as release:
        landed = release.write_all(partitioned, partition_by=PARTITION_COLUMNS)
        table_roots = {
            table: Location(spark, release.replaced[table][0]) for table in landed
        }
        for table, root in table_roots.items():
            release.replaced[table] = list_month_partitions(root, "live", "archive")
        release.replaced[QUARANTINE_TABLE] = list_month_partitions(
            table_roots["doc_lines"], "quarantine"
        )

    def compute_control_totals(table: str, amount_col: str) -> DataFrame:
        by_partition = landed[table].groupBy(
            F.lit(table).alias("table_name"), *PARTITION_COLUMNS
        )
        return by_partition.agg(
            F.count("*").alias("row_count"),
            sum_amount(amount_col, empty=0).alias("amount"),
        )

    return compute_control_totals("doc_headers", "total").unionByName(
        compute_control_totals("doc_lines", "amount")
    )


def with_partition_columns(headers: DataFrame) -> DataFrame:
    """Add the ``destination`` and ``month`` partition columns to document headers."""
    destination = first_label({"live": is_live()}, "archive")
    return headers.withColumns(
        {"destination": destination, "month": month_of("doc_date")}
    )


def create_sanitized_staging_copy(
    spark: SparkSession,
    source: Source,
    configuration: DataFrame | None = None,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
) -> DataFrame:
    """Copy all tables to a staging directory, dropping log rows and replacing the configuration.

    ``configuration`` holds the code list rows that replace the stores and label ranges. It defaults
    to a single store called "staging". Returns each table's source and copied row counts.
    """
    tables = open_tables(spark, source)
    if tables.lie_in(out_dir):
        raise ValueError("a staging copy cannot replace the tables it is made from")
    if configuration is None:
        default_store = {
            "kind": F.lit("STORE"),
            "code": F.lit(1),
            "version": start_of_day(as_of),
            "name": F.lit("staging"),
        }
        configuration = _create_single_row_df(spark).withColumns(default_store)

    originals = {table: tables.stored(table) for table in BACK_OFFICE_SCHEMAS}
    kind = F.col("kind")
    shared_codes = originals["code_lists"].filter(~kind.isin(*CONFIGURATION_KINDS))
    staging_codes = conform_to_schema("code_lists", configuration)
    sanitized = originals | {
        "order_events": originals["order_events"].limit(0),
        "product_history": originals["product_history"].filter(
            kind.isin(*MEASUREMENT_KINDS)
        ),
        "code_lists": shared_codes.unionByName(staging_codes, allowMissingColumns=True),
    }
    copies = publish_tables(spark, sanitized, out_dir)
    return _count_rows(spark, source_rows=originals, copied_rows=copies)


def _count_rows(spark: SparkSession, **datasets: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count in each dataset, computed in a single job."""
    # Seed each table with an uncounted placeholder row so that empty tables appear in the result.
    table_names = F.explode(F.lit(list(BACK_OFFICE_SCHEMAS))).alias("table_name")
    tagged_rows = _create_single_row_df(spark).select(
        table_names, F.lit("neither").alias("side")
    )
    for label, dataset in datasets.items():
        for table, df in dataset.items():
            tagged_rows = tagged_rows.union(df.select(F.lit(table), F.lit(label)))
    return tagged_rows.groupBy("table_name").agg(
        *(F.count_if(F.col("side") == label).alias(label) for label in datasets)
    )


def _create_single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)
