"""Referential integrity checks to run after a load or a repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.model.code_lists import entries
from tillwork.operators.checkpoints import materialize
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, Tables, open_tables

# Maps each key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "doc_headers.doc_id": (
        "doc_headers.source_doc_id",
        "doc_lines.doc_id",
        "instalments.doc_id",
        "order_events.doc_id",
    ),
    "partners.partner_id": (
        "doc_headers.partner_id",
        "instalments.partner_id",
        "order_control.partner_id",
        "products.author_id",
    ),
    "products.product_id": (
        "doc_lines.product_id",
        "products.parent_id",
        "kit_components.kit_id",
        "kit_components.component_id",
        "stock_levels.product_id",
        "product_history.product_id",
    ),
    "order_control.order_ref": ("order_events.order_ref",),
}

# Maps each code kind to the header column that references it together with a version.
VERSIONED_FOREIGN_KEYS = {"OPERATION": "op", "TERMS": "terms"}


def audit_references(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Count the total, null and orphaned rows for each foreign key.

    Publishes ``missing_references``: each missing ``value`` as a string, with its foreign key
    (``link``) and the number of rows that reference it.
    """
    tables = open_tables(spark, source)
    checks = [
        (
            _select_key_values(tables, key),
            {fk: _select_key_values(tables, fk) for fk in foreign_keys},
        )
        for key, foreign_keys in FOREIGN_KEYS.items()
    ]
    for kind, column in VERSIONED_FOREIGN_KEYS.items():
        versions = entries(tables, kind).select(_versioned_key("code", "version"))
        references = tables["doc_headers"].select(
            _versioned_key(column, f"{column}_version")
        )
        checks.append((versions, {f"doc_headers.{column}_version": references}))
    counts = materialize(
        reduce(DataFrame.union, (_count_references(*check) for check in checks))
    )
    publish_table("missing_references", counts.dropna().drop("is_null"), out_dir)

    row_count = F.col("row_count")
    totals = counts.groupBy("link").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(F.col("is_null"), row_count)).alias("null_rows"),
        F.sum(F.when(F.col("value").isNotNull(), row_count)).alias("broken_rows"),
        F.count("value").alias("missing_keys"),
    )
    fk_names = F.explode(
        F.lit([fk for _, foreign_keys in checks for fk in foreign_keys])
    ).alias("link")
    all_foreign_keys = spark.range(1, numPartitions=1).select(fk_names)
    return all_foreign_keys.join(totals, "link", "left").select(
        "link", *map(or_zero, totals.columns[1:])
    )


def _select_key_values(tables: Tables, qualified_column: str) -> DataFrame:
    table, column = qualified_column.split(".")
    return tables[table].select(F.col(column).alias("value"))


def _versioned_key(code: str, version: str) -> Column:
    """Build a composite (code, version) key, or null if either column is null."""
    key = F.struct(F.col(code).alias("code"), F.col(version).alias("version"))
    return F.when(F.col(code).isNotNull() & F.col(version).isNotNull(), key).alias(
        "value"
    )


def _count_references(
    parent_keys: DataFrame, foreign_keys: dict[str, DataFrame]
) -> DataFrame:
    """Count rows per foreign key and missing ``value``.

    Null and valid references each produce one additional row per foreign key. References are
    aggregated before the join, so a hot key is looked up only once.
    """
    references = (
        values.withColumn("link", F.lit(fk)) for fk, values in foreign_keys.items()
    )
    counts = reduce(DataFrame.union, references).groupBy("link", "value").count()
    missing_value = F.when(F.col("found").isNull(), F.col("value").cast("string"))
    return (
        counts.join(parent_keys.withColumn("found", F.lit(True)), "value", "left")
        .groupBy(
            "link",
            missing_value.alias("value"),
            F.col("value").isNull().alias("is_null"),
        )
        .agg(F.sum("count").alias("row_count"))
    )
