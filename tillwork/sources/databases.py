"""Catalog database storage, bucketed so that the largest joins avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillwork.sources.schemas import BACK_OFFICE_SCHEMAS, SCHEMAS
from tillwork.sources.tables import Tables

# Most reports join lines or instalments to their headers. Unlike products or partners, documents
# are also similar in size, so bucketing by doc_id avoids skew.
BUCKETED_BY_DOCUMENT = ("doc_headers", "doc_lines", "instalments")


def load_database_tables(spark: SparkSession, database: str) -> Tables:
    """Load the tables of a catalog database, in any storage format, as a job source."""
    existing_names = [
        name for name in SCHEMAS if spark.catalog.tableExists(f"{database}.{name}")
    ]
    return Tables(
        spark, {name: spark.table(f"{database}.{name}") for name in existing_names}
    )


def save_to_database(tables: Tables, database: str, buckets: int) -> Tables:
    """Copy the tables into a database and return the copies. They must not already exist there.

    Documents are shuffled once on write, so later reports can skip that shuffle. Choose
    ``buckets`` so that each bucket of lines is about 1 GB.
    """
    for name in BACK_OFFICE_SCHEMAS:
        df = tables.stored(name)
        if name in BUCKETED_BY_DOCUMENT:
            writer = (
                df.repartition(buckets, "doc_id")
                .write.bucketBy(buckets, "doc_id")
                .sortBy("doc_id")
            )
        else:
            writer = df.write
        writer.saveAsTable(f"{database}.{name}", format="parquet")
    return load_database_tables(tables.spark, database)
