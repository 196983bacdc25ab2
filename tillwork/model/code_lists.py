"""Code lists: sellers, operations, terms and other small versioned dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName, as_column, or_zero
from tillwork.functions.dates import day_of
from tillwork.operators.sizing import estimate_size_bytes, row_bytes
from tillwork.sources.tables import Tables

# Code lists are broadcast because they do not grow with transaction volume and documents are skewed
# toward a few codes (one seller covers the whole web shop). For a kind above this size, Spark
# chooses the join strategy instead.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_ATTRIBUTES = ("name", "parent_code", "code_group", "tag", "amount")


def entries(tables: Tables, *kinds: str) -> DataFrame:
    """Return all versions of all codes of the given kinds."""
    return tables["code_lists"].filter(F.col("kind").isin(*kinds))


def get_latest_entries(tables: Tables, *kinds: str) -> DataFrame:
    """Return the latest version for each ``kind`` and ``code``."""
    return (
        entries(tables, *kinds)
        .groupBy("kind", "code")
        .agg(*_latest_version_aggregates())
    )


def get_daily_values(code_lists: DataFrame, kind: str) -> DataFrame:
    """Return the latest version per code and ``day`` for a kind that stores daily values."""
    return (
        code_lists.filter(F.col("kind") == kind)
        .groupBy("kind", "code", day_of("version"))
        .agg(*_latest_version_aggregates())
    )


def get_current_codes(
    tables: Tables, kind: str, key: str | None = None, /, **columns: ColumnOrName
) -> DataFrame:
    """Return the latest entries of a kind, with join key ``key`` (default ``<kind>_code``)."""
    join_key = F.col("code").alias(key or f"{kind.lower()}_code")
    return broadcast_if_small(
        tables,
        get_latest_entries(tables, kind).select(join_key, *_alias_columns(columns)),
        kind,
    )


def get_code_versions(
    tables: Tables, kind: str, key: str, /, **columns: ColumnOrName
) -> DataFrame:
    """Return all entries of a kind, with join keys ``key`` and ``<key>_version``."""
    join_keys = _alias_columns({key: "code", f"{key}_version": "version"})
    return broadcast_if_small(
        tables, entries(tables, kind).select(*join_keys, *_alias_columns(columns)), kind
    )


def broadcast_if_small(tables: Tables, codes: DataFrame, *kinds: str) -> DataFrame:
    """Add a broadcast hint to ``codes`` if the kinds it is derived from fit the size limit.

    Imports keep adding streets and cities. Once the full table exceeds the limit, only the
    requested kinds are measured.
    """
    size_bytes = estimate_size_bytes(tables["code_lists"])
    if size_bytes > BROADCAST_LIMIT_BYTES:
        kind_entries = entries(tables, *kinds)
        (size_bytes,) = kind_entries.agg(
            or_zero(F.sum(row_bytes(kind_entries)))
        ).first()
    return F.broadcast(codes) if size_bytes <= BROADCAST_LIMIT_BYTES else codes


def _latest_version_aggregates() -> list[Column]:
    attributes = (F.expr(f"max_by({name}, version) AS {name}") for name in _ATTRIBUTES)
    return [F.max("version").alias("version"), *attributes]


def _alias_columns(columns: dict[str, ColumnOrName]) -> list[Column]:
    return [as_column(value).alias(name) for name, value in columns.items()]
