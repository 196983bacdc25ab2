"""Stock balances, availability and reservations from open documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.functions.money import floor_ratio, sum_quantity, to_quantity
from tillwork.model.code_lists import get_code_versions
from tillwork.model.documents import get_document_lines, get_live_documents
from tillwork.model.products import is_kit
from tillwork.operators.joins import join_selection, join_dimension
from tillwork.operators.sizing import is_safely_broadcastable
from tillwork.scope import Period, Scope
from tillwork.sources.tables import Tables

STOCK_KEY = ("product_id", "company", "location_code")

# A component that allows negative stock is assumed to cover this many kits.
UNLIMITED_KITS = 1000

# Open documents older than this no longer reserve stock.
RESERVATION_DAYS = 90

# An operation's effect on stock, as tagged in the code lists.
STOCK_IN, STOCK_OUT, RESERVES = "E", "B", "R"


def get_stock_totals(tables: Tables) -> DataFrame:
    """Aggregate stock, balance, minimum and last count per product across companies and locations."""
    return (
        tables["stock_levels"]
        .groupBy("product_id")
        .agg(
            sum_quantity("on_hand", empty=0).alias("on_hand"),
            sum_quantity("reserved", empty=0).alias("reserved"),
            sum_quantity("min_stock").alias("stock_minimum"),
            F.max("last_count").alias("last_count"),
        )
        .withColumn("balance", to_quantity(F.col("on_hand") - F.col("reserved")))
    )


def with_stock(tables: Tables, products: DataFrame) -> DataFrame:
    """Add stock totals to a DataFrame with few rows per product. Missing stock defaults to 0."""
    joined = products.join(get_stock_totals(tables), "product_id", "left")
    return joined.withColumns(
        {name: or_zero(name) for name in ("on_hand", "reserved", "balance")}
    )


def get_component_coverage(tables: Tables) -> DataFrame:
    """Return the ``balance`` and the number of kits it ``covers`` for each kit and component.

    ``usable`` equals ``covers``, or ``UNLIMITED_KITS`` if the component allows negative stock.
    Stock is not allocated between kits: each uses the full balance of a shared component.
    """
    components = tables["kit_components"].filter(F.col("quantity") > 0)
    component_id = F.col("product_id").alias("component_id")
    balances = get_stock_totals(tables).select(component_id, "balance")
    unlimited = (
        tables["products"]
        .filter("may_go_negative")
        .select(component_id, "may_go_negative")
    )

    joined = join_dimension(components, balances, "component_id", spread="kit_id")
    joined = join_dimension(
        joined, unlimited, "component_id", spread="kit_id", profile=components
    )
    kits_covered = floor_ratio(or_zero("balance"), "quantity")
    return joined.select(
        "kit_id",
        "component_id",
        "quantity",
        or_zero("balance"),
        kits_covered.alias("covers"),
        F.when(F.col("may_go_negative"), UNLIMITED_KITS)
        .otherwise(kits_covered)
        .alias("usable"),
    )


def with_availability(tables: Tables, products: DataFrame) -> DataFrame:
    """Add stock totals and ``available`` to a DataFrame with ``product_id`` and ``unit``.

    An item's availability is its balance. A kit's is the minimum coverage across its components,
    or 0 if it has none.
    """
    coverage = get_component_coverage(tables)
    buildable = coverage.groupBy(F.col("kit_id").alias("product_id")).agg(
        F.min("usable").alias("buildable")
    )
    available = F.when(is_kit(), or_zero("buildable")).otherwise(F.col("balance"))
    return (
        with_stock(tables, products)
        .join(buildable, "product_id", "left")
        .withColumn("available", to_quantity(available))
        .drop("buildable")
    )


def with_scoped_availability(tables: Tables, products: DataFrame) -> DataFrame:
    """Apply :func:`with_availability` using only the stock of these products and their components.

    ``products`` is read several times, so it should be materialized.
    """

    def filter_if_large(table: str, ids: DataFrame, key: str, spread: str) -> DataFrame:
        # Broadcast decisions use file size for an unfiltered table, but rows for a filtered one.
        if is_safely_broadcastable(tables[table]):
            return tables[table]
        return join_selection(tables[table], ids.toDF(key), key, spread=spread)

    product_ids = products.select("product_id")
    kits = filter_if_large(
        "kit_components", product_ids, "kit_id", spread="component_id"
    )
    required_ids = product_ids.union(kits.select("component_id")).distinct()
    scoped_tables = {
        "kit_components": kits,
        "stock_levels": filter_if_large(
            "stock_levels", required_ids, "product_id", spread="location_code"
        ),
        "products": filter_if_large(
            "products", required_ids, "product_id", spread="product_id"
        ),
    }
    return with_availability(Tables(tables.spark, scoped_tables), products)


def get_reservations(tables: Tables, as_of: date) -> DataFrame:
    """Sum ``reservation`` per product over recent open documents whose operation reserves stock."""
    recent_docs = get_live_documents(
        tables, scope=Scope(Period.since_days_ago(RESERVATION_DAYS, as_of))
    )
    reserving_docs = (
        recent_docs.filter("is_open")
        .join(
            get_code_versions(tables, "OPERATION", "op", effect="tag"),
            ["op", "op_version"],
        )
        .filter(F.col("effect") == RESERVES)
    )
    return (
        get_document_lines(tables, reserving_docs)
        .groupBy("product_id")
        .agg(sum_quantity("quantity").alias("reservation"))
    )


def get_direct_touch_times(lines: DataFrame) -> DataFrame:
    """Return the latest ``changed_at`` of each product's lines as ``touched_at``."""
    return (
        lines.dropna(subset=["product_id", "changed_at"])
        .groupBy("product_id")
        .agg(F.max("changed_at").alias("touched_at"))
    )


def get_stock_touch_times(tables: Tables, direct_touch_times: DataFrame) -> DataFrame:
    """Return the latest ``touched_at`` across each product and its components.

    ``direct_touch_times`` is the output of :func:`get_direct_touch_times`.
    """
    return (
        with_containing_kits(tables, direct_touch_times)
        .groupBy("product_id")
        .agg(F.max("touched_at").alias("touched_at"))
    )


def with_containing_kits(tables: Tables, products: DataFrame) -> DataFrame:
    """Append a copy of each product's row for every kit that contains the product.

    Expects one row per ``product_id``. A kit may appear several times; aggregate afterwards.
    """
    kits = tables["kit_components"].select(
        F.col("component_id").alias("product_id"), "kit_id"
    )
    kit_rows = join_dimension(
        kits, products, "product_id", "inner", spread="kit_id", measure=True
    )
    return products.unionByName(
        kit_rows.drop("product_id").withColumnRenamed("kit_id", "product_id")
    )
