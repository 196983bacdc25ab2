"""Reconcile stock levels and reservations with open documents."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import is_true, or_zero
from tillwork.functions.money import sum_quantity
from tillwork.maintenance.parts import edit_rows, find_rows
from tillwork.model.documents import LINE_KEY, get_document_lines, get_sales_orders
from tillwork.model.order_flow import INVOICED, REVERSED, get_orders_with_event
from tillwork.model.stock import STOCK_KEY, get_reservations, with_containing_kits
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_dimension
from tillwork.operators.updates import update_rows, update_rows_in_range
from tillwork.scope import DEFAULT_AS_OF
from tillwork.sources.releases import OutDir, next_snapshot
from tillwork.sources.schemas import LETTER_CODE_COLUMNS, STORED_QUANTITY
from tillwork.sources.tables import Source, Tables, open_tables

# Company and location used for a product that has no stock row yet.
DEFAULT_COMPANY, DEFAULT_LOCATION = 1, 0

# Document line columns required for restocking.
_RESTOCKED_COLUMNS = (
    *LINE_KEY,
    *LETTER_CODE_COLUMNS["doc_lines"],
    "product_id",
    "quantity",
)


def recompute_reserved_stock(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    flag_unchanged: bool = True,
    out_dir: OutDir = None,
) -> DataFrame:
    """Recompute each stock row's reserved quantity from its product's recent open documents.

    The products, and the kits that contain them, are flagged for storefront sync. Pass
    ``flag_unchanged=False`` to flag only those whose reservation changed. Returns the old and new
    values.
    """
    tables = open_tables(spark, source)
    stock = tables.stored("stock_levels")
    products = tables.stored("products")
    reserved = or_zero("reservation").cast(STORED_QUANTITY)
    recomputed = (
        join_dimension(
            stock, get_reservations(tables, as_of), "product_id", spread=STOCK_KEY
        )
        .withColumnRenamed("reserved", "old_reserved")
        .withColumns(
            {
                "reserved": reserved,
                "changed": ~reserved.eqNullSafe(F.col("old_reserved")),
            }
        )
        .drop("reservation")
    )
    with next_snapshot(tables, out_dir, "recompute_reserved_stock") as release:
        recomputed = release.write("recomputed_reservations", recomputed)
        affected_ids = (
            (recomputed if flag_unchanged else recomputed.filter("changed"))
            .select("product_id")
            .distinct()
        )
        ids_to_flag = with_containing_kits(tables, affected_ids).distinct()
        unflagged = products.filter(
            F.col("sync").isNotNull() & ~is_true("sync.stock_dirty")
        )
        updated_tables = {}
        if not recomputed.filter("changed").isEmpty():
            updated_tables["stock_levels"] = recomputed.select(*stock.columns)
        if not unflagged.join(ids_to_flag, "product_id", "left_semi").isEmpty():
            assignments = {"sync": F.col("sync").withField("stock_dirty", F.lit(True))}
            updated_tables["products"] = update_rows(
                products, ids_to_flag, "product_id", assignments
            )
        release.write_all(updated_tables)
    return recomputed.select(*STOCK_KEY, "old_reserved", "reserved", "changed")


def reopen_orders(
    spark: SparkSession,
    source: Source,
    doc_ids: DataFrame | None = None,
    out_dir: OutDir = None,
) -> DataFrame:
    """Reopen closed sales orders and add their quantities back to on-hand and reserved stock.

    Defaults to orders whose picking was reversed and that were never invoiced; pass ``doc_ids`` to
    select others. Orders that are already open are skipped, so a quantity is never added twice.
    Returns the upserted stock rows.
    """
    tables = open_tables(spark, source)
    closed_orders = get_sales_orders(tables).filter(~F.col("is_open"))
    if doc_ids is None:
        reversed_orders = get_orders_with_event(
            tables, any_of=(REVERSED,), none_of=(INVOICED,)
        )
        orders = join_dimension(
            closed_orders, reversed_orders, "order_number", "inner", spread="doc_id"
        )
    else:
        orders = closed_orders.join(doc_ids, "doc_id", "left_semi")

    with next_snapshot(tables, out_dir, "reopen_orders", doc_ids) as release:
        orders = release.write("reopened_orders", orders.select("doc_id"))
        if orders.isEmpty():
            empty_result = _build_restocked_rows(
                tables, get_document_lines(tables, orders)
            )
            return release.write("restocked_rows", empty_result)

        stored_lines = find_rows(tables, "doc_lines", orders, _RESTOCKED_COLUMNS)
        order_lines = get_document_lines(
            Tables(spark, {"doc_lines": stored_lines}), orders
        )
        restocked = release.write(
            "restocked_rows", _build_restocked_rows(tables, order_lines)
        )

        mark_undelivered = partial(_mark_lines_undelivered, orders=orders)
        reopen = partial(_reopen_headers, orders=orders)
        updated_tables = {
            "doc_lines": edit_rows(
                tables,
                release,
                "doc_lines",
                orders,
                mark_undelivered,
                found=stored_lines,
            ),
            "doc_headers": edit_rows(
                tables,
                release,
                "doc_headers",
                orders,
                reopen,
                columns=("doc_id", "source_doc_id"),
            ),
            "stock_levels": _upsert_stock(tables.stored("stock_levels"), restocked),
        }
        reactivated = restocked.filter("reactivated").select("product_id").distinct()
        if not reactivated.isEmpty():
            updated_tables["products"] = update_rows(
                tables.stored("products"),
                reactivated,
                "product_id",
                {"is_active": F.lit(True)},
            )
        release.write_all(updated_tables)
    return restocked


def _build_restocked_rows(tables: Tables, lines: DataFrame) -> DataFrame:
    quantities = materialize(
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_quantity("quantity", empty=0).cast(STORED_QUANTITY).alias("added"))
        .join(
            tables["products"].select("product_id", "is_active"), "product_id", "left"
        )
    )
    stock = tables["stock_levels"].select(*STOCK_KEY, "on_hand", "reserved")
    existing = join_dimension(
        stock, quantities, "product_id", "inner", spread=STOCK_KEY, measure=True
    )
    defaults = {
        "company": DEFAULT_COMPANY,
        "location_code": DEFAULT_LOCATION,
        "on_hand": 0,
        "reserved": 0,
    }
    missing = quantities.join(
        stock.select("product_id").distinct(), "product_id", "left_anti"
    )
    missing = missing.withColumns(
        {name: F.lit(value) for name, value in defaults.items()}
    )
    return (
        existing.withColumn("action", F.lit("update"))
        .unionByName(missing.withColumn("action", F.lit("insert")))
        .select(
            *STOCK_KEY,
            "added",
            *(
                (F.col(name) + F.col("added")).cast(STORED_QUANTITY).alias(name)
                for name in ("on_hand", "reserved")
            ),
            "action",
            is_true(~F.col("is_active")).alias("reactivated"),
        )
    )


def _mark_lines_undelivered(lines: DataFrame, orders: DataFrame) -> DataFrame:
    assignments = {"is_open": F.lit(True), "delivered": F.lit(0)}
    return update_rows_in_range(lines, orders, "doc_id", assignments, spread="line_no")


def _reopen_headers(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Mark the orders as open with payment pending, and unlink the documents derived from them."""
    reopened = update_rows_in_range(
        headers,
        orders,
        "doc_id",
        {"is_open": F.lit(True), "payment_status": F.lit("P")},
    )
    assignments = {"source_doc_id": F.lit(None)}
    return update_rows(
        reopened,
        orders.toDF("source_doc_id"),
        "source_doc_id",
        assignments,
        spread="doc_id",
    )


def _upsert_stock(stock: DataFrame, restocked: DataFrame) -> DataFrame:
    new_levels = {name: F.col(f"change.{name}") for name in ("on_hand", "reserved")}
    inserts = restocked.filter(F.col("action") == "insert").select(
        *STOCK_KEY, *new_levels
    )
    return update_rows(stock, restocked, STOCK_KEY, new_levels).unionByName(
        inserts, allowMissingColumns=True
    )
