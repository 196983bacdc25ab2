"""Documents: orders, pick lists, invoices, purchases and returns, which share two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import ColumnOrName
from tillwork.operators.joins import join_selection, join_dimension
from tillwork.scope import ALL_TIME, UNFILTERED_SCOPE, Period, Scope
from tillwork.sources.tables import Tables

OpCodes = int | Sequence[int]

LINE_KEY = ("doc_id", "line_no")

# Payment terms under which the customer is sent a bank slip.
PAYMENT_SLIP_TERMS = (4, 5, 33, 34)


def has_op(op_codes: OpCodes) -> Column:
    return (
        F.col("op") == op_codes
        if isinstance(op_codes, int)
        else F.col("op").isin(*op_codes)
    )


def is_live() -> Column:
    """Check whether a document is live, i.e. not cancelled. Cancelled documents are archived."""
    return F.col("cancelled_at").isNull()


def is_paid() -> Column:
    return F.col("payment_status") == "E"


def awaits_payment() -> Column:
    return F.col("payment_status") == "P"


def is_confirmed() -> Column:
    return F.col("status") == "L"


def is_approved() -> Column:
    """Check whether the tax authority has approved the e-invoice."""
    return F.col("einvoice_status") == "A"


def goods_value() -> Column:
    """Return the document total excluding freight."""
    return F.col("total") - F.col("freight")


def documents(
    tables: Tables,
    op_codes: OpCodes | None = None,
    scope: Scope = UNFILTERED_SCOPE,
    live_only: bool = False,
) -> DataFrame:
    """Return document headers for the given operations, including archived ones by default."""
    headers = scope.select(tables.covering("doc_headers", scope.period, live_only))
    if live_only:
        headers = headers.filter(is_live())
    return headers if op_codes is None else headers.filter(has_op(op_codes))


def get_live_documents(
    tables: Tables, op_codes: OpCodes | None = None, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    return documents(tables, op_codes, scope, live_only=True)


def get_sales_orders(tables: Tables, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    """Return live sales orders from all channels, regardless of payment status."""
    return get_live_documents(tables, ops.SALES, scope)


def get_document_lines(
    tables: Tables, headers: DataFrame, *header_columns: ColumnOrName
) -> DataFrame:
    """Return the lines of the given documents, joined to the selected header columns."""
    selected_headers = headers.select("doc_id", *header_columns)
    return join_selection(
        _read_pruned_lines(tables, headers),
        selected_headers,
        "doc_id",
        spread="line_no",
    )


def _read_pruned_lines(tables: Tables, headers: DataFrame) -> DataFrame:
    """Read document lines, pruning a landed table to the headers' month and state partitions."""
    if not tables.is_landed("doc_lines") or not {
        "doc_date",
        "cancelled_at",
    } <= set(headers.columns):
        return tables["doc_lines"]
    min_date, max_date, has_null_dates, has_archived = headers.agg(
        F.min("doc_date"),
        F.max("doc_date"),
        F.bool_or(F.col("doc_date").isNull()),
        F.bool_or(~is_live()),
    ).first()
    return tables.covering(
        "doc_lines",
        ALL_TIME if has_null_dates else Period(min_date, max_date),
        not has_archived,
    )


def join_product_attributes(
    tables: Tables, lines: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join lines to product attributes, distributing skewed keys (best sellers) across tasks.

    An attribute replaces any line column of the same name.
    """
    lines = lines.drop(*(name for name in attributes.columns if name != "product_id"))
    return join_dimension(
        lines,
        attributes,
        "product_id",
        how,
        spread=LINE_KEY,
        profile=tables["doc_lines"],
    )


def get_lines_for_products(tables: Tables, products: DataFrame) -> DataFrame:
    """Return all lines for the given products, joined to the columns of ``products``."""
    return join_selection(tables["doc_lines"], products, "product_id", spread=LINE_KEY)


def is_sold_line() -> Column:
    """Check whether the line is an item or kit that the customer ordered directly."""
    return F.col("usage") == "R"


def is_component_line() -> Column:
    """Check whether the line is a kit component. Summing it with its kit line double-counts."""
    return F.col("usage") == "D"


def net_value() -> Column:
    """Return the line amount net of its discount."""
    return F.col("amount") - F.col("discount")


def is_undelivered() -> Column:
    return F.col("delivered") < F.col("quantity")


def undelivered_quantity() -> Column:
    return F.col("quantity") - F.col("delivered")


def is_outbound() -> Column:
    """Check whether the line removes goods from stock rather than reserving them."""
    return (F.col("stock_sign") == -1) & ~F.col("reserves")
