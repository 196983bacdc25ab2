"""Customer lookup and audience segmentation reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label, is_true, or_zero
from tillwork.functions.dates import month_of
from tillwork.functions.text import contains_text, rtrim_columns
from tillwork.model.code_lists import get_current_codes
from tillwork.model.documents import (
    awaits_payment,
    documents,
    is_paid,
    is_sold_line,
    get_document_lines,
    get_lines_for_products,
    get_live_documents,
    get_sales_orders,
    join_product_attributes,
)
from tillwork.model.products import is_kit, name_contains
from tillwork.operators.joins import join_dimension
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.tables import Source, Tables, open_tables

# Defaults used when no criteria are given: the (name, tax id, phone) search fragments and the
# (product name text, category code) audience filter.
DEFAULT_SEARCH_TERMS = ("ção", "432", "123")
DEFAULT_AUDIENCE_FILTER = ("crochê", 510000)

# Operations that count as an interaction between a partner and a product.
AUDIENCE_OPERATIONS = (*ops.SALES_AND_FREE, ops.PICK_LIST, ops.INVOICE, ops.RETURN)

# Placeholder that clerks enter when a customer has no email address.
PLACEHOLDER_EMAIL = "none@shop.example"

# Subscription site codes for the subscriber access level and the cancelled account state.
SUBSCRIBER_LEVEL = 3
CANCELLED_STATE = 6


def find_customers(
    spark: SparkSession,
    source: Source,
    name: str | None = None,
    tax_id: str | None = None,
    phone: str | None = None,
) -> DataFrame:
    """Find customers by substring of name, tax id or either phone, with city and order activity.

    Only the given fragments are searched for. If none are given, uses ``DEFAULT_SEARCH_TERMS``.
    """
    tables = open_tables(spark, source)
    if name is None and tax_id is None and phone is None:
        name, tax_id, phone = DEFAULT_SEARCH_TERMS

    def contains_fragment(column: str, fragment: str | None) -> Column:
        return contains_text(column, fragment) if fragment else F.lit(False)

    matched_on = first_label(
        {
            "name": contains_fragment("name", name),
            "tax_id": contains_fragment("tax_id", tax_id),
            "phone": contains_fragment("phone", phone)
            | contains_fragment("phone2", phone),
        }
    )
    order_activity = (
        get_sales_orders(tables)
        .groupBy("partner_id")
        .agg(F.count("*").alias("orders"), F.max("doc_date").alias("last_order"))
    )
    return (
        tables["partners"]
        .withColumn("matched_on", matched_on)
        .filter(F.col("matched_on").isNotNull())
        .join(_get_cities(tables), "city_code", "left")
        .select("partner_id", "matched_on", *rtrim_columns("name"), "city", "state")
        .join(order_activity, "partner_id", "left")
        .withColumn("orders", or_zero("orders"))
    )


def document_customers(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return each sales order with its customer's profile and address.

    Filter on ``order_number``, ``doc_id`` or the card's ``auth_code`` to identify a phone caller.
    """
    tables = open_tables(spark, source)
    orders = documents(tables, ops.SALES_AND_FREE, scope).select(
        "doc_id", "order_number", "auth_code", "partner_id"
    )
    profiles = _get_partners_with_address(tables, "left", "tax_id", "email", "phone")
    return join_dimension(orders, profiles, "partner_id", "inner", spread="doc_id")


def product_audience(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    search: str | None = None,
    category_code: int | None = None,
    product_id: int | None = None,
    loose_items_only: bool = False,
) -> DataFrame:
    """Return opted-in customers with a usable email address who paid for a matching product.

    Products match by name substring, category or id. If none are given, uses
    ``DEFAULT_AUDIENCE_FILTER``. ``loose_items_only`` excludes kits and their components.
    """
    tables = open_tables(spark, source)
    if search is None and category_code is None and product_id is None:
        search, category_code = DEFAULT_AUDIENCE_FILTER
    products = _find_matching_products(tables, search, category_code, product_id)
    lines = get_lines_for_products(tables, products)
    if loose_items_only:
        lines = lines.filter(is_sold_line() & ~is_kit())
    matching_doc_ids = lines.select("doc_id").distinct()
    orders = get_live_documents(tables, ops.RETAIL_SALES, scope).filter(is_paid())
    return (
        tables["partners"]
        .filter(F.col("opted_in") & _has_email())
        .select("partner_id", *rtrim_columns("name"), _normalized_email())
        .join(
            orders.join(matching_doc_ids, "doc_id").select("partner_id").distinct(),
            "partner_id",
        )
    )


def audience_base(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return one row per partner, product, operation and paid flag, with opt-in and email flags.

    ``loose`` is true if the product was ordered as a standalone item, not only as a kit component.
    """
    tables = open_tables(spark, source)
    return _build_audience_base(tables, scope, tables["products"].select("product_id"))


def campaign_audience(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    search: str | None = None,
    category_code: int | None = None,
    product_id: int | None = None,
    operations: Sequence[int] = ops.RETAIL_SALES,
    paid: bool = True,
    unpaid: bool = False,
    opted_in_only: bool = True,
    with_email_only: bool = True,
    loose_items_only: bool = False,
) -> DataFrame:
    """Filter :func:`audience_base` and return distinct partners with name, phones and email.

    Products match by name substring, category or id; if none are given, all products match.
    ``paid`` and ``unpaid`` select buyers by payment status. Each ``_only`` flag adds its own filter.
    """
    tables = open_tables(spark, source)
    products = tables["products"].select("product_id")
    if (search, category_code, product_id) != (None, None, None):
        products = _find_matching_products(tables, search, category_code, product_id)
    condition = F.col("op").isin(*operations) & F.when(F.col("paid"), paid).otherwise(
        unpaid
    )
    required_flags = {
        "opted_in": opted_in_only,
        "has_email": with_email_only,
        "loose": loose_items_only,
    }
    for flag in filter(required_flags.get, required_flags):
        condition &= F.col(flag)
    buyers = (
        _build_audience_base(tables, scope, products)
        .filter(condition)
        .select("partner_id")
        .distinct()
    )
    contacts = tables["partners"].select(
        "partner_id", *rtrim_columns("name", "phone", "phone2"), _normalized_email()
    )
    return contacts.join(buyers, "partner_id")


def product_mailing_list(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Return the product and the buyer's complete postal address for each paid invoice line."""
    tables = open_tables(spark, source)
    addresses = _get_partners_with_address(tables, "inner")
    invoices = get_live_documents(tables, ops.INVOICE, scope).filter(is_paid())
    invoice_addresses = join_dimension(
        invoices, addresses, "partner_id", "inner", spread="doc_id"
    )
    invoice_addresses = invoice_addresses.select("doc_id", *addresses.columns)
    lines = tables["doc_lines"].select("doc_id", "line_no", "product_id").dropna()
    return join_dimension(lines, invoice_addresses, "doc_id", "inner", spread="line_no")


def approx_distinct_buyers(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct buyers per brand and month, plus a per-brand total with a null month.

    Totals merge the monthly HyperLogLog sketches, so the set of buyers is never materialized.
    The standard error is about ``1.04 / sqrt(2 ** precision)``: 0.8% by default.
    """
    tables = open_tables(spark, source)
    orders = get_sales_orders(tables, scope).filter(
        is_paid() & F.col("partner_id").isNotNull() & F.col("doc_date").isNotNull()
    )
    lines = get_document_lines(tables, orders, "partner_id", month_of("doc_date"))
    brands = tables["products"].select("product_id", "brand")
    return (
        join_product_attributes(tables, lines, brands, "inner")
        .groupBy("brand", "month")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("partner_id", precision).alias("sketch"),
        )
        .groupingSets([["brand", "month"], ["brand"]], "brand", "month")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def subscriber_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscribers whose access is set to expire although they have not cancelled."""
    active_states = F.filter(
        "access_states",
        lambda access: access.ended_at.isNull() & (access.state != CANCELLED_STATE),
    )
    return (
        open_tables(spark, source)["partners"]
        .filter(
            (F.col("access_level") == SUBSCRIBER_LEVEL)
            & F.col("access_expires_at").isNotNull()
        )
        .select(
            "partner_id",
            F.explode(F.array_distinct(active_states["state"])).alias("state"),
            "access_expires_at",
        )
    )


def _get_cities(tables: Tables) -> DataFrame:
    return get_current_codes(tables, "CITY", city=F.rtrim("name"), state="tag")


def _get_partners_with_address(
    tables: Tables, how: str, *contact_columns: str
) -> DataFrame:
    """Resolve partners' address codes to names. An ``inner`` join keeps only complete addresses."""
    return (
        tables["partners"]
        .join(get_current_codes(tables, "STREET", street="name"), "street_code", how)
        .join(
            get_current_codes(tables, "DISTRICT", district="name"), "district_code", how
        )
        .join(_get_cities(tables), "city_code", how)
        .select(
            "partner_id",
            *rtrim_columns(
                "name",
                *contact_columns,
                "street",
                "house_number",
                "district",
                "city",
                "state",
                "postcode",
            ),
        )
    )


def _find_matching_products(
    tables: Tables,
    search: str | None,
    category_code: int | None,
    product_id: int | None,
) -> DataFrame:
    is_match = (F.col("category_code") == category_code) | (
        F.col("product_id") == product_id
    )
    if search:
        is_match |= name_contains(search)
    return tables["products"].filter(is_match).select("product_id")


def _build_audience_base(
    tables: Tables, scope: Scope, products: DataFrame
) -> DataFrame:
    headers = get_live_documents(tables, AUDIENCE_OPERATIONS, scope)
    headers = headers.filter(
        is_paid() | awaits_payment() | F.col("payment_status").isNull()
    )
    paid = is_true(is_paid()).alias("paid")
    lines = get_document_lines(tables, headers, "partner_id", "op", "doc_date", paid)
    purchases = (
        join_product_attributes(tables, lines, products, "inner")
        .groupBy("partner_id", "product_id", "op", "paid")
        .agg(
            F.max("doc_date").alias("last_bought"),
            is_true(F.bool_or(is_sold_line())).alias("loose"),
        )
    )
    contact_flags = tables["partners"].select(
        "partner_id",
        is_true("opted_in").alias("opted_in"),
        _has_email().alias("has_email"),
    )
    return join_dimension(
        purchases,
        contact_flags,
        "partner_id",
        "inner",
        spread="product_id",
        profile=headers,
    )


def _normalized_email() -> Column:
    return F.lower(F.rtrim("email")).alias("email")


def _has_email() -> Column:
    return is_true(~_normalized_email().isin("", PLACEHOLDER_EMAIL))
