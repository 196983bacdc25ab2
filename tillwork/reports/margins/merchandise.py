"""Margin reports for listings, kits and brands."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.arrays import select_fields
from tillwork.functions.columns import first_label, or_zero
from tillwork.functions.money import (
    amount_sums,
    extended_amount,
    percent_of,
    ratio,
    rounded_ratio,
    sum_amount,
    sum_quantity,
    to_amount,
    to_quantity,
)
from tillwork.model.documents import (
    has_op,
    is_confirmed,
    is_paid,
    get_document_lines,
    get_live_documents,
    net_value,
)
from tillwork.model.pricing import (
    get_current_rates,
    convert_cost_to_traded_unit,
    get_unit_costs,
)
from tillwork.model.products import get_active_products, is_kit
from tillwork.model.stock import with_stock
from tillwork.operators.joins import join_dimension
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source, open_tables

# Percentages deducted from a component's price: three sales taxes and overhead.
ICMS_PERCENT = Decimal("18")
PIS_PERCENT = Decimal("0.65")
COFINS_PERCENT = Decimal("3")
OVERHEAD_PERCENT = Decimal("15")

# Tax groups that are exempt from ICMS, and the group that is exempt from PIS or COFINS.
ICMS_EXEMPT_GROUPS = (1, 2)
EXEMPT = "ISENTO"

_KIT_DEDUCTIONS = ("icms", "pis", "cofins", "overhead", "cost")


def listing_margin(
    spark: SparkSession, source: Source, brands: Sequence[str] | None = None
) -> DataFrame:
    """Return margin and markup for each listing of an active item, at list price and store price.

    ``store_share`` is the portion of the stock balance allocated to the store. ``warning`` gives
    the reason the item cannot currently be sold.
    """
    tables = open_tables(spark, source)
    items = get_active_products(tables, brands).filter(~is_kit())
    items = items.select(
        "product_id",
        select_fields("listings", "store_code", "price", "stock_percent").alias(
            "listings"
        ),
    )
    listings = (
        with_stock(tables, items)
        .join(get_current_rates(tables, "cost", "price"), "product_id", "left")
        .select(
            "product_id",
            "cost",
            "price",
            "balance",
            F.posexplode("listings").alias("position", "listing"),
        )
    )
    cost = F.col("cost")
    price = F.col("price")
    store_price = F.col("listing.price")
    warnings = {
        "no_price": cost.isNull() | price.isNull(),
        "no_stock": F.col("balance") <= 0,
    }
    return listings.select(
        "product_id",
        (F.col("position") + 1).alias("listing_no"),
        "listing.store_code",
        "cost",
        "price",
        to_quantity(or_zero(price) - or_zero(cost)).alias("margin"),
        or_zero(ratio(price, cost)).alias("markup"),
        to_quantity(or_zero(store_price - cost)).alias("store_margin"),
        or_zero(ratio(store_price, cost)).alias("store_markup"),
        ratio(extended_amount("balance", "listing.stock_percent"), F.lit(100)).alias(
            "store_share"
        ),
        first_label(warnings).alias("warning"),
    )


def kit_component_profitability(
    spark: SparkSession, source: Source, times_quantity: bool = False
) -> DataFrame:
    """Return each component's contribution to kit profit after taxes, overhead and cost.

    Every term is rounded to cents. A component's unit cost is counted once regardless of its
    quantity in the kit, unless ``times_quantity`` is set.
    """
    tables = open_tables(spark, source)
    tax_groups = tables["products"].select(
        "product_id", "icms_group", "pis_group", "cofins_group"
    )
    component_attributes = tax_groups.join(
        get_unit_costs(tables), "product_id", "left"
    ).withColumnRenamed("product_id", "component_id")
    price = or_zero("price")

    def calculate_tax(percent: Decimal, is_exempt: Column) -> Column:
        return F.when(is_exempt, 0).otherwise(percent_of(price, percent))

    cost = (
        extended_amount("quantity", "unit_cost")
        if times_quantity
        else F.col("unit_cost")
    )
    components = join_dimension(
        tables["kit_components"],
        component_attributes,
        "component_id",
        "inner",
        spread="kit_id",
    ).select(
        "kit_id",
        "component_id",
        to_amount(price).alias("price"),
        calculate_tax(
            ICMS_PERCENT, F.col("icms_group").isin(*ICMS_EXEMPT_GROUPS)
        ).alias("icms"),
        calculate_tax(PIS_PERCENT, F.col("pis_group") == EXEMPT).alias("pis"),
        calculate_tax(COFINS_PERCENT, F.col("cofins_group") == EXEMPT).alias("cofins"),
        percent_of(price, OVERHEAD_PERCENT).alias("overhead"),
        to_amount(or_zero(cost)).alias("cost"),
    )
    return components.withColumn(
        "profit", to_amount(F.col("price") - sum(map(F.col, _KIT_DEDUCTIONS)))
    )


def kit_profitability(
    spark: SparkSession, source: Source, times_quantity: bool = False
) -> DataFrame:
    """Return the profit per kit after taxes, overhead and component costs."""
    components = kit_component_profitability(spark, source, times_quantity)
    return components.groupBy("kit_id").agg(
        *amount_sums("price", *_KIT_DEDUCTIONS, "profit")
    )


def product_margin(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Compare paid sales to confirmed purchases and cost per item and unit, with average prices."""
    tables = open_tables(spark, source)
    is_sale = has_op(ops.SALES) & is_paid()
    is_purchase = has_op(ops.PURCHASES) & is_confirmed()
    headers = get_live_documents(tables, (*ops.SALES, *ops.PURCHASES), scope).filter(
        is_sale | is_purchase
    )
    is_sale_line = F.col("sold")
    product_totals = (
        get_document_lines(tables, headers, has_op(ops.SALES).alias("sold"))
        .filter(~is_kit())
        .groupBy("product_id", "unit")
        .agg(
            sum_amount(net_value(), where=is_sale_line, empty=0).alias("sold_net"),
            sum_quantity("quantity", where=is_sale_line, empty=0).alias(
                "sold_quantity"
            ),
            sum_amount(net_value(), where=~is_sale_line, empty=0).alias("bought_net"),
            sum_quantity("quantity", where=~is_sale_line, empty=0).alias(
                "bought_quantity"
            ),
        )
    )
    totals_with_brand = product_totals.join(
        tables["products"].select("product_id", "brand"), "product_id"
    )
    totals_with_cost = convert_cost_to_traded_unit(
        tables, totals_with_brand.join(get_unit_costs(tables), "product_id", "left")
    ).select(
        "brand",
        *product_totals.columns,
        _ratio_or_zero(F.col("sold_net"), "sold_quantity").alias("average_sale_price"),
        _ratio_or_zero(F.col("bought_net"), "bought_quantity").alias(
            "average_purchase_price"
        ),
        "unit_cost",
        to_amount(or_zero(extended_amount("sold_quantity", "unit_cost"))).alias("cost"),
    )
    return _with_margins(totals_with_cost)


def brand_margin(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    out_dir: OutDir = None,
) -> DataFrame:
    """Compare paid sales to confirmed purchases and cost of goods sold per brand and unit.

    Publishes ``product_margin``.
    """
    products = publish_table(
        "product_margin", product_margin(spark, source, scope), out_dir
    )
    brand_totals = products.groupBy("brand", "unit").agg(
        sum_amount("sold_net").alias("sold_net"),
        sum_quantity("sold_quantity").alias("sold_quantity"),
        sum_amount("bought_net").alias("bought_net"),
        sum_quantity("bought_quantity").alias("bought_quantity"),
        sum_amount(extended_amount("sold_quantity", "unit_cost"), empty=0).alias(
            "cost"
        ),
    )
    return _with_margins(brand_totals)


def _with_margins(totals: DataFrame) -> DataFrame:
    net_sales = F.col("sold_net")
    margin = to_amount(net_sales - F.col("cost"))
    return totals.withColumns(
        {
            "margin": margin,
            "purchase_margin": to_amount(net_sales - F.col("bought_net")),
            "markup": _ratio_or_zero(net_sales, "cost"),
            "purchase_markup": _ratio_or_zero(net_sales, "bought_net"),
            "margin_pct": _ratio_or_zero(margin * 100, "sold_net"),
        }
    )


def _ratio_or_zero(numerator: Column, denominator: str) -> Column:
    return to_amount(or_zero(rounded_ratio(numerator, denominator)))
