"""Sales by agreed payment terms and by the payment instruments actually used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.money import amount_sums, sum_amount
from tillwork.functions.text import normalize_text
from tillwork.model.code_lists import get_code_versions, get_current_codes
from tillwork.model.documents import goods_value, is_paid, get_sales_orders
from tillwork.model.instalments import get_document_instrument_groups
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.tables import Source, open_tables

# Stripped from names so that card brand variants of the same payment terms share one label.
CARD_BRAND_SUFFIXES = (" MASTER/DINERS", " VISA/AMEX")


def sales_by_payment_terms(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Aggregate sales by payment terms and by default instrument; each dimension sums to total sales.

    Orders join to the terms version they were placed under, even if the terms were later renamed.
    """
    tables = open_tables(spark, source)
    terms = get_code_versions(
        tables,
        "TERMS",
        "terms",
        terms_label=_terms_label(),
        instrument_code="parent_code",
    )
    return (
        get_sales_orders(tables, scope)
        .join(terms, ["terms", "terms_version"], "left")
        .join(
            get_current_codes(tables, "INSTRUMENT", instrument=normalize_text("name")),
            "instrument_code",
            "left",
        )
        .unpivot(
            "total",
            [F.col("terms_label").alias("terms"), "instrument"],
            "dimension",
            "label",
        )
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("orders"), *amount_sums("total"))
    )


def sales_by_instrument_group(
    spark: SparkSession, source: Source, scope: Scope = UNFILTERED_SCOPE
) -> DataFrame:
    """Aggregate paid sales by instrument group. An order counts in full in every group it used."""
    tables = open_tables(spark, source)
    return (
        get_sales_orders(tables, scope)
        .filter(is_paid())
        .join(get_document_instrument_groups(tables), "doc_id")
        .groupBy("instrument_group")
        .agg(
            F.count("*").alias("orders"),
            *amount_sums("total"),
            sum_amount(goods_value()).alias("goods"),
        )
    )


def _terms_label() -> Column:
    label = F.upper("name")
    for suffix in CARD_BRAND_SUFFIXES:
        label = F.replace(label, F.lit(suffix))
    return F.rtrim(label)
