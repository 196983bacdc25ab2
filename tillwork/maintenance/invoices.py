"""Repair e-invoices rejected by the tax authority."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import is_true, or_zero
from tillwork.functions.money import percent_of, sum_amount
from tillwork.functions.text import normalize_text
from tillwork.maintenance.parts import edit_rows, find_rows
from tillwork.model.documents import (
    LINE_KEY,
    is_approved,
    get_live_documents,
    net_value,
)
from tillwork.model.products import is_kit
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_selection
from tillwork.operators.updates import update_rows_in_range
from tillwork.sources.releases import OutDir, next_snapshot
from tillwork.sources.schemas import STORED_AMOUNT
from tillwork.sources.tables import Source, open_tables

HEADER_ICMS_PERCENT = Decimal(18)

# Codes used in a line's tax rows: the ICMS tax code, and the incidence (what the tax is levied on).
ICMS_TAX_CODE = 1
ON_NOTHING, ON_GOODS, ON_FREIGHT = 0, 1, 3

# Line columns needed to recompute the header totals, in addition to the repaired columns.
_TOTALS_INPUT_COLUMNS = (*LINE_KEY, "unit", "amount", "discount")


def repair_invoices_without_freight(
    spark: SparkSession,
    source: Source,
    doc_ids: DataFrame | None = None,
    out_dir: OutDir = None,
) -> DataFrame:
    """Remove freight and kit tax from rejected invoices, then recompute their taxes and totals.

    By default, repairs every live invoice with freight that received a response but was not
    approved. Pass ``doc_ids`` to repair those live invoices instead. Returns the recomputed header
    totals.
    """
    tables = open_tables(spark, source)
    invoices = get_live_documents(tables, ops.INVOICE)
    if doc_ids is None:
        invoices = invoices.filter((F.col("freight") > 0) & ~is_approved())
    else:
        invoices = invoices.join(doc_ids, "doc_id", "left_semi")
    invoices = materialize(invoices.select("doc_id"))

    line_repairs = _line_repair_columns()
    header_repairs = {
        name: F.col(f"change.{name}") for name in ("total", "icms_base", "icms")
    }
    header_repairs |= {
        name: F.lit(0) for name in ("freight", "freight_icms_base", "freight_icms")
    }

    with next_snapshot(
        tables, out_dir, "repair_invoices_without_freight", doc_ids
    ) as release:
        tables.check("doc_headers")
        candidate_lines = find_rows(
            tables, "doc_lines", invoices, (*_TOTALS_INPUT_COLUMNS, *line_repairs)
        )
        invoice_lines = join_selection(
            candidate_lines, invoices, "doc_id", spread="line_no"
        )
        totals = invoices.join(
            _compute_header_totals(invoice_lines.withColumns(line_repairs)),
            "doc_id",
            "left",
        )
        repaired = release.write("repaired_invoices", totals.fillna({"tax_rows": 0}))
        if repaired.isEmpty():
            return repaired

        def repair_lines(df: DataFrame) -> DataFrame:
            return update_rows_in_range(
                df, invoices, "doc_id", line_repairs, spread="line_no"
            )

        def repair_headers(df: DataFrame) -> DataFrame:
            return update_rows_in_range(df, repaired, "doc_id", header_repairs)

        lines = edit_rows(
            tables, release, "doc_lines", invoices, repair_lines, found=candidate_lines
        )
        headers = edit_rows(tables, release, "doc_headers", invoices, repair_headers)
        release.write_all({"doc_lines": lines, "doc_headers": headers})
    return repaired


def _line_repair_columns() -> dict[str, Column]:
    """Build the column expressions that repair an invoice line.

    ICMS is zeroed on kits, which are taxed only through their components. Freight tax rows and ICMS
    rows with no incidence are dropped, and the rest are recomputed from the line's tax base.
    """
    repairs = {
        name: F.when(is_kit(normalize_text("unit")), 0).otherwise(F.col(name))
        for name in ("icms_base", "icms_rate", "icms")
    }
    tax_base = repairs["icms_base"]

    def should_keep(tax_row: Column) -> Column:
        return ~is_true(
            ((tax_row.tax == ICMS_TAX_CODE) & (tax_row.incidence == ON_NOTHING))
            | (tax_row.incidence == ON_FREIGHT)
        )

    def recompute_tax(tax_row: Column) -> Column:
        amount = percent_of(tax_base, tax_row.rate).cast(STORED_AMOUNT)
        return (
            tax_row.withField("base", tax_base)
            .withField("reduced_base", tax_base)
            .withField("amount", amount)
        )

    return repairs | {
        "taxes": F.transform(F.filter("taxes", should_keep), recompute_tax)
    }


def _compute_header_totals(repaired_lines: DataFrame) -> DataFrame:
    tax_rows = repaired_lines.select(
        "*", F.posexplode_outer("taxes").alias("position", "tax_row")
    )
    is_first_row_of_line = or_zero("position") == 0
    icms_base = sum_amount("tax_row.base", where=F.col("tax_row.incidence") == ON_GOODS)
    return tax_rows.groupBy("doc_id").agg(
        sum_amount(
            net_value(), where=is_first_row_of_line & ~is_kit(normalize_text("unit"))
        ).alias("total"),
        icms_base.alias("icms_base"),
        percent_of(icms_base, HEADER_ICMS_PERCENT).alias("icms"),
        F.count("position").alias("tax_rows"),
        sum_amount("tax_row.amount").alias("tax_amount"),
    )
