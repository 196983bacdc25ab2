"""Import staged sign-ups as paid subscription orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import first_label, or_zero
from tillwork.functions.dates import start_of_day
from tillwork.maintenance.addresses import assign_address_codes
from tillwork.maintenance.customer_matching import match_customers
from tillwork.maintenance.signups import get_imported_subscriptions, get_pending_signups
from tillwork.model.code_lists import entries
from tillwork.operators.checkpoints import materialize
from tillwork.operators.ranking import with_running_count
from tillwork.operators.updates import update_rows
from tillwork.scope import DEFAULT_AS_OF
from tillwork.sources.releases import OutDir, next_snapshot
from tillwork.sources.schemas import STORED_AMOUNT, conform_to_schema
from tillwork.sources.tables import Source, Tables, open_tables

# Constant values for the header and the single line of every imported order.
SUBSCRIPTION_HEADER_DEFAULTS = {
    "op": ops.SUBSCRIPTION,
    "terms": 80,
    "seller_code": 371,
    "payment_status": "E",
    "is_open": True,
    "freight": 0,
    "discount": 0,
    "line_discounts": 0,
}
SUBSCRIPTION_LINE_DEFAULTS = {
    "line_no": 1,
    "product_id": 19192,
    "unit": "UN",
    "usage": "R",
    "delivered": 0,
    "discount": 0,
    "icms_base": 0,
    "icms_rate": 0,
    "icms": 0,
    "ipi": 0,
    "substitution_tax": 0,
    "is_open": True,
    "reserves": False,
    "stock_sign": 0,
}

# New customers are individuals who have opted in to mailings.
NEW_CUSTOMER_DEFAULTS = {"person_type": "F", "opted_in": True}


def import_subscriptions(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
) -> DataFrame:
    """Convert pending sign-ups to paid orders, matching or creating a customer for each.

    Returns every pending sign-up's ``outcome``: ``skipped`` if it already has a live document,
    ``rejected`` if it has no quantity, otherwise ``matched`` or ``created`` with its partner and
    new document. Rejected sign-ups stay pending and are written to ``rejected_signups``. New rows
    are appended to avoid rewriting the large document tables. The import is idempotent.
    """
    tables = open_tables(spark, source)
    staged = tables.stored("signups")
    tables.check("partners", "doc_headers", "doc_lines", "code_lists")

    resolved = materialize(
        _resolve_signup_outcomes(tables, get_pending_signups(staged))
    )
    outcomes = resolved.select(
        "subscription_id", "outcome", "partner_id", "doc_id", "amount"
    )
    outcome = F.col("outcome")
    imported = resolved.filter(F.col("doc_id").isNotNull())
    new_customers, new_address_codes = assign_address_codes(
        tables, resolved.filter(outcome == "created"), as_of
    )
    processed_ids = resolved.filter(outcome != "rejected").select("subscription_id")
    rejected = staged.join(
        resolved.filter(outcome == "rejected"), "subscription_id", "left_semi"
    )
    rejected = rejected.withColumn("reason", F.lit("quantity is missing"))

    with next_snapshot(tables, out_dir, "import_subscriptions") as release:
        if processed_ids.isEmpty():
            release.write("rejected_signups", rejected)
            return outcomes
        release.write_all(
            replace={
                "signups": update_rows(
                    staged,
                    processed_ids,
                    "subscription_id",
                    {"is_pending": F.lit(False)},
                ),
                "rejected_signups": rejected,
            },
            append={
                "code_lists": new_address_codes,
                "partners": _build_new_partners(new_customers, as_of),
                "doc_headers": _build_new_headers(tables, imported, as_of),
                "doc_lines": conform_to_schema(
                    "doc_lines",
                    imported.withColumns(
                        _to_literal_columns(SUBSCRIPTION_LINE_DEFAULTS)
                    ),
                ),
            },
        )
    return outcomes


def _resolve_signup_outcomes(tables: Tables, pending: DataFrame) -> DataFrame:
    """Add ``outcome``, ``partner_id``, ``doc_id`` and ``amount`` to pending sign-ups."""
    already_imported = get_imported_subscriptions(tables).withColumn(
        "has_document", F.lit(True)
    )
    exclusion_outcome = first_label(
        {"skipped": F.col("has_document"), "rejected": F.col("quantity").isNull()}
    )
    validated = pending.join(already_imported, "subscription_id", "left").withColumn(
        "refusal", exclusion_outcome
    )
    is_accepted = F.col("refusal").isNull()
    numbered = with_running_count(
        validated, "number", ["subscription_id"], where=is_accepted
    )

    customers = match_customers(numbered.filter(is_accepted), tables["partners"])
    max_doc_id = or_zero(tables["doc_headers"].agg(F.max("doc_id")).scalar())
    return numbered.join(customers, "subscription_id", "left").withColumns(
        {
            "outcome": F.coalesce(
                "refusal", first_label({"created": F.col("creates")}, "matched")
            ),
            "doc_id": F.when(is_accepted, max_doc_id + F.col("number")),
            "amount": F.when(is_accepted, F.col("unit_price") * F.col("quantity")).cast(
                STORED_AMOUNT
            ),
        }
    )


def _build_new_partners(new_customers: DataFrame, as_of: date) -> DataFrame:
    partner_columns = {
        "legal_name": F.col("name"),
        "registered_at": start_of_day(as_of),
        **_to_literal_columns(NEW_CUSTOMER_DEFAULTS),
    }
    return conform_to_schema("partners", new_customers.withColumns(partner_columns))


def _build_new_headers(tables: Tables, imported: DataFrame, as_of: date) -> DataFrame:
    def get_latest_version(kind: str, code: int) -> Column:
        return (
            entries(tables, kind)
            .filter(F.col("code") == code)
            .agg(F.max("version"))
            .scalar()
        )

    header_columns = {
        "order_number": F.col("doc_id"),
        "op_version": get_latest_version(
            "OPERATION", SUBSCRIPTION_HEADER_DEFAULTS["op"]
        ),
        "terms_version": get_latest_version(
            "TERMS", SUBSCRIPTION_HEADER_DEFAULTS["terms"]
        ),
        "doc_date": F.lit(as_of),
        "changed_at": start_of_day(as_of),
        "total": F.coalesce("total", "amount"),
        **_to_literal_columns(SUBSCRIPTION_HEADER_DEFAULTS),
    }
    return conform_to_schema("doc_headers", imported.withColumns(header_columns))


def _to_literal_columns(values: dict[str, object]) -> dict[str, Column]:
    return {name: F.lit(value) for name, value in values.items()}
