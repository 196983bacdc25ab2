"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

STORED_AMOUNT = "decimal(18,2)"
STORED_QUANTITY = "decimal(18,4)"

_AMT = STORED_AMOUNT
_QTY = STORED_QUANTITY
_TS = "timestamp_ntz"

BACK_OFFICE_SCHEMAS = {
    "doc_headers": f"""
        doc_id bigint, order_number bigint, source_doc_id bigint, op int, op_version {_TS},
        terms int, terms_version {_TS}, partner_id bigint, seller_code int,
        doc_date date, billed_at {_TS}, expected_date date, changed_at {_TS},
        total {_AMT}, freight {_AMT}, discount {_AMT}, line_discounts {_AMT},
        payment_status string, is_open boolean, status string, is_free boolean, free_reason int,
        referral_code int, auth_code string, subscription_id bigint,
        einvoice_status string, einvoice_env int, einvoice_key string,
        icms_base {_AMT}, icms {_AMT}, difal_dest {_AMT}, difal_origin {_AMT},
        freight_icms_base {_AMT}, freight_icms {_AMT}, mode_code int, ship_label string,
        note string, cancelled_at {_TS}, cancel_reason string,
        responses array<struct<response_date: date, hhmmss: int, message: string>>""",
    "doc_lines": f"""
        doc_id bigint, line_no int, product_id bigint, unit string, usage string,
        quantity {_QTY}, delivered {_QTY}, held {_QTY}, unit_price {_QTY},
        amount {_AMT}, discount {_AMT}, unit_cost {_QTY},
        icms_base {_AMT}, icms_rate {_QTY}, icms {_AMT}, ipi {_AMT}, substitution_tax {_AMT},
        is_open boolean, reserves boolean, stock_sign int,
        taxes array<struct<tax: int, incidence: int, base: {_AMT}, reduced_base: {_AMT},
                           rate: {_QTY}, amount: {_AMT}>>""",
    "instalments": f"""
        entry_id bigint, doc_id bigint, partner_id bigint, op int, direction int,
        due_date date, settled_at {_TS}, amount_due {_AMT}, amount_settled {_AMT},
        amount_cheque {_AMT}, is_forecast boolean, is_allocated boolean,
        account_code int, instrument_code int, center_code int, nature_code int,
        company int, settling_company int, bank_reference string, memo string,
        allocations array<struct<center_code: int, share: {_QTY}>>""",
    "products": f"""
        product_id bigint, name string, complement string, brand string, unit string, usage string,
        category_code int, is_active boolean, min_stock {_QTY}, may_go_negative boolean,
        weight {_QTY}, location_code int, icms_group int, pis_group string, cofins_group string,
        author_id bigint, pays_royalty boolean, royalty_type string, royalty_rate {_QTY},
        parent_id bigint, is_variant boolean, issue_date date, telesales boolean,
        listings array<struct<store_code: int, listed: string, price: {_AMT},
                              stock_percent: {_QTY}>>,
        sync struct<available: {_QTY}, stock_dirty: boolean, product_dirty: boolean,
                    modified_at: {_TS}>,
        tv_slots array<struct<starts_at: {_TS}, ends_at: {_TS}, channel: string,
                              phone_number: string, campaign_type: string, status: string,
                              is_live: boolean, calls: int, order_count: int, conversion: {_QTY},
                              sponsors: array<struct<brand: string, mentions: int, sold: int,
                                                     views: int, airtime: int>>>>""",
    "kit_components": f"kit_id bigint, component_id bigint, quantity {_QTY}, price {_AMT}",
    "stock_levels": f"""
        product_id bigint, company int, location_code int,
        on_hand {_QTY}, reserved {_QTY}, min_stock {_QTY}, last_count {_TS}""",
    "product_history": f"""
        product_id bigint, kind string, logged_at {_TS}, list_no int, amount {_QTY}""",
    "partners": f"""
        partner_id bigint, name string, legal_name string, tax_id string, person_type string,
        registered_at {_TS}, email string, phone string, phone2 string, opted_in boolean,
        postcode string, street_code int, house_number string, complement string,
        district_code int, city_code int, access_level int, access_expires_at {_TS},
        access_states array<struct<state: int, ended_at: {_TS}>>,
        access_payments array<struct<method: string, paid_at: {_TS}, amount: {_AMT}>>""",
    "order_control": f"""
        order_ref string, order_number bigint, partner_id bigint, store_code int,
        carrier_charge {_AMT}, carrier_weight {_QTY}, volumetric_weight {_QTY},
        source string, medium string, campaign string,
        tracking array<struct<seen_at: {_TS}, status: string, branch: string>>,
        reshipments array<struct<reshipment_no: int, carrier_charge: {_AMT}>>""",
    "order_events": f"""
        order_ref string, order_number bigint, doc_id bigint, reshipment_no int,
        code string, event_at {_TS}""",
    "signups": f"""
        subscription_id bigint, is_pending boolean, name string, tax_id string, street string,
        house_number string, complement string, district string, postcode string, city string,
        state string, phone string, email string, quantity int, unit_price {_QTY}, total {_AMT},
        note string""",
    "code_lists": f"""
        kind string, code int, version {_TS}, name string, parent_code int, code_group string,
        tag string, amount {_AMT}""",
}

SERVICE_DESK_SCHEMAS = {
    "tickets": f"""
        ticket_id bigint, opened_at {_TS}, category string, department string, agent string,
        requester string""",
    "tasks": f"""
        task_id bigint, created_at {_TS}, delivered_on date, status string, owner int,
        client string, project string, task_type string""",
}

# Quarantine for orphan lines, which had no matching header when they were landed.
QUARANTINE_TABLE = "quarantined_lines"

DOCUMENT_KEYS = {"doc_headers": ("doc_id",), "doc_lines": ("doc_id", "line_no")}

# Maps each document table to its change data capture (CDC) table.
CHANGE_TABLES = {"doc_headers": "doc_header_changes", "doc_lines": "doc_line_changes"}

STOREFRONT_FEEDS = "storefront_feeds"


def _changes_schema(table: str, keys_ddl: str) -> str:
    row_type = f"struct<{BACK_OFFICE_SCHEMAS[table]}>"
    return f"""
        change_set string, sequence bigint, job string, {keys_ddl}, action string,
        old {row_type}, new {row_type}"""


# Tables that exist only in sources that use the corresponding feature.
OPTIONAL_SCHEMAS = {
    "doc_header_changes": _changes_schema("doc_headers", "doc_id bigint"),
    "doc_line_changes": _changes_schema("doc_lines", "doc_id bigint, line_no int"),
    "doc_revisions": f"revision bigint, {BACK_OFFICE_SCHEMAS['doc_headers']}",
    "unit_factors": f"product_id bigint, unit string, factor {_QTY}",
    STOREFRONT_FEEDS: f"""
        feed_no bigint, store_code int, product_id bigint, action string, quantity bigint,
        price {_AMT}""",
}

SCHEMAS = {
    **BACK_OFFICE_SCHEMAS,
    **SERVICE_DESK_SCHEMAS,
    **OPTIONAL_SCHEMAS,
    QUARANTINE_TABLE: BACK_OFFICE_SCHEMAS["doc_lines"],
}

# Letter code columns, which arrive with inconsistent casing and are often padded.
LETTER_CODE_COLUMNS = {
    "doc_headers": ("payment_status", "status", "einvoice_status"),
    "doc_lines": ("unit", "usage"),
    "products": ("brand", "unit", "usage", "pis_group", "cofins_group"),
    "partners": ("person_type",),
    "order_control": ("source", "medium", "campaign"),
    "order_events": ("code",),
    "code_lists": ("code_group", "tag"),
    "unit_factors": ("unit",),
    "tickets": ("category",),
    "tasks": ("status",),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@cache
def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise one error listing all missing columns and type mismatches. Allow extra columns."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in declared_schema(table):
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected}) is missing")
        elif actual_types[field.name] != expected:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected}"
            )
    if errors:
        raise SchemaError(f"table {table}: " + "; ".join(errors))


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select and cast the table's declared columns in order, filling missing ones with null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in declared_schema(table)
        )
    )
