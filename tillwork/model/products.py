"""Products, their store listings and their TV slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.arrays import select_fields
from tillwork.functions.columns import ColumnOrName, as_column, is_true
from tillwork.functions.text import contains_text, normalize_text
from tillwork.sources.tables import Tables

# Values that mark a listing as enabled or disabled.
LISTED_VALUES = ("S", "SIM")
DISABLED_VALUES = ("N", "NÃO")

# Inclusive range of category codes for magazine issues.
MAGAZINE_CATEGORY_RANGE = (500000, 599999)

# The first letter of a TV slot's status.
PLANNED = "P"
AIRED = "R"
RECORDED = "G"
SHOWN = "E"
CANCELLED = "C"

_SLOT_LETTER_CODES = ("channel", "phone_number", "campaign_type", "status")


def get_active_products(
    tables: Tables, brands: Sequence[str] | None = None, search: str | None = None
) -> DataFrame:
    """Return active products, optionally filtered by brand and name substring."""
    products = tables["products"].filter("is_active")
    if brands is not None:
        products = products.filter(
            F.col("brand").isin([normalize_text(F.lit(brand)) for brand in brands])
        )
    return products.filter(name_contains(search)) if search else products


def is_kit(unit: ColumnOrName = "unit") -> Column:
    """Check whether a product or line is a kit. A null unit yields null: neither kit nor item."""
    return as_column(unit) == "KT"


def is_for_resale() -> Column:
    return F.col("usage") == "R"


def is_discontinued() -> Column:
    """Check for the "D." name prefix that buyers use to mark a product as discontinued."""
    return F.upper(F.substring("name", 1, 2)) == "D."


def is_magazine() -> Column:
    return F.col("category_code").between(*MAGAZINE_CATEGORY_RANGE)


def name_contains(substring: str) -> Column:
    return contains_text("name", substring) | contains_text("complement", substring)


def product_label() -> Column:
    """Concatenate the product's name and complement."""
    parts = (F.coalesce(F.rtrim(part), F.lit("")) for part in ("name", "complement"))
    return F.rtrim(F.concat_ws(" ", *parts))


def is_listed() -> Column:
    """Check whether any store lists the product. Never null."""
    return is_true(
        F.exists(
            "listings.listed",
            lambda listed: normalize_text(listed).isin(*LISTED_VALUES),
        )
    )


def stores_with_listing_status(*statuses: str) -> Column:
    """Return the distinct store codes whose listing status is in ``statuses``. Never null."""
    listings = select_fields("listings", "store_code", "listed")
    matching = F.filter(
        listings,
        lambda listing: normalize_text(listing.listed).isin(*statuses)
        & listing.store_code.isNotNull(),
    )
    return F.coalesce(F.array_distinct(matching["store_code"]), F.array())


def tv_slots(
    products: DataFrame, *fields: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Explode TV slots into rows of ``product_id``, 1-based ``slot_no``, ``keep`` and ``fields``.

    Letter codes are normalized. The status may be a full word and is truncated to its first letter.
    """

    def extract_field(field: str) -> Column:
        value = (
            normalize_text(f"slot.{field}")
            if field in _SLOT_LETTER_CODES
            else F.col(f"slot.{field}")
        )
        return (F.substring(value, 1, 1) if field == "status" else value).alias(field)

    slots = F.posexplode(select_fields("tv_slots", *fields)).alias("position", "slot")
    return products.select("product_id", *keep, slots).select(
        "product_id",
        (F.col("position") + 1).alias("slot_no"),
        *keep,
        *map(extract_field, fields),
    )
