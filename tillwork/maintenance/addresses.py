"""Resolve free-text addresses to city, district and street codes, creating any missing codes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.functions.dates import start_of_day
from tillwork.functions.text import match_key
from tillwork.maintenance.signups import get_pending_signups
from tillwork.model.code_lists import broadcast_if_small, entries, get_latest_entries
from tillwork.operators.checkpoints import materialize
from tillwork.operators.joins import join_dimension
from tillwork.operators.ranking import with_running_count
from tillwork.scope import DEFAULT_AS_OF
from tillwork.sources.releases import OutDir, next_snapshot
from tillwork.sources.schemas import conform_to_schema
from tillwork.sources.tables import Source, Tables, open_tables

# Maps each address code column to its kind in the code lists.
ADDRESS_CODES = {
    "city_code": "CITY",
    "district_code": "DISTRICT",
    "street_code": "STREET",
}


def conform_signup_addresses(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
) -> DataFrame:
    """Look up or create the city, district and street codes for every pending sign-up.

    Returns each sign-up's three codes. New places are deduplicated and appended to the code lists.
    """
    tables = open_tables(spark, source)
    resolved, new_entries = assign_address_codes(
        tables, get_pending_signups(tables.stored("signups")), as_of
    )
    with next_snapshot(tables, out_dir, "conform_signup_addresses") as release:
        release.append("code_lists", new_entries)
    return resolved.select("subscription_id", *ADDRESS_CODES)


def assign_address_codes(
    tables: Tables, signups: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned sign-ups with address codes, and the new code list rows they require.

    A known postcode determines the city. Otherwise places are matched by name, and cities by name
    and state. If a place has several codes, the highest is used.
    """
    place_keys = {
        "city_code": _place_key(F.lit("CITY"), "city", "state"),
        "district_code": _place_key(F.lit("DISTRICT"), "district", "state"),
        "street_code": _place_key(F.lit("STREET"), "street", "state"),
    }
    known_places = _get_known_places(tables)
    postcode_key = _place_key(F.lit("POSTCODE"), "postcode", "state")
    resolved = signups.withColumns(
        {code_col: F.lit(None).cast("int") for code_col in place_keys}
    )

    def look_up_code(
        df: DataFrame, code_col: str, place_key: Column, places: DataFrame
    ) -> DataFrame:
        keyed = df.withColumn("place", place_key)
        profile = signups.withColumn("place", place_key)
        joined = join_dimension(
            keyed, places, "place", spread="subscription_id", profile=profile
        )
        return _fill_code(joined, code_col)

    for code_col, place_key in [("city_code", postcode_key), *place_keys.items()]:
        resolved = look_up_code(resolved, code_col, place_key, known_places)
    new_places = _assign_new_place_codes(tables, resolved, place_keys)
    for code_col, place_key in place_keys.items():
        resolved = look_up_code(resolved, code_col, place_key, new_places)
    new_entries = new_places.select(
        "place.*", "code", start_of_day(as_of).alias("version")
    )
    return resolved, conform_to_schema("code_lists", new_entries)


def _place_key(kind: Column, name_col: str, state_col: str) -> Column:
    """Build a place's code list join key; null if the name, or a city's state, is blank."""
    is_city = kind == "CITY"
    key = F.struct(
        kind.alias("kind"),
        match_key(name_col).alias("name"),
        F.when(is_city, match_key(state_col)).alias("tag"),
    )
    return F.when(
        match_key(name_col).isNotNull() & (~is_city | match_key(state_col).isNotNull()),
        key,
    )


def _get_known_places(tables: Tables) -> DataFrame:
    resolved_code = F.when(F.col("kind") == "POSTCODE", F.col("parent_code")).otherwise(
        F.col("code")
    )
    kinds = ("POSTCODE", *ADDRESS_CODES.values())
    latest_entries = get_latest_entries(tables, *kinds)
    by_place = latest_entries.groupBy(
        _place_key(F.col("kind"), "name", "tag").alias("place")
    )
    return broadcast_if_small(
        tables, by_place.agg(F.max(resolved_code).alias("code")), *kinds
    )


def _fill_code(joined: DataFrame, code_col: str) -> DataFrame:
    """Fill nulls in ``code_col`` with the ``code`` of the joined ``place``."""
    return joined.withColumn(code_col, F.coalesce(code_col, "code")).drop(
        "place", "code"
    )


def _assign_new_place_codes(
    tables: Tables, signups: DataFrame, place_keys: dict[str, Column]
) -> DataFrame:
    """Assign sequential codes to unmatched places, ordered by the first sign-up that uses each.

    Numbering continues from the highest existing code of the same kind.
    """
    unmatched_keys = F.array_compact(
        F.array(
            *(
                F.when(F.col(code_col).isNull(), place_key)
                for code_col, place_key in place_keys.items()
            )
        )
    )
    new_places = (
        signups.select("subscription_id", F.explode(unmatched_keys).alias("place"))
        .groupBy("place")
        .agg(F.min("subscription_id").alias("first_needed_by"))
        .withColumn("kind", F.col("place.kind"))
    )
    # Safe to broadcast: one row for each of the three kinds.
    max_codes = (
        entries(tables, *ADDRESS_CODES.values())
        .groupBy("kind")
        .agg(F.max("code").alias("highest"))
    )
    numbered = with_running_count(
        new_places, "number", ["first_needed_by"], within=["kind"]
    )
    new_code = (or_zero("highest") + F.col("number")).cast("int")
    return materialize(
        numbered.join(F.broadcast(max_codes), "kind", "left").select(
            "place", new_code.alias("code")
        )
    )
