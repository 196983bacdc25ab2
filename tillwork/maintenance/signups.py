"""Normalize and requeue subscription sign-ups in the staging table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.model.documents import get_live_documents
from tillwork.operators.updates import update_rows
from tillwork.sources.releases import OutDir, next_snapshot
from tillwork.sources.tables import Source, Tables, open_tables

# Maximum length of each text column in the customer table.
TEXT_WIDTHS = {"name": 39, "street": 59, "complement": 29, "district": 19, "city": 19}

# Placeholder for addresses without a house number.
NO_HOUSE_NUMBER = "S/N"


def get_pending_signups(signups: DataFrame) -> DataFrame:
    """Return sign-ups pending import, with text normalized to the customer table's formats."""
    cleaned = {
        name: F.rtrim(F.substring(F.upper(name), 1, width))
        for name, width in TEXT_WIDTHS.items()
    }
    cleaned["tax_id"] = F.translate("tax_id", "./-", "")
    cleaned["house_number"] = F.when(
        F.rtrim("house_number") != "0", F.col("house_number")
    ).otherwise(NO_HOUSE_NUMBER)
    cleaned["phone"] = _formatted_phone()
    return signups.filter(
        F.col("is_pending") | F.col("is_pending").isNull()
    ).withColumns(cleaned)


def get_imported_subscriptions(tables: Tables) -> DataFrame:
    """Return the distinct ``subscription_id`` values referenced by live documents."""
    return (
        get_live_documents(tables)
        .filter(F.col("subscription_id").isNotNull())
        .select("subscription_id")
        .distinct()
    )


def normalize_signups(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending sign-ups with name, tax ID, address and phone normalized for import."""
    return get_pending_signups(open_tables(spark, source)["signups"]).select(
        "subscription_id",
        "name",
        "tax_id",
        "street",
        "house_number",
        "complement",
        "district",
        "city",
        "phone",
    )


def requeue_lost_imports(
    spark: SparkSession,
    source: Source,
    subscription_ids: DataFrame | None = None,
    out_dir: OutDir = None,
) -> DataFrame:
    """Requeue sign-ups that are marked as processed but have no live document.

    Pass ``subscription_ids`` to requeue specific processed sign-ups instead. Returns the new state
    of every sign-up.
    """
    tables = open_tables(spark, source)
    signups = tables.stored("signups")
    processed = signups.filter(~F.col("is_pending")).select("subscription_id")
    if subscription_ids is None:
        to_requeue = processed.join(
            get_imported_subscriptions(tables), "subscription_id", "left_anti"
        )
    else:
        to_requeue = processed.join(
            subscription_ids.select("subscription_id").distinct(), "subscription_id"
        )

    with next_snapshot(
        tables, out_dir, "requeue_lost_imports", subscription_ids
    ) as release:
        to_requeue = release.write("requeued_signups", to_requeue)
        updated_signups = update_rows(
            signups.withColumn("requeued", F.lit(False)),
            to_requeue,
            "subscription_id",
            {"is_pending": F.lit(True), "requeued": F.lit(True)},
        )
        if not to_requeue.isEmpty():
            release.write("signups", updated_signups.drop("requeued"))
    return updated_signups.select("subscription_id", "is_pending", "requeued")


def _formatted_phone() -> Column:
    """Format ``phone`` as area code, two spaces, then nine (mobile) or eight (landline) digits."""
    phone = F.rtrim(F.translate("phone", "()", ""))
    number_length = F.when(F.length(phone) == 11, 9).otherwise(8)
    return F.concat(
        F.substring(phone, 1, 2), F.lit("  "), F.substring(phone, 3, number_length)
    )
