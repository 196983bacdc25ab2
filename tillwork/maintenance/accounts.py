"""Consolidation of subscription accounts when partners are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.columns import or_zero
from tillwork.functions.money import to_amount
from tillwork.operators.updates import update_rows

HISTORY_COLUMNS = ("access_states", "access_payments")

# An access level and its expiry are only meaningful together, so both come from the same partner.
ACCESS_COLUMNS = ("access_level", "access_expires_at")


def with_merged_accounts(partners: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the partners with each merge group's accounts consolidated into its ``survivor_id``.

    Histories are concatenated in partner id order, keeping duplicates. A survivor with no access
    level inherits it from the lowest partner id that has one. The merged histories must fit in a
    single row; members without history add nothing to its size, however many there are.
    """
    survivors = merges.select(
        F.col("survivor_id").alias("partner_id"), "survivor_id"
    ).distinct()
    members = partners.join(merges.unionByName(survivors), "partner_id")
    has_history = sum(or_zero(F.array_size(name)) for name in HISTORY_COLUMNS) > 0
    histories = (F.coalesce(name, F.array()).alias(name) for name in HISTORY_COLUMNS)
    has_level = F.col("access_level").isNotNull()
    accounts = (
        members.withColumn(
            "account", F.when(has_history, F.struct("partner_id", *histories))
        )
        .groupBy("survivor_id")
        .agg(
            F.sort_array(F.collect_list("account")).alias("accounts"),
            F.min(F.when(has_level, F.struct("partner_id", *ACCESS_COLUMNS))).alias(
                "access"
            ),
        )
        .withColumnRenamed("survivor_id", "partner_id")
    )
    history_updates = {
        name: F.flatten(f"change.accounts.{name}") for name in HISTORY_COLUMNS
    }
    access_updates = {
        name: F.when(has_level | F.isnull("change.access"), F.col(name)).otherwise(
            F.col(f"change.access.{name}")
        )
        for name in ACCESS_COLUMNS
    }
    return update_rows(
        partners, accounts, "partner_id", history_updates | access_updates
    )


def account_summary_columns() -> list[Column]:
    """Return a partner's access columns, ``states`` and ``payments`` counts, and total ``paid``."""

    def add_paid_amount(total: Column, payment: Column) -> Column:
        return to_amount(
            total + or_zero(F.when(payment.paid_at.isNotNull(), payment.amount))
        )

    return [
        *map(F.col, ACCESS_COLUMNS),
        *(
            or_zero(F.array_size(name))
            .cast("bigint")
            .alias(name.removeprefix("access_"))
            for name in HISTORY_COLUMNS
        ),
        or_zero(
            F.aggregate("access_payments", to_amount(F.lit(0)), add_paid_amount)
        ).alias("paid"),
    ]
