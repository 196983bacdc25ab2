"""Backfill and refresh stored statistics: daily counters and TV slot conversion rates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.money import rounded_ratio
from tillwork.model.code_lists import get_daily_values
from tillwork.model.products import tv_slots
from tillwork.scope import DEFAULT_AS_OF
from tillwork.sources.releases import OutDir, next_snapshot, publish_table
from tillwork.sources.schemas import STORED_QUANTITY, conform_to_schema
from tillwork.sources.tables import Source, open_tables


def carry_forward_statistics(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Forward-fill each counter's missing days, up to the latest day recorded for any counter.

    Only the missing days are appended. Returns all days, each with the ``source_day`` its amount
    was taken from.
    """
    tables = open_tables(spark, source)
    snapshots = get_daily_values(
        tables.stored("code_lists"), "STATISTIC"
    ).withColumnRenamed("day", "source_day")
    last_day = snapshots.agg(F.max("source_day")).scalar()
    next_snapshot_day = F.lead("source_day").over(
        Window.partitionBy("code").orderBy("source_day")
    )
    daily_values = snapshots.withColumn(
        "valid_until", F.coalesce(F.date_sub(next_snapshot_day, 1), last_day)
    ).withColumn("day", F.explode(F.sequence("source_day", "valid_until")))
    filled_rows = daily_values.filter(F.col("day") > F.col("source_day")).withColumn(
        "version", F.col("day")
    )
    with next_snapshot(tables, out_dir, "carry_forward_statistics") as release:
        release.append("code_lists", conform_to_schema("code_lists", filled_rows))
    return daily_values.select(
        F.col("code").alias("counter"), "day", "amount", "source_day"
    )


def rebuild_subscriber_statistics(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
) -> DataFrame:
    """Rebuild daily subscriber counts per access level and state from account history.

    An account's state on a given day is the first one to end after that day. Counts are a running
    sum of state entries and exits, expanded to daily rows only after aggregation. Publishes
    ``subscriber_statistics``.
    """
    intervals = _build_state_intervals(
        open_tables(spark, source)["partners"], as_of + timedelta(days=1)
    )
    group_keys = ["access_level", "state"]
    delta = F.explode(F.create_map("since", F.lit(1), "until", F.lit(-1))).alias(
        "since", "change"
    )
    net_changes = (
        intervals.select(*group_keys, delta)
        .groupBy(*group_keys, "since")
        .agg(F.sum("change").alias("net"))
    )

    window = Window.partitionBy(*group_keys).orderBy("since")
    running_totals = net_changes.withColumns(
        {"accounts": F.sum("net").over(window), "until": F.lead("since").over(window)}
    )
    day = F.explode(F.sequence("since", F.date_sub("until", 1))).alias("day")
    daily_counts = running_totals.filter("accounts > 0").select(
        day, *group_keys, "accounts"
    )
    return publish_table("subscriber_statistics", daily_counts, out_dir)


def refresh_slot_conversion(
    spark: SparkSession, source: Source, out_dir: OutDir = None
) -> DataFrame:
    """Recompute and store each TV slot's conversion rate (orders per 100 calls).

    Returns all slots, flagging those whose rate changed.
    """
    tables = open_tables(spark, source)
    products = tables.stored("products")
    refreshed_slots = F.transform(
        "tv_slots",
        lambda slot: slot.withField(
            "conversion", _conversion_rate(slot.calls, slot.order_count)
        ),
    )
    with next_snapshot(tables, out_dir, "refresh_slot_conversion") as release:
        release.write("products", products.withColumn("tv_slots", refreshed_slots))

    conversion = _conversion_rate(F.col("calls"), F.col("order_count"))
    return tv_slots(products, "calls", "order_count", "conversion").select(
        "product_id",
        "slot_no",
        conversion.alias("conversion"),
        (~conversion.eqNullSafe(F.col("conversion"))).alias("changed"),
    )


def _conversion_rate(calls: Column, orders: Column) -> Column:
    per_100_calls = rounded_ratio(orders.cast("bigint") * 100, calls, places=4)
    return (
        F.when((calls == 0) | (orders == 0), 0)
        .otherwise(per_100_calls)
        .cast(STORED_QUANTITY)
    )


def _build_state_intervals(partners: DataFrame, end_exclusive: date) -> DataFrame:
    """Return the half-open date interval ``[since, until)`` for each state of each account."""
    states = partners.filter(F.col("registered_at").isNotNull()).select(
        "partner_id",
        "access_level",
        F.col("registered_at").cast("date").alias("registered_on"),
        F.posexplode("access_states").alias("place", "spell"),
    )
    until = F.least(F.col("spell.ended_at").cast("date"), F.lit(end_exclusive))
    window = Window.partitionBy("partner_id").orderBy(
        F.asc_nulls_last("spell.ended_at"), F.desc("place")
    )
    since = F.greatest(F.lag(until).over(window), "registered_on")
    intervals = states.select(
        "access_level", "spell.state", since.alias("since"), until.alias("until")
    )
    return intervals.filter("since < until")
