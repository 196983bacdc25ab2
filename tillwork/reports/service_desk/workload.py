"""Support tickets and development tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.dates import day_of, month_of
from tillwork.functions.money import floor_ratio
from tillwork.operators.levels import aggregate_drill_levels
from tillwork.scope import ALL_TIME, Period
from tillwork.sources.tables import Source, open_tables

DELIVERED_STATUS = "F"
TEAM_SIZE = 5


def ticket_counts(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    by: Sequence[str] = ("day", "category", "department", "agent", "requester"),
) -> DataFrame:
    """Count tickets opened in the period, overall and per ``label`` of each ``dimension``."""
    tickets = open_tables(spark, source)["tickets"].filter(period.holds("opened_at"))
    return _count_by_dimensions(
        tickets.withColumn("day", day_of("opened_at")), by, "tickets"
    )


def task_flow(
    spark: SparkSession, source: Source, team_size: int = TEAM_SIZE
) -> DataFrame:
    """Count created, outstanding and delivered tasks per owner and month.

    Outstanding tasks are counted in the month they were created.
    ``team_mean`` is the month's deliveries divided by ``team_size``, rounded down.
    """
    tasks = open_tables(spark, source)["tasks"]
    is_creation = F.col("milestone") == "created"
    monthly_deliveries = F.sum("delivered").over(Window.partitionBy("month"))
    return (
        tasks.select(
            "owner", _is_outstanding().alias("outstanding"), *_milestone_columns()
        )
        .unpivot(["owner", "outstanding"], None, "milestone", "day")
        .filter(F.col("day").isNotNull())
        .groupBy("owner", month_of("day"))
        .agg(
            F.count_if(is_creation).alias("created"),
            F.count_if(is_creation & F.col("outstanding")).alias("outstanding"),
            F.count_if(~is_creation).alias("delivered"),
        )
        .withColumn("team_mean", floor_ratio(monthly_deliveries, F.lit(team_size)))
    )


def tasks_created(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    by: Sequence[str] = ("day", "owner"),
) -> DataFrame:
    """Count tasks created in the period, overall and per ``label`` of each ``dimension``."""
    tasks = open_tables(spark, source)["tasks"].filter(period.holds("created_at"))
    return _count_by_dimensions(
        tasks.withColumn("day", day_of("created_at")), by, "tasks"
    )


def tasks_delivered(
    spark: SparkSession,
    source: Source,
    period: Period = ALL_TIME,
    by: Sequence[str] = ("day", "owner", "client", "project", "task_type"),
) -> DataFrame:
    """Count tasks delivered in the period, overall and per ``label`` of each ``dimension``."""
    tasks = open_tables(spark, source)["tasks"].filter(
        _is_delivered() & period.holds("delivered_on")
    )
    return _count_by_dimensions(
        tasks.withColumn("day", day_of("delivered_on")), by, "tasks"
    )


def task_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tasks that are still outstanding."""
    return (
        open_tables(spark, source)["tasks"]
        .filter(_is_outstanding())
        .drop("delivered_on")
    )


def _is_delivered() -> Column:
    return F.col("status") == DELIVERED_STATUS


def _is_outstanding() -> Column:
    """Match undelivered tasks. A null status means not yet accepted: neither delivered nor outstanding."""
    return ~_is_delivered() & F.col("delivered_on").isNull()


def _milestone_columns() -> list[Column]:
    return [
        day_of("created_at").alias("created"),
        F.when(_is_delivered(), F.col("delivered_on")).alias("delivered"),
    ]


def _count_by_dimensions(
    df: DataFrame, dimensions: Sequence[str], count_column: str
) -> DataFrame:
    levels = {dimension: [dimension] for dimension in dimensions} | {"all": []}
    counts = aggregate_drill_levels(
        df, levels, [F.count("*").alias(count_column)], label="dimension"
    )
    label = F.coalesce(*(F.col(dimension).cast("string") for dimension in dimensions))
    return counts.select("dimension", label.alias("label"), count_column)
