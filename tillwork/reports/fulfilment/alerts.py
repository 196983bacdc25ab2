"""Scheduled checks that append to an ``alerts`` table, which a notifier can use to send email."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork import ops
from tillwork.functions.columns import is_true
from tillwork.functions.money import sum_quantity
from tillwork.model.code_lists import get_current_codes, get_latest_entries
from tillwork.model.documents import (
    is_undelivered,
    get_document_lines,
    get_live_documents,
    undelivered_quantity,
    join_product_attributes,
)
from tillwork.model.products import is_magazine
from tillwork.operators.ranking import get_first_per_key
from tillwork.scope import DEFAULT_AS_OF, UNFILTERED_SCOPE, Scope
from tillwork.sources.releases import OutDir, Release, publish
from tillwork.sources.tables import Source, open_tables

LOW_LABELS_THRESHOLD = 1200
CURRENT_RANGE = "S"


def due_mailout_documents(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    as_of: date = DEFAULT_AS_OF,
    excluded_partners: Sequence[int] = (),
) -> DataFrame:
    """Return undelivered mail-outs per magazine issue dated in or before the ``as_of`` month.

    Mail-outs addressed to ``excluded_partners``, such as the company itself, are filtered out.
    """
    tables = open_tables(spark, source)
    issues = (
        tables["products"]
        .filter(is_magazine() & (F.col("issue_date") <= F.last_day(F.lit(as_of))))
        .select("product_id", "issue_date")
    )
    mailouts = get_live_documents(tables, ops.MAILOUT, scope)
    if excluded_partners:
        mailouts = mailouts.filter(
            ~is_true(F.col("partner_id").isin(*excluded_partners))
        )
    undelivered_lines = get_document_lines(tables, mailouts, "partner_id").filter(
        is_undelivered()
    )
    return (
        join_product_attributes(tables, undelivered_lines, issues, "inner")
        .groupBy("product_id", "issue_date", "doc_id", "partner_id")
        .agg(
            F.count("*").alias("line_count"),
            sum_quantity(undelivered_quantity()).alias("outstanding"),
        )
    )


def due_mailouts_alert(
    spark: SparkSession,
    source: Source,
    scope: Scope = UNFILTERED_SCOPE,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
    excluded_partners: Sequence[int] = (),
) -> DataFrame:
    """Return magazine issues with undelivered mail-outs. Emits one alert per day while any is due.

    Ignores mail-outs to ``excluded_partners``. Publishes ``due_mailout_documents``.
    """
    pending_mailouts = due_mailout_documents(
        spark, source, scope, as_of, excluded_partners
    )
    with publish(spark, out_dir) as release:
        issues = (
            release.write("due_mailout_documents", pending_mailouts)
            .groupBy("product_id", "issue_date")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.count("*").alias("documents"),
                sum_quantity("outstanding").alias("outstanding"),
            )
            .withColumn("due_now", F.col("issue_date") <= as_of)
        )
        due_total = (
            issues.filter("due_now")
            .agg(F.sum("line_count").alias("lines"))
            .filter(F.col("lines") > 0)
        )
        message = F.format_string("%s mail-out lines are due", "lines")
        _append_new_alerts(
            release,
            "due_mailouts",
            as_of,
            due_total.select(F.lit("all issues"), "lines", message),
        )
    return issues


def low_label_ranges_alert(
    spark: SparkSession,
    source: Source,
    threshold: int = LOW_LABELS_THRESHOLD,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
) -> DataFrame:
    """Return active label ranges with fewer than ``threshold`` labels left and no later range.

    Emits one alert per range per day.
    """
    tables = open_tables(spark, source)
    ranges = get_latest_entries(tables, "LABEL_RANGE").withColumnsRenamed(
        {"code": "range_code", "parent_code": "mode_code", "amount": "remaining"}
    )
    low_ranges = (
        get_first_per_key(ranges, ["mode_code"], [F.desc("range_code")])
        .filter((F.col("tag") == CURRENT_RANGE) & (F.col("remaining") < threshold))
        .join(get_current_codes(tables, "MODE", mode_name=F.rtrim("name")), "mode_code")
        .select("range_code", "mode_code", "mode_name", "remaining")
    )
    subject = F.format_string("range %s", "range_code")
    message = F.format_string(
        "Shipping mode %s (%s) has %s labels left",
        "mode_code",
        "mode_name",
        F.floor("remaining"),
    )
    with publish(spark, out_dir) as release:
        _append_new_alerts(
            release,
            "low_label_range",
            as_of,
            low_ranges.select(subject, "remaining", message),
        )
    return low_ranges


def _append_new_alerts(
    release: Release, alert_name: str, day: date, findings: DataFrame
) -> None:
    """Append (subject, figure, message) rows as alerts, skipping those already emitted that day."""
    alerts = findings.toDF("subject", "figure", "message").select(
        F.lit(alert_name).alias("alert"),
        F.lit(day).alias("day"),
        "subject",
        F.col("figure").cast("bigint"),
        "message",
    )
    existing_alerts = release.previous("alerts")
    if existing_alerts is not None:
        alerts = alerts.join(
            existing_alerts.filter(F.col("day") == day),
            ["alert", "day", "subject"],
            "left_anti",
        )
    release.append("alerts", alerts)
