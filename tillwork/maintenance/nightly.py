"""Run the nightly imports and repairs as a single job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.maintenance.invoices import repair_invoices_without_freight
from tillwork.maintenance.partners import (
    backfill_order_customers,
    merge_duplicate_partners,
)
from tillwork.maintenance.reservations import recompute_reserved_stock, reopen_orders
from tillwork.maintenance.signups import requeue_lost_imports
from tillwork.maintenance.subscriptions import import_subscriptions
from tillwork.scope import DEFAULT_AS_OF
from tillwork.sources.releases import OutDir, next_snapshot
from tillwork.sources.schemas import BACK_OFFICE_SCHEMAS
from tillwork.sources.tables import Source, Tables, open_tables

NIGHTLY_TABLES = tuple(
    name for name in BACK_OFFICE_SCHEMAS if name != "product_history"
)


def nightly_maintenance(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    out_dir: OutDir = None,
    keep_accounts: bool = False,
) -> DataFrame:
    """Run the imports and repairs in order and publish the result atomically.

    Each step reads the previous step's output, so requeued sign-ups are imported in the same run,
    new partners can be merged, and reopened orders reserve their stock. No changes are visible to
    readers until the last step completes, so an interrupted run can simply be restarted. A step
    with no changes rewrites no data. Set ``keep_accounts`` to transfer the subscription accounts of
    merged partners to their survivors.

    Returns the number of rows each step ``changed``, and publishes that as ``nightly_maintenance``
    alongside the steps' own tables.
    """
    merge_options = {"all_references": True, "keep_accounts": keep_accounts}
    # Each step is (job, keyword arguments, SQL predicate selecting the changed rows in its result).
    steps = (
        (requeue_lost_imports, {}, "requeued"),
        (import_subscriptions, {"as_of": as_of}, "outcome IN ('matched', 'created')"),
        (merge_duplicate_partners, merge_options, "true"),
        (backfill_order_customers, {}, "partner_id IS NOT NULL"),
        (repair_invoices_without_freight, {}, "true"),
        (reopen_orders, {}, "true"),
        (recompute_reserved_stock, {"as_of": as_of}, "changed"),
    )
    tables = open_tables(spark, source)
    tables.check(*NIGHTLY_TABLES)
    with next_snapshot(tables, out_dir, "nightly_maintenance") as release:
        workspace, step_metrics = release.workspace(), []
        for step_no, (job, kwargs, change_filter) in enumerate(steps, 1):
            changed_count = (
                job(spark, tables, out_dir=workspace, **kwargs)
                .filter(change_filter)
                .count()
            )
            step_metrics.append(
                F.struct(
                    F.lit(step_no),
                    F.lit(job.__name__),
                    F.lit(changed_count).cast("bigint"),
                )
            )
            tables = Tables(spark, workspace)
        release.replaced |= tables.paths()
        summary = spark.range(1, numPartitions=1).select(
            F.inline(F.array(*step_metrics))
        )
        return release.write(
            "nightly_maintenance", summary.toDF("step_no", "job", "changed")
        )
