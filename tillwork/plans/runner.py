"""Run a job by name and publish its output."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from tillwork.plans.catalog import Job, find_job
from tillwork.scope import UNFILTERED_SCOPE, Scope
from tillwork.sources.locations import resolve_output_folder
from tillwork.sources.manifests import read_manifest
from tillwork.sources.releases import OutDir, publish_table
from tillwork.sources.tables import Source


def run_named_report(
    spark: SparkSession,
    source: Source,
    report: str = "sales_summary",
    scope: Scope = UNFILTERED_SCOPE,
    where: str | None = None,
    out_dir: OutDir = None,
    **options: object,
) -> DataFrame:
    """Run a report or drill-down, publish the result to ``out_dir`` under its name, and return it.

    ``where`` is a SQL predicate on the result's columns, for drilling into one key. Filtered output
    is published as ``<name>_selection``, since other jobs may read the full table. ``options`` are
    job-specific arguments. Unsupported arguments raise an error rather than being ignored.
    """
    job = find_job(report)
    folder = resolve_output_folder(spark, out_dir)
    paths_before = read_manifest(folder).tables.get(report)
    result = job(spark, source, **build_job_arguments(job, scope, folder.uri, options))
    if where:
        return publish_table(f"{report}_selection", result.filter(where), folder.uri)
    paths_after = read_manifest(folder).tables.get(report)
    published_by_job = paths_after != paths_before and paths_after[0].startswith(
        f"{folder.uri}/"
    )
    return result if published_by_job else publish_table(report, result, folder.uri)


def build_job_arguments(
    job: Job, scope: Scope, out_dir: OutDir, options: dict[str, object]
) -> dict[str, object]:
    """Build a job's keyword arguments and validate them against its signature."""
    signature = inspect.signature(job)
    kwargs = dict(options)
    if "out_dir" in signature.parameters:
        kwargs["out_dir"] = out_dir
    if "scope" in signature.parameters:
        kwargs["scope"] = scope
    elif scope.at_any_date() != UNFILTERED_SCOPE:
        raise ValueError(
            f"{job.__name__} cannot be narrowed by operation, payment, seller or partner"
        )
    elif scope != UNFILTERED_SCOPE:
        kwargs["period"] = scope.period
    try:
        signature.bind("spark", "source", **kwargs)
    except TypeError as error:
        raise ValueError(f"{job.__name__}: {error}") from None
    return kwargs
