"""Partition layout of landed documents, and helpers for partition pruning.

Headers and lines are partitioned by ``destination`` (live or archive) and ``month`` of the
document date. A job that changes either value moves the rows to the matching partition.
Unpartitioned paths of a table, such as those appended by an import, may contain any rows.

Other tables are partitioned by a single column, ``section``: an id range or a store.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.scope import ALL_TIME, Period
from tillwork.sources.locations import Location

PARTITION_COLUMNS = ("destination", "month")
SECTION_COLUMN = "section"

_PARTITION_PATH_PATTERN = r"/destination=(live|archive)/month=(?:(\d{4}-\d\d-\d\d)|__HIVE_DEFAULT_PARTITION__)"


def is_landed(part: str) -> bool:
    return re.search(f"{_PARTITION_PATH_PATTERN}$", part) is not None


def partition_may_match(part: str, period: Period, live_only: bool) -> bool:
    """Return whether a path may contain rows matching the ``period`` and ``live_only`` filters."""
    if not is_landed(part):
        return True
    destination, month = re.search(f"{_PARTITION_PATH_PATTERN}$", part).groups()
    if live_only and destination != "live":
        return False
    if month is None:
        return period == ALL_TIME
    first_day = date.fromisoformat(month)
    return (
        (period.start or first_day).replace(day=1)
        <= first_day
        <= (period.end or first_day)
    )


def partition_columns_from_path(file_path: Column) -> dict[str, Column]:
    """Parse ``PARTITION_COLUMNS`` from a file path, so a rewritten row keeps its partition."""
    destination, month = (
        F.regexp_extract(file_path, f"{_PARTITION_PATH_PATTERN}/[^/]*$", n)
        for n in (1, 2)
    )
    return {
        "destination": F.coalesce(F.nullif(destination, F.lit("")), F.lit("unsorted")),
        "month": month.try_cast("date"),
    }


def list_month_partitions(root: Location, *destinations: str) -> list[str]:
    """List the ``PARTITION_COLUMNS`` partition paths of the given destinations (default: all)."""
    names = [f"destination={destination}" for destination in destinations]
    folders = [
        root / name for name in names or root.names() if name.startswith("destination=")
    ]
    return [f"{folder.uri}/{month}" for folder in folders for month in folder.names()]


def list_section_partitions(root: Location) -> list[str]:
    """List the partition paths of a folder partitioned by ``SECTION_COLUMN``."""
    return [
        f"{root.uri}/{name}"
        for name in root.names()
        if name.startswith(f"{SECTION_COLUMN}=")
    ]


def section_of(part: str) -> str | None:
    """Return a path's section value as a string, or ``None`` if it is not a section partition."""
    match = re.search(f"/{SECTION_COLUMN}=([^/]*)$", part)
    return match and match[1]
