"""Test helpers for counting a job's table scans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tillwork import Tables


class ScanTracker:
    """Track the input files of every scan in the executed queries."""

    def __init__(self) -> None:
        self._files: list[str] = []

    def add(self, df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                self._files.extend(leaf.relation().inputFiles())

    def of(self, tables: Tables, table_name: str) -> int:
        """Return the highest scan count among the table's files."""
        return self.of_frame(tables.stored(table_name))

    def of_frame(self, df: DataFrame) -> int:
        scan_counts = Counter(self._files)
        return max(scan_counts[file] for file in df.inputFiles())


@contextmanager
def counted_scans() -> Iterator[ScanTracker]:
    """Track scans for every Parquet write, ``collect``, ``count`` and ``isEmpty`` in the block."""
    tracker = ScanTracker()

    def track_scans(action):
        def wrapper(self, *args, **kwargs):
            tracker.add(self._df if isinstance(self, DataFrameWriter) else self)
            return action(self, *args, **kwargs)

        return wrapper

    actions = [(DataFrame, name) for name in ("collect", "count", "isEmpty")]
    with ExitStack() as stack:
        for cls, name in [*actions, (DataFrameWriter, "parquet")]:
            stack.enter_context(
                patch.object(cls, name, track_scans(getattr(cls, name)))
            )
        yield tracker
