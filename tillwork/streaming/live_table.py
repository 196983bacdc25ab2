"""A keyed table maintained by micro-batch upserts from a stream."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.operators.checkpoints import ScratchTables
from tillwork.operators.joins import join_selection
from tillwork.operators.ranking import get_first_per_key
from tillwork.session import STATE_STORE_SETTINGS, temporary_settings
from tillwork.sources.layout import section_of
from tillwork.sources.locations import Location, resolve_output_folder
from tillwork.sources.manifests import Manifest, read_manifest
from tillwork.sources.releases import OutDir, publish
from tillwork.sources.tables import read_paths


def id_range_partition_expr(key: str) -> str:
    """Return SQL that buckets ids into ranges of about a million, wrapping to cap partition count."""
    return f"pmod(shiftright({key}, 20), 4096)"


@dataclass(frozen=True)
class LiveTable:
    """The name, keys and schema of a live table.

    The table is merge-on-read: a batch publishes only its changed rows, and readers take the latest
    row per key. If ``present`` names a boolean column, a row where it is not true is a tombstone
    that deletes its key.

    ``section`` is a SQL expression over the first key that partitions a growing table. A batch then
    reads only the partitions containing its keys, and each partition is compacted independently
    once it has ``max_parts`` parts, so the cost of a batch does not grow with history.

    A table maintained by another table's stream names that table in ``beside`` and is published in
    its folder.
    """

    name: str
    keys: tuple[str, ...]
    schema: str
    present: str | None = None
    max_parts: int = 20
    section: str | None = None
    beside: LiveTable | None = None

    def read(self, spark: SparkSession, out_dir: str | os.PathLike) -> DataFrame:
        """Read the table as of the last committed batch. Safe to call while the stream runs."""
        return self.rows(spark, read_manifest(self.folder(spark, out_dir)))

    def rows(
        self,
        spark: SparkSession,
        manifest: Manifest,
        key_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table at a release, optionally filtered by distinct values of its first key."""
        parts = manifest.tables.get(self.name, [])
        if key_filter is not None and len(set(map(section_of, parts))) > 1:
            partition_rows = (
                key_filter.selectExpr(f"string({self.section})").distinct().collect()
            )
            # Parts written before the table was partitioned may contain any key.
            partitions_to_read = {None, *(partition for (partition,) in partition_rows)}
            parts = [part for part in parts if section_of(part) in partitions_to_read]
        df = self._read_parts(spark, parts)
        if key_filter is not None:
            df = join_selection(df, key_filter, self.keys[0], spread=self.keys)
        needs_dedup = len(parts) > max(
            len(set(filter(None, map(section_of, parts)))), 1
        )
        current_rows = self._without_removed(self._newest(df) if needs_dedup else df)
        return current_rows.drop("batch_id", *filter(None, [self.present]))

    def upsert(
        self,
        spark: SparkSession,
        out_dir: str | os.PathLike,
        updates: DataFrame | Changes,
        batch_id: int,
    ) -> None:
        """Upsert a batch's changed rows, one per key. Replaying a batch is idempotent.

        Changes to other tables, such as this table's state, are stored in the same folder and
        published atomically with it.
        """
        folder = self.folder(spark, out_dir)
        manifest = read_manifest(folder)
        if manifest.batch_id is not None and batch_id < manifest.batch_id:
            raise RuntimeError(
                f"{folder.uri} is ahead of its stream's checkpoint; start in a new folder"
            )
        changes = updates if isinstance(updates, Mapping) else {self: updates}
        if batch_id == manifest.batch_id:
            # Force evaluation: Spark commits a batch's state only if the batch is computed.
            for changed_rows in changes.values():
                changed_rows.write.format("noop").mode("append").save()
            return
        with publish(spark, folder.uri, batch_id) as release:
            compacted, appended = {}, {}
            for table, changed_rows in changes.items():
                if table.section:
                    release.divide(table.name, table.section)
                versioned_rows = changed_rows.withColumn("batch_id", F.lit(batch_id))
                appended[table.name] = versioned_rows.to(table._stored_schema())
                if parts_to_compact := table._crowded(
                    manifest.tables.get(table.name, [])
                ):
                    release.replace_only(table.name, set(parts_to_compact))
                    latest_rows = table._newest(
                        table._read_parts(spark, parts_to_compact)
                    )
                    compacted[table.name] = table._without_removed(latest_rows)
            release.write_all(compacted, appended)

    def follow(
        self,
        stream: DataFrame,
        out_dir: OutDir,
        interval: str | None,
        compute_changes: Callable[[Batch], DataFrame | Changes] | None = None,
        output_mode: str = "update",
    ) -> DataFrame:
        """Upsert a stream into the table until the query terminates, then return the table.

        If given, ``compute_changes`` transforms each micro-batch into the rows to upsert.
        The state store is RocksDB unless the session configures another provider.
        """
        spark = stream.sparkSession
        out_dir = resolve_output_folder(spark, out_dir).uri
        folder = self.folder(spark, out_dir)

        def apply_batch(rows: DataFrame, batch_id: int) -> None:
            manifest = read_manifest(folder)
            # Read in the outer session to regain adaptive query execution.
            with ScratchTables(read_in=spark) as scratch:
                if compute_changes and batch_id != manifest.batch_id:
                    rows = compute_changes(
                        Batch(batch_id, scratch.keep(rows), manifest, scratch)
                    )
                self.upsert(spark, out_dir, rows, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with temporary_settings(spark, STATE_STORE_SETTINGS):
            query = (
                stream.writeStream.outputMode(output_mode)
                .option("checkpointLocation", f"{folder.uri}/_checkpoint")
                .foreachBatch(apply_batch)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read(spark, out_dir)

    def folder(self, spark: SparkSession, out_dir: str | os.PathLike) -> Location:
        return Location(spark, out_dir) / (self.beside or self).name

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, batch_id bigint")

    def _read_parts(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        return read_paths(spark, parts, self._stored_schema())

    def _crowded(self, parts: list[str]) -> list[str]:
        """Return the parts in partitions that are due for compaction."""
        part_counts = Counter(map(section_of, parts))
        if self.section and None in part_counts:
            return parts
        return [
            part for part in parts if part_counts[section_of(part)] >= self.max_parts
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_first_per_key(df, self.keys, [F.desc("batch_id")])

    def _without_removed(self, df: DataFrame) -> DataFrame:
        return df.filter(self.present) if self.present else df


Changes = Mapping[LiveTable, DataFrame]

# Key-value metadata that a stream persists across batches, such as its progress.
_STREAM_METADATA = LiveTable("marks", ("name",), "name string, value string")


@dataclass(frozen=True)
class Batch:
    """Micro-batch context: input ``rows``, the current manifest and scratch table storage."""

    number: int
    rows: DataFrame
    manifest: Manifest
    scratch: ScratchTables

    def stored(
        self, table: LiveTable, key_filter: DataFrame | None = None
    ) -> DataFrame:
        return table.rows(self.rows.sparkSession, self.manifest, key_filter)

    def marks(self) -> dict[str, str]:
        """Return the stream metadata that earlier batches saved with :meth:`marking`."""
        has_metadata = _STREAM_METADATA.name in self.manifest.tables
        return dict(self.stored(_STREAM_METADATA).collect()) if has_metadata else {}

    def marking(self, **values: object) -> dict[LiveTable, DataFrame]:
        """Return the changes that save these values as string metadata for later batches."""
        metadata = F.map_from_arrays(
            F.lit(list(values)), F.lit(list(map(str, values.values())))
        )
        single_row = self.rows.sparkSession.range(1, numPartitions=1)
        return {
            _STREAM_METADATA: single_row.select(
                F.explode(metadata).alias("name", "value")
            )
        }
