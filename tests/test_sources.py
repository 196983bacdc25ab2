"""Tests for reading tables and publishing them atomically."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.shops import order, values
from tillwork import Tables
from tillwork.operators.checkpoints import materialize
from tillwork.sources import releases
from tillwork.sources.locations import get_shared_folder
from tillwork.sources.releases import next_snapshot, publish, publish_table
from tillwork.sources.schemas import SchemaError, conform_to_schema


def test_default_read_normalizes_codes_and_stored_read_preserves_them(spark, shop):
    tables = Tables(spark, shop(doc_headers=[order(1, payment_status="e  ")]))
    assert values(tables["doc_headers"], "payment_status") == [("E",)]
    assert values(tables.stored("doc_headers"), "payment_status") == [("e  ",)]


def test_schema_error_lists_all_mismatches(spark, shop):
    components = (
        Tables(spark, shop())["kit_components"]
        .drop("price")
        .withColumn("quantity", F.lit(1.0))
    )
    with pytest.raises(
        SchemaError,
        match=r"quantity is double, expected decimal\(18,4\); column price .* is missing",
    ):
        Tables(spark, {"kit_components": components}).check("kit_components")


def test_releases_overwrite_and_append_without_changing_other_tables(spark, out):
    publish_table("kept", spark.range(1), out)
    for i in range(5):
        with publish(spark, out) as release:
            df = spark.range(i, i + 1)
            release.write_all({"replaced": df}, append={"grown": df})
    tables = Tables(spark, out)
    assert [tables[name].count() for name in ("kept", "grown")] == [1, 5]
    assert values(tables["replaced"]) == [(4,)]


def test_failed_write_publishes_nothing_and_leaves_no_files(spark, out):
    publish_table("good", spark.range(1), out)
    paths_before = set(Path(out).rglob("*"))
    with pytest.raises(PySparkException, match="boom"), publish(spark, out) as release:
        release.write_all(
            {
                "good": spark.range(2),
                "bad": spark.range(2).filter(F.raise_error("boom").isNull()),
            }
        )
    assert Tables(spark, out)["good"].count() == 1
    assert set(Path(out).rglob("*")) == paths_before


def test_run_interrupted_before_commit_can_be_retried(spark, out, monkeypatch):
    def append_row():
        with publish(spark, out) as release:
            release.append("rows", spark.range(1))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(releases, "write_manifest", raise_interrupt)
        append_row()
    append_row()
    assert Tables(spark, out)["rows"].count() == 1


def test_conflicting_publish_does_not_overwrite_concurrent_commit(spark, out):
    with pytest.raises(FileExistsError), publish(spark, out) as stale_release:
        stale_release.write("rows", spark.range(1))
        publish_table("rows", spark.range(2), out)
    assert Tables(spark, out)["rows"].count() == 2


def test_job_with_stale_snapshot_does_not_overwrite_newer_snapshot(spark, shop):
    source = shop(doc_headers=[order(1)])
    stale_tables = Tables(spark, source)
    first_writer_tables = Tables(spark, source)
    publish_table("some_report", spark.range(1), source)
    with next_snapshot(first_writer_tables, source, "repair") as release:
        release.write("doc_headers", first_writer_tables.stored("doc_headers").limit(0))
    with (
        pytest.raises(FileExistsError, match="changed doc_headers"),
        next_snapshot(stale_tables, source, "repair"),
    ):
        pass
    assert Tables(spark, source)["doc_headers"].isEmpty()


def test_open_tables_have_snapshot_isolation(spark, out):
    publish_table("rows", spark.range(1), out)
    snapshot = Tables(spark, out)
    publish_table("rows", spark.range(2), out)
    assert snapshot["rows"].count() == 1


def test_copy_of_published_folder_reads_its_own_files(spark, out, tmp_path):
    publish_table("rows", spark.range(3), out)
    copied_dir = shutil.copytree(out, tmp_path / "a copy")
    df = Tables(spark, copied_dir)["rows"]
    assert df.count() == 3
    assert all("/a%20copy/" in path for path in df.inputFiles())


@pytest.mark.parametrize("as_frames", [False, True])
def test_snapshot_is_complete_for_folder_and_dataframe_sources(
    spark, shop, out, as_frames
):
    tables = Tables(spark, shop(doc_headers=[order(1)], partners=[{"partner_id": 9}]))
    if as_frames:
        tables = Tables(
            spark, {name: tables.stored(name) for name in ("doc_headers", "partners")}
        )
    with next_snapshot(tables, out, "repair") as release:
        release.append(
            "doc_headers",
            conform_to_schema("doc_headers", spark.range(2, 3).toDF("doc_id")),
        )
    snapshot = Tables(spark, out)
    assert values(snapshot.stored("doc_headers"), "doc_id") == [(1,), (2,)]
    assert values(snapshot.stored("partners"), "partner_id") == [(9,)]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).uri.removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
