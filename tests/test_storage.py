"""Test folder access, file writes and the shared working folder."""

import os
from types import SimpleNamespace

import pytest

from faresift import workspace
from faresift.sources import folders, storage
from faresift.sources.storage import Folder


def test_existing_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.create("a/b.csv.gz", b"first") and not folder.create(
        "a/b.csv.gz", b"second"
    )
    assert list(folder.entries("a")) == [("a/b.csv.gz", True)]
    assert (tmp_path / "a/b.csv.gz").read_bytes() == b"first"


def test_filesystem_is_resolved_from_uri_scheme(spark):
    folder = Folder(spark, "mock:///lake/补抓 1/")
    assert folder.create("a/b.csv", b"1") and folder.path == "/lake/补抓 1"
    assert list(folder.entries(recursive=True)) == [("a", False), ("a/b.csv", True)]


@pytest.mark.parametrize("path", ["../outside", "/outside", "a/../../outside", "a//b"])
def test_path_traversal_is_rejected(spark, tmp_path, path):
    with pytest.raises(ValueError):
        Folder(spark, f"{tmp_path}/inner").create(path, b"")


def test_intermediate_tables_are_written_to_configured_folder(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert materialized_df.count() == 3 and all(
        shared_folder in path for path in materialized_df.inputFiles()
    )


def test_cluster_never_falls_back_to_a_local_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a separate SparkSession, with `is_local` patched to simulate a cluster."""
    for module in (storage, workspace):
        monkeypatch.setattr(module, "is_local", lambda _: False)
    return spark.newSession()


def test_cluster_rejects_local_folder_unless_declared_shared(cluster, tmp_path):
    cluster.conf.set(storage.SHARED_MOUNTS_SETTING, f"/mnt/other,{tmp_path}/mount")
    Folder(cluster, f"{tmp_path}/mount/lake")
    for location in (f"{tmp_path}/mountain", f"file://{tmp_path}"):
        with pytest.raises(ValueError, match=storage.SHARED_MOUNTS_SETTING):
            Folder(cluster, location)


def test_cluster_verifies_executors_can_access_local_working_folder(
    cluster, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="do not see"
    ):
        patch.setattr(workspace.os, "makedirs", lambda _: None)
        workspace.get_shared_folder(cluster)
    Folder(cluster, workspace.make_unique_path(cluster, "lake"))


def test_write_files_limits_batch_size(spark, tmp_path, monkeypatch):
    original_create = folders._create

    def create_with_batch_size_limit(folder, batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_create(folder, [batch])

    monkeypatch.setattr(folders, "_create", create_with_batch_size_limit)
    monkeypatch.setattr(folders, "deal_out", lambda df, key: df)
    files_df = spark.range(150, numPartitions=1).selectExpr(
        "string(id) AS file_path", "binary(rpad(string(id), 100000, ' ')) AS file_bytes"
    )
    assert folders.write_files(files_df, str(tmp_path)) == 150
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [100_000] * 150
