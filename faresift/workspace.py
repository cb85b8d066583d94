"""Working folders on shared storage that all executors can access and that survives their loss."""

import os
import tempfile
import uuid
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faresift.session import is_local, get_target_parallelism
from faresift.sources.storage import (
    SHARED_MOUNTS_SETTING,
    is_shared,
    resolve_location,
    get_shared_mounts,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _create_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='faresift-')}"


def _is_visible_to_executors(spark: SparkSession, local_path: str) -> bool:
    """Check whether tasks across the cluster see a marker the driver creates in `local_path`."""
    marker_dir = f"{local_path}/mark-{uuid.uuid4().hex}"
    n_tasks = get_target_parallelism(spark)
    os.makedirs(marker_dir)

    def check_marker(batches):
        for _ in batches:
            yield pa.record_batch({"is_there": [os.path.isdir(marker_dir)]})

    results = spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        check_marker, "is_there boolean"
    )
    return results.filter("NOT is_there").count() == 0


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    On a cluster, a local path is accepted only if it is declared or proves to be a shared mount.
    Only a local session, whose tasks all see one disk, falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if is_local(spark):
        return (folder or _create_temp_folder()).rstrip("/")
    error_hint = f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    if not folder:
        raise RuntimeError(error_hint)
    scheme, _, path = resolve_location(spark, folder)
    if scheme == "file" and not is_shared(spark, path):
        if not _is_visible_to_executors(spark, path):
            raise RuntimeError(f"executors do not see {path}; {error_hint}")
        spark.conf.set(
            SHARED_MOUNTS_SETTING, ",".join([*get_shared_mounts(spark), path])
        )
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and the optimizer knows the table's actual size when choosing a join strategy.
    """
    spark = df.sparkSession
    folder = make_unique_path(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
