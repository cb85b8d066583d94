"""Versioned result tables with atomic commits.

Overwriting a Parquet folder in place corrupts it if the job fails midway. Instead, each write goes
to a new folder, and a small commit file then records the folders that make up the table. Nothing
is ever deleted. A table supports one writer at a time and any number of readers. Commits are looked
up by version rather than listed, so the cost of a write does not grow with the table's history.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit, nvl
from pyspark.sql.types import StructType

from faresift.session import get_file_listing_settings, preferring
from faresift.sources.storage import Folder
from faresift.workspace import materialize

BatchId = str | int

# Spark's partition folder name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Append commits record only their new folders, except for a full snapshot at this interval.
FULL_COMMIT_EVERY = 64


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"


def _bounds_path(version: int) -> str:
    return f"row-bounds/{version:012d}.json"


def _attempts_folder(batch_id: BatchId) -> str:
    return f"batches/id={quote(str(batch_id), safe='')}"


class StoredTable:
    """A versioned Parquet table at `location`.

    Args:
        partition_by: date or integer partition columns. Only writers need to specify them.
        sort_by: columns to sort by within each file, which enables data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._location = location
        self._folder = Folder(spark, location)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._known_version = 0

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        stride = 1
        while stride:
            if self._folder.exists(_commit_path(self._known_version + stride)):
                self._known_version, stride = self._known_version + stride, 2 * stride
            else:
                stride //= 2
        return self._known_version

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether `batch_id` has already been committed."""
        attempts = self._folder.entries(_attempts_folder(batch_id))
        names = (path.rpartition("/")[2] for path, _ in attempts)
        versions = (
            int(name) for name in names if name.isdigit() and int(name) <= self.version
        )
        return any(
            self._read_commit(version)["batch_id"] == str(batch_id)
            for version in versions
        )

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the partitions in `partitions_of`."""
        last = self._state()
        if not last["version"]:
            raise FileNotFoundError(f"no table has been committed at {self._location}")
        parts = last["parts"]
        if partitions_of is not None:
            parts = self._touched(last, self._partitions(partitions_of))
        return self._read_parts(parts, StructType.fromJson(last["schema"]))

    def replace(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Overwrite the table with `df`, unless `batch_id` is already committed.

        If `expected_rows` is set, the written row count must match it or nothing is committed.
        """
        if batch_id is None:
            batch_id = uuid.uuid4().hex
        elif self.has_batch(batch_id):
            return
        version = self.version + 1
        parts = self._write_parts(df)
        if expected_rows is not None:
            n_written = self._read_parts(parts, df.schema).count()
            if n_written != expected_rows:
                raise RuntimeError(f"wrote {n_written} rows instead of {expected_rows}")
        self._commit(version, parts, df.schema, batch_id)

    def replace_partitions(
        self, df: DataFrame, partitions_of: DataFrame, batch_id: BatchId
    ) -> None:
        """Overwrite the partitions in `partitions_of` with `df`, unless `batch_id` is committed."""
        if not self.has_batch(batch_id):
            last = self._state()
            self._swap(
                last, self._touched(last, self._partitions(partitions_of)), df, batch_id
            )

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append `df` to the table, unless `batch_id` is already committed."""
        if self.has_batch(batch_id):
            return
        version = self.version + 1
        is_full = version == 1 or version % FULL_COMMIT_EVERY == 0
        existing_parts = self._state()["parts"] if is_full else []
        self._commit(
            version,
            existing_parts + self._write_parts(df),
            df.schema,
            batch_id,
            is_full,
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId,
    ) -> None:
        """Merge `changes_df` into the affected partitions, unless `batch_id` is already committed.

        ``merge_fn(existing_df, changes_df)`` receives the existing rows of those partitions, if
        any, and returns their new contents. Other partitions are neither read nor written.
        """
        if self.has_batch(batch_id):
            return
        last, stale_parts = self._state(), []
        if last["parts"]:
            changes_df = materialize(changes_df, "changes")
            stale_parts = self._touched(last, self._partitions(changes_df))
        if stale_parts:
            existing_df = self._read_parts(
                stale_parts, StructType.fromJson(last["schema"])
            )
            changes_df = merge_fn(existing_df, changes_df).select(changes_df.columns)
        self._swap(last, stale_parts, changes_df, batch_id)

    def rewrite(
        self,
        partitions_of: DataFrame,
        rewrite_fn: Callable[[DataFrame | None, Column | None], DataFrame],
        batch_id: BatchId,
        rows_per_task: int,
    ) -> None:
        """Rewrite partitions like `merge`, but leave repartitioning to the caller.

        ``rewrite_fn(existing_df, is_oversized)`` receives the existing rows of the partitions in
        `partitions_of`, and a predicate for partitions whose existing plus new rows exceed
        `rows_per_task`. Either is None if there are no such partitions. Its result is written
        without a shuffle, so it should co-locate each partition's rows in one task. The ``n_rows``
        column of `partitions_of` is an upper bound on the new rows that each row represents.
        """
        if self.has_batch(batch_id):
            return
        last = self._state()
        new_counts = self._per_partition(partitions_of, F.sum("n_rows"))
        stale_parts = self._touched(last, new_counts)
        bounds = self._row_bounds(last, new_counts, rows_per_task)
        oversized = [name for name in new_counts if bounds[name] > rows_per_task]
        is_oversized = self._partition_name().isin(oversized) if oversized else None
        existing_df = (
            self._read_parts(stale_parts, StructType.fromJson(last["schema"]))
            if stale_parts
            else None
        )
        self._swap(
            last,
            stale_parts,
            rewrite_fn(existing_df, is_oversized),
            batch_id,
            is_gathered=True,
        )
        self._folder.create(
            _bounds_path(last["version"] + 1), json.dumps(bounds).encode()
        )

    def superseded(self) -> list[str]:
        """Return the data folders that the table no longer references, for cleanup.

        Only call this while no job is writing: uncommitted writes also appear unreferenced.
        """
        active_dirs = {
            f"data/{part.partition('/')[0]}" for part in self._state()["parts"]
        }
        all_dirs = {path for path, _ in self._folder.entries("data")}
        return [f"{self._location}/{path}" for path in sorted(all_dirs - active_dirs)]

    def _swap(
        self,
        last: dict,
        stale_parts: list[str],
        df: DataFrame,
        batch_id: BatchId,
        is_gathered: bool = False,
    ) -> None:
        parts = sorted(set(last["parts"]) - set(stale_parts)) + self._write_parts(
            df, is_gathered
        )
        self._commit(last["version"] + 1, parts, df.schema, batch_id)

    def _partition_name(self) -> Column:
        path_segments = [
            concat(lit(f"{name}="), nvl(col(name).cast("string"), lit(_NULL_PARTITION)))
            for name in self._partition_by
        ]
        return concat_ws("/", *path_segments)

    def _partitions(self, df: DataFrame) -> Iterator[str]:
        """Yield the distinct partition names in `df`. No Spark job runs until iteration starts."""
        partitions_df = df.select(*self._partition_by).distinct()
        yield from (
            row[0] for row in partitions_df.select(self._partition_name()).collect()
        )

    def _per_partition(self, df: DataFrame, agg_expr: Column) -> dict[str, int]:
        totals_df = df.groupBy(*self._partition_by).agg(agg_expr.alias("_total"))
        return dict(totals_df.select(self._partition_name(), "_total").collect())

    def _row_bounds(
        self, commit: dict, new_counts: dict[str, int], limit: int
    ) -> dict[str, int]:
        """Return an upper bound on each partition's row count after adding `new_counts`.

        Each `rewrite` persists these bounds for the next. They include rows that have since been
        replaced, so a partition is recounted if its bound is missing or would exceed `limit`.
        """
        path = _bounds_path(commit["version"])
        bounds = (
            json.loads(self._folder.read(path)) if self._folder.exists(path) else {}
        )
        to_recount = [
            name
            for name, n in new_counts.items()
            if bounds.get(name, math.inf) + n > limit
        ]
        if parts := self._touched(commit, to_recount):
            existing_df = self._read_parts(parts, StructType.fromJson(commit["schema"]))
            bounds |= self._per_partition(existing_df, count("*"))
        return bounds | {
            name: bounds.get(name, 0) + n for name, n in new_counts.items()
        }

    def _touched(self, commit: dict, partitions: Iterable[str]) -> list[str]:
        if not commit["parts"]:
            return []
        if commit["partition_by"] != self._partition_by:
            raise ValueError(
                f"{self._location} is partitioned by {commit['partition_by']}"
            )
        affected_partitions = set(partitions)
        return [
            part
            for part in commit["parts"]
            if part.partition("/")[2] in affected_partitions
        ]

    def _read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        base_path = f"{self._location}/data"
        reader = self._spark.read.schema(schema)
        if parts:
            reader = reader.option("basePath", base_path)
        with preferring(self._spark, get_file_listing_settings(self._spark)):
            return reader.parquet(*(f"{base_path}/{part}" for part in parts)).select(
                schema.names
            )

    def _write_parts(self, df: DataFrame, is_gathered: bool = False) -> list[str]:
        output_dir = f"data/step=s{uuid.uuid4().hex}"
        if self._partition_by and not is_gathered:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", *self._partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        df.write.parquet(
            f"{self._location}/{output_dir}", partitionBy=self._partition_by
        )
        written_dirs = [output_dir]
        if self._partition_by:
            written_dirs = [
                path
                for path, is_file in self._folder.entries(output_dir, True)
                if not is_file
            ]
        depth = output_dir.count("/") + len(self._partition_by)
        leaf_dirs = (
            path for path in written_dirs if path.count("/") == path.count("=") == depth
        )
        return sorted(path.removeprefix("data/") for path in leaf_dirs)

    def _commit(
        self,
        version: int,
        parts: list[str],
        schema: StructType,
        batch_id: BatchId,
        is_full: bool = True,
    ) -> None:
        commit = {
            "version": version,
            "batch_id": str(batch_id),
            "schema": schema.jsonValue(),
            "partition_by": self._partition_by,
            "parts": parts,
            "is_full": is_full,
        }
        # This marker points `has_batch` to the version. Only the commit file commits the write.
        self._folder.create(f"{_attempts_folder(batch_id)}/{version}", b"")
        if not self._folder.create(_commit_path(version), json.dumps(commit).encode()):
            raise RuntimeError(
                f"another job changed {self._location} meanwhile; run this again"
            )

    def _read_commit(self, version: int) -> dict:
        return json.loads(self._folder.read(_commit_path(version)))

    def _state(self) -> dict:
        """Return the latest commit, with ``parts`` expanded to the full table snapshot."""
        if not (version := self.version):
            return {"version": 0, "parts": []}
        commits = [self._read_commit(version)]
        while not commits[-1]["is_full"]:
            commits.append(self._read_commit(commits[-1]["version"] - 1))
        return commits[0] | {
            "parts": [part for commit in commits for part in commit["parts"]]
        }


def publish(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the stored table at `location` with `df`, and read it back."""
    table = StoredTable(df.sparkSession, location, partition_by)
    table.replace(df)
    return table.read()


def quarantine_rows(rejected_df: DataFrame, location: str) -> DataFrame:
    """Publish the few rows rejected by a large scan, rebalancing to avoid a small file per task."""
    return publish(rejected_df.hint("rebalance"), location)
