"""Read and write large numbers of small files as DataFrames of ``file_path`` and ``file_bytes``.

Both listing and reading run on the executors. Spark's ``binaryFile`` source would hold the status
of every file in a single process, and it skips empty files and names starting with ``_`` or ``.``,
all of which the data lake must account for.
"""

import errno
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from faresift.operators.execution import deal_out
from faresift.session import LARGE_ROWS_SETTINGS, preferring, register_module_by_value
from faresift.sources.storage import Folder

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

_ENTRY_TYPE = pa.struct([("file_path", pa.string()), ("is_file", pa.bool_())])
_FILE_TYPE = pa.struct([("file_path", pa.string()), ("file_bytes", pa.binary())])
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 2**20


def _to_record_batch(rows: list[tuple], row_type: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _list_entry_batches(folder: Folder, recursive: bool, batches: Batches) -> Batches:
    entries = []
    for path, is_file in _rows(batches):
        entries.extend([(path, True)] if is_file else folder.entries(path, recursive))
        if len(entries) >= _ENTRIES_PER_BATCH:
            yield _to_record_batch(entries, _ENTRY_TYPE)
            entries = []
    yield _to_record_batch(entries, _ENTRY_TYPE)


def _try_access(
    access: Callable[[str], bytes | bool], path: str
) -> bytes | bool | None:
    """Return ``access(path)``, or None if the path is missing, inaccessible or invalid.

    Other errors, such as network failures, propagate so that Spark retries the task.
    """
    try:
        return access(path)
    except (FileNotFoundError, PermissionError, ValueError):
        return None
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None


def _read_file_batches(folder: Folder, batches: Batches) -> Batches:
    files, batch_bytes = [], 0
    for (path,) in _rows(batches):
        content = _try_access(folder.read, path)
        files.append((path, content))
        batch_bytes += len(path) + len(content or b"")
        if batch_bytes >= _BYTES_PER_BATCH:
            yield _to_record_batch(files, _FILE_TYPE)
            files, batch_bytes = [], 0
    yield _to_record_batch(files, _FILE_TYPE)


def _file_exists_in(folder: Folder) -> Column:
    """Check whether each row's ``file_path`` exists, sending only that column to Python."""

    def check_paths_exist(batch: pa.Array) -> pa.Array:
        paths = batch.to_pylist()
        exists_by_path = {
            path: bool(_try_access(folder.exists, path)) for path in set(paths)
        }
        return pa.array([exists_by_path[path] for path in paths], pa.bool_())

    return arrow_udf(check_paths_exist, "boolean").asNondeterministic()("file_path")


def _create(folder: Folder, batches: Batches) -> Batches:
    n_written = sum(folder.create(path, content) for path, content in _rows(batches))
    yield pa.record_batch({"n_written": pa.array([n_written], pa.int64())})


def list_files(
    spark: SparkSession,
    location: str,
    top_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Recursively list the files under `location` as relative ``file_path`` values.

    Args:
        top_filter: a predicate on top-level entry names. Entries that fail it are not traversed.
    """
    folder = Folder(spark, location)
    entries_df = spark.createDataFrame(
        pa.Table.from_batches([_to_record_batch(list(folder.entries()), _ENTRY_TYPE)])
    )
    if top_filter:
        entries_df = entries_df.filter(top_filter(col("file_path")))
    second_level_df = entries_df.mapInArrow(
        partial(_list_entry_batches, folder, False), entries_df.schema
    )
    descendants_df = deal_out(second_level_df, "file_path").mapInArrow(
        partial(_list_entry_batches, folder, True), entries_df.schema
    )
    return descendants_df.filter("is_file").select("file_path")


def find_existing_files(paths_df: DataFrame, location: str) -> DataFrame:
    """Return distinct ``file_path`` values that exist. Cost scales with input, not folder, size."""
    distinct_paths_df = deal_out(paths_df.select("file_path").distinct(), "file_path")
    return distinct_paths_df.filter(
        _file_exists_in(Folder(paths_df.sparkSession, location))
    )


def filter_missing_files(df: DataFrame, location: str) -> DataFrame:
    """Return rows whose ``file_path`` does not exist. Checks run per task to avoid a shuffle."""
    folder = Folder(df.sparkSession, location)
    if not folder.exists(""):
        return df
    return df.filter(~_file_exists_in(folder))


def read_files(paths_df: DataFrame, location: str) -> DataFrame:
    """Read each ``file_path`` into ``file_bytes``, which is null if the file cannot be opened."""
    reader = partial(_read_file_batches, Folder(paths_df.sparkSession, location))
    return deal_out(paths_df.select("file_path"), "file_path").mapInArrow(
        reader, "file_path string, file_bytes binary"
    )


def write_files(files_df: DataFrame, location: str) -> int:
    """Write each row's ``file_bytes`` to its ``file_path`` and return the number of files written.

    Existing files are skipped, so task retries and reruns are idempotent.
    """
    writer = partial(_create, Folder(files_df.sparkSession, location))
    counts_df = deal_out(
        files_df.select("file_path", "file_bytes"), "file_path"
    ).mapInArrow(writer, "n_written bigint")
    with preferring(files_df.sparkSession, LARGE_ROWS_SETTINGS):
        return counts_df.agg(F.sum("n_written")).first()[0] or 0
