"""Access to individual files by path, which Spark's built-in sources and sinks do not provide."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from pathlib import PurePath
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from faresift.session import is_local, register_module_by_value

register_module_by_value(__name__)

# Comma-separated local paths that point to the same network mount on every cluster node.
SHARED_MOUNTS_SETTING = "spark.faresift.sharedMounts"


def resolve_location(spark: SparkSession, location: str) -> tuple[str, str, str]:
    """Return (scheme, host, path), using Spark's default file system if no scheme is given."""
    location = os.fspath(location)
    parts = urlsplit(location)
    if parts.scheme:
        path = location.split(":", 1)[1].removeprefix(f"//{parts.netloc}")
    else:
        path = location
        parts = urlsplit(spark.sql("SET fs.defaultFS").first()["value"])
    return (
        parts.scheme,
        parts.netloc,
        os.path.abspath(path) if parts.scheme == "file" else path,
    )


def get_shared_mounts(spark: SparkSession) -> list[str]:
    """Return the paths configured in `SHARED_MOUNTS_SETTING`."""
    return [
        path for path in spark.conf.get(SHARED_MOUNTS_SETTING, "").split(",") if path
    ]


def is_shared(spark: SparkSession, local_path: str) -> bool:
    """Return whether all tasks are known to see the same files at an absolute local path."""
    return is_local(spark) or any(
        map(PurePath(local_path).is_relative_to, get_shared_mounts(spark))
    )


def _get_entry_path(entry: fs.FileInfo) -> tuple[str, bool]:
    """Return an entry's path and whether it is valid UTF-8. Invalid bytes are escaped."""
    try:
        return entry.path, True
    except UnicodeDecodeError as error:
        return error.object.decode(errors="backslashreplace"), False


class Folder:
    """A folder on local disk, HDFS or an object store. Serializable for use in tasks.

    On a cluster, a local path is rejected unless it passes `is_shared`, because each executor
    would otherwise read and write its own disk.

    Attributes:
        path: the folder's absolute path, without scheme and host.
    """

    def __init__(self, spark: SparkSession, location: str):
        scheme, host, path = resolve_location(spark, location)
        if scheme == "file":
            if not is_shared(spark, path):
                raise ValueError(
                    f"{path} is a local path that {SHARED_MOUNTS_SETTING} lacks"
                )
            self._files = fs.LocalFileSystem()
            self._root = path
        elif path.startswith("/") or not path:
            uri = f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
            self._files, self._root = fs.FileSystem.from_uri(uri)
        else:
            raise ValueError(f"a location on {scheme} must be absolute: {location!r}")
        self._root = self._root.rstrip("/")
        self.path = path.rstrip("/")

    def _resolve(self, path: str) -> str:
        if not path:
            return self._root
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"not a plain path below the folder: {path!r}")
        return f"{self._root}/{path}"

    def ensure(self) -> None:
        """Create the folder if it does not exist."""
        self._files.create_dir(self._root)

    def entries(
        self, path: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, bool]]:
        """Yield (relative path, is_file) for each entry under `path`, or nothing if it is missing.

        Non-UTF-8 bytes in names are backslash-escaped. An escaped path cannot be opened, so for a
        folder with such a name, its files are yielded instead of the folder itself.
        """
        selector = fs.FileSelector(
            self._resolve(path), allow_not_found=True, recursive=recursive
        )
        escaped_dirs = ()
        for entry in self._files.get_file_info(selector):
            entry_path, is_valid_utf8 = _get_entry_path(entry)
            if is_valid_utf8 or entry.is_file:
                yield entry_path[len(self._root) + 1 :], entry.is_file
            elif not recursive:
                escaped_dirs += (f"{entry_path[len(self._root) + 1 :]}/",)
        if escaped_dirs:
            yield from (
                item
                for item in self.entries(path, True)
                if item[0].startswith(escaped_dirs)
            )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return (
            self._files.get_file_info(self._resolve(path)).type != fs.FileType.NotFound
        )

    def read(self, path: str) -> bytes:
        """Read the entire contents of a file."""
        with self._files.open_input_stream(
            self._resolve(path), compression=None
        ) as stream:
            return stream.read()

    def create(self, path: str, content: bytes) -> bool:
        """Write a file if it does not exist, and return whether it was written.

        Writes to a temporary file and renames it, so a crash never leaves a partial file at `path`.
        """
        if self.exists(path):
            return False
        target_path = self._resolve(path)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        self._files.create_dir(parent_dir)
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._files.move(temp_path, target_path)
        return True
