"""Executor-side access to shared storage by literal path, using Arrow file systems.

An address is a fully qualified path, including scheme and authority. Unlike a URI it is not
percent-encoded, and unlike a path passed to Spark's readers it is never treated as a glob pattern.
"""

import re
from collections.abc import Iterable

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*)|(?=/)))?(.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Fully qualify paths as Spark does, so they resolve identically on every node."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jsc.hadoopConfiguration()
    )
    scheme, authority, cwd = _split_uri(hadoop_fs.getWorkingDirectory().toString())

    def qualify(path: str) -> str:
        if _split_uri(path)[0]:
            return path
        return f"{scheme}://{authority}" + (
            path if path.startswith("/") else f"{cwd}/{path}"
        )

    return [qualify(path).rstrip("/") for path in paths]


class FileSystemCache:
    """Per-task cache of Arrow file systems, keyed by scheme and authority."""

    def __init__(self):
        self._open = {("file", ""): (LocalFileSystem(), "")}

    def locate(self, address: str) -> tuple[FileSystem, str]:
        """Resolve an address to a file system and a path within it."""
        scheme, authority, path = _split_uri(address)
        if (scheme, authority) not in self._open:
            root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            self._open[scheme, authority] = FileSystem.from_uri(root)
        file_system, root = self._open[scheme, authority]
        return file_system, root.rstrip("/") + path


def _split_uri(address: str) -> tuple[str, str, str]:
    return _URI_PATTERN.match(address).groups("")
