"""Utilities for folders and small text files on any file system that Spark supports."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import SparkSession

_LOAD_PREFIX = "load-"

# By default, Parquet dictionary-encodes every ID and amount until the dictionary reaches 1 MB. A
# small dictionary still fits bands, countries and dates, while high-cardinality columns fall back
# to plain encoding early.
SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": "16384"}


class Folder:
    """A folder on HDFS, an object store or local disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, which resolves to the same location in every session."""
        return self._fs.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._location, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Never overwrites an existing file."""
        temp_path = self._to_path(self._location, f"draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._to_path(self._location, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new folder under ``parent``, deleted on ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/tradecredit-{uuid.uuid4().hex}")
        if self._fs.exists(self._location):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


class VersionedRecord:
    """A small JSON record updated by publishing a new version. Old versions are retained."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its content, or ``(0, {})`` if there is none."""
        # Versions are contiguous, so an exponential search finds the latest in O(log n) checks.
        upper_bound = 1
        while self._folder.has(_get_version_filename(upper_bound)):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda v: not self._folder.has(_get_version_filename(v)),
        )
        if not version:
            return 0, {}
        return version, json.loads(
            self._folder.read_text(_get_version_filename(version))
        )

    def publish(self, content: dict, after: int) -> None:
        """Publish version ``after + 1``. Fails if another writer has already published it."""
        self._folder.publish_text(
            _get_version_filename(after + 1), json.dumps(content, indent=1)
        )


def build_bloom_filter_options(columns: Iterable[str]) -> dict[str, str]:
    """Return Parquet Bloom filter options that let point lookups on ``columns`` skip row groups.

    Each filter uses the smallest of 11 candidate sizes, starting at 1 KB, that fits its values.
    """
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "11"
    return options


def generate_load_name() -> str:
    """Generate a unique folder name for a single write to a table."""
    return f"{_LOAD_PREFIX}{uuid.uuid4().hex}"


def list_unused_loads(table_dir: Folder, used_loads: Iterable[str]) -> list[str]:
    """List the paths of a table's load folders that are not in ``used_loads``."""
    loads = {name for name in table_dir.names() if name.startswith(_LOAD_PREFIX)}
    return [f"{table_dir.path}/{name}" for name in sorted(loads - set(used_loads))]


def _get_version_filename(version: int) -> str:
    return f"{version:010d}.json"
