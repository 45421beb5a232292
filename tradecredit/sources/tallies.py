"""Cached counts from which the monitoring tables are computed.

Each counts table is small and has rows per ``period``. Each period has a fingerprint of its inputs
(``stamps``), which later runs use to detect stale counts. All tables become visible atomically when
the index that references them is committed.
"""

from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tradecredit.sources.files import (
    Folder,
    VersionedRecord,
    generate_load_name,
    list_unused_loads,
)


class CachedCounts(NamedTuple):
    load: str
    schema: str
    stamps: dict[str, str]


@dataclass(frozen=True)
class CountsIndex:
    """An index of the counts tables (``tallies``) cached for a panel under the monitoring ``rules``.

    ``versions`` identifies the files each panel month was read from. ``digests`` holds checksums of
    each month's scored rows, one per counts table, over the columns that table depends on.
    """

    rules: str | None = None
    versions: dict[date, str] = field(default_factory=dict)
    digests: dict[date, dict[str, str]] = field(default_factory=dict)
    tallies: dict[str, CachedCounts] = field(default_factory=dict)


class CountsStore:
    """Cached counts stored in one directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._index = VersionedRecord(spark, f"{path}/_index")

    def latest(self) -> tuple[int, CountsIndex]:
        """Return the latest version and its index, or 0 and an empty index if there is none."""
        version, record = self._index.latest()
        if not version:
            return 0, CountsIndex()
        month_versions, digests = (
            {date.fromisoformat(month): value for month, value in record[key].items()}
            for key in ("versions", "digests")
        )
        counts_by_name = {
            name: CachedCounts(**entry) for name, entry in record["tallies"].items()
        }
        return version, CountsIndex(
            record["rules"], month_versions, digests, counts_by_name
        )

    def publish(self, index: CountsIndex, after: int) -> None:
        record = {
            "rules": index.rules,
            "versions": {
                str(month): index.versions[month] for month in sorted(index.versions)
            },
            "digests": {
                str(month): index.digests[month] for month in sorted(index.digests)
            },
            "tallies": {
                name: counts._asdict() for name, counts in index.tallies.items()
            },
        }
        self._index.publish(record, after)

    def read(self, counts: CachedCounts) -> DataFrame:
        return self.spark.read.schema(counts.schema).parquet(
            f"{self.path}/{counts.load}"
        )

    def write(self, rows: DataFrame, fingerprints: dict[str, str]) -> CachedCounts:
        """Write a counts table. Later runs see it only once an index referencing it is published."""
        counts = CachedCounts(generate_load_name(), rows.schema.toDDL(), fingerprints)
        rows.hint("rebalance").write.parquet(f"{self.path}/{counts.load}")
        return counts

    def unused_loads(self) -> list[str]:
        """List the load directories the index no longer references. Retention is up to the caller."""
        referenced_loads = (counts.load for counts in self.latest()[1].tallies.values())
        return list_unused_loads(Folder(self.spark, self.path), referenced_loads)
