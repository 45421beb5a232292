"""Storage for each customer's top-ranked invoices and the ledger loads they were derived from."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import to_ddl
from tradecredit.sources.files import (
    Folder,
    VersionedRecord,
    generate_load_name,
    list_unused_loads,
)


class LeadersVersion(NamedTuple):
    """A version derived from ``ledger_loads``. ``rows`` is None before the first write."""

    number: int
    ledger_loads: list[str]
    rows: DataFrame | None


class StoredLeaders:
    """A table with one row per customer, stored in one folder. Assumes a single writer at a time.

    It may lag the ledger by any number of loads, after an interrupted run or a ledger-only load.
    The recorded load names determine which loads have yet to be processed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._index = VersionedRecord(spark, f"{path}/_index")

    def latest(self) -> LeadersVersion:
        version, index = self._index.latest()
        if not version:
            return LeadersVersion(0, [], None)
        df = self.spark.read.schema(to_ddl(index["columns"])).parquet(
            f"{self.path}/{index['load']}"
        )
        return LeadersVersion(version, index["ledger_loads"], df)

    def replace(self, rows: DataFrame, ledger_loads: list[str], after: int) -> None:
        """Publish ``rows`` as version ``after + 1``."""
        load_name = generate_load_name()
        rows.write.parquet(f"{self.path}/{load_name}")
        index = {
            "columns": dict(rows.dtypes),
            "load": load_name,
            "ledger_loads": ledger_loads,
        }
        self._index.publish(index, after)

    def unused_loads(self) -> list[str]:
        """List the load folders that are no longer referenced. Retention is left to the caller."""
        return list_unused_loads(
            Folder(self.spark, self.path), [self._index.latest()[1].get("load")]
        )
