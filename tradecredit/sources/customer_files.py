"""Sharded storage for looking up a single customer without a full table scan."""

import zlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.months import month_start
from tradecredit.functions.sql import to_ddl, literal, create_empty_df, is_in
from tradecredit.operators.credit_files import repartition_by_shard, with_shard
from tradecredit.operators.skew import get_shuffle_partitions
from tradecredit.sources.files import (
    Folder,
    VersionedRecord,
    build_bloom_filter_options,
    generate_load_name,
    list_unused_loads,
)


class CustomerFiles:
    """Customer rows for all months, sharded by the CRC32 of the customer ID.

    Each shard is a ``shelf`` partition folder, so a lookup lists only that folder. Rows are sorted
    by customer and written with Bloom filters, so Parquet reads only that customer's pages.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._index = VersionedRecord(spark, f"{path}/_index")

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Atomically replace all customers' data with ``rows``, one shard per shuffle partition.

        Set ``gathered`` to skip the shuffle if ``repartition_by_shard`` was already applied.
        """
        version = self._index.latest()[0]
        load_name = generate_load_name()
        num_shards = get_shuffle_partitions(self.spark)
        sharded_df = with_shard(
            rows if gathered else repartition_by_shard(rows), num_shards
        )
        sorted_df = sharded_df.sortWithinPartitions("shelf", "customer_id", "month")
        writer = sorted_df.write.partitionBy("shelf").options(
            **build_bloom_filter_options(["customer_id"])
        )
        writer.parquet(f"{self.path}/{load_name}")
        index = {"load": load_name, "shelves": num_shards, "columns": dict(rows.dtypes)}
        self._index.publish(index, version)

    def read(self) -> DataFrame:
        """Read the rows of all customers."""
        index = self._stored()
        df = self.spark.read.schema(to_ddl(index["columns"])).parquet(
            f"{self.path}/{index['load']}"
        )
        return df.select(*index["columns"])

    def open(self, customer_id: int, months: Sequence[date] = ()) -> DataFrame:
        """Read one customer's rows, optionally filtered by ``months``; empty for an unknown ID."""
        index = self._stored()
        load_dir = Folder(self.spark, f"{self.path}/{index['load']}")
        shard = f"shelf={zlib.crc32(str(customer_id).encode()) % index['shelves']}"
        if not load_dir.has(shard):
            return create_empty_df(self.spark, index["columns"])
        shard_df = self.spark.read.schema(to_ddl(index["columns"])).parquet(
            f"{load_dir.path}/{shard}"
        )
        customer_df = shard_df.filter(f"customer_id = {literal(customer_id)}")
        return (
            customer_df.filter(is_in("month", map(month_start, months)))
            if months
            else customer_df
        )

    def unused_loads(self) -> list[str]:
        """List the folders of superseded loads. Retention is left to the caller."""
        return list_unused_loads(
            Folder(self.spark, self.path), [self._index.latest()[1].get("load")]
        )

    def _stored(self) -> dict:
        version, index = self._index.latest()
        if not version:
            raise FileNotFoundError(f"no customer files have been built in {self.path}")
        return index
