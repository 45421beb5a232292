"""Tables bucketed by ``order_id``, so joins, windows and aggregations on it avoid a shuffle."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import to_ddl, literal
from tradecredit.operators.skew import HeavyKeys, AllKeysHeavy, split_by_heavy_keys
from tradecredit.sources.files import Folder

_LAYOUT_FILE = "_layout.json"


class BucketedTable:
    """A write-once Parquet table, bucketed and sorted by ``order_id``.

    Each bucket is processed by a single task, so heavy (skewed) orders are stored separately in
    unbucketed files for the skew-aware operators. Any Parquet reader sees both parts as one table.

    Spark only gets bucketing metadata from its catalog, so opening the table briefly registers it
    there. The folder stores its own layout metadata and needs no persistent metastore.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been completely written."""
        return self._folder.has(_LAYOUT_FILE)

    def write(
        self, rows: DataFrame, buckets: int, heavy_orders: HeavyKeys = ()
    ) -> None:
        light_df, heavy_df = split_by_heavy_keys(rows, "order_id", heavy_orders)
        if heavy_orders:
            heavy_df.write.parquet(self._path("heavy"))
        # Repartitioning and bucketing use the same hash, so each bucket becomes a single file.
        writer = light_df.repartition(buckets, "order_id").write.bucketBy(
            buckets, "order_id"
        )
        with self._borrowed_name() as table_name:
            writer.sortBy("order_id").saveAsTable(
                table_name, "parquet", path=self._path("light")
            )
            self.light = self.spark.table(table_name)
        heavy_ids = (
            None if heavy_orders is AllKeysHeavy.ALL_KEYS else list(heavy_orders)
        )
        layout = {
            "columns": dict(rows.dtypes),
            "buckets": buckets,
            "heavy_orders": heavy_ids,
        }
        self._folder.publish_text(_LAYOUT_FILE, json.dumps(layout, indent=1))

    @property
    def buckets(self) -> int:
        return self._layout["buckets"]

    @property
    def heavy_orders(self) -> HeavyKeys:
        heavy_ids = self._layout["heavy_orders"]
        return AllKeysHeavy.ALL_KEYS if heavy_ids is None else heavy_ids

    @cached_property
    def light(self) -> DataFrame:
        """The bucketed rows, which exclude the heavy orders."""
        with self._borrowed_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({to_ddl(self._layout['columns'])}) USING parquet"
                f" CLUSTERED BY (order_id) SORTED BY (order_id) INTO {self.buckets} BUCKETS"
                f" LOCATION {literal(self._path('light'))}"
            )
            return self.spark.table(table_name)

    @cached_property
    def heavy(self) -> DataFrame:
        """The rows of the heavy orders. Requires ``heavy_orders`` to be non-empty."""
        return self.spark.read.schema(to_ddl(self._layout["columns"])).parquet(
            self._path("heavy")
        )

    @property
    def parts(self) -> list[DataFrame]:
        """All rows, as one or two DataFrames with disjoint order IDs."""
        return [self.light, self.heavy] if self.heavy_orders else [self.light]

    @cached_property
    def _layout(self) -> dict:
        return json.loads(self._folder.read_text(_LAYOUT_FILE))

    def _path(self, part: str) -> str:
        return f"{self._folder.qualified_path}/part={part}"

    @contextmanager
    def _borrowed_name(self) -> Iterator[str]:
        """Yield a temporary name for an external table and drop the table on exit.

        Dropping it does not affect the files or the DataFrames that read them.
        """
        table_name = f"tradecredit_buckets_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
