"""A persisted table that serves as the upsert sink for a streaming aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradecredit.functions.sql import (
    to_ddl,
    with_columns,
    max_row_per_key,
    is_in,
    union_all,
)
from tradecredit.runtime import Scratch
from tradecredit.sources.files import (
    Folder,
    VersionedRecord,
    generate_load_name,
    list_unused_loads,
)

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Maps a micro-batch's changed rows to table rows, using scratch space scoped to that batch.
BatchTransform = Callable[[DataFrame, Scratch], DataFrame]


class LiveTable:
    """A merge-on-read table that stores changes as Parquet loads and reads the latest row per key.

    A batch writes only the keys it changed, regardless of table size. It writes absolute values
    rather than increments, so replaying a batch after a restart is idempotent.

    If ``month`` names one of the key columns, files are sorted by it so that key lookups can skip
    the rows of all other months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        month: str | None = None,
        compact_after: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.month = month
        self.compact_after = compact_after
        self._index = VersionedRecord(spark, f"{path}/_index")

    def follow(
        self,
        updates_df: DataFrame,
        transform: BatchTransform,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that transforms and upserts each micro-batch, resuming from the checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise
        it terminates after processing all available data. If the session has no state store
        provider configured, it is set to RocksDB so that state does not have to fit in memory.
        """

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                self.upsert(transform(batch_df, scratch))

        if not self.spark.conf.get(_STATE_STORE_PROVIDER_CONF, None):
            self.spark.conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            updates_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/_progress")
            .trigger(**trigger)
            .foreachBatch(upsert_batch)
            .start()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed, including an empty batch."""
        return self._index.latest()[0] > 0

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert rows by key, compacting the loads once their count exceeds ``compact_after``."""
        version, index = self._index.latest()
        columns = index.get("columns", dict(changes_df.dtypes))
        loads = [*index.get("loads", []), self._write(changes_df)]
        if len(loads) > self.compact_after:
            loads = [self._write(self._latest_rows(columns, loads))]
        self._index.publish({"columns": columns, "loads": loads}, version)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        index = {"columns": dict(rows.dtypes), "loads": [self._write(rows)]}
        self._index.publish(index, self._index.latest()[0])

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to ``among``, which holds a subset of key columns."""
        version, index = self._index.latest()
        if not version:
            raise FileNotFoundError(f"no stream has written to {self.path}")
        return self._latest_rows(index["columns"], index["loads"], among)

    def unused_loads(self) -> list[str]:
        """List the load folders the table no longer references. Retention is up to the caller."""
        return list_unused_loads(
            Folder(self.spark, self.path), self._index.latest()[1].get("loads", [])
        )

    def _write(self, rows: DataFrame) -> str:
        load_name = generate_load_name()
        output_df = (
            rows.sortWithinPartitions(self.month, *self.keys) if self.month else rows
        )
        output_df.write.parquet(f"{self.path}/{load_name}")
        return load_name

    def _latest_rows(
        self, columns: dict[str, str], loads: list[str], among: DataFrame | None = None
    ) -> DataFrame:
        load_dfs = [
            self.spark.read.schema(to_ddl(columns)).parquet(f"{self.path}/{load}")
            for load in loads
        ]
        df = union_all(
            with_columns(load_df, load_no=str(i)) for i, load_df in enumerate(load_dfs)
        )
        if among is not None:
            if self.month in among.columns:
                months = (
                    row[0] for row in among.select(self.month).distinct().collect()
                )
                df = df.filter(is_in(self.month, months))
            df = df.join(among, among.columns, "semi")
        if len(load_dfs) > 1:
            value_columns = [name for name in columns if name not in self.keys]
            df = max_row_per_key(df, self.keys, ["load_no", *value_columns])
        return df.selectExpr(*columns)
