"""Incremental storage for the receivables ledger. Each load adds only the orders it reprocessed.

A load contains a table of orders and a table of all their entries, which supersede those of earlier
loads. Both are bucketed by order, so merging loads needs no shuffle. A load becomes visible once it
is committed to the index, together with the ``loaded_at`` high-water mark.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import aggregate, create_empty_df, union_all
from tradecredit.operators.skew import (
    HeavyKeys,
    AllKeysHeavy,
    skew_anti_join,
    get_shuffle_partitions,
)
from tradecredit.runtime import run_concurrently
from tradecredit.sources.buckets import BucketedTable
from tradecredit.sources.files import (
    Folder,
    VersionedRecord,
    generate_load_name,
    list_unused_loads,
)
from tradecredit.sources.schemas import conform_to_schema
from tradecredit.sources.stored_leaders import StoredLeaders

# In both schemas, ``mark`` is a fingerprint that later loads use to detect changed source rows.
_ORDER_COLUMNS = {
    "order_id": "bigint",
    "loaded_at": "timestamp",
    "mark": "decimal(29,0)",
}
_ENTRY_COLUMNS = {
    "order_id": "bigint",
    "pay_rank": "int",
    "installment_id": "bigint",
    "outcome": "string",
    "customer_id": "bigint",
    **dict.fromkeys(
        ["customer_name", "customer_country", "destination_country"], "string"
    ),
    "risk_type": "string",
    **dict.fromkeys(["opened_date", "order_month", "billing_date"], "date"),
    **dict.fromkeys(["due_date", "paid_date", "baseline_date"], "date"),
    "currency": "string",
    "amount": "decimal(18,2)",
    "usd_cents": "bigint",
    "loaded_at": "timestamp",
    "mark": "bigint",
}


class LedgerLoad(NamedTuple):
    name: str
    orders: BucketedTable
    entries: BucketedTable


@dataclass(frozen=True)
class LedgerVersion:
    """An immutable snapshot of the ledger made up of ``loads``; later loads do not affect it."""

    spark: SparkSession
    number: int
    loads: Sequence[LedgerLoad]
    rules: str | None
    read_until: datetime | None

    @cached_property
    def entries(self) -> DataFrame:
        """The current receivables of every order, each with its validation ``outcome``."""
        if not self.loads:
            return create_empty_df(self.spark, _ENTRY_COLUMNS)
        entry_dfs = [self._latest([load.entries.light for load in self.loads])]
        for i, load in enumerate(self.loads):
            if load.entries.heavy_orders:
                heavy_df = load.entries.heavy
                if later_order_dfs := [
                    later_load.orders.light for later_load in self.loads[i + 1 :]
                ]:
                    superseded_ids_df = (
                        union_all(later_order_dfs).select("order_id").distinct()
                    )
                    heavy_df = skew_anti_join(
                        heavy_df, superseded_ids_df, load.entries.heavy_orders
                    )
                entry_dfs.append(heavy_df)
        return union_all(entry_dfs)

    @cached_property
    def orders(self) -> DataFrame:
        """The latest record for each order across all loads."""
        return self._latest([load.orders.light for load in self.loads])

    @property
    def heavy_orders(self) -> HeavyKeys:
        keys_per_load = [load.entries.heavy_orders for load in self.loads]
        return (
            AllKeysHeavy.ALL_KEYS
            if AllKeysHeavy.ALL_KEYS in keys_per_load
            else sorted(set().union(*keys_per_load))
        )

    @property
    def load_names(self) -> list[str]:
        return [load.name for load in self.loads]

    def since(self, load_names: list[str]) -> "LedgerVersion | None":
        """Return a snapshot of only the orders reprocessed after the given loads.

        Returns None unless ``load_names`` is a non-empty prefix of this version's loads, which is
        no longer the case after a compaction or a rebuild.
        """
        if not load_names or self.load_names[: len(load_names)] != load_names:
            return None
        return replace(self, loads=self.loads[len(load_names) :])

    def _latest(self, load_dfs: Sequence[DataFrame]) -> DataFrame:
        merged_df = load_dfs[0]
        for load, newer_df in zip(self.loads[1:], load_dfs[1:], strict=True):
            merged_df = merged_df.join(
                load.orders.light, "order_id", "anti"
            ).unionByName(newer_df)
        return merged_df


class StoredLedger:
    """A ledger stored in one directory. Assumes a single writer at a time.

    The first load uses the session's shuffle partition count as its bucket count, and later loads
    reuse it. Once there are more than ``fold_after`` loads, they are compacted into one.
    """

    def __init__(self, spark: SparkSession, path: str, fold_after: int = 12) -> None:
        self.spark = spark
        self.path = path
        self.fold_after = fold_after
        self.leaders = StoredLeaders(spark, f"{path}/leaders")
        self._index = VersionedRecord(spark, f"{path}/_index")

    def latest(self) -> LedgerVersion:
        version, index = self._index.latest()
        loads = [self._load(name) for name in index.get("loads", [])]
        read_until = index.get("read_until") and datetime.fromisoformat(
            index["read_until"]
        )
        return LedgerVersion(self.spark, version, loads, index.get("rules"), read_until)

    def add(
        self,
        base: LedgerVersion,
        orders_df: DataFrame,
        entries_df: DataFrame,
        heavy_orders: HeavyKeys,
    ) -> LedgerVersion:
        """Commit a version on top of ``base``, replacing the given orders' entries with ``entries_df``."""
        num_buckets = (
            base.loads[0].orders.buckets
            if base.loads
            else get_shuffle_partitions(self.spark)
        )
        load = self._write(orders_df, entries_df, num_buckets, heavy_orders)
        read_until = max(
            filter(None, [base.read_until, _get_last_loaded_at(load)]), default=None
        )
        loads = [*base.loads, load]
        new_version = replace(
            base, number=base.number + 1, loads=loads, read_until=read_until
        )
        if len(new_version.loads) > self.fold_after:
            compacted = self._write(
                new_version.orders,
                new_version.entries,
                num_buckets,
                new_version.heavy_orders,
            )
            new_version = replace(new_version, loads=[compacted])
        index = {
            "rules": new_version.rules,
            "read_until": read_until and read_until.isoformat(),
            "loads": new_version.load_names,
        }
        self._index.publish(index, after=base.number)
        return new_version

    def unused_loads(self) -> list[str]:
        """List the load directories the index no longer references. Retention is up to the caller."""
        return list_unused_loads(
            Folder(self.spark, self.path), self._index.latest()[1].get("loads", [])
        )

    def _load(self, name: str) -> LedgerLoad:
        paths = (f"{self.path}/{name}/{table}" for table in ("orders", "entries"))
        return LedgerLoad(name, *(BucketedTable(self.spark, path) for path in paths))

    def _write(
        self,
        orders_df: DataFrame,
        entries_df: DataFrame,
        num_buckets: int,
        heavy_orders: HeavyKeys,
    ) -> LedgerLoad:
        load = self._load(generate_load_name())
        run_concurrently(
            self.spark,
            lambda: load.entries.write(
                conform_to_schema(entries_df, _ENTRY_COLUMNS, "ledger"),
                num_buckets,
                heavy_orders,
            ),
            lambda: load.orders.write(
                conform_to_schema(orders_df, _ORDER_COLUMNS, "ledger orders"),
                num_buckets,
            ),
        )
        return load


def _get_last_loaded_at(load: LedgerLoad) -> datetime | None:
    loaded_at_df = union_all(
        df.select("loaded_at") for df in (load.orders.light, *load.entries.parts)
    )
    micros = (
        aggregate(loaded_at_df, [], micros="unix_micros(max(loaded_at))").first().micros
    )
    epoch = datetime.fromtimestamp(0, UTC)
    return None if micros is None else epoch + timedelta(microseconds=micros)
