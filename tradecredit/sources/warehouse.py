"""Parquet-backed tables with merge support and atomic commits.

A write puts the changed months in a new ``load-*`` directory, then commits a small index that maps
each month to its directory. Until then, readers see the previous version. Files are never
overwritten or deleted, and unaffected months are not rewritten.

Within a load, customer-level tables are always partitioned by month. Their files are sorted by
customer and have Bloom filters on customer and group, so a point lookup skips nearly all of them.
The other tables have only a few rows per month regardless of data volume, and are unpartitioned.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import (
    aggregate,
    case_when,
    to_ddl,
    with_columns,
    literal,
    create_empty_df,
    is_in,
    union_all,
)
from tradecredit.operators.keys import build_key_bitmaps, find_unmatched_months
from tradecredit.operators.lanes import get_partition_columns
from tradecredit.operators.merges import (
    merge_insert,
    merge_refresh,
    merge_update,
    merge_upsert,
    anti_join,
)
from tradecredit.runtime import run_concurrently, materialize, create_scratch_folder
from tradecredit.sources import catalog
from tradecredit.sources.customer_files import CustomerFiles
from tradecredit.sources.files import (
    SMALL_DICTIONARY_OPTIONS,
    Folder,
    VersionedRecord,
    build_bloom_filter_options,
    generate_load_name,
    list_unused_loads,
)
from tradecredit.sources.schemas import MissingColumnsError, conform_to_schema
from tradecredit.sources.stored_ledger import StoredLedger
from tradecredit.sources.tables import TableSpec
from tradecredit.sources.tallies import CountsStore

log = logging.getLogger(__name__)

# The as-of dates of the runs that inserted and last updated a row, and the time of that update.
AUDIT_COLUMNS = {
    "first_run_date": "date",
    "run_date": "date",
    "updated_at": "timestamp",
}

_UPDATE_AUDIT_COLUMNS = ("run_date", "updated_at")
_WRITE_OPTIONS = SMALL_DICTIONARY_OPTIONS | build_bloom_filter_options(
    ["customer_id", "group_id"]
)

# Maps each month to its load directory, or to None if the month was processed but has no rows.
LoadsByMonth = dict[date, str | None]
Months = Sequence[date] | None


class InvalidKeysError(ValueError):
    """Raised when a source has duplicate keys or a null month and cannot be stored unambiguously."""


def merge_action(run_date: date) -> str:
    """Build a SQL expression that labels a row as inserted, refreshed or kept by the given run."""
    run_date_sql = literal(run_date)
    actions = {
        f"first_run_date = {run_date_sql}": "'inserted'",
        f"run_date = {run_date_sql}": "'refreshed'",
    }
    return case_when(actions, "'kept'")


class StoredTable:
    """A single warehouse table. Assumes a single writer at a time.

    When ``months`` is given, a merge filters its source to those months and writes them in one
    pass. Otherwise it must first evaluate the source to find the affected months.
    """

    def __init__(
        self, warehouse: "Warehouse", spec: TableSpec, named: bool = True
    ) -> None:
        self.spark = warehouse.spark
        self.path = f"{warehouse.folder}/{spec.name}"
        self.spec = spec
        self._warehouse = warehouse
        self._named = named
        self._index = VersionedRecord(self.spark, f"{self.path}/_index")
        self._columns = {**spec.columns, **AUDIT_COLUMNS}
        # Loads are immutable, so their file listings can be cached.
        self._read_load = cache(self._list_load)

    @property
    def version(self) -> int:
        """The table version, incremented by every commit; 0 if the table does not exist."""
        return self._index.latest()[0]

    def months(self) -> list[date]:
        """Return the non-empty months in ascending order. Reads only the index."""
        return sorted(month for month, load in self._state()[1].items() if load)

    def month_versions(self) -> dict[date, str]:
        """Map each non-empty month to a version ID that changes whenever the month is rewritten."""
        return {month: load for month, load in self._state()[1].items() if load}

    def covered_months(self) -> list[date]:
        """Return all processed months, including those for which a merge produced no rows."""
        return sorted(self._state()[1])

    def read(self, audited: bool = False) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        df = self._scan(self._state()[1])
        return df if audited else df.drop(*AUDIT_COLUMNS)

    def snapshot(self, months: Months = None) -> Callable[[], DataFrame]:
        """Return a lazy reader pinned to the current version, optionally limited to ``months``."""
        loads = self._state()[1]
        return partial(
            self._scan, loads if months is None else {m: loads.get(m) for m in months}
        )

    def create(self, emptied: bool = False) -> None:
        """Create the table if it does not exist. With ``emptied``, truncate an existing table."""
        version = self.version
        if emptied or not version:
            self._publish({}, version)

    def insert(
        self, source_df: DataFrame, run_date: date, months: Months = None
    ) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self.prepare(source_df, merge_insert, run_date, months)()

    def upsert(
        self, source_df: DataFrame, run_date: date, months: Months = None
    ) -> None:
        """Replace matching rows and insert the rest."""
        self.prepare(source_df, merge_upsert, run_date, months)()

    def refresh(
        self,
        source_df: DataFrame,
        columns: Iterable[str],
        run_date: date,
        months: Months = None,
    ) -> None:
        """Insert rows with new keys and update only ``columns`` on matching rows."""
        merge_fn = partial(merge_refresh, columns=[*columns, *_UPDATE_AUDIT_COLUMNS])
        self.prepare(source_df, merge_fn, run_date, months)()

    def update(
        self, source_df: DataFrame, columns: Iterable[str], run_date: date
    ) -> None:
        """Update matching rows without inserting. The source needs only the keys and ``columns``."""
        spec, (version, loads) = self.spec, self._state()
        columns = list(columns)
        updates_df = materialize(
            self._stamp(source_df, run_date, [*spec.keys, *columns])
        )
        affected_loads = {
            month: loads.get(month) for month in self._checked_months(updates_df)
        }
        if any(affected_loads.values()):
            merge_fn = partial(merge_update, columns=[*columns, *_UPDATE_AUDIT_COLUMNS])
            merged_df = merge_fn(
                self._scan(affected_loads),
                updates_df,
                spec.keys,
                nullable=spec.nullable_keys,
            )
            self._publish(loads | self._write(merged_df), version)

    def revise(
        self, transform: Callable[[DataFrame], DataFrame], run_date: date
    ) -> None:
        """Rewrite all rows with ``transform``, which must pass through the columns it leaves as is."""
        version, loads = self._state()
        missing_columns = set(self._columns) - set(
            self._index.latest()[1].get("columns", self._columns)
        )
        if missing_columns:
            raise MissingColumnsError(
                f"stored {self.spec.name} lack {', '.join(sorted(missing_columns))}"
            )
        audit_exprs = {
            "run_date": literal(run_date),
            "updated_at": "current_timestamp()",
        }
        revised_df = self._conform(
            with_columns(transform(self._scan(loads)), **audit_exprs), self._columns
        )
        self._publish(dict.fromkeys(loads) | self._write(revised_df), version)

    def replace(self, source_df: DataFrame, run_date: date) -> None:
        """Overwrite all rows and the schema, unless ``source_df`` is empty."""
        version = self.version
        loads = self._write(self._stamp(source_df, run_date, self.spec.columns))
        if loads:
            self._publish(loads, version)

    def unused_loads(self) -> list[str]:
        """List the load directories the index no longer references. Retention is up to the caller."""
        return list_unused_loads(
            Folder(self.spark, self.path), self._state()[1].values()
        )

    def show_in_catalog(self, namespace: str) -> None:
        """Create or replace the commented view ``namespace.name`` over the current snapshot."""
        source_table = self.register(namespace)
        catalog.replace_view(
            self.spark, namespace, self.spec, self._columns, source_table
        )
        catalog.drop_superseded_tables(self.spark, namespace, self.spec)

    def register(self, namespace: str) -> str:
        """Register the current snapshot as an external catalog table and return its name."""
        spec = self.spec
        loads = self._state()[1]
        root = Folder(self.spark, self.path)
        location = f"{root.qualified_path}/_published/{generate_load_name()}"
        partition_paths = {}
        for month, load in loads.items():
            if load and spec.per_customer:
                partition_paths[month] = (
                    f"{root.qualified_path}/{load}/{spec.month}={month}"
                )
        if not partition_paths:
            # An unpartitioned load may also contain superseded months, so copy the few current rows.
            self._scan(loads).coalesce(1).write.parquet(location)
        return catalog.register_external_table(
            self.spark, namespace, spec, self._columns, location, partition_paths
        )

    def take_over(self, source_table: "StoredTable") -> None:
        """Overwrite this table with its columns from ``source_table``, preserving audit values."""
        df = conform_to_schema(
            source_table.read(audited=True), self._columns, self.spec.name
        )
        self._publish(self._write(df), self.version)

    def prepare(
        self,
        source_df: DataFrame,
        merge_fn: Callable[..., DataFrame],
        run_date: date,
        months: Months,
    ) -> Callable[[], None]:
        """Stage the data files of a merge and return a callback that commits them."""
        spec, (version, loads) = self.spec, self._state()
        if any(loads.values() if months is None else map(loads.get, months)):
            # Merging with existing rows does not preserve the source's partitioning.
            source_df = source_df.drop(*get_partition_columns(source_df))
        source_df = self._stamp(source_df, run_date, spec.columns)
        if months is not None:
            source_df = source_df.filter(is_in(spec.month, months))
        elif any(loads.values()):
            source_df = materialize(source_df)
            months = self._checked_months(source_df)
        if months is not None and not months:
            return lambda: None
        affected_loads = {month: loads.get(month) for month in months or ()}
        if any(affected_loads.values()):
            source_df = merge_fn(
                self._scan(affected_loads),
                source_df,
                spec.keys,
                nullable=spec.nullable_keys,
            )
        updated_loads = loads | affected_loads | self._write(source_df)
        return (
            partial(self._publish, updated_loads, version)
            if updated_loads != loads
            else lambda: None
        )

    def _stamp(
        self, source_df: DataFrame, run_date: date, column_names: Iterable[str]
    ) -> DataFrame:
        df = self._conform(
            source_df, {name: self.spec.columns[name] for name in column_names}
        )
        run_date_sql = literal(run_date)
        return with_columns(
            df,
            first_run_date=run_date_sql,
            run_date=run_date_sql,
            updated_at="current_timestamp()",
        )

    def _conform(self, df: DataFrame, columns: dict[str, str]) -> DataFrame:
        return conform_to_schema(
            df, columns | get_partition_columns(df), self.spec.name
        )

    def _checked_months(self, df: DataFrame) -> list[date]:
        """Return the months in ``df``, raising on duplicate keys or null months. Collects one row per month."""
        spec = self.spec
        bitmaps_df = build_key_bitmaps(df, spec.keys, spec.month)
        month_counts = aggregate(
            bitmaps_df, ["latest AS month"], n_rows="sum(n_rows)", n_keys="sum(n_keys)"
        ).collect()
        if any(row.month is None for row in month_counts):
            raise InvalidKeysError(f"rows for {spec.name} lack their {spec.month}")
        months_with_duplicates = sorted(
            str(row.month) for row in month_counts if row.n_rows > row.n_keys
        )
        if months_with_duplicates:
            raise InvalidKeysError(
                f"rows for {spec.name} repeat a key in {', '.join(months_with_duplicates)}"
            )
        n_rows = sum(row.n_rows for row in month_counts)
        log.info(
            "%s: %d rows in %d months, no repeated key",
            spec.name,
            n_rows,
            len(month_counts),
        )
        return [row.month for row in month_counts]

    def _write(self, df: DataFrame) -> LoadsByMonth:
        """Write a new load, validate its keys, and return a mapping from its months to its name."""
        partition_columns = get_partition_columns(df)
        df = df.drop(*partition_columns)
        load, writer = generate_load_name(), df.write
        if self.spec.per_customer:
            # Rebalancing avoids many small files per month while still splitting large months.
            month_column = self.spec.month
            partitioned_df = (
                df if partition_columns else df.hint("rebalance", month_column)
            )
            sorted_df = partitioned_df.sortWithinPartitions(month_column, "customer_id")
            writer = sorted_df.write.partitionBy(month_column).options(**_WRITE_OPTIONS)
        writer.parquet(f"{self.path}/{load}")
        return dict.fromkeys(self._checked_months(self._read_load(load)), load)

    def _list_load(self, load: str) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self._columns)).parquet(
            f"{self.path}/{load}"
        )
        return df.selectExpr(*self._columns)

    def _scan(self, loads: LoadsByMonth) -> DataFrame:
        if not any(loads.values()):
            return create_empty_df(self.spark, self._columns)
        return union_all(
            self._read_load(load).filter(is_in(self.spec.month, months))
            for load, months in _group_months_by_load(loads).items()
        )

    def _state(self) -> tuple[int, LoadsByMonth]:
        version, index = self._index.latest()
        return version, {
            date.fromisoformat(m): load for m, load in index.get("months", {}).items()
        }

    def _publish(self, loads: LoadsByMonth, base_version: int) -> None:
        previous_index = self._index.latest()[1]
        reuses_loads = any(
            set(loads.values()) & set(previous_index.get("months", {}).values())
        )
        index = {
            "purpose": self.spec.purpose,
            "keys": self.spec.keys,
            "columns": previous_index["columns"] if reuses_loads else self._columns,
            "months": {month.isoformat(): loads[month] for month in sorted(loads)},
        }
        self._index.publish(index, base_version)
        for namespace in self._warehouse.namespaces() if self._named else ():
            self.show_in_catalog(namespace)


class SplitTable:
    """A table split vertically into immutable (``frozen``) and mutable (``moving``) columns.

    A refresh therefore leaves the immutable columns of existing rows untouched. Readers see the
    inner join of the two parts and the mutable part is committed last, so writes remain atomic.
    """

    def __init__(self, warehouse: "Warehouse", spec: TableSpec) -> None:
        self.spark = warehouse.spark
        self.spec = spec
        self._warehouse = warehouse
        self._columns = {**spec.columns, **AUDIT_COLUMNS}
        self.frozen = self._half("frozen", set(spec.columns) - set(spec.moving))
        self.moving = self._half("moving", {*spec.keys, *spec.moving})

    @property
    def version(self) -> int:
        return self.moving.version

    def months(self) -> list[date]:
        return self.moving.months()

    def month_versions(self) -> dict[date, str]:
        mutable_versions = self.moving.month_versions()
        immutable_versions = self.frozen.month_versions()
        return {
            month: f"{immutable_versions.get(month)} {load}"
            for month, load in mutable_versions.items()
        }

    def read(self, audited: bool = False) -> DataFrame:
        df = self.snapshot()()
        return df if audited else df.drop(*AUDIT_COLUMNS)

    def snapshot(self, months: Months = None) -> Callable[[], DataFrame]:
        """Return a lazy reader pinned to the current version of both parts.

        A filter on the joined result may prune only one part, whereas ``months`` prunes both.
        """
        read_mutable = self.moving.snapshot(months)
        read_immutable = self.frozen.snapshot(months)

        def read_joined() -> DataFrame:
            immutable_df = read_immutable().drop(*_UPDATE_AUDIT_COLUMNS)
            mutable_df = read_mutable().drop("first_run_date")
            return immutable_df.join(mutable_df, list(self.spec.keys)).selectExpr(
                *self._columns
            )

        return read_joined

    def create(self, emptied: bool = False) -> None:
        """Like ``StoredTable.create``, but also migrate rows stored before the table was split."""
        unsplit_table = StoredTable(self._warehouse, self.spec)
        if unsplit_table.version and not self.version:
            for part in (self.frozen, self.moving):
                part.take_over(unsplit_table)
        for part in (self.moving, self.frozen):
            part.create(emptied)
        if emptied:
            self._follow()

    def merge(self, source_df: DataFrame, run_date: date) -> None:
        """Insert rows with new keys and update only the mutable columns on matching rows.

        Joins are limited to months that have new keys, or existing keys missing from the source.
        """
        spec = self.spec
        source_df = materialize(conform_to_schema(source_df, spec.columns, spec.name))
        inserts_df, months = source_df, None
        if self.frozen.months():
            months = [
                row[0] for row in source_df.select(spec.month).distinct().collect()
            ]
            if None in months:
                raise InvalidKeysError(f"rows for {spec.name} lack their {spec.month}")
            candidates_df, existing_df = self._where_unmatched(
                source_df, self.frozen.read()
            )
            inserts_df = candidates_df.join(existing_df, list(spec.keys), "anti")
        self.merge_halves(
            inserts_df, None, source_df, months, run_date, self._upsert_scanned
        )

    def merge_halves(
        self,
        inserts_df: DataFrame,
        insert_months: Months,
        upserts_df: DataFrame,
        upsert_months: Months,
        run_date: date,
        upsert_fn: Callable[..., DataFrame] = merge_upsert,
    ) -> None:
        """Insert into the immutable part and upsert into the mutable one, reading only the given months."""
        for commit in run_concurrently(
            self.spark,
            partial(
                self.frozen.prepare, inserts_df, merge_insert, run_date, insert_months
            ),
            partial(
                self.moving.prepare, upserts_df, upsert_fn, run_date, upsert_months
            ),
        ):
            commit()
        self._follow()

    def unused_loads(self) -> list[str]:
        return [*self.frozen.unused_loads(), *self.moving.unused_loads()]

    def show_in_catalog(self, namespace: str) -> None:
        audit_columns_sql = ", ".join(_UPDATE_AUDIT_COLUMNS)
        from_clause = (
            f"(SELECT * EXCEPT (first_run_date) FROM {self.moving.register(namespace)}) moving"
            f" JOIN (SELECT * EXCEPT ({audit_columns_sql}) FROM {self.frozen.register(namespace)}) frozen"
            f" USING ({', '.join(self.spec.keys)})"
        )
        catalog.replace_view(
            self.spark, namespace, self.spec, self._columns, from_clause
        )
        for part in (self.frozen, self.moving):
            catalog.drop_superseded_tables(self.spark, namespace, part.spec)

    def _upsert_scanned(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        keys: Sequence[str],
        nullable: Sequence[str],
    ) -> DataFrame:
        """Upsert like ``merge_upsert``, for a source that is cheap to scan more than once."""
        pruned_target_df, pruned_source_df = self._where_unmatched(target_df, source_df)
        return anti_join(
            pruned_target_df, pruned_source_df, keys, nullable
        ).unionByName(source_df)

    def _where_unmatched(
        self, left_df: DataFrame, right_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Prune from both inputs the months in which ``right_df`` has every key of ``left_df``."""
        spec = self.spec
        if spec.month not in spec.keys:
            return left_df, right_df
        month_filter = is_in(
            spec.month, find_unmatched_months(left_df, right_df, spec.keys, spec.month)
        )
        return left_df.filter(month_filter), right_df.filter(month_filter)

    def _half(self, suffix: str, column_names: set[str]) -> StoredTable:
        columns = {
            name: dtype
            for name, dtype in self.spec.columns.items()
            if name in column_names
        }
        spec = replace(
            self.spec, name=f"{self.spec.name}_{suffix}", columns=columns, moving=()
        )
        return StoredTable(self._warehouse, spec, named=False)

    def _follow(self) -> None:
        for namespace in self._warehouse.namespaces():
            self.show_in_catalog(namespace)


def _group_months_by_load(loads: LoadsByMonth) -> dict[str, list[date]]:
    months_by_load = defaultdict(list)
    for month, load in loads.items():
        if load:
            months_by_load[load].append(month)
    return months_by_load


class Warehouse:
    """The root directory for tables, the ledger, monitoring counts, customer files and models."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._published = VersionedRecord(spark, f"{self.folder}/_published")
        self._tables: dict[str, StoredTable | SplitTable] = {}
        self.ledger = StoredLedger(spark, f"{self.folder}/ledger")
        self.tallies = CountsStore(spark, f"{self.folder}/monitoring_tallies")
        self.customer_files = CustomerFiles(spark, f"{self.folder}/customer_files")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, session-scoped warehouse in shared scratch space."""
        return cls(spark, create_scratch_folder(spark))

    def __getitem__(self, spec: TableSpec) -> StoredTable | SplitTable:
        if spec.name not in self._tables or self._tables[spec.name].spec != spec:
            self._tables[spec.name] = (SplitTable if spec.moving else StoredTable)(
                self, spec
            )
        return self._tables[spec.name]

    def publish(self, specs: Iterable[TableSpec], namespace: str) -> None:
        """Expose the tables as persistent, commented catalog views that every write refreshes."""
        for name in (catalog.get_files_namespace(namespace), namespace):
            catalog.create_namespace(
                self.spark, name, f"{self.folder}/_published/{name}"
            )
        version, record = self._published.latest()
        published_namespaces = record.get("namespaces", [])
        if namespace not in published_namespaces:
            self._published.publish(
                {"namespaces": [*published_namespaces, namespace]}, version
            )
        view_tasks = (partial(self[spec].show_in_catalog, namespace) for spec in specs)
        run_concurrently(self.spark, *view_tasks)

    def namespaces(self) -> list[str]:
        """Return the namespaces in this session's catalog where the tables are published."""
        published_namespaces = self._published.latest()[1].get("namespaces", [])
        exists = self.spark.catalog.databaseExists
        return [
            name
            for name in published_namespaces
            if exists(name) and exists(catalog.get_files_namespace(name))
        ]

    def create_views(self, specs: Iterable[TableSpec]) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for spec in specs:
            self[spec].read(audited=True).createOrReplaceTempView(spec.name)

    def save_model(self, name: str, parameters: dict) -> None:
        record = self._model(name)
        record.publish(parameters, after=record.latest()[0])

    def load_model(self, name: str) -> dict:
        version, parameters = self._model(name).latest()
        if not version:
            raise FileNotFoundError(
                f"no model {name!r} has been fitted in {self.folder}"
            )
        return parameters

    def _model(self, name: str) -> VersionedRecord:
        return VersionedRecord(self.spark, f"{self.folder}/models/{name}")
