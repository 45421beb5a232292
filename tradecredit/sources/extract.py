"""Access to the raw input tables of a run."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tradecredit.functions.sql import to_ddl, identifier, literal
from tradecredit.operators.skew import broadcast_if_small
from tradecredit.runtime import run_concurrently
from tradecredit.sources.buckets import BucketedTable
from tradecredit.sources.files import Folder
from tradecredit.sources.schemas import (
    ORDER_TABLES,
    RAW_TABLE_SCHEMAS,
    conform_to_schema,
    require_columns,
)


class MissingSourceError(LookupError):
    """Raised when a raw table's source does not exist or is not configured."""


@dataclass(frozen=True)
class CatalogSource:
    """A raw table that another system maintains in the Spark catalog under ``name``.

    ``columns`` maps declared column names to source column names where they differ. Source types
    may also differ, as long as the values can be cast.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)

    def own_names(self, table: str) -> dict[str, str]:
        """Map each declared column of ``table`` to its name in the source."""
        if undeclared := sorted(set(self.columns) - set(RAW_TABLE_SCHEMAS[table])):
            raise ValueError(f"{table} declares no column {', '.join(undeclared)}")
        return {name: self.columns.get(name, name) for name in RAW_TABLE_SCHEMAS[table]}


@dataclass(frozen=True)
class Extract:
    """A folder with one Parquet file or folder, ``<table>.parquet``, per raw table.

    Tables in ``sources`` are read from the catalog instead, in both batch and streaming jobs; if it
    covers every table a job reads, no folder is needed. ``supplied`` overrides tables with
    DataFrames from any other source, such as a database.
    """

    spark: SparkSession
    folder: str | None = None
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)
    loaded_before: date | None = None
    files_per_batch: int = 1000
    sources: Mapping[str, CatalogSource] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted({*self.supplied, *self.sources} - set(RAW_TABLE_SCHEMAS)):
            raise ValueError(f"there is no raw table {', '.join(unknown)}")

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        if table in self.supplied:
            return self._visible(
                conform_to_schema(
                    self.supplied[table], RAW_TABLE_SCHEMAS[table], table
                ),
                table,
            )
        return self._read(self.spark.read, table, f"{table}.parquet")

    def __contains__(self, table: str) -> bool:
        in_folder = self.folder and Folder(self.spark, self.folder).has(
            f"{table}.parquet"
        )
        return table in self.supplied or table in self.sources or bool(in_folder)

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        if table in self.supplied:
            raise ValueError(
                f"{table} is a DataFrame, which no stream can follow; name a source"
            )
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A plain streaming path must be a folder; a glob pattern also matches a single file.
        return self._read(reader, table, f"{{{table}.parquet}}")

    def with_table(
        self, table: str, df: DataFrame, renames: Mapping[str, str] | None = None
    ) -> "Extract":
        """Override one table with ``df``; ``renames`` maps its columns to the declared names."""
        return self.with_tables({table: df.withColumnsRenamed(dict(renames or {}))})

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Extract":
        return replace(self, supplied={**self.supplied, **tables})

    def order_parts(self) -> list["Extract"]:
        """Split a staged extract into separate extracts for its bucketed and any heavy orders."""
        if not self.folder or {*self.supplied, *self.sources} & set(ORDER_TABLES):
            return []
        staged_tables = []
        for table in ORDER_TABLES:
            staged_tables.append(
                BucketedTable(self.spark, self._path(f"{table}.parquet"))
            )
            if not staged_tables[-1].exists():
                return []
        # Broadcast if possible: a shuffle on payment method would lose the bucket partitioning.
        base_extract = self.with_tables(
            {"payment_methods": broadcast_if_small(self["payment_methods"])}
        )
        parts = zip(*(table.parts for table in staged_tables), strict=True)
        return [
            base_extract.with_tables(dict(zip(ORDER_TABLES, part, strict=True)))
            for part in parts
        ]

    def other_delivery(self, table: str, name: str) -> DataFrame:
        """Read an alternate delivery of ``table`` from ``<name>.parquet`` in the same folder."""
        return self.spark.read.schema(to_ddl(RAW_TABLE_SCHEMAS[table])).parquet(
            self._path(f"{name}.parquet")
        )

    def as_known_on(self, as_of_date: date) -> "Extract":
        """Exclude rows loaded on or after ``as_of_date`` (UTC), to replay a past run."""
        return replace(self, loaded_before=as_of_date)

    def require(self, tables: Iterable[str]) -> None:
        """Raise if a table is missing or lacks a column, which a scan would read as nulls."""
        run_concurrently(
            self.spark, *(partial(self._require, table) for table in tables)
        )

    def _require(self, table: str) -> None:
        if table in self.supplied or table in self.sources:
            df = self[table]
        else:
            path = self._path(f"{table}.parquet")
            # An empty bucketed table has no data files to infer the schema from.
            staged_table = BucketedTable(self.spark, path)
            df = (
                staged_table.light
                if staged_table.exists()
                else self.spark.read.parquet(path)
            )
        require_columns(df, RAW_TABLE_SCHEMAS[table], table)

    def _read(
        self, reader: DataFrameReader | DataStreamReader, table: str, filename: str
    ) -> DataFrame:
        columns = RAW_TABLE_SCHEMAS[table]
        source = self.sources.get(table)
        if not source:
            df = reader.schema(to_ddl(columns)).parquet(self._path(filename))
            return self._visible(df.selectExpr(*columns), table)
        if not self.spark.catalog.tableExists(source.name):
            raise MissingSourceError(
                f"{source.name}, the source of {table}, is not in the catalog"
            )
        df = reader.table(source.name)
        source_names = source.own_names(table)
        require_columns(df, source_names.values(), source.name)
        renamed_df = df.selectExpr(
            *(f"{identifier(source_names[name])} AS {name}" for name in columns)
        )
        return self._visible(conform_to_schema(renamed_df, columns, table), table)

    def _path(self, filename: str) -> str:
        if not self.folder:
            raise MissingSourceError(
                f"no source is named, and no folder that could hold {filename}"
            )
        return f"{self.folder}/{filename}"

    def _visible(self, df: DataFrame, table: str) -> DataFrame:
        if self.loaded_before is None or "loaded_at" not in RAW_TABLE_SCHEMAS[table]:
            return df
        cutoff = datetime.combine(self.loaded_before, time(), UTC)
        return df.filter(f"loaded_at < {literal(cutoff)}")
