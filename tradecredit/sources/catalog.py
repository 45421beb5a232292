"""Publish stored tables under stable names in the Spark catalog, for SQL and dashboards.

A table's folder also contains superseded loads, so its current files are registered as an external
table with statistics and one partition per month, each pointing to the load that holds that month.
Partition locations cannot be updated atomically, so each version gets its own external table in
the ``<namespace>_files`` namespace. The stable name is a view that is then repointed to it.
"""

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import (
    aggregate,
    array_of,
    to_ddl,
    identifier,
    literal,
    union_all,
)
from tradecredit.sources.files import Folder
from tradecredit.sources.glossary import get_column_description
from tradecredit.sources.schemas import Columns
from tradecredit.sources.tables import TableSpec


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist. Publishing writes nothing to ``location``."""
    path_sql = literal(Folder(spark, location).qualified_path)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_namespace(namespace)} LOCATION {path_sql}"
    )


def get_files_namespace(namespace: str) -> str:
    return f"{namespace}_files"


def register_external_table(
    spark: SparkSession,
    namespace: str,
    spec: TableSpec,
    columns: Columns,
    location: str,
    month_paths: Mapping[date, str] | None = None,
) -> str:
    """Register a new external table over ``location`` or ``month_paths`` and return its name."""
    version = max(_list_table_versions(spark, namespace, spec), default=0) + 1
    table_name = _get_external_table_name(namespace, spec, version)
    partition_clause = f"PARTITIONED BY ({spec.month})" if month_paths else ""
    spark.sql(
        f"CREATE TABLE {table_name} ({to_ddl(columns)}) USING parquet {partition_clause}"
        f" COMMENT {literal(spec.purpose)} LOCATION {literal(location)}"
    )
    if month_paths:
        partitions = (
            f"PARTITION ({spec.month} = '{month}') LOCATION {literal(path)}"
            for month, path in month_paths.items()
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")
        spark.sql(
            f"ANALYZE TABLE {table_name} PARTITION ({spec.month}) COMPUTE STATISTICS"
        )
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS NOSCAN")
    return table_name


def replace_view(
    spark: SparkSession, namespace: str, spec: TableSpec, columns: Columns, source: str
) -> None:
    """Create or replace the published view, with comments, over a ``source`` table or join."""
    column_defs = ", ".join(
        f"{name} COMMENT {literal(get_column_description(spec.name, name))}"
        for name in columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_namespace(namespace)}.{spec.name} ({column_defs})"
        f" COMMENT {literal(spec.purpose)} AS SELECT {', '.join(columns)} FROM {source}"
    )


def drop_superseded_tables(
    spark: SparkSession, namespace: str, spec: TableSpec
) -> None:
    """Drop all but the two latest external tables, without deleting any files.

    The previous version is kept for queries that are still running.
    """
    for version in _list_table_versions(spark, namespace, spec)[:-2]:
        spark.sql(f"DROP TABLE {_get_external_table_name(namespace, spec, version)}")


def read_published_table(
    spark: SparkSession, namespace: str, spec: TableSpec
) -> DataFrame:
    """Read a table through its published view, as any session sharing the catalog would."""
    return spark.table(f"{_quote_namespace(namespace)}.{spec.name}")


def build_data_dictionary(
    spark: SparkSession, namespace: str, specs: Iterable[TableSpec]
) -> DataFrame:
    """Return each column's type, comments and null count, read through the catalog."""
    return union_all(
        _build_dictionary_entries(spark, namespace, spec) for spec in specs
    )


def _build_dictionary_entries(
    spark: SparkSession, namespace: str, spec: TableSpec
) -> DataFrame:
    df = read_published_table(spark, namespace, spec)
    description = spark.catalog.getTable(
        f"{_quote_namespace(namespace)}.{spec.name}"
    ).description
    fields = [df.schema[name] for name in spec.columns if name not in spec.incidental]
    entry_exprs = (
        f"struct({literal(field.name)} AS column_name,"
        f" {literal(field.dataType.simpleString())} AS data_type,"
        f" {literal(description)} AS table_comment,"
        f" {literal(field.metadata['comment'])} AS column_comment,"
        f" count(*) AS n_rows, count_if({field.name} IS NULL) AS null_rows)"
        for field in fields
    )
    stats_df = aggregate(df, [], entries=array_of(entry_exprs))
    return stats_df.selectExpr(f"{literal(spec.name)} AS table_name", "inline(entries)")


def _list_table_versions(
    spark: SparkSession, namespace: str, spec: TableSpec
) -> list[int]:
    tables = spark.sql(
        f"SHOW TABLES IN {_quote_namespace(get_files_namespace(namespace))}"
    ).collect()
    matches = (re.fullmatch(rf"{spec.name}_v(\d+)", row.tableName) for row in tables)
    return sorted(int(match[1]) for match in matches if match)


def _get_external_table_name(namespace: str, spec: TableSpec, version: int) -> str:
    return f"{_quote_namespace(get_files_namespace(namespace))}.{spec.name}_v{version}"


def _quote_namespace(namespace: str) -> str:
    return ".".join(map(identifier, namespace.split(".")))
