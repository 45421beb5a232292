"""Helpers for writing DataFrame transformations with SQL expressions.

The library defines its formulas as SQL strings: they read like the business rules, and a whole
formula reaches the JVM in one call, whereas a ``Column`` tree needs several calls per operator.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

Scalar = str | int | float | Decimal | bool | date | None


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Floats become decimals, so 0.03 is represented exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Escape ${name} to prevent Spark's variable substitution.
        return f"'{escaped}'".replace("${", "$\\{")
    return format(Decimal(str(value)), "f")


def identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build ``value IN (choices)``, or ``false`` if ``choices`` is empty."""
    literals = ", ".join(literal(choice) for choice in choices)
    return f"{value} IN ({literals})" if literals else "false"


def all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions)


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result of the first true condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def array_of(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` (names, or ``expression AS name``) and compute the named measures."""
    grouped = rows.groupBy(*(expr(key) for key in keys))
    return grouped.agg(*(expr(f"{sql} AS {name}") for name, sql in measures.items()))


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing ``order_by`` columns in order with nulls lowest.

    Partial aggregation reduces each task to one candidate per key before the shuffle, no matter
    how skewed the keys are.
    """
    max_df = aggregate(rows, keys, best=f"max(struct({', '.join(order_by)}))")
    return max_df.selectExpr(*keys, "best.*")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python workers."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    null_columns = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
