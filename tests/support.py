"""Shared test helpers for building small DataFrames and collecting results as Python values."""

import math
import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tradecredit import CreditBook, Extract, Policy
from tradecredit.functions.sql import create_literal_df
from tradecredit.queries.definitions import definition
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS

POLICY = Policy(as_of=date(2026, 5, 20))

day = date.fromisoformat

# Default column values for synthetic raw rows, chosen to pass every filter. Tests can override them.
_DEFAULT_ROWS = {
    "sales_orders": {
        "order_id": 1,
        "customer_id": 1,
        "customer_name": "BUYER",
        "order_type": "RICE",
        "order_status": "INVOICED",
        "currency": "USD",
        "amount": 100,
        "opened_date": "2025-01-10",
        "confirmed_date": "2025-01-10",
        "invoice_date": "2025-01-15",
        "arrival_date": "2025-02-01",
        "loaded_at": "2025-01-10",
    },
    "installments": {
        "order_id": 1,
        "installment_id": 1,
        "billing_date": "2025-01-15",
        "due_date": "2025-01-20",
        "paid_date": "2025-01-20",
        "amount": 100,
        "currency": "USD",
        "financial_position": "RECEIVABLE",
        "loaded_at": "2025-01-15",
    },
    "claims": {
        "customer_id": 1,
        "order_id": 1,
        "claim_class": "RESTRICTION",
        "note_status": "ISSUED",
        "process_status": "CLOSED",
        "reason": "DAMAGE",
    },
    "party_links": {"link_type": 4},
    "cross_market": {
        "customer_id": 1,
        "domestic_id": 90,
        "reference_month": "2025-02-01",
    },
    "limit_overrides": {
        "customer_id": 1,
        "first_month": "2025-02-20",
        "limit_usd": 100,
        "approver": "COMMITTEE",
    },
    "fx_quotes": {"to_currency": "USD", "rate_type": "B"},
}


def table(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a ``"name type, ..."`` schema, coercing date strings and numbers."""
    schema = dict(column.split() for column in columns.split(", "))
    return create_literal_df(
        spark, [tuple(map(_coerce_value, row, schema.values())) for row in rows], schema
    )


def make_raw_table(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a raw table, filling unspecified columns with their default value or null."""
    schema = RAW_TABLE_SCHEMAS[table_name]
    filled_rows = [{**_DEFAULT_ROWS.get(table_name, {}), **row} for row in rows]
    assert all(set(row) <= set(schema) for row in filled_rows)
    typed_rows = [
        tuple(_coerce_value(row.get(name), dtype) for name, dtype in schema.items())
        for row in filled_rows
    ]
    return create_literal_df(spark, typed_rows, schema)


def make_book(
    spark: SparkSession, policy: Policy = POLICY, **tables: list[dict]
) -> CreditBook:
    """Build a CreditBook from a synthetic extract. Omitted tables are empty."""
    raw_tables = {
        name: make_raw_table(spark, name, tables.get(name, []))
        for name in RAW_TABLE_SCHEMAS
    }
    return CreditBook(Extract(spark, "unused", raw_tables), policy)


def append_raw_file(
    spark: SparkSession, extract_dir: Path, table_name: str, rows: Iterable[dict]
) -> None:
    """Append a Parquet part file to a raw table in ``extract_dir``."""
    table_dir = extract_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_raw_table(spark, table_name, rows).toArrow(),
        table_dir / f"part-{part_number}.parquet",
    )


def quote(
    currency: str, rate: str | None, valid_from: str | None, valid_to: str | None
) -> dict:
    return {
        "from_currency": currency,
        "rate_type": "EURX" if currency == "EUR" else "B",
        "rate_text": rate,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }


def make_billing_history(
    monthly_billing: Iterable[tuple[int, str, float, float]],
) -> dict[str, list[dict]]:
    """Build orders and installments from (customer ID, "YYYY-MM", billed, overdue portion) tuples."""
    orders, installments = [], []
    for order_id, (customer_id, month, billed, overdue) in enumerate(
        monthly_billing, start=1000
    ):
        month_start = day(f"{month}-01")
        orders.append(
            {
                "order_id": order_id,
                "customer_id": customer_id,
                "amount": billed,
                **dict.fromkeys(
                    ["opened_date", "invoice_date", "loaded_at"], str(month_start)
                ),
            }
        )
        dates = dict.fromkeys(
            ["billing_date", "due_date", "loaded_at"], str(month_start)
        )
        for amount, days_late in ((round(billed - overdue, 2), 0), (overdue, 15)):
            paid_date = month_start + timedelta(days=days_late)
            installments.append(
                {
                    "order_id": order_id,
                    "amount": amount,
                    "paid_date": paid_date,
                    **dates,
                }
            )
    return {"sales_orders": orders, "installments": installments}


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples sorted with nulls last, or as scalars if one column is given."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``columns`` into a dict indexed by ``key``, asserting that the key is unique."""
    rows = values(df, key, *columns)
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_executed_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in exchanges]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows scanned. Requires a single scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def run_reference_sql(query_name: str, extract_dir: str) -> pa.Table:
    """Run a reference SQL query in DuckDB against the extract in ``extract_dir``."""
    with duckdb.connect() as connection:
        for path in Path(extract_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(definition(query_name)).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (left, right)
            for name, left, right in zip(
                actual.column_names, actual_row, expected_row, strict=True
            )
            if left != right and not _floats_close(left, right)
        }
        assert not mismatches, f"{mismatches} in row {actual_row}"


def _coerce_value(value: object, kind: str) -> object:
    if value is None:
        return None
    if kind == "date" and isinstance(value, str):
        return day(value)
    if kind == "timestamp":
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    if kind.startswith("decimal"):
        return Decimal(str(value)).quantize(Decimal("0.01"))
    return float(value) if kind == "double" else value


def _type_names(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).split("[")[0].split("<")[0]
        for field in table.schema
    }


def _floats_close(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    indices_doubles_last = sorted(
        range(len(columns)), key=lambda i: table.schema[i].type == pa.float64()
    )
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(row[i] is None, row[i]) for i in indices_doubles_last],
    )


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
