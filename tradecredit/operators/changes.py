"""Hash-based change detection that avoids joining current data to stored data.

The ``mark`` column is a 64-bit hash of a row's values. In an unchanged group, the current hashes
minus the stored hashes sum to zero. Spark aggregates partially before the shuffle, so only one
number per group is shuffled. The probability of missing a change is about 1 in 2 ** 64.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from tradecredit.functions.sql import aggregate, with_columns, literal, union_all
from tradecredit.operators.orders import filter_confirmed_orders, classify_payment_risk
from tradecredit.operators.skew import prefilter_by_bitmap
from tradecredit.policy import Policy
from tradecredit.runtime import materialize
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS

_ORDER_BLOCK_EXPR = "order_id div 4096"
_HASH_AS_DECIMAL = "CAST(mark AS DECIMAL(29))"


def row_hash_sql(columns: Iterable[str]) -> str:
    # xxhash64 skips nulls, so without the null flags a value could move between columns undetected.
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"


def with_installment_hash(usd_installments: DataFrame) -> DataFrame:
    """Add the row hash ``mark`` to converted installments. A new exchange rate also changes it."""
    return with_columns(
        usd_installments,
        mark=row_hash_sql([*RAW_TABLE_SCHEMAS["installments"], "usd_cents"]),
    )


def order_marks(
    sales_orders: DataFrame,
    due_dates: DataFrame,
    payment_methods: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Hash each order row, including its risk type, and each agreed due date into ``mark``."""
    risk_types = classify_payment_risk(payment_methods, policy)
    versions = filter_confirmed_orders(sales_orders, policy).join(
        risk_types, "payment_method_id", "left"
    )
    order_hashes = with_columns(
        versions, mark=row_hash_sql([*RAW_TABLE_SCHEMAS["sales_orders"], "risk_type"])
    )
    due_date_hashes = with_columns(
        due_dates.filter("order_id IS NOT NULL"), mark=row_hash_sql(due_dates.columns)
    )
    return union_all(
        [
            order_hashes.select("order_id", "loaded_at", "mark"),
            due_date_hashes.drop("due_date"),
        ]
    )


def aggregate_order_hashes(hashes: DataFrame) -> DataFrame:
    return aggregate(
        hashes,
        ["order_id"],
        loaded_at="max(loaded_at)",
        mark=f"sum({_HASH_AS_DECIMAL})",
    )


def find_changed_orders(
    hashes: DataFrame, stored: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return orders with a row loaded after ``watermark`` or whose other hashes differ from ``stored``.

    ``loaded_at`` alone would miss a backfilled payment, a deleted or backdated row, and a changed
    lookup. Such changes are first narrowed down to blocks of ids, and only the hashes in those
    blocks are shuffled by order.
    """
    is_new = f"loaded_at > {literal(watermark)}"
    signed_hashes = _union_signed_hashes(
        hashes.filter(f"({is_new}) IS NOT TRUE"), stored, "order_id"
    )
    signed_hashes = with_columns(signed_hashes, block=_ORDER_BLOCK_EXPR)
    candidates = prefilter_by_bitmap(
        signed_hashes, materialize(_find_mismatched_keys(signed_hashes, "block"))
    )
    newly_loaded = hashes.filter(is_new).select("order_id")
    return newly_loaded.union(_find_mismatched_keys(candidates, "order_id")).distinct()


def find_changed_months(
    current: DataFrame, stored: DataFrame, columns: Iterable[str]
) -> set[date]:
    """Return the months in which the two tables differ, comparing only ``columns``."""
    hash_expr = row_hash_sql(columns)
    signed_hashes = _union_signed_hashes(
        with_columns(current, mark=hash_expr),
        with_columns(stored, mark=hash_expr),
        "month",
    )
    return {
        row.month for row in _find_mismatched_keys(signed_hashes, "month").collect()
    }


def compute_month_digests(
    df: DataFrame, columns: Mapping[str, Iterable[str]]
) -> dict[date, dict[str, str]]:
    """Sum the row hashes per month for each named list of ``columns``, in a single pass."""
    digest_exprs = {
        name: f"sum(CAST({row_hash_sql(cols)} AS DECIMAL(29)))"
        for name, cols in columns.items()
    }
    digest_rows = aggregate(df, ["month"], **digest_exprs).collect()
    return {
        row.month: {name: str(row[name]) for name in columns} for row in digest_rows
    }


def _union_signed_hashes(current: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    current_hashes = current.selectExpr(key, f"{_HASH_AS_DECIMAL} AS mark")
    return current_hashes.union(stored.selectExpr(key, f"-{_HASH_AS_DECIMAL} AS mark"))


def _find_mismatched_keys(signed_hashes: DataFrame, key: str) -> DataFrame:
    return (
        aggregate(signed_hashes, [key], rest="sum(mark)")
        .filter("rest != 0")
        .select(key)
    )
