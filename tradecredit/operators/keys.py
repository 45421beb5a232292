"""Exact key counts and comparisons for large tables, using bitmaps to avoid shuffling every row.

Keys that differ only in the low six bits of ``customer_id`` share a 64-bit bitmap, one bit per key.
Stored tables are sorted by customer, so partial aggregation merges up to 64 rows into one before
the shuffle. Sparse IDs and keys without a customer each get their own bitmap.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tradecredit.functions.sql import aggregate, with_columns, union_all

_CUSTOMER_COLUMN = "customer_id"


def build_key_bitmaps(df: DataFrame, keys: Sequence[str], month_col: str) -> DataFrame:
    """Return each bitmap's ``bits``, ``n_keys``, ``n_rows`` and ``earliest`` and ``latest`` month.

    The bitmap index replaces ``customer_id``.
    """
    bitmaps_df = aggregate(
        encode_bitmap_keys(df, keys, month_col),
        keys,
        bits="bit_or(_bit)",
        n_rows="count(*)",
        earliest=f"min({month_col})",
        latest=f"max({month_col})",
    )
    return with_columns(bitmaps_df, n_keys="bit_count(bits)")


def encode_bitmap_keys(df: DataFrame, keys: Sequence[str], month_col: str) -> DataFrame:
    """Encode each key as a bitmap index and a ``_bit`` mask. Keys in one bitmap share a month."""
    return (
        _encode_customer_bitmap_key(df)
        if can_pack_keys(df, keys, month_col)
        else with_columns(df, _bit="1L")
    )


def can_pack_keys(df: DataFrame, keys: Sequence[str], month_col: str) -> bool:
    """Return whether multiple keys can be packed into one bitmap."""
    has_required_keys = {_CUSTOMER_COLUMN, month_col} <= set(keys)
    return has_required_keys and isinstance(
        df.schema[_CUSTOMER_COLUMN].dataType, IntegralType
    )


def count_customers(df: DataFrame) -> DataFrame:
    """Return one row with the distinct count of ``customers``. IDs must be integers."""
    encoded_df = _encode_customer_bitmap_key(df.select(_CUSTOMER_COLUMN).dropna())
    bitmaps_df = aggregate(encoded_df, [_CUSTOMER_COLUMN], bits="bit_or(_bit)")
    return aggregate(bitmaps_df, [], customers="coalesce(sum(bit_count(bits)), 0)")


def find_unmatched_months(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], month_col: str
) -> list[date | None]:
    """Return the months where a key in ``df`` contains a null or is missing from ``reference_df``."""
    columns = list(dict.fromkeys([*keys, month_col]))
    reference_keys_df = reference_df.select(*columns).dropna()
    encoded_dfs = (
        encode_bitmap_keys(side_df, columns, month_col).selectExpr(
            *columns, f"_bit AS {alias}"
        )
        for alias, side_df in (("_own", df), ("_other", reference_keys_df))
    )
    unmatched_bits = "bit_or(_own) & ~coalesce(bit_or(_other), 0L)"
    unmatched_df = aggregate(
        union_all(encoded_dfs), columns, _lacking=unmatched_bits
    ).filter("_lacking != 0")
    return [row[0] for row in unmatched_df.select(month_col).distinct().collect()]


def _encode_customer_bitmap_key(df: DataFrame) -> DataFrame:
    bitmask = f"coalesce(shiftleft(1L, int({_CUSTOMER_COLUMN} & 63)), 1L)"
    return with_columns(
        with_columns(df, _bit=bitmask),
        customer_id=f"shiftright(bigint({_CUSTOMER_COLUMN}), 6)",
    )
