"""Tests for counting and comparing keys packed into 64-bit bitmaps."""

import pytest

from tests.support import POLICY, day, get_shuffle_keys, table, values
from tradecredit.operators import keys
from tradecredit.operators.quality import check_table_health
from tradecredit.sources.tables import TableSpec
from tradecredit.sources.warehouse import InvalidKeysError

KEY = ("customer_id", "month")
SEEN_SPEC = TableSpec(
    "seen", "A table for the tests", {"customer_id": "bigint", "month": "date"}, KEY
)
BOUNDARY_VALUES = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


def seen(spark, customers_by_month):
    rows = [
        (customer_id, f"2025-{month:02}-01")
        for month, ids in customers_by_month.items()
        for customer_id in ids
    ]
    return table(spark, "customer_id bigint, month date", rows)


def test_consecutive_customer_ids_share_a_bitmap(spark):
    bitmaps_df = keys.build_key_bitmaps(
        seen(spark, {1: [*range(128), 5]}), KEY, "month"
    )
    assert values(bitmaps_df, "n_rows", "n_keys") == [(64, 64), (65, 64)]


def test_write_accepts_unique_keys_and_rejects_duplicates(spark, warehouse):
    warehouse[SEEN_SPEC].replace(
        seen(spark, {1: BOUNDARY_VALUES, 2: BOUNDARY_VALUES}), POLICY.as_of
    )
    for duplicate_id in (None, -1, 2**63 - 1):
        with pytest.raises(InvalidKeysError, match="in 2025-02-01$"):
            warehouse[SEEN_SPEC].replace(
                seen(spark, {1: BOUNDARY_VALUES, 2: [*BOUNDARY_VALUES, duplicate_id]}),
                POLICY.as_of,
            )


def test_returns_only_months_with_unmatched_keys(spark):
    df = seen(spark, {1: [1, 2], 2: [1, 63], 3: [None], 4: [7], 5: [-1, -1]})
    reference_df = seen(spark, {1: [1, 2, 3], 2: [1, 127], 3: [None], 5: [-1], 6: [7]})
    unmatched_months = keys.find_unmatched_months(df, reference_df, KEY, "month")
    assert sorted(unmatched_months) == [
        day("2025-02-01"),
        day("2025-03-01"),
        day("2025-04-01"),
    ]


def test_health_check_avoids_full_key_shuffle_when_keys_are_unique(spark):
    health_df = check_table_health(
        seen(spark, {1: BOUNDARY_VALUES, 3: [*BOUNDARY_VALUES, 5]}),
        "seen",
        KEY,
        "month",
    )
    assert "customer_id, month" not in get_shuffle_keys(health_df)
    assert values(health_df) == [
        ("seen", 19, day("2025-01-01"), day("2025-03-01"), 2, 9, 0)
    ]


def test_health_check_counts_each_duplicate_key_once(spark):
    null_month_df = table(
        spark, "customer_id bigint, month date", [(1, None), (1, None), (2, None)]
    )
    df = seen(spark, {1: [1, 1, 1, 2, None, None], 2: [1, 2]}).unionByName(
        null_month_df
    )
    metric_cols = ("n_rows", "months", "customers", "duplicate_keys")
    assert values(check_table_health(df, "seen", KEY, "month"), *metric_cols) == [
        (11, 2, 2, 3)
    ]
    assert values(
        check_table_health(df.limit(0), "seen", KEY, "month"), *metric_cols
    ) == [(0, 0, 0, 0)]
