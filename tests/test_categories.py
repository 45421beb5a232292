import random

from tests.support import (
    POLICY,
    make_book,
    day,
    index_by_key,
    get_executed_plan,
    table,
    values,
)
from tradecredit.operators import categories

APRIL = day("2025-04-01")


def test_category_ceilings_use_trailing_three_months(spark):
    orders = [
        {
            "order_id": 1,
            "order_type": "WHEAT",
            "opened_date": "2025-01-01",
            "amount": 100.25,
        },
        {
            "order_id": 1,
            "order_type": "RYE",
            "opened_date": "2025-03-31",
            "amount": 100.25,
        },
        {"order_id": 2, "order_type": "wheat", "customer_id": None},
        {"order_id": 3, "order_type": None, "amount": 99.50},
        {"order_id": 4, "opened_date": "2024-12-31"},
        {"order_id": 5, "opened_date": "2025-04-01"},
        {"order_id": 6, "amount": 0},
        {"order_id": 7, "invoice_date": None},
    ]
    sales_df = make_book(spark, sales_orders=orders).sold
    assert values(
        categories.category_limits(sales_df, APRIL, APRIL, POLICY).drop("month")
    ) == [
        ("GRAIN", 1, 1, 200.5, 0.5013, 0.03, 6.02),
        ("[UNMAPPED] wheat", 1, 0, 100, 0.25, 0.03, 3),
        (None, 1, 1, 99.5, 0.2488, 0.03, 2.99),
    ]
    assert values(categories.find_unmapped_types(sales_df, POLICY)) == [
        ("wheat", 1, 100)
    ]


def test_category_rate_overrides_default(spark):
    policy = POLICY.with_rules(categories={"rates": {"RICE": 0.125}})
    sales_df = make_book(spark, policy, sales_orders=[{}, {"order_type": "OIL"}]).sold
    limits_df = categories.category_limits(sales_df, APRIL, APRIL, policy)
    assert index_by_key(limits_df, "category", "ceiling_usd") == {
        "RICE": 12.5,
        "OIL": 3,
    }


def test_top_category_breaks_ties_by_name_with_nulls_last(spark):
    purchases = [
        (1, "SUGAR", 100),
        (1, "OIL", 60),
        (1, "OIL", 40),
        (1, None, 100),
        (2, None, 5),
    ]
    book = make_book(
        spark,
        sales_orders=[
            {"customer_id": c, "order_type": t, "amount": a} for c, t, a in purchases
        ],
        party_links=[{"child_id": 2, "parent_id": 1}],
    )
    actual = values(book.top_categories)
    assert actual[:2] == [
        (day("2025-02-01"), 1, "OIL", 100, 1),
        (day("2025-02-01"), 2, None, 5, 1),
    ]
    assert actual[-1][0] == POLICY.month


def test_group_ceiling_is_max_of_member_ceilings(spark):
    top_categories_df = table(
        spark,
        "month date, customer_id bigint, group_id bigint, top_category string",
        [
            (APRIL, 1, 1, "OIL"),
            (APRIL, 2, 1, "RICE"),
            (APRIL, 3, 1, None),
            (APRIL, 4, 4, "SEED"),
        ],
    )
    limits_df = table(
        spark,
        "month date, category string, ceiling_usd double",
        [(APRIL, "OIL", 10), (APRIL, "RICE", 20), (APRIL, None, 99)],
    )
    ceilings_df = categories.compute_group_ceilings(top_categories_df, limits_df)
    assert index_by_key(ceilings_df, "customer_id", "own_ceiling", "group_ceiling") == {
        1: (10, 20),
        2: (20, 20),
        3: (None, 20),
        4: (None, None),
    }


def test_window_without_orders_is_still_reported(spark):
    march = day("2024-03-20")
    volume_df = categories.span_volume(make_book(spark).sold, march, march, POLICY)
    assert values(
        volume_df, "first_day", "last_day", "n_days", "order_count", "total_usd"
    ) == [(day("2023-12-01"), day("2024-02-29"), 91, 0, 0)]
    assert values(
        categories.TrailingWindows(24, march, march).bounds(spark), "bounds_ok"
    ) == [True]


def test_window_validation_detects_wrong_bounds_and_missing_stored_rows(spark):
    class OffByOneWindows(categories.TrailingWindows):
        def select(self, orders):
            return super().select(orders).filter("opened_date < '2025-03-31'")

    orders = [{"customer_id": 1}, {"customer_id": 2, "opened_date": "2025-03-31"}]
    sales_df = make_book(spark, sales_orders=orders).sold
    stored_df = table(spark, "month date", [(APRIL,)])
    columns = ("bounds_ok", "n_days", "order_rows", "expected_rows", "stored_rows")
    actual = [
        values(
            categories.validate_windows(windows, sales_df, stored_df, "customer_id"),
            *columns,
        )
        for windows in (
            categories.TrailingWindows(3, APRIL, APRIL),
            OffByOneWindows(3, APRIL, APRIL),
        )
    ]
    assert actual == [[(True, 90, 2, 2, 1)], [(False, 89, 1, 1, 1)]]


def test_running_sums_match_per_window_aggregation(spark):
    rng = random.Random(5)
    months = [
        f"{year}-{month:02}-01" for year in range(2020, 2027) for month in range(1, 13)
    ]
    choices = (["RICE", "OIL", None], months, [None, None, 0, 7, 10**14])
    purchases = [tuple(map(rng.choice, choices)) for _ in range(60)]
    df = table(spark, "category string, order_month date, cents bigint", purchases * 2)
    for window_months in (1, 3, 24):
        windows = categories.TrailingWindows(window_months, day("2022-06-01"), APRIL)
        expected_df = windows.aggregate(df, ["category"], cents="sum(cents)")
        assert values(windows.sum_cents(df, ["category"])) == values(expected_df)


def test_purchases_are_aggregated_before_exploding_months(spark):
    plan = get_executed_plan(
        make_book(spark, sales_orders=[{"order_id": 1}]).top_categories
    )
    assert "sum(" not in plan[: plan.index("Generate explode(sequence")]
