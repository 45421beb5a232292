"""Tests for incremental customer master updates, on synthetic extracts that change between loads."""

import random

import pytest

from tests.support import make_book, index_by_key, table, values
from tradecredit import Warehouse
from tradecredit.functions.sql import with_columns
from tradecredit.jobs.ledger import store_ledger, store_master
from tradecredit.operators.customers import get_latest_customer_records
from tradecredit.operators.master_updates import (
    merge_latest_records,
    compare_masters,
    resolve_latest_records,
)
from tradecredit.plans.ledger_pass import LedgerPass

ENTRY_COLUMNS = (
    "order_id bigint, customer_id bigint, customer_name string, billing_date date, outcome string, "
    "customer_country string, destination_country string"
)
JANUARY = "2025-01-15"
FEBRUARY = "2025-02-15"
MARCH = "2025-03-15"


def entry(
    order_id: int,
    customer_id: int | None,
    billing_date: str | None,
    outcome: str = "kept",
):
    return (
        order_id,
        customer_id,
        f"NAME {order_id}",
        billing_date,
        outcome,
        "PERU",
        None,
    )


def merge_leaders_with_changes(spark, before: list[tuple], after: list[tuple]):
    """Merge the latest customer records of ``before`` with the orders that changed in ``after``."""
    changed_order_ids = {row[0] for row in set(before) ^ set(after)}
    return merge_latest_records(
        get_latest_customer_records(table(spark, ENTRY_COLUMNS, before)),
        table(
            spark, "order_id bigint", [(order_id,) for order_id in changed_order_ids]
        ),
        table(
            spark, ENTRY_COLUMNS, [row for row in after if row[0] in changed_order_ids]
        ),
    )


def test_customer_is_invalidated_only_when_latest_record_regresses(spark):
    # Each customer starts with an older and a newer invoice. Each case lists the updated entries.
    older = (0, JANUARY, "kept")
    newer = (1, FEBRUARY, "kept")
    cases = {
        "nothing": ([older, newer], False),
        "a further invoice": ([older, newer, (2, MARCH, "kept")], False),
        "the older one is withdrawn": ([newer], False),
        "the leader gains an installment": (
            [older, newer, (1, JANUARY, "kept")],
            False,
        ),
        "the leader gives way to a later one": ([older, (2, MARCH, "kept")], False),
        "the leader is withdrawn": ([older], True),
        "the leader loses its date": ([older, (1, None, "kept")], True),
        "the leader is no longer kept": ([older, (1, FEBRUARY, "no_amount")], True),
        "all are withdrawn": ([], True),
    }
    before, after = [], []
    for customer_id, (rows, _) in enumerate(cases.values()):
        before += [
            entry(10 * customer_id + n, customer_id, *rest)
            for n, *rest in (older, newer)
        ]
        after += [entry(10 * customer_id + n, customer_id, *rest) for n, *rest in rows]
    actual = index_by_key(
        merge_leaders_with_changes(spark, before, after), "customer_id", "unseated"
    )
    assert dict(zip(cases, actual.values())) == {
        name: case[1] for name, case in cases.items()
    }


def test_latest_records_match_brute_force_after_random_corrections(spark):
    rng = random.Random(5)

    def make_random_entries(order_id: int) -> list[tuple]:
        customer_id = rng.choice([0, None, *[rng.randrange(150)] * 3])
        dates = rng.choices([None, JANUARY, FEBRUARY, MARCH], k=rng.randrange(3))
        return [
            entry(order_id, customer_id, date, rng.choice(["kept", "no_amount"]))
            for date in dates
        ]

    orders = {order_id: make_random_entries(order_id) for order_id in range(600)}
    corrected_orders = orders | {
        order_id: make_random_entries(order_id)
        for order_id in rng.sample(range(700), 250)
    }
    before, after = (
        sum(snapshot.values(), []) for snapshot in (orders, corrected_orders)
    )
    expected = {}
    for customer_id in {row[1] for row in after} - {None}:
        customer_rows = [row for row in after if row[1] == customer_id]
        last_kept = max(
            (row[0] for row in customer_rows if row[4] == "kept"), default=None
        )
        expected[customer_id] = (
            max((row[3] or "", row[0]) for row in customer_rows)[1],
            last_kept,
        )
    latest_df = resolve_latest_records(
        merge_leaders_with_changes(spark, before, after),
        table(spark, ENTRY_COLUMNS, after),
    )
    assert (
        index_by_key(
            latest_df, "customer_id", "last_invoice.order_id", "last_kept.order_id"
        )
        == expected
    )


def test_ledger_is_not_scanned_when_no_customer_is_invalidated(spark):
    before = [entry(1, 1, JANUARY), entry(2, 2, None, "intercompany")]
    after = [*before, entry(3, 1, MARCH), entry(2, 2, JANUARY, "intercompany")]
    unreadable_df = with_columns(
        table(spark, ENTRY_COLUMNS, after), outcome="string(raise_error('read'))"
    )
    latest_df = resolve_latest_records(
        merge_leaders_with_changes(spark, before, after), unreadable_df
    )
    assert values(latest_df, "last_invoice.order_id", "last_kept.order_id") == [
        (2, None),
        (3, 3),
    ]


def make_book_for_customers(spark, customer_by_order: dict[int, int]):
    """Build a book with one invoice per order from a mapping of order ID to customer ID."""
    return make_book(
        spark,
        sales_orders=[
            {"order_id": n, "customer_id": customer_id}
            for n, customer_id in customer_by_order.items()
        ],
        installments=[{"order_id": n} for n in customer_by_order],
        sales_channels=[{"order_id": 6, "payer_id": 9}],
    )


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory):
    """Return a warehouse whose master skipped a ledger load, its latest book, and both masters."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("master")))
    initial_master_df = store_master(
        make_book_for_customers(spark, {1: 1, 2: 1, 3: 2, 4: 3, 5: 4}), warehouse
    )["master"]
    store_ledger(
        make_book_for_customers(spark, {1: 1, 2: 5, 3: 2, 4: 3, 5: 4}), warehouse
    )
    book = make_book_for_customers(spark, {1: 1, 2: 5, 4: 3, 5: 4, 6: 3})
    return warehouse, book, initial_master_df, store_master(book, warehouse)["master"]


def test_master_catches_up_after_lagging_two_loads(caught_up):
    warehouse, book, initial_master_df, updated_master_df = caught_up
    assert values(LedgerPass.of(book, warehouse.ledger).master) == values(book.master)
    columns = ("change_type", "previous_order_id", "order_id", "payer_id")
    assert index_by_key(
        compare_masters(initial_master_df, updated_master_df), "customer_id", *columns
    ) == {
        1: ("updated", 2, 1, 1),
        2: ("deleted", 3, 3, 2),
        3: ("updated", 4, 6, 9),
        4: ("unchanged", 5, 5, 4),
        5: ("inserted", None, 2, 5),
    }


def test_only_new_loads_are_merged_and_rerun_is_idempotent(caught_up):
    warehouse, book, *_ = caught_up
    ledger = warehouse.ledger.latest()
    assert values(ledger.since(ledger.load_names[:1]).orders, "order_id") == [2, 3, 6]
    assert ledger.since(["a load that was folded away"]) is None
    assert LedgerPass(book, warehouse.ledger).leaders.count() == 4
    latest_records_store = warehouse.ledger.leaders
    assert (
        latest_records_store.latest().number,
        len(latest_records_store.unused_loads()),
    ) == (2, 1)


def test_empty_master_is_rebuilt_after_ledger_compaction(spark, warehouse):
    warehouse.ledger.fold_after = 1
    assert store_master(make_book_for_customers(spark, {}), warehouse)[
        "master"
    ].isEmpty()
    master_df = store_master(make_book_for_customers(spark, {1: 7}), warehouse)[
        "master"
    ]
    assert values(master_df, "customer_id", "order_id") == [(7, 1)]
