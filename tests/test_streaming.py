"""Live tables must give the same results regardless of arrival order, batch size, or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    POLICY,
    append_raw_file,
    assert_tables_equal,
    make_book,
    run_reference_sql,
    table,
    values,
)
from tradecredit import CreditBook, Extract
from tradecredit.operators.labels import realized_overdue
from tradecredit.runtime import create_scratch_folder
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS
from tradecredit.streaming import matching, views
from tradecredit.streaming.sink import LiveTable


def make_single_file_batch_book(spark, folder: Path) -> CreditBook:
    return CreditBook(Extract(spark, str(folder), files_per_batch=1), POLICY)


@pytest.fixture(scope="module")
def shuffled(data_folder, tmp_path_factory) -> Path:
    """Split each table of the smallest sample extract randomly into three files."""
    folder = tmp_path_factory.mktemp("shuffled")
    for name in RAW_TABLE_SCHEMAS:
        rows = pq.read_table(data_folder / "sf0.001" / f"{name}.parquet")
        indices = random.Random(8).sample(range(rows.num_rows), rows.num_rows)
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(indices[part::3]), folder / f"{name}.parquet/{part}.parquet"
            )
    return folder


@pytest.mark.parametrize(
    ("view", "definition"),
    [
        (views.live_orders, "stream_latest_orders"),
        (views.live_invoices, "stream_invoice_matching"),
        (views.live_receivables, "stream_realized_overdue"),
        (views.live_overdue, "stream_realized_overdue"),
        (views.live_ceilings, "stream_category_ceilings"),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, shuffled, warehouse, monkeypatch, view, definition
):
    original_upsert = LiveTable.upsert
    written_paths = []

    def fail_after_second_write(live_table, changes):
        original_upsert(live_table, changes)
        if live_table is initial_view.table or len(written_paths) >= 2:
            written_paths.append(live_table.path)
            if len(written_paths) == 2:
                raise OSError("stopped")

    initial_view = view(make_single_file_batch_book(spark, shuffled), warehouse)
    monkeypatch.setattr(LiveTable, "upsert", fail_after_second_write)
    with pytest.raises(StreamingQueryException, match="stopped"):
        initial_view.catch_up()
    restarted_view = view(make_single_file_batch_book(spark, shuffled), warehouse)
    scratch_root = Path(create_scratch_folder(spark).removeprefix("file:")).parent
    folders_before = set(scratch_root.iterdir())
    result_df = restarted_view.catch_up()
    assert set(scratch_root.iterdir()) == folders_before
    assert written_paths.count(initial_view.table.path) == 4
    assert_tables_equal(
        result_df.toArrow(), run_reference_sql(definition, str(shuffled))
    )


def test_receivables_of_known_orders_use_one_source_and_one_state_row_per_aggregate(
    spark, tmp_path, warehouse
):
    raw_rows = {
        "sales_orders": [{}, {"order_id": 2}],
        "installments": [{}, {"order_id": 2, "paid_date": None}, {"order_id": 3}],
    }
    for name in RAW_TABLE_SCHEMAS:
        append_raw_file(spark, tmp_path, name, raw_rows.get(name, []))
    view = views.live_receivables(
        make_single_file_batch_book(spark, tmp_path), warehouse
    )
    query = view.table.follow(view.updates, view.finish)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (len(query.lastProgress.sources), state_operator.numRowsTotal) == (1, 1)
    assert values(view.read().drop("order_month")) == [(1, 2, 1, 200, 100)]


def test_invoice_is_unmatched_until_its_order_arrives(spark, tmp_path, warehouse):
    advance = {"financial_position": "ADVANCE"}
    raw_rows = {
        "sales_orders": [{}, {"order_id": 3}],
        "installments": [
            {},
            {},
            advance,
            {"order_id": 2, "paid_date": None},
            {"order_id": None},
        ],
    }
    for name in RAW_TABLE_SCHEMAS:
        append_raw_file(spark, tmp_path, name, raw_rows.get(name, []))
    view = views.live_invoices(make_single_file_batch_book(spark, tmp_path), warehouse)
    columns = ("order_id", "received", "matched", "customer_id", "billed", "overdue")
    matched_row = (1, 3, True, 1, 200, 0)
    assert values(view.catch_up(), *columns) == [matched_row, (2, 1, False, None, 0, 0)]
    append_raw_file(
        spark, tmp_path, "sales_orders", [{"order_id": 2, "customer_id": 5}]
    )
    assert values(view.catch_up(), *columns) == [matched_row, (2, 1, True, 5, 100, 100)]


def test_stale_row_does_not_overwrite_higher_ranked_version(spark, tmp_path, warehouse):
    append_raw_file(
        spark, tmp_path, "sales_orders", [{"amount": 1, "invoice_date": "2025-03-01"}]
    )
    append_raw_file(spark, tmp_path, "sales_orders", [{"order_id": 2, "amount": 2}])
    view = views.live_orders(make_single_file_batch_book(spark, tmp_path), warehouse)
    view.table.compact_after = 2
    view.catch_up()
    stale_row = {"amount": 3, "invoice_date": None, "loaded_at": "2026-01-01"}
    append_raw_file(spark, tmp_path, "sales_orders", [stale_row, {"order_id": None}])
    result_df = view.catch_up()
    assert values(result_df, "order_id", "amount", "versions") == [(1, 1, 2), (2, 2, 1)]
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 1
    assert len(view.table.unused_loads()) == 3


def test_group_is_flagged_when_orders_exceed_its_limit(spark, tmp_path, warehouse):
    decisions_df = table(
        spark,
        "customer_id bigint, group_id bigint, month date, final_limit double",
        [
            (1, 9, "2025-01-01", 500),
            (2, 9, "2025-01-01", 200),
            (3, 3, "2025-01-01", None),
        ],
    )
    append_raw_file(spark, tmp_path, "fx_quotes", [])
    unmatched = [{"customer_id": 4}, {"opened_date": "2025-02-01"}]
    append_raw_file(
        spark, tmp_path, "sales_orders", [{}, {}, {"customer_id": 3}, *unmatched]
    )
    view = views.build_limit_usage_view(
        make_single_file_batch_book(spark, tmp_path), warehouse, decisions_df
    )
    columns = ("group_id", "ordered_usd", "group_limit", "breached")
    assert values(view.catch_up(), *columns) == [
        (3, 100, None, False),
        (9, 200, 200, False),
    ]
    append_raw_file(spark, tmp_path, "sales_orders", [{"amount": 0.01}])
    assert values(view.catch_up(), *columns) == [
        (3, 100, None, False),
        (9, 200.01, 200, True),
    ]

    late_decisions_df = decisions_df.filter("customer_id = 3").replace(3, 4)
    book = make_single_file_batch_book(spark, tmp_path)
    restarted_view = views.build_limit_usage_view(
        book, warehouse, decisions_df.union(late_decisions_df)
    )
    assert values(restarted_view.catch_up(), *columns)[1] == (4, 100, None, False)


def test_installment_joins_late_order_and_reflects_corrections(
    spark, tmp_path, warehouse
):
    def restart_and_collect() -> list[tuple]:
        book = CreditBook.open(spark, str(tmp_path), POLICY)
        return values(
            views.live_overdue(book, warehouse).catch_up(), "customer_id", *amount_cols
        )

    amount_cols = ("billed", "overdue")
    late_unless_shipped = {"paid_date": "2025-02-20", "arrival_date": "2025-02-19"}
    raw_rows = {
        "sales_orders": [{}],
        "installments": [{}, {"order_id": 2, "amount": 900, **late_unless_shipped}],
        "order_due_dates": [{"order_id": 2, "due_date": "2025-01-20"}],
        "payment_methods": [{"payment_method_id": 7, "risk_text": "cash no risk"}],
    }
    for name in RAW_TABLE_SCHEMAS:
        append_raw_file(spark, tmp_path, name, raw_rows.get(name, []))
    assert restart_and_collect() == [(1, 100, 0)]
    second_order = {"order_id": 2, "arrival_date": None}
    append_raw_file(
        spark, tmp_path, "sales_orders", [{**second_order, "customer_id": 2}]
    )
    assert restart_and_collect() == [(1, 100, 0), (2, 900, 900)]
    corrected_order = {
        **second_order,
        "payment_method_id": 7,
        "loaded_at": "2025-06-01",
    }
    append_raw_file(spark, tmp_path, "sales_orders", [corrected_order])
    batch_df = realized_overdue(
        CreditBook.open(spark, str(tmp_path), POLICY).ledger, POLICY
    )
    assert (
        restart_and_collect()
        == values(batch_df, "customer_id", *amount_cols)
        == [(1, 1000, 0)]
    )


def test_looks_up_only_invoices_whose_grouping_key_may_have_changed(spark):
    corrections = {
        1: {"amount": 5},
        2: {"customer_id": 9},
        3: {"opened_date": "2025-03-31"},
    }
    corrections[4] = {"customer_id": None, "opened_date": None}
    base_rows = [{"order_id": order_id} for order_id in corrections]
    orders = base_rows + [
        {"order_id": order_id, **row} for order_id, row in corrections.items()
    ]
    book = make_book(
        spark, sales_orders=orders, installments=[*base_rows, {"order_id": 5}]
    )
    input_dfs = (book.extract[name] for name in ("sales_orders", "installments"))
    states_df = matching.aggregate_invoice_states(
        *input_dfs, book.rates, POLICY, **matching.CUSTOMER_MONTH_BOUNDS
    )
    assert values(
        matching.get_unchanged_invoice_keys(states_df), "order_id", "customer_id"
    ) == [(1, 1), (4, 1)]
    candidates = values(
        matching.get_candidate_months(states_df), "order_id", "month(order_month)"
    )
    assert candidates == [(2, 1), (3, 1), (3, 2), (3, 3)]


def test_invoice_is_retracted_from_aggregate_when_rekeyed_or_excluded(
    spark, tmp_path, warehouse
):
    corrections = {1: {"opened_date": "2025-03-31"}, 2: {"customer_name": "INTRA CO"}}
    corrections[3] = {"customer_id": None}
    base_rows = [{"order_id": order_id} for order_id in (*corrections, 4)]
    for name in RAW_TABLE_SCHEMAS:
        append_raw_file(
            spark,
            tmp_path,
            name,
            base_rows * (name in ("sales_orders", "installments")),
        )
    view = views.live_overdue(make_single_file_batch_book(spark, tmp_path), warehouse)
    assert values(view.catch_up(), "month(order_month)", "billed") == [(1, 400)]
    updates = [
        {"order_id": n, "loaded_at": "2025-06-01", **row}
        for n, row in corrections.items()
    ]
    append_raw_file(spark, tmp_path, "sales_orders", updates)
    assert values(view.catch_up(), "month(order_month)", "billed") == [
        (1, 100),
        (3, 100),
    ]
