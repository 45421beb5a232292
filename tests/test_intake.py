"""Tests for reading raw tables from the catalog and staging extracts bucketed by order ID."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    POLICY,
    make_book,
    index_by_key,
    get_executed_plan,
    make_raw_table,
    get_shuffle_keys,
    values,
)
from tradecredit import CatalogSource, CreditBook, Extract
from tradecredit.cli import main
from tradecredit.jobs.intake import stage_extract, profile_catalog_sources
from tradecredit.operators.skew import MAX_ROWS_PER_KEY_CONF
from tradecredit.sources.extract import MissingSourceError
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS, MissingColumnsError
from tradecredit.streaming import views

ORDERS = [
    {"order_id": 9, "customer_name": " Ána "},
    *[{"order_id": 10, "amount": -0.5}] * 2,
]
ORDERS.append({"order_id": None, "amount": None, "opened_date": "2024-12-31"})
SOURCE_COLUMN_NAMES = {
    "order_id": "Order No",
    "amount": "value",
    "opened_date": "amount",
}


def append_source_orders(spark, table_name: str, orders: list[dict]) -> None:
    """Append orders to a catalog table, with some columns renamed and cast to string."""
    select_exprs = (
        (
            f"string({column}) AS `{SOURCE_COLUMN_NAMES[column]}`"
            if column in SOURCE_COLUMN_NAMES
            else column
        )
        for column in RAW_TABLE_SCHEMAS["sales_orders"]
    )
    df = (
        make_raw_table(spark, "sales_orders", orders)
        .selectExpr(*select_exprs, "1 AS unused")
        .coalesce(1)
    )
    df.write.saveAsTable(table_name, "parquet", mode="append")


@pytest.fixture(scope="module")
def sources(spark) -> dict[str, CatalogSource]:
    append_source_orders(spark, "erp_orders", ORDERS)
    make_raw_table(spark, "party_links", []).write.saveAsTable("erp_links")
    orders_source = CatalogSource("erp_orders", SOURCE_COLUMN_NAMES)
    return {"sales_orders": orders_source, "party_links": CatalogSource("erp_links")}


def test_catalog_source_restores_original_schema_and_rows(spark, sources):
    orders_df = Extract(spark, sources=sources)["sales_orders"]
    assert orders_df.dtypes == list(RAW_TABLE_SCHEMAS["sales_orders"].items())
    assert values(orders_df) == values(make_raw_table(spark, "sales_orders", ORDERS))


def test_source_profile_uses_typed_values_and_includes_empty_tables(spark, sources):
    profile_df = profile_catalog_sources(spark, sources)["control_figures"]
    column_stats = index_by_key(profile_df, "column_name", *profile_df.columns[2:])
    assert len(column_stats) == sum(len(RAW_TABLE_SCHEMAS[table]) for table in sources)
    assert column_stats["order_id"] == ("Order No", "bigint", 4, 1, "9", "10", None)
    assert column_stats["amount"] == (
        "value",
        "decimal(18,2)",
        4,
        1,
        "-0.50",
        "100.00",
        Decimal(99),
    )
    assert column_stats["opened_date"] == (
        "amount",
        "date",
        4,
        0,
        "2024-12-31",
        "2025-01-10",
        None,
    )
    assert column_stats["loaded_at"] == (
        "loaded_at",
        "timestamp",
        4,
        0,
        None,
        None,
        None,
    )
    assert column_stats["link_type"] == ("link_type", "int", 0, 0, None, None, None)


@pytest.mark.parametrize(
    ("source", "error", "message"),
    [
        (CatalogSource("erp_nothing"), MissingSourceError, "not in the catalog"),
        (
            CatalogSource("erp_links", {"child_id": "son"}),
            MissingColumnsError,
            "columns: son",
        ),
        (CatalogSource("erp_links", {"son": "child_id"}), ValueError, "no column son"),
    ],
)
def test_rejects_invalid_source(spark, sources, source, error, message):
    with pytest.raises(error, match=message):
        profile_catalog_sources(spark, sources | {"party_links": source})


def test_stream_reads_catalog_source_and_rejects_dataframe(spark, warehouse):
    append_source_orders(spark, "erp_arriving", ORDERS)
    extract = Extract(
        spark,
        sources={"sales_orders": CatalogSource("erp_arriving", SOURCE_COLUMN_NAMES)},
    )
    view = views.live_orders(CreditBook(extract, POLICY), warehouse)
    assert index_by_key(view.catch_up(), "order_id", "versions") == {9: 1, 10: 2}
    append_source_orders(spark, "erp_arriving", [{"order_id": 9}])
    assert index_by_key(view.catch_up(), "order_id", "versions") == {9: 2, 10: 2}
    with pytest.raises(ValueError, match="no stream can follow"):
        make_book(spark).extract.stream("sales_orders")
    with pytest.raises(MissingSourceError, match="installments"):
        extract.stream("installments")


def test_cli_reads_sources_from_config_file(sources, tmp_path, capsys):
    config_path = tmp_path / "sources.toml"
    config_path.write_text(
        '[party_links]\nname = "erp_links"\ncolumns = { child_id = "parent_id" }\n'
    )
    main(["intake", "--sources", str(config_path), "--as-of", "2026-05-20"])
    assert "|child_id   |parent_id " in capsys.readouterr().out


@pytest.mark.parametrize("most_rows", [100, 5], ids=["no heavy order", "a heavy order"])
def test_staged_extract_builds_ledger_without_shuffling_on_order_id(
    spark, tmp_path, configure, most_rows
):
    configure(MAX_ROWS_PER_KEY_CONF, most_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    order_ids = [None, *range(9), 3]
    book = make_book(
        spark,
        sales_orders=[
            {"order_id": order_id, "customer_id": n}
            for n, order_id in enumerate(order_ids)
        ],
        installments=[
            {"order_id": order_id, "amount": n}
            for n, order_id in enumerate(order_ids + [7] * 9)
        ],
        order_due_dates=[{"order_id": 3, "due_date": date(2025, 3, 1)}],
        payment_methods=[{"payment_method_id": 1}],
    )
    stage_extract(book.extract, str(tmp_path), buckets=3)
    staged_book = CreditBook.open(spark, str(tmp_path), POLICY)
    assert values(staged_book.ranked_ledger) == values(book.ranked_ledger)
    assert values(staged_book.extract["installments"]) == values(
        book.extract["installments"]
    )

    bucketed_part, *skewed_parts = staged_book.parts
    assert get_shuffle_keys(bucketed_part.orders) == []
    assert not [
        keys
        for keys in get_shuffle_keys(bucketed_part.ranked_ledger)
        if "order_id" in keys
    ]
    assert get_executed_plan(staged_book.ranked_ledger).count("Bucketed: true") == 3
    assert [part.heavy_orders for part in skewed_parts] == (
        [[7]] if most_rows == 5 else []
    )
