"""Tests for single-customer lookups that avoid a full scan of the portfolio."""

from pathlib import Path

import pytest

from tests.support import POLICY, day, count_scanned_rows, table, values
from tradecredit.operators.credit_files import build_credit_files
from tradecredit.operators.skew import MAX_ROWS_PER_KEY_CONF
from tradecredit.sources.tables import TOP_CATEGORIES

NUM_CUSTOMERS = 200_000


@pytest.fixture
def portfolio(spark, configure):
    """Two months of unsorted customers, with even group IDs in January and odd ones in February."""
    configure("spark.sql.adaptive.enabled", False)
    return spark.range(2 * NUM_CUSTOMERS).selectExpr(
        f"add_months(DATE '2025-01-01', int(id div {NUM_CUSTOMERS})) AS month",
        f"id * 7919 % {NUM_CUSTOMERS} AS customer_id",
        "'RICE' AS top_category",
        "1D AS amount_usd",
        f"2 * (id % {NUM_CUSTOMERS}) + id div {NUM_CUSTOMERS} AS group_id",
    )


def test_customer_and_group_filters_use_data_skipping(warehouse, portfolio):
    warehouse[TOP_CATEGORIES].insert(portfolio, POLICY.as_of)
    stored = warehouse[TOP_CATEGORIES].read()
    assert (
        2
        <= count_scanned_rows(stored.filter("customer_id = 777"))
        <= 2 * NUM_CUSTOMERS / 10
    )
    # This group ID is within February's min/max range, so only the Bloom filter can rule it out.
    assert (
        count_scanned_rows(stored.filter("month = '2025-02-01' AND group_id = 200000"))
        == 0
    )


def test_lookup_reads_one_partition_and_rebuild_overwrites_all(warehouse, portfolio):
    files = warehouse.customer_files
    with pytest.raises(FileNotFoundError):
        files.open(777)
    files.replace(portfolio.limit(0))
    assert (files.open(777).dtypes, files.open(777).count()) == (portfolio.dtypes, 0)
    for _ in range(2):
        files.replace(portfolio)
    assert (files.read().count(), len(files.unused_loads())) == (2 * NUM_CUSTOMERS, 2)
    assert values(files.open(777)) == values(portfolio.filter("customer_id = 777"))
    assert values(files.open(777, [day("2025-02-14")]), "month") == [day("2025-02-01")]
    assert values(files.open(-5)) == []
    assert len({Path(file).parent for file in files.open(777).inputFiles()}) == 1
    assert count_scanned_rows(files.open(777)) <= 2 * NUM_CUSTOMERS / 10


@pytest.mark.parametrize("most_rows", [100, 1], ids=["ordinary group", "heavy group"])
def test_credit_file_identifies_members_that_determine_limit(
    spark, configure, most_rows
):
    configure(MAX_ROWS_PER_KEY_CONF, most_rows)
    schema = "customer_id bigint, group_id bigint, adjusted_score double, payment_term double"
    zero_columns = (
        "months_billed score history_weight export_limit domestic_limit final_limit"
    )
    members = table(
        spark, schema, [(1, 9, 0.1, 2), (2, 9, 0.5, 2), (3, 9, 0.5, 1), (6, 6, 0, 1)]
    )
    members = members.selectExpr(
        *(
            "*",
            "DATE '2025-02-01' AS month",
            "DATE '2025-01-01' AS vintage",
            "'any' AS band",
        ),
        *(f"10D AS {name}" for name in ("exposure", "exposure_local", "credit_limit")),
        *(f"0D AS {name}" for name in zero_columns.split()),
    )
    category_rows = [
        (1, 9, "OIL"),
        (2, 9, None),
        (4, 9, "RICE"),
        (5, 9, "SEED"),
        (6, 6, "UNSOLD"),
    ]
    top_categories = table(
        spark, "customer_id bigint, group_id bigint, top_category string", category_rows
    )
    ceiling_rows = [("OIL", 1), ("RICE", 8), ("SEED", 8)]
    limits = table(spark, "category string, ceiling_usd double", ceiling_rows)
    top_categories, limits = (
        df.selectExpr("*", "DATE '2025-02-01' AS month")
        for df in (top_categories, limits)
    )
    assert values(
        build_credit_files(members, members, top_categories, limits, POLICY),
        *(
            "customer_id",
            "group_exposure",
            "term_member_id",
            "risk_member_id",
            "multiplier",
        ),
        *("credit_limit", "group_ceiling", "ceiling_member_id", "ceiling_category"),
    ) == [
        (1, 30, 1, 2, 0.9, 10, 8, 4, "RICE"),
        (2, 30, 1, 2, 0.9, 10, 8, 4, "RICE"),
        (3, 30, 1, 2, 0.9, 10, None, None, None),
        (6, 10, 6, 6, 1.2, 10, None, None, None),
    ]
