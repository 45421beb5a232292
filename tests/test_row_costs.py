"""Tests that per-customer-month transformations have a low per-row cost and stay exact."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    POLICY,
    make_billing_history,
    make_book,
    get_executed_plan,
    table,
    values,
)
from tradecredit.functions import months, numeric
from tradecredit.functions.sql import aggregate
from tradecredit.operators import binning, feature_monitoring, limit_changes, limits
from tradecredit.operators.labels import LABEL_COLUMNS
from tradecredit.queries import monitoring
from tradecredit.sources.tables import TOP_CATEGORIES

BILLED = [(1, "2025-12", 100, 0), (1, "2026-02", 80, 40)]


def test_history_range_frames_are_cumulative_not_sliding(spark):
    history_df = make_book(spark, POLICY, **make_billing_history(BILLED)).history
    assert set(re.findall(r"RangeFrame, ([^,]+),", get_executed_plan(history_df))) == {
        "unboundedpreceding$()"
    }


@pytest.mark.parametrize(("first", "last"), [(-24, 0), (-25, -2), (1, 1), (1, 12)])
def test_rolling_month_total_matches_naive_window_sum(spark, first, last):
    rng = random.Random(3)
    amounts = [None, -5, 0, 70, 10**15]
    rows = [
        (rng.randrange(3), rng.randrange(90), rng.choice(amounts)) for _ in range(80)
    ]
    df = table(spark, "customer_id bigint, month_no int, cents bigint", rows)
    total_expr = months.rolling_month_total("sum(cents)", first, last)
    for customer_id, current_month, actual in values(
        df, "customer_id", "month_no", total_expr
    ):
        customer_amounts = [
            (month - current_month, cents or 0)
            for key, month, cents in rows
            if key == customer_id
        ]
        assert actual == sum(
            cents for offset, cents in customer_amounts if first <= offset <= last
        )


def to_rounded_decimal(value: float | Decimal, places: int = 4) -> Decimal:
    return Decimal(str(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def make_group_members(spark, max_digits: int, decimals=(2, 4, 7)):
    """Build two months of two-member groups with signed amounts of varying magnitude."""
    rng = random.Random(6)

    def random_amount(places: int) -> float:
        bound = 10 ** rng.randint(0, max_digits)
        return rng.randint(-bound, bound) / 10**places

    rows = [
        (
            customer_id,
            customer_id // 2,
            f"2025-0{month + 1}-01",
            f"2025-0{month}-01",
            rng.random() / 4,
        )
        + (rng.choice([0.5, 1.25, rng.randint(1, 120_000) / 1e4]), random_amount(2))
        + tuple(random_amount(rng.choice(decimals)) for _ in range(3))
        for customer_id in range(400)
        for month in (1, 2)
    ]
    value_columns = (
        "adjusted_score payment_term exposure_local exposure credit_limit final_limit"
    )
    key_schema = "customer_id bigint, group_id bigint, month date, vintage date"
    return table(
        spark,
        ", ".join([key_schema, *(f"{name} double" for name in value_columns.split())]),
        rows,
    )


def refuse_decimals(decimal: str, places: int) -> str:
    return (
        f"IF(({decimal}) IS NULL, NULL, double(raise_error('worked out in decimals')))"
    )


def test_limits_match_decimal_arithmetic_at_any_magnitude(spark):
    members = limits.with_limit_factors(
        make_group_members(spark, 15), POLICY, []
    ).collect()
    groups = {}
    for row in members:
        groups.setdefault((row.group_id, row.month), []).append(row)
    with localcontext(prec=60):
        for row in members:
            factor = to_rounded_decimal(row.group_term) * to_rounded_decimal(
                row.multiplier
            )
            for suffix, places in (("", 4), ("_local", 2)):
                group = groups[row.group_id, row.month]
                exposure = sum(
                    to_rounded_decimal(member[f"exposure{suffix}"], places)
                    for member in group
                )
                assert row[f"group_exposure{suffix}"] == exposure
                assert row[f"credit_limit{suffix}"] == float(
                    to_rounded_decimal(exposure * factor)
                )


def test_typical_limits_avoid_decimal_fallback(spark, monkeypatch):
    monkeypatch.setattr(limits, "rounded", refuse_decimals)
    limits_df = limits.with_group_limit(
        make_group_members(spark, 9, decimals=(2, 4)), POLICY, []
    )
    assert None not in values(limits_df, "credit_limit + credit_limit_local")


def test_write_skips_dictionary_encoding_for_high_cardinality_amounts(spark, warehouse):
    df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        *("id AS customer_id", "id AS group_id", "DATE '2025-01-01' AS month"),
        *("'RICE' AS top_category", "IF(id % 3 = 0, id, 0) AS amount_usd"),
    )
    warehouse[TOP_CATEGORIES].insert(df, POLICY.as_of)
    (file,) = Path(warehouse[TOP_CATEGORIES].path).glob("load-*/month=*/*.parquet")
    metadata = pq.read_metadata(file)
    has_dictionary = {
        name: metadata.row_group(0).column(index).has_dictionary_page
        for index, name in enumerate(metadata.schema.names)
    }
    assert (has_dictionary["top_category"], has_dictionary["amount_usd"]) == (
        True,
        False,
    )


def test_typical_limit_changes_avoid_decimal_fallback(spark, monkeypatch):
    monkeypatch.setattr(limit_changes, "rounded", refuse_decimals)
    members_df = make_group_members(spark, 9, decimals=(2, 4))
    changes = values(limit_changes.explain_changes(members_df, members_df, POLICY))
    assert len(changes) == 400
    assert not any(None in row for row in changes)


def test_limit_changes_match_decimal_arithmetic_at_any_magnitude(spark, monkeypatch):
    members_df = make_group_members(spark, 15)
    actual = values(limit_changes.explain_changes(members_df, members_df, POLICY))
    monkeypatch.setattr(limit_changes, "whole_units", lambda *_, **__: "bigint(NULL)")
    assert actual == values(
        limit_changes.explain_changes(members_df, members_df, POLICY)
    )


@pytest.mark.parametrize("include_lowest", [True, False])
def test_preaggregated_binning_matches_row_level_binning(spark, include_lowest):
    inf, nan = float("inf"), float("nan")
    samples = [
        None,
        nan,
        -inf,
        -3.0,
        -0.0,
        0.0,
        1e-9,
        0.1 + 0.2,
        0.3,
        1.0,
        1.0,
        1.5,
        2.0,
        9.0,
        inf,
    ]
    edges = {
        "closed": [0.0, 0.3, 2.0],
        "open": [-inf, 1.0, inf],
        "odd": [-inf, nan, 1.0, inf],
    }
    edges_df = spark.createDataFrame(
        list(edges.items()), "variable string, edges array<double>"
    )
    bins = binning.Bins(edges_df, 4, include_lowest)
    names = [*edges, "unbinned", "text"]
    df = table(spark, "x double", [(x,) for x in samples]).selectExpr(
        *(f"x AS {name}" for name in names[:-1]), "string(x > 0) AS text"
    )
    keys = ["variable", "category", "position", "string(lower_edge + 0)"]
    row_level_df = binning.assign_bins(binning.melt(df, names, []), bins)
    preaggregated_df = binning.assign_bins(
        binning.melt_and_count(df, names, bins, []), bins
    )
    exploded_df = preaggregated_df.selectExpr("*", "explode(sequence(1, n_rows))")
    assert values(exploded_df, *keys) == values(row_level_df, *keys)


def test_features_are_aggregated_before_joining_to_bins(spark):
    policy = POLICY.with_rules(monitoring={"feature_groups": {"only": ("x",)}})
    df = spark.range(9).selectExpr(
        "id AS x", "id AS label", "id AS month", "'Train' AS period"
    )
    bins = binning.bins_from_edges(spark, {"x": [0, 4, 9]})
    plan = get_executed_plan(feature_monitoring.feature_counts(df, bins, policy))
    assert plan.rindex("Aggregate") > plan.rindex("Join")


def make_doubles(spark):
    """Build doubles of varying magnitude and scale, plus rounding edge cases, null and NaN."""
    rng = random.Random(4)
    digit_specs = [
        (digits, places) for digits in range(19) for places in (0, 2, 4, 5, 6, 9)
    ] * 5
    doubles = [
        rng.randint(-(10**digits), 10**digits) / 10**places
        for digits, places in digit_specs
    ]
    doubles += [None, float("nan"), -0.0, 0.1 + 0.2, 0.00005, 99999999999.9999, 1e11]
    return table(spark, "id int, x double", list(enumerate(doubles)))


@pytest.mark.parametrize("places", [2, 4, 14, 16])
def test_exact_sum_matches_decimal_sum(spark, places):
    doubles_df = make_doubles(spark).selectExpr(
        "x", "explode(array(id, -1 - id % 7)) AS part"
    )
    decimal_sum_expr = f"double(sum({numeric.to_decimal('x', places)}))"
    sums_df = aggregate(
        doubles_df,
        ["part"],
        found=numeric.exact_sum("x", places),
        plain=decimal_sum_expr,
    )
    assert all(
        actual == expected for actual, expected in values(sums_df, "found", "plain")
    )


def test_exact_sum_avoids_per_row_decimal_cast_for_typical_amounts(spark):
    df = table(spark, "x double", [(0.1,), (0.2,), (123456789.1234,), (None,)])
    failing_cast = (
        "CAST(IF(x IS NULL, NULL, raise_error('cast one by one')) AS DECIMAL(24, 4))"
    )
    total_expr = numeric.exact_sum("x", 4).replace(
        numeric.to_decimal("x", 4), failing_cast
    )
    assert values(df, total_expr) == [123456789.4234]


def test_monitoring_materializes_only_the_monitored_label(spark, monkeypatch):
    extract = make_book(
        spark, **make_billing_history([(1, "2023-10", 50, 0), *BILLED])
    ).extract
    monkeypatch.setattr("tradecredit.plans.book.Extract", lambda *_: extract)
    written_columns = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        written_columns.update(writer._df.columns)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monitoring.metric_gaps(spark, "any folder", POLICY)
    assert written_columns & set(LABEL_COLUMNS) == {POLICY.monitoring.label}
