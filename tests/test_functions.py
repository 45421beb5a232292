import math
import random
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import day, index_by_key, table, values
from tradecredit.functions import grades, months, numeric, text
from tradecredit.functions.sql import max_row_per_key, literal, is_in


def round_half_away_from_zero(number: Fraction, places: int) -> float:
    scaled = math.floor(abs(number) * 10**places + Fraction(1, 2))
    return math.copysign(scaled / 10**places, number)


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    rng = random.Random(1)
    pairs = [(1005, 1000), (-1005, 1000), (1, 8), (10**12 * 1005 - 1, 10**15), (0, 3)]
    pairs += [
        (rng.randint(-(10**9), 10**9), rng.choice([200, 800, 7919])) for _ in range(500)
    ]
    df = table(spark, "n bigint, d bigint", pairs)
    for n, d, actual in values(df, "n", "d", numeric.ratio("n", "d", 2)):
        assert actual == round_half_away_from_zero(Fraction(n, d), 2)


def test_ratio_handles_zero_denominator_nulls_and_large_values(spark):
    cases = [(1, 5, 0), (2, None, 4), (3, 5, None), (4, 9 * 10**18, 4 * 10**18)]
    df = table(spark, "id int, n bigint, d bigint", cases)
    percent_expr = numeric.ratio("n", "d", 2, times=100)
    assert index_by_key(df, "id", percent_expr) == {1: None, 2: None, 3: None, 4: 225.0}


def test_products_exceeding_64_bits_stay_exact(spark):
    just_below_midpoint = 1005 * 10**15 - 1
    df = table(
        spark, "n bigint, d bigint, one bigint", [(just_below_midpoint, 10**18, 1)]
    )
    is_below_expr = numeric.compare_ratio("n", "d", "<", 1.005)
    means_expr = numeric.sum_of_means(("n", "d"), ("0", "one"), 4)
    assert values(df, numeric.ratio("n", "d", 2), is_below_expr, means_expr) == [
        (1.0, True, 0.01)
    ]


def test_ratio_skips_multiplications_guaranteed_to_overflow(spark):
    df = table(
        spark, "n bigint, d bigint", [(9 * 10**18, 4 * 10**18), (-(10**18), 10**18)]
    )
    strict_expr = numeric.ratio("n", "d", 2).replace("try_multiply(", "`*`(")
    assert values(df, strict_expr) == [-1.0, 2.25]


def test_large_amounts_are_scaled_exactly(spark):
    rng = random.Random(2)
    amounts = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(19)
        for _ in range(20)
    ]
    df = table(spark, "cents bigint", [(cents,) for cents in amounts])
    args = ["cents", "87304145L", "1000"], "100000L", 5, 4
    results = values(
        df,
        "cents",
        numeric.scaled_large_quotient(*args),
        numeric.scaled_quotient(*args),
    )
    for cents, actual, expected in results:
        assert actual == expected
        if abs(cents) < 10**10:
            assert actual == round_half_away_from_zero(
                Fraction(cents * 87304145, 10**7), 4
            )


def test_parse_decimal_raises_on_overflow(spark):
    df = table(spark, "t string", [("9" * 25,)])
    with pytest.raises(SparkRuntimeException, match="too large"):
        values(df, text.parse_decimal("t", "DECIMAL(38, 14)"))


def test_exact_sum_is_order_independent(spark):
    df = table(spark, "x double", [(0.1,), (0.2,), (-0.3,), (None,)])
    assert values(df, numeric.exact_sum("x", 2)) == [0.0]


def test_interpolated_edge_matches_exact_decimal_value(spark):
    cases = [
        (1, 0.1, 0.6, 1),
        (2, 1.0, 1.0005, 3),
        (3, 2.0, math.inf, 0),
        (4, 0.0, 1e30, 1),
    ]
    df = table(spark, "id int, low double, high double, steps int", cases)
    edge_expr = numeric.interpolate("low", "high", "steps", "5")
    assert index_by_key(df, "id", edge_expr) == {
        1: 0.2,
        2: 1.0003,
        3: 2.0,
        4: pytest.approx(2e29),
    }


def test_literals_round_trip(spark):
    originals = ("O'Brien \\ 商事", "${user.name}", day("2024-02-29"), True, None, -7)
    assert values(spark.range(1), *map(literal, originals)) == [originals]


def test_is_in_returns_false_for_empty_list(spark):
    assert values(spark.range(1), is_in("id", [])) == [False]


def test_max_row_per_key_orders_nulls_first_and_strings_by_code_point(spark):
    cases = [(1, None, "z"), (1, 5, "Z"), (1, 5, "É"), (None, None, None)]
    df = table(spark, "k int, a int, b string", cases)
    assert values(max_row_per_key(df, ["k"], ["a", "b"])) == [
        (1, 5, "É"),
        (None, None, None),
    ]


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    # The malformed numbers are synthetic.
    valid = {" 1.5 ": 1.5, "-.5": -0.5, "+3.": 3.0}
    invalid = [
        "1e3",
        "1.2.3",
        "NaN",
        "Infinity",
        "1d",
        "12\n",
        "\t12",
        "١٢",
        "",
        ".",
        None,
    ]
    df = table(spark, "t string", [(value,) for value in [*valid, *invalid]])
    assert index_by_key(df, "t", text.parse_decimal("t", "DOUBLE")) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_normalize_tax_id_keeps_digits_and_trailing_k(spark):
    # These tax IDs are synthetic.
    expected = {
        "12.345.678-k": "12345678K",
        "ID K12-3": "123",
        "1k2kk": "12KK",
        "abc": "",
    }
    df = table(spark, "t string", [(tax_id,) for tax_id in expected])
    normalized = text.normalize_tax_id("t")
    assert (
        index_by_key(df, "t", normalized)
        == index_by_key(df, "t", text.normalize_tax_id(normalized))
        == expected
    )


def test_score_at_cutoff_gets_lower_risk_band(spark):
    low, medium, high = "1-LOW", "2-MEDIUM", "3-HIGH"
    expected = {0.02: low, 0.020001: medium, 0.3: medium, 0.300001: high, None: high}
    df = table(spark, "score double", [(score,) for score in expected])
    assert index_by_key(df, "score", grades.by_band("score", (0.02, 0.30))) == expected


def test_value_at_threshold_gets_higher_grade(spark):
    df = table(spark, "x double", [(0.019,), (0.1,), (0.25,), (0.5,), (None,)])
    assert values(
        df, "x", grades.stability_class("x"), grades.predictive_strength("x")
    ) == [
        (0.019, "stable", "none"),
        (0.1, "moderate", "medium"),
        (0.25, "significant", "medium"),
        (0.5, "significant", "very strong"),
        (None, None, None),
    ]


def test_month_helpers_handle_year_boundary(spark):
    expected = [day("2024-12-01"), day("2025-01-01")]
    assert months.month_range(day("2024-12-31"), day("2025-01-02")) == expected
    assert months.month_range(day("2025-02-01"), day("2025-01-01")) == []
    months_df = months.month_table(spark, day("2024-12-31"), day("2025-01-02"))
    assert (
        values(months_df, months.month_from_index(months.month_index("month")))
        == expected
    )
