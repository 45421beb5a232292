import random
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import POLICY, make_book, day, index_by_key, quote, table, values
from tradecredit import Policy
from tradecredit.operators import fx

AMOUNTS_SCHEMA = "id int, currency string, day date, amount decimal(18,2)"


def test_flags_invalid_quotes_and_drops_unused_quotes(spark):
    quotes = [
        quote("EUR", " /1,25 ", "2025-01-01", "2025-01-01"),
        quote("EUR", "0", "2025-01-02", None),
        quote("EUR", "1.234,5", "2025-01-03", "2025-01-03"),
        quote("EUR", "1", "2025-01-04", "2025-01-03"),
        {**quote("CLP", "900", "2025-01-05", "2025-01-05"), "rate_type": None},
        {**quote("EUR", "1", "2025-01-06", "2025-01-06"), "rate_type": "B"},
        {**quote("BRL", "1", "2025-01-07", "2025-01-07"), "to_currency": "EUR"},
    ]
    cleaned_df = make_book(spark, fx_quotes=quotes).quotes
    assert values(cleaned_df, "day(valid_from)", "rate", "problem") == [
        (1, 1.25, None),
        (2, 0.0, "bad_rate"),
        (3, None, "bad_rate"),
        (4, 1.0, "bad_interval"),
        (5, 900.0, None),
    ]


def test_daily_rates_fill_gaps_and_resolve_overlaps(spark):
    quotes = [
        quote("AUD", "n/a", "2025-01-01", "2025-01-01"),
        quote("EUR", "2", "2025-01-02", "2025-01-04"),
        quote("EUR", "1", "2025-01-03", "2025-01-03"),
        quote("EUR", "3", "2025-01-06", "2025-01-06"),
        quote("EUR", "4", "2025-01-06", "9999-12-31"),
        quote("EUR", "9", "2025-01-07", "2025-01-07"),
        quote("CLP", "900", "2025-01-05", "2025-01-05"),
    ]
    rates_df = make_book(spark, Policy(day("2025-01-06")), fx_quotes=quotes).rates
    actual = values(rates_df, "currency", "day(rate_date)", "rate", "filled")
    assert actual[:6] == [
        ("AUD", day_of_month, None, True) for day_of_month in range(1, 7)
    ]
    assert actual[6:] == [
        ("CLP", 5, 900, False),
        ("CLP", 6, 900, True),
        ("EUR", 1, 2, True),
        ("EUR", 2, 2, False),
        ("EUR", 3, 1, False),
        ("EUR", 4, 2, False),
        ("EUR", 5, 2, True),
        ("EUR", 6, 4, False),
    ]


def test_latest_rate_uses_most_recently_effective_quote(spark):
    quotes = [
        quote("CLP", "800", "2026-01-01", "2026-05-10"),
        quote("CLP", "850", "2026-03-01", "2026-03-02"),
        quote("CLP", "999", "2026-05-21", "2026-05-22"),
    ]
    cleaned_df = make_book(spark, fx_quotes=quotes).quotes
    assert values(fx.get_latest_rate(cleaned_df, "CLP", POLICY), "rate") == [800]
    assert values(fx.get_latest_rate(cleaned_df, "EUR", POLICY), "rate") == [None]


def test_applies_conversion_rule_per_currency(spark):
    quotes = [
        quote("EUR", "1,005", "2025-01-01", "2025-01-01"),
        quote("BRL", "/8", "2025-01-01", "2025-01-01"),
        quote("CLP", "/900", "2025-01-01", "2025-01-01"),
    ]
    amounts = [
        (1, "EUR", "2025-03-01", 1),
        (2, "EUR", "2025-03-01", -1),
        (3, "REAL", "2025-03-01", 1),
        (4, "CNY", None, 700),
        (5, "EUR", "2024-01-01", 700),
        (6, "eur", "2025-03-01", 700),
        (7, "BRL", "2025-03-01", 700),
        (8, "CLP", "2025-03-01", 700),
        (9, "EUR", "2025-03-01", None),
    ]
    rates_df = make_book(spark, fx_quotes=quotes).rates
    converted_df = fx.convert_at_daily_rate(
        table(spark, AMOUNTS_SCHEMA, amounts), rates_df, "day", POLICY
    )
    assert values(converted_df, "id", "amount_usd", "fx_missing") == [
        (1, 1.01, False),
        (2, -1.01, False),
        (3, 0.13, False),
        (4, 100, True),
        (5, 700, True),
        (6, 700, False),
        (7, 700, False),
        (8, 700, False),
        (9, None, False),
    ]


def test_convert_at_quote_leaves_gaps_unfilled_and_supports_future_dates(spark):
    quotes = [
        quote("EUR", "2", "2026-01-01", "2026-01-31"),
        quote("EUR", "3", "2026-05-01", "9999-12-31"),
        quote("EUR", "4", "2026-05-19", "2026-05-21"),
        quote("EUR", "5", "2026-06-01", "2026-06-02"),
    ]
    expected = {
        "2026-01-31": 2,
        "2026-02-01": 1,
        "2026-05-20": 4,
        "2026-05-21": 4,
        "2026-05-22": 3,
        "2026-06-02": 5,
        "2300-01-01": 3,
        None: 1,
    }
    amounts_df = table(
        spark, AMOUNTS_SCHEMA, [(0, "EUR", rate_date, 1) for rate_date in expected]
    )
    converted_df = fx.convert_at_quote(
        amounts_df, make_book(spark, fx_quotes=quotes).quotes, "day", POLICY
    )
    assert index_by_key(converted_df, "string(day)", "amount_usd") == expected


def test_extreme_and_high_precision_rates_convert_exactly(spark):
    cases = [
        ("ARS", "100000000", 500_000_000, 500),
        ("EUR", "1,00000000004", 1_000_000_000, 100_000_000_004),
        ("AED", "0,00000000004", 0.01, 25_000_000_000),
        ("AUD", "1,23456789012345", -9_000_000_000_000.5, -1_111_111_101_111_167),
    ]
    quotes = [quote(code, rate, "2025-01-01", "2025-01-01") for code, rate, *_ in cases]
    book = make_book(spark, fx_quotes=quotes)
    amounts_df = table(
        spark,
        AMOUNTS_SCHEMA,
        [(0, code, "2025-01-01", amount) for code, _, amount, _ in cases],
    )
    for converted_df in (
        fx.convert_at_daily_rate(amounts_df, book.rates, "day", POLICY),
        fx.convert_at_quote(amounts_df, book.quotes, "day", POLICY),
    ):
        actual = index_by_key(converted_df, "currency", "usd_cents", "fx_missing")
        assert actual == {code: (cents, False) for code, *_, cents in cases}


def test_large_local_rate_is_not_treated_as_missing(spark):
    large_rate_quote = quote("CLP", "123456789,5", "2025-01-01", "2025-01-01")
    quotes_df = make_book(spark, fx_quotes=[large_rate_quote]).quotes
    amounts_df = table(spark, "usd double", [(0.0001,), (1e9,), (None,)])
    local_df = fx.with_local_amount(
        amounts_df, "local", "usd", (4, 2), quotes_df, POLICY
    )
    assert values(local_df, "local") == [12345.68, 1.234567895e17, None]


def test_unrepresentable_rate_raises_only_when_used(spark):
    excess_scale_quote = quote("EUR", f"0,{'0' * 18}1", "2025-01-01", "2025-01-01")
    rates_df = make_book(spark, fx_quotes=[excess_scale_quote]).rates
    amounts_df = table(
        spark,
        AMOUNTS_SCHEMA,
        [(1, "USD", "2025-01-01", 1), (2, "EUR", "2025-01-01", 1)],
    )
    converted_df = fx.convert_at_daily_rate(amounts_df, rates_df, "day", POLICY)
    assert values(converted_df.filter("id = 1"), "amount_usd") == [1]
    with pytest.raises(SparkRuntimeException, match="cannot be held exactly"):
        converted_df.collect()


def test_long_overlapping_quotes_yield_few_candidates_per_day(spark):
    rng = random.Random(3)
    base_date = day("1969-01-01")
    intervals = [
        (start, rng.choice([999, rng.randint(start, 999)]))
        for start in range(0, 1000, 2)
    ]
    ranks = rng.sample(range(len(intervals)), len(intervals))
    rows = [
        ("EUR", base_date + timedelta(start), base_date + timedelta(end), rank)
        for (start, end), rank in zip(intervals, ranks)
    ]
    schema = "currency string, first_day date, last_day date, quote int"
    candidates = values(
        fx.find_daily_quote_candidates(table(spark, schema, rows)), "rate_date", "quote"
    )
    assert len(candidates) <= 1000 * 10
    assert dict(candidates) == {
        base_date
        + timedelta(n): max(
            rank for (start, end), rank in zip(intervals, ranks) if start <= n <= end
        )
        for n in range(1000)
    }
