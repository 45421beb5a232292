"""FX quotes, daily exchange rates and conversion to USD.

Conversions use the exact rate, represented as an integer fraction. The run fails if a required
rate has more than 18 decimal places or more than 18 digits.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradecredit.functions.months import month_of
from tradecredit.functions.numeric import (
    cents_to_dollars,
    scaled_large_quotient,
    units,
    rounded_quotient,
)
from tradecredit.functions.sql import (
    aggregate,
    array_of,
    case_when,
    with_columns,
    literal,
    is_in,
    union_all,
)
from tradecredit.functions.text import parse_comma_decimal
from tradecredit.policy import Policy

_RATE_DIGITS = 18


def clean_quotes(raw_quotes_df: DataFrame, policy: Policy) -> DataFrame:
    """Select the USD quotes the policy uses, parse their rates and flag errors in ``problem``."""
    quote_filters = [
        f"from_currency = {literal(currency.quoted_as)}"
        f" AND rate_type = {literal(currency.rate_type)}"
        for currency in policy.currency.foreign
    ]
    quote_filters.append(f"from_currency = {literal(policy.currency.local)}")
    quotes_df = raw_quotes_df.filter(
        f"to_currency = 'USD' AND ({' OR '.join(quote_filters)})"
    ).selectExpr(
        "from_currency AS currency",
        "valid_from",
        "valid_to",
        f"{parse_comma_decimal('rate_text', '/', 'DOUBLE')} AS rate",
    )
    error_cases = {
        "(rate > 0) IS NOT TRUE": "'bad_rate'",
        "(valid_from <= valid_to) IS NOT TRUE": "'bad_interval'",
    }
    return with_columns(quotes_df, problem=case_when(error_cases))


def build_daily_rates(quotes_df: DataFrame, policy: Policy) -> DataFrame:
    """Build one rate per currency and day through the as-of date.

    When quotes overlap, the latest start date wins, with ties broken by the higher rate. Days with
    no quote are flagged as ``filled`` and forward-filled, or back-filled at the start of a series.
    """
    as_of = literal(policy.as_of)
    series_df = aggregate(
        quotes_df,
        [f"currency = {literal(policy.currency.local)} AS is_local"],
        first_day="min(valid_from)",
        currencies="collect_set(currency)",
    )
    calendar_df = series_df.filter(f"first_day <= {as_of}").selectExpr(
        "explode(currencies) AS currency", "first_day", f"{as_of} AS last_day"
    )
    intervals_df = quotes_df.filter(
        f"problem IS NULL AND valid_from <= {as_of}"
    ).selectExpr(
        "currency",
        "valid_from AS first_day",
        f"least(valid_to, {as_of}) AS last_day",
        "struct(valid_from, rate) AS quote",
    )
    # Quote volume is independent of business volume, and all later steps reuse this one shuffle.
    candidates_df = find_daily_quote_candidates(
        union_all([calendar_df, intervals_df]).repartition("currency")
    )
    daily_df = aggregate(
        candidates_df, ["currency", "rate_date"], quoted="max(quote).rate"
    )
    window_prefix = (
        "PARTITION BY currency ORDER BY rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    last_known_rate = f"last(quoted) IGNORE NULLS OVER ({window_prefix} CURRENT ROW)"
    first_rate = (
        f"first(quoted) IGNORE NULLS OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    )
    return daily_df.selectExpr(
        "currency",
        "rate_date",
        f"coalesce({last_known_rate}, {first_rate}) AS rate",
        "quoted IS NULL AS filled",
    )


def find_daily_quote_candidates(intervals_df: DataFrame) -> DataFrame:
    """Return a few candidates per currency and ``rate_date``, including the maximum active quote.

    Each input row holds a ``quote`` valid from ``first_day`` through ``last_day``. Exploding every
    interval into days would be quadratic for open-ended daily quotes. Instead, each interval is
    covered by its first and last aligned block of each power-of-two size, as in a segment tree.
    Blocks of the same size are disjoint and keep only their maximum quote, so each day gets at most
    one row per block size.
    """
    indexed_df = with_columns(
        intervals_df, _start="unix_date(first_day)", _end="unix_date(last_day) + 1"
    )
    levels_df = with_columns(
        indexed_df, _bits="explode(sequence(0, int(log2(_end - _start + 0.5))))"
    )
    bounds_df = with_columns(
        levels_df,
        _first="-shiftright(-_start, _bits)",
        _last="shiftright(_end, _bits) - 1",
    )
    boundary_blocks = "explode(array_distinct(array(_first, _last)))"
    blocks_df = with_columns(
        bounds_df.filter("_first <= _last"), _block=boundary_blocks
    )
    block_max_df = aggregate(
        blocks_df, ["currency", "_bits", "_block"], quote="max(quote)"
    )
    block_days = (
        "explode(sequence(shiftleft(_block, _bits), shiftleft(_block + 1, _bits) - 1))"
    )
    return with_columns(block_max_df, _day=block_days).selectExpr(
        "currency", "date_from_unix_date(_day) AS rate_date", "quote"
    )


def get_latest_rate(quotes_df: DataFrame, currency: str, policy: Policy) -> DataFrame:
    """Return one row with the daily ``rate`` of ``currency`` on the as-of date, null if missing."""
    as_of = literal(policy.as_of)
    is_eligible = (
        f"currency = {literal(currency)} AND problem IS NULL AND valid_from <= {as_of}"
    )
    latest_rate = f"max(struct(least(valid_to, {as_of}), valid_from, rate)).rate"
    return aggregate(quotes_df.filter(is_eligible), [], rate=latest_rate)


def with_local_amount(
    df: DataFrame,
    output_col: str,
    usd_amount: str,
    scales: tuple[int, int],
    quotes_df: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Add ``usd_amount`` converted to local currency at the as-of rate, or null if there is no rate.

    ``scales`` gives the number of decimal places in the input and the output, in that order.
    """
    input_scale, output_scale = scales
    rate_df = _with_fraction(
        get_latest_rate(quotes_df, policy.currency.local, policy)
    ).select("fraction")
    working_scale = max(input_scale, output_scale + 1)
    factors = [
        units(usd_amount, input_scale),
        "_rate.top",
        str(10 ** (working_scale - input_scale)),
    ]
    local_amount = scaled_large_quotient(
        factors, "_rate.bottom", working_scale, output_scale
    )
    with_rate_df = with_columns(
        df.withColumn("_rate", rate_df.scalar()), _rate=_validate_fraction("_rate")
    )
    return with_columns(with_rate_df, **{output_col: local_amount}).drop("_rate")


def convert_at_daily_rate(
    df: DataFrame, rates_df: DataFrame, date_col: str, policy: Policy
) -> DataFrame:
    """Convert ``amount`` from ``currency`` to USD at the gap-filled rate for ``date_col``."""
    daily_rates_df = _with_fraction(rates_df.filter("rate IS NOT NULL"))
    return _convert_to_usd(
        _with_daily_rate(df, daily_rates_df, date_col, policy), policy
    )


def convert_at_quote(
    df: DataFrame, quotes_df: DataFrame, date_col: str, policy: Policy
) -> DataFrame:
    """Convert ``amount`` from ``currency`` to USD at the quote for ``date_col``, without gap filling.

    Quotes are expanded to daily rates only through the as-of date, since open-ended quotes would
    generate centuries of rows. Later dates use the as-of date's entry, which lists the quotes that
    extend past it.
    """
    as_of = literal(policy.as_of)
    valid_quotes_df = with_columns(
        _with_fraction(quotes_df.filter("problem IS NULL").repartition("currency")),
        first_day="valid_from",
        last_day=f"least(valid_to, {as_of})",
        quote="struct(valid_from, fraction, valid_to)",
    )
    future_quotes_df = valid_quotes_df.filter(f"valid_to > {as_of}").selectExpr(
        "currency", f"{as_of} AS rate_date", "quote AS later"
    )
    daily_rates_df = aggregate(
        union_all(
            [
                find_daily_quote_candidates(
                    valid_quotes_df.filter(f"valid_from <= {as_of}")
                ),
                future_quotes_df,
            ]
        ),
        ["currency", "rate_date"],
        fraction="max(quote).fraction",
        ahead="collect_set(later)",
    )
    clamped_date = f"IF({date_col} > {as_of}, {as_of}, {date_col})"
    future_quotes_agg = "flatten(collect_list(ahead))"
    with_rate_df = _with_daily_rate(
        df, daily_rates_df, clamped_date, policy, _ahead=future_quotes_agg
    )
    active_quotes = f"filter(_ahead, quote -> quote.valid_from <= {date_col} AND {date_col} <= quote.valid_to)"
    with_rate_df = with_columns(
        with_rate_df,
        _rate=f"IF({date_col} > {as_of}, array_max({active_quotes}).fraction, _rate)",
    )
    return _convert_to_usd(with_rate_df.drop("_ahead"), policy)


def _with_fraction(rates_df: DataFrame) -> DataFrame:
    """Add a ``fraction`` struct of ``rate``, numerator (``top``) and denominator (``bottom``).

    The numerator is null if the rate cannot be represented exactly with 64-bit integers.
    """
    decimal_rate = f"try_cast(rate AS DECIMAL({2 * _RATE_DIGITS}, {_RATE_DIGITS}))"
    steps = array_of(
        literal(Decimal(10) ** -scale) for scale in range(_RATE_DIGITS + 1)
    )
    largest_step = f"array_max(filter({steps}, step -> {decimal_rate} % step = 0))"
    is_representable = (
        f"double({decimal_rate}) = rate AND rate / _step < 1e{_RATE_DIGITS}"
    )
    fields = f"IF({is_representable}, {decimal_rate} div _step, NULL) AS top, 1 div _step AS bottom"
    return with_columns(
        with_columns(rates_df, _step=largest_step), fraction=f"struct(rate, {fields})"
    ).drop("_step")


def _validate_fraction(fraction: str) -> str:
    error_expr = f"raise_error(concat('exchange rate cannot be held exactly: ', {fraction}.rate))"
    return f"IF({fraction}.rate IS NOT NULL AND {fraction}.top IS NULL, {error_expr}, {fraction})"


def _with_daily_rate(
    df: DataFrame,
    daily_rates_df: DataFrame,
    date_expr: str,
    policy: Policy,
    /,
    **monthly_aggs: str,
) -> DataFrame:
    """Add ``_rate``, the rate fraction for each row's currency and ``date_expr``.

    The broadcast table has one row per policy currency and calendar month, and a month with a
    constant rate stores it only once. An outlier quote dated centuries ago therefore costs little.
    """
    monthly_df = aggregate(
        daily_rates_df,
        ["currency AS _quoted_as", f"{month_of('rate_date')} AS _month"],
        _days="map_from_entries(collect_list(struct(day(rate_date), fraction)))",
        **monthly_aggs,
    )
    monthly_df = with_columns(
        monthly_df, _days="transform(sequence(1, day(last_day(_month))), n -> _days[n])"
    )
    monthly_df = with_columns(
        monthly_df,
        _days="IF(size(array_distinct(_days)) = 1, slice(_days, 1, 1), _days)",
    )
    keyed_df = with_columns(
        df, _quoted_as=_quoted_as(policy), _month=month_of(date_expr)
    )
    joined_df = keyed_df.join(broadcast(monthly_df), ["_quoted_as", "_month"], "left")
    with_rate_df = with_columns(
        joined_df, _rate=f"element_at(_days, least(day({date_expr}), size(_days)))"
    )
    return with_rate_df.drop("_month", "_days")


def _quoted_as(policy: Policy) -> str:
    return case_when(
        {
            f"currency = {literal(currency.code)}": literal(currency.quoted_as)
            for currency in policy.currency.foreign
        }
    )


def _convert_to_usd(with_rate_df: DataFrame, policy: Policy) -> DataFrame:
    """Add ``usd_cents``, ``amount_usd`` and ``fx_missing``.

    Amounts with neither a quoted nor a fallback rate pass through unconverted.
    """
    foreign_currencies = policy.currency.foreign
    fallback_rates = {
        f"currency = {literal(currency.code)}": _constant_fraction(
            currency.fallback_rate
        )
        for currency in foreign_currencies
        if currency.fallback_rate
    }
    rate = f"coalesce({_validate_fraction('_rate')}, {case_when(fallback_rates)})"
    usd_per_unit_codes = [
        currency.code for currency in foreign_currencies if currency.usd_per_unit
    ]
    is_usd_per_unit = is_in("currency", usd_per_unit_codes)
    operands_df = with_columns(
        with_columns(
            with_rate_df,
            fx_missing="_quoted_as IS NOT NULL AND _rate IS NULL",
            _rate=rate,
        ),
        _cents="bigint(amount * 100)",
        _times=f"IF({is_usd_per_unit}, _rate.top, _rate.bottom)",
        _over=f"IF({is_usd_per_unit}, _rate.bottom, _rate.top)",
    )
    usd_cents = (
        f"IF(_times IS NULL, _cents, {rounded_quotient(['_cents', '_times'], '_over')})"
    )
    converted_df = with_columns(
        with_columns(operands_df, usd_cents=usd_cents),
        amount_usd=cents_to_dollars("usd_cents"),
    )
    return converted_df.drop("_quoted_as", "_rate", "_cents", "_times", "_over")


def _constant_fraction(rate: float) -> str:
    numerator, denominator = Fraction(str(rate)).as_integer_ratio()
    return f"struct({rate}D AS rate, {numerator}L AS top, {denominator}L AS bottom)"
