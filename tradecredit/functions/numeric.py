"""SQL arithmetic that is deterministic regardless of how rows are partitioned.

Rounded values are compared with thresholds, so an error in the last digit can move a customer to
another band. Money is therefore summed as integer cents, and rounded values are computed in
integers or decimals, rounding half away from zero. Results are stored as doubles.

Products that would overflow 64 bits fall back to decimals, which are slower but equally exact.
Only a sum above 9e16 dollars raises an error.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

# 2 ** 63, plus a margin for floating-point rounding.
_INT64_OVERFLOW_BOUND = "9.223372037e18"
# Decimals with up to this many digits map to distinct doubles.
_DOUBLE_SAFE_DIGITS = 15
# Nine million values with this many digits can be summed without overflowing 64 bits.
_SUM_SAFE_DIGITS = 12
_SPLIT_BASE = 2**25
_DEFAULT_SCALE = 6


def to_decimal(value: str, places: int = 0) -> str:
    """Cast ``value`` to a decimal, recovering the exact digits of a double rounded to ``places``."""
    return f"CAST({value} AS DECIMAL({20 + places}, {places}))"


def rounded(decimal: str, places: int) -> str:
    """Round a decimal expression and cast it to a double."""
    return f"CAST(round({decimal}, {places}) AS DOUBLE)"


def cents_to_dollars(cents: str) -> str:
    return f"(({cents}) / 100)"


def units(value: str, places: int) -> str:
    """Convert a double with ``places`` decimals to its unscaled value: 12.34 becomes 1234.

    Integer-valued doubles add and multiply exactly up to 2 ** 53, and do not overflow above that.
    """
    return f"rint({value} * 1e{places})"


def whole_units(value: str, places: int, digits: int = _DOUBLE_SAFE_DIGITS) -> str:
    """Return ``units`` as a bigint, or null if it is inexact or has more than ``digits`` digits."""
    unscaled = units(value, places)
    is_exact = f"abs({unscaled}) < 1e{digits} AND {unscaled} / 1e{places} = {value}"
    return f"IF({is_exact}, bigint({unscaled}), NULL)"


def split_amount(value: str, places: int) -> tuple[str, str]:
    """Split ``to_decimal(value)`` into a bigint part and a decimal fallback, summed separately.

    High-precision decimals are slow on every row that holds one, so the fallback is null unless the
    value does not fit the bigint part, which is rare.
    """
    unscaled = whole_units(value, places, _SUM_SAFE_DIGITS)
    return unscaled, f"IF({unscaled} IS NULL, {to_decimal(value, places)}, NULL)"


def combine_amount_parts(unscaled_sum: str, fallback_sum: str, places: int) -> str:
    """Combine the sums of the two ``split_amount`` parts into one decimal."""
    rescaled = f"{to_decimal(unscaled_sum)} * 1e-{places}BD"
    total = f"coalesce({rescaled} + {fallback_sum}, {rescaled}, {fallback_sum})"
    return f"CAST({total} AS DECIMAL({30 + places}, {places}))"


def rounded_product(amount: str, factor: str, places: int, keep: int) -> str:
    """Multiply two integers whose product has ``places`` decimals and round to ``keep`` decimals.

    The result is null if the product is too large, and otherwise identical to the double that
    ``rounded`` returns for the decimal product.
    """
    divisor = 10 ** (places - keep)
    abs_amount = f"abs({amount})"
    abs_factor = f"abs({factor})"
    fits = f"double({abs_amount}) * {abs_factor} < {divisor}e{_DOUBLE_SAFE_DIGITS} AND {abs_factor} < {2**62 // divisor}"
    unscaled = f"({abs_amount} div {divisor} * {abs_factor} + ({abs_amount} % {divisor} * {abs_factor} + {divisor // 2}) div {divisor})"
    sign = f"IF((({amount}) < 0) = (({factor}) < 0), 1, -1)"
    return f"IF({fits}, {sign} * {unscaled} / 1e{keep}, NULL)"


def from_units(unscaled: str, places: int, keep: int) -> str:
    """Invert ``units``, rounding to ``keep`` decimals."""
    return f"(round({unscaled}, {keep - places}) / 1e{places})"


def ratio(numerator: str, denominator: str, places: int, times: int = 1) -> str:
    """Divide two integers, multiply by ``times`` and round; null if the denominator is 0.

    The quotient is truncated to one extra digit, which is enough to round correctly.
    """
    quotient = scaled_quotient(
        [numerator, str(times * 10 ** (places + 1))], denominator, places + 1, places
    )
    return f"IF({denominator} = 0, NULL, {quotient})"


def scaled_quotient(
    factors: Sequence[str], divisor: str, places: int, keep: int
) -> str:
    """Divide the product of integer ``factors`` by ``divisor`` and apply ``from_units``.

    ``keep`` must be less than ``places``.
    """
    quotients = _truncated_quotient([factors], divisor)
    return f"coalesce({', '.join(from_units(quotient, places, keep) for quotient in quotients)})"


def scaled_large_quotient(
    factors: Sequence[str], divisor: str, places: int, keep: int
) -> str:
    """Compute ``scaled_quotient`` when the first factor is large relative to the divisor.

    The quotient and remainder of that factor (e.g. a category ceiling) are multiplied separately,
    which keeps far more amounts within 64 bits.
    """
    amount = f"try_cast({factors[0]} AS BIGINT)"
    other_factors = factors[1:]
    quotient_term, remainder_term = (
        _int64_product([f"{amount} {op} ({divisor})", *other_factors])
        for op in ("div", "%")
    )
    quotients = (
        f"try_add({quotient_term}, {remainder_term} div ({divisor}))",
        _truncated_quotient([factors], divisor)[1],
    )
    return f"coalesce({', '.join(from_units(quotient, places, keep) for quotient in quotients)})"


def rounded_quotient(factors: Sequence[str], divisor: str) -> str:
    """Divide the product of integer ``factors`` by ``divisor`` and round to an integer."""
    doubled_int64, doubled_decimal = _truncated_quotient([[*factors, "2"]], divisor)
    return f"coalesce({doubled_int64} - {doubled_int64} div 2, bigint(round({doubled_decimal} / 2)))"


def sum_of_means(first: tuple[str, str], second: tuple[str, str], places: int) -> str:
    """Add two means, each given as ``(total cents, count)``, and round the dollar result once."""
    (cents, count), (other_cents, other_count), multiplier = (
        first,
        second,
        str(10 ** (places - 1)),
    )
    terms = [[cents, other_count, multiplier], [other_cents, count, multiplier]]
    quotients = _truncated_quotient(terms, f"{count} * {other_count}")
    return f"coalesce({', '.join(from_units(quotient, places + 1, places) for quotient in quotients)})"


def _truncated_quotient(
    products: Sequence[Sequence[str]], divisor: str
) -> tuple[str, str]:
    """Integer-divide a sum of products, returning bigint (null on overflow) and decimal forms."""
    int64_sum = reduce("try_add({}, {})".format, map(_int64_product, products))
    decimal_sum = f"({' + '.join(map(_decimal_product, products))})"
    return (
        f"({int64_sum} div ({divisor}))",
        f"(({decimal_sum} - {decimal_sum} % ({divisor})) / ({divisor}))",
    )


def _int64_product(factors: Sequence[str]) -> str:
    """Return the product as a bigint, or null on overflow.

    ``try_multiply`` detects overflow by throwing and catching an exception, which costs far more
    than all other work on a row. It is skipped when an estimate in doubles is already too large.
    """
    estimate = " * ".join(f"double({factor})" for factor in factors)
    product = reduce(
        "try_multiply({}, {})".format, factors[1:], f"try_cast({factors[0]} AS BIGINT)"
    )
    return f"IF(abs({estimate}) < {_INT64_OVERFLOW_BOUND}, {product}, NULL)"


def _decimal_product(factors: Sequence[str]) -> str:
    return reduce("{} * ({})".format, factors[1:], f"CAST({factors[0]} AS DECIMAL(38))")


def percent(part: str, total: str) -> str:
    """Return an unrounded percentage, or null if ``total`` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def compare_ratio(numerator: str, denominator: str, operator: str, bound: float) -> str:
    """Compare a quotient with ``bound`` exactly. The denominator must be positive."""
    bound_numerator, bound_denominator = Fraction(str(bound)).as_integer_ratio()
    operands = (
        [numerator, str(bound_denominator)],
        [denominator, str(bound_numerator)],
    )
    int64_comparison = f" {operator} ".join(map(_int64_product, operands))
    decimal_comparison = f" {operator} ".join(map(_decimal_product, operands))
    return f"coalesce({int64_comparison}, {decimal_comparison})"


def exact_sum(value: str, places: int) -> str:
    """Sum doubles with ``places`` decimals exactly, independent of summation order.

    Values that fit ``whole_units`` are summed as integers, split into high and low parts to avoid
    overflow. Only the remaining values are cast to decimal row by row.
    """
    scale = min(places, _DEFAULT_SCALE)
    decimal_type = f"DECIMAL(37, {places})"
    unscaled = whole_units(value, scale)
    high, low = (f"sum({unscaled} {op} {_SPLIT_BASE})" for op in ("div", "%"))
    fast_sum = f"CAST(({to_decimal(high)} * {_SPLIT_BASE} + {low}) * 1e-{scale}BD AS {decimal_type})"
    # FILTER alone is not enough: Spark evaluates the aggregate's input before applying the filter.
    fallback_value = f"IF({unscaled} IS NULL, {to_decimal(value, places)}, NULL)"
    fallback_sum = f"CAST(sum({fallback_value}) FILTER (WHERE {unscaled} IS NULL) AS {decimal_type})"
    return f"CAST(coalesce({fast_sum} + {fallback_sum}, {fast_sum}, {fallback_sum}) AS DOUBLE)"


def exact_mean(value: str, places: int) -> str:
    return f"try_divide({exact_sum(value, places)}, count({value}))"


def to_decimal_term(value: str) -> str:
    """Cast a small unrounded term, e.g. a bin's contribution to an index, for exact summation."""
    return f"CAST({value} AS DECIMAL(38, 30))"


def interpolate(low: str, high: str, steps: str, total_steps: str) -> str:
    """Interpolate linearly from ``low`` to ``high`` at the fraction ``steps / total_steps``.

    Endpoints that convert to decimal without loss use decimal arithmetic, so that a value lying
    exactly on the resulting bin edge compares equal to it.
    """
    low_decimal, high_decimal = (
        f"try_cast({endpoint} AS DECIMAL(26, 10))" for endpoint in (low, high)
    )
    steps_decimal, total_decimal = (
        f"CAST({count} AS DECIMAL(6))" for count in (steps, total_steps)
    )
    distance = f"({high_decimal} - {low_decimal})"
    decimal_result = f"{low_decimal} + {distance} * {steps_decimal} / {total_decimal}"
    return f"""CASE
        WHEN {steps} = 0 OR {low} = {high} THEN {low}
        WHEN {steps} = {total_steps} THEN {high}
        WHEN {low_decimal} = {low} AND {high_decimal} = {high} THEN CAST({decimal_result} AS DOUBLE)
        ELSE {low} + ({high} - {low}) * {steps} / {total_steps}
    END"""
