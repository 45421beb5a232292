"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` buffers a group's values in the memory of a single task. This module
computes value counts first, then derives quantiles from the cumulative counts of the sorted
distinct values.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tradecredit.functions.numeric import interpolate
from tradecredit.functions.sql import aggregate, array_of, with_columns
from tradecredit.operators.skew import with_running_totals
from tradecredit.runtime import materialize

Probability = Fraction | float

_MAX_DENOMINATOR = 100_000


def get_quantile_probabilities(num_bins: int) -> list[Fraction]:
    """Return the probabilities, 0 and 1 included, that bound ``num_bins`` equal-frequency bins."""
    return [Fraction(step, num_bins) for step in range(num_bins + 1)]


def count_values(
    rows: DataFrame, group_cols: Sequence[str], value_expr: str, /, **agg_exprs: str
) -> DataFrame:
    """Return each group's distinct values as ``value``, including null, with row counts ``n``."""
    keys = [*group_cols, f"nanvl(double({value_expr}), NULL) AS value"]
    return aggregate(rows, keys, n="count(*)", **agg_exprs)


def compute_exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    probabilities: Sequence[Probability],
) -> DataFrame:
    """Compute exact quantiles from unaggregated rows; see ``compute_quantiles_from_counts``."""
    return compute_quantiles_from_counts(
        count_values(rows, group_cols, value_expr), group_cols, probabilities
    )


def compute_quantiles_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[Probability],
    max_listed_values: int = 0,
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Compute each group's ``quantiles`` array and ``n_distinct`` count, ignoring null values.

    Quantile p is linearly interpolated at position p * (n - 1) of the n sorted values. Groups with
    at most ``max_listed_values`` distinct values also list them in ``few_values``. Any
    ``agg_exprs`` are evaluated over the counts in the same aggregation.
    """
    non_null_counts = materialize(counts.filter("value IS NOT NULL"))
    cumulative_counts = with_running_totals(
        non_null_counts, group_cols, ["value"], rows="n", values="1"
    )
    if max_listed_values:
        values_expr = (
            f"collect_list(value) FILTER (WHERE total_values <= {max_listed_values})"
        )
        agg_exprs["few_values"] = f"sort_array({values_expr})"
    bounds = aggregate(
        cumulative_counts,
        group_cols,
        n_distinct="count(*)",
        **agg_exprs,
        quantiles=array_of(
            _build_interpolation_bounds_expr(probability)
            for probability in probabilities
        ),
    )
    interpolation_expr = interpolate("at.low", "at.high", "at.steps", "at.out_of")
    return with_columns(
        bounds, quantiles=f"transform(quantiles, at -> {interpolation_expr})"
    )


def _build_interpolation_bounds_expr(probability: Probability) -> str:
    """Build SQL for a quantile's bounding values and interpolation weight, using integer math."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies from 0 to 1, not at {probability}")
    numerator, denominator = (
        Fraction(probability).limit_denominator(_MAX_DENOMINATOR).as_integer_ratio()
    )
    scaled_position = f"{numerator} * (total_rows - 1)"
    return f"""named_struct(
        'low', min(IF(running_rows * {denominator} > {scaled_position}, value, NULL)),
        'high', min(IF((running_rows - 1) * {denominator} >= {scaled_position}, value, NULL)),
        'steps', {numerator} * (sum(n) - 1) % {denominator},
        'out_of', {denominator})"""
