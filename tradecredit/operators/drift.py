"""Population drift: comparing bin distributions between periods.

The comparisons take *bin counts*: one row per ``variable``, ``period`` and ``bin``, with the latest
``month``, the row count ``n_rows``, and the ``labelled`` and ``bads`` counts among those rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradecredit.functions.numeric import to_decimal_term
from tradecredit.functions.sql import aggregate, with_columns, literal, union_all
from tradecredit.operators.panel import BASELINE_PERIOD, build_period_expr
from tradecredit.policy import Policy

# Keeps the logarithm finite when a bin is empty in one of the two populations.
PSI_EPSILON = "1e-4"

_COUNT_COLUMNS = ("n_rows", "labelled", "bads")


def count_outcomes(
    df: DataFrame, keys: Sequence[str], label_col: str, times: str = "1"
) -> DataFrame:
    """Aggregate rows into bin count measures per ``keys``, weighting each row by ``times``."""
    return aggregate(
        df,
        keys,
        month="max(month)",
        n_rows=f"sum({times})",
        labelled=f"sum(IF({label_col} IS NULL, 0, {times}))",
        bads=f"sum(IF({label_col} = 1, {times}, 0))",
    )


def aggregate_to_periods(counts: DataFrame, policy: Policy) -> DataFrame:
    """Roll up monthly bin counts to monitoring periods."""
    sum_exprs = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    with_period = with_columns(counts, period=build_period_expr(policy))
    return aggregate(
        with_period, ["variable", "period", "bin"], month="max(month)", **sum_exprs
    )


def sum_counts(struct_col: str) -> str:
    """Return an aggregate expression that sums a struct of counts field by field."""
    fields = (
        f"coalesce(sum({struct_col}.{name}), 0) AS {name}" for name in _COUNT_COLUMNS
    )
    return f"struct({', '.join(fields)})"


def compare_to_baseline(counts: DataFrame) -> DataFrame:
    """Compare each period to the baseline period, over the union of their bins.

    Each row holds the bin's counts in the period (``own``) and in the baseline (``base``), and the
    totals across all bins (``own_total``, ``base_total``). There is no fallback for a missing
    baseline: ``base_total`` is then null.
    """
    return _compare_periods(
        counts, f"max(IF(period = {literal(BASELINE_PERIOD)}, {{}}, NULL))"
    )


def compare_to_earliest(counts: DataFrame) -> DataFrame:
    """Like ``compare_to_baseline``, but against each variable's earliest period, whatever its name."""
    return _compare_periods(counts, "first({})")


def compare_to_previous(counts: DataFrame) -> DataFrame:
    """Like ``compare_to_baseline``, but against the previous period.

    ``base_total`` is null for the earliest period.
    """
    return _compare_periods(counts, "lag({})")


def psi_term(smooth_all: bool = True) -> str:
    """Return the expression for a bin's contribution to the population stability index (PSI).

    Monitoring adds ``PSI_EPSILON`` to every bin's share. Variable analysis smooths only empty bins.
    """
    actual, expected = (
        f"({side}.n_rows / {side}_total.n_rows"
        f" + IF({smooth_all} OR {side}.n_rows = 0, {PSI_EPSILON}, 0))"
        for side in ("own", "base")
    )
    return to_decimal_term(f"({actual} - {expected}) * ln({actual} / {expected})")


def _compare_periods(counts: DataFrame, base_expr_template: str) -> DataFrame:
    period_bins = counts.selectExpr(
        "variable",
        "period",
        "month",
        "bin",
        f"struct({', '.join(_COUNT_COLUMNS)}) AS own",
    )
    window_spec = "PARTITION BY variable ORDER BY month"
    periods = with_columns(
        aggregate(
            period_bins,
            ["variable", "period"],
            month="max(month)",
            own_total=sum_counts("own"),
        ),
        base_period=f"{base_expr_template.format('period')} OVER ({window_spec})",
        base_total=f"{base_expr_template.format('own_total')} OVER ({window_spec})",
        n_periods="count(*) OVER (PARTITION BY variable)",
    )
    # Small enough to broadcast: at most one row per variable and calendar month.
    periods = broadcast(periods)
    base_bins = (
        period_bins.selectExpr(
            "variable", "period AS base_period", "bin", "own AS base"
        )
        .join(periods, ["variable", "base_period"])
        .select("variable", "period", "bin", "base")
    )
    paired = aggregate(
        union_all([period_bins, base_bins]),
        ["variable", "period", "bin"],
        own=sum_counts("own"),
        base=sum_counts("base"),
    )
    return paired.join(periods, ["variable", "period"])
