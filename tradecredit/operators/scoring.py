"""Risk scores and the feature table that records their inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradecredit.functions.grades import by_band
from tradecredit.functions.numeric import from_units, ratio, units
from tradecredit.functions.sql import with_columns, literal
from tradecredit.operators.customers import with_group_id
from tradecredit.operators.fx import with_local_amount
from tradecredit.policy import MEDIAN_COLUMNS, SHARE_COLUMNS, Policy


def with_benchmark(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add the medians and portfolio score for each row's vintage, or null if it has no benchmark."""
    # Safe to broadcast: one row per calendar month.
    benchmark_lookup = broadcast(
        benchmark.selectExpr("vintage", *MEDIAN_COLUMNS, "portfolio_score")
    )
    return df.join(benchmark_lookup, "vintage", "left")


def with_customer_score(benchmarked: DataFrame, policy: Policy) -> DataFrame:
    """Add ``score``, based on the customer's own history, and its credibility ``history_weight``.

    The score is the expected overdue fraction of a month's billing: the sum over severity buckets
    of the customer's share of months in the bucket times the bucket's median severity.
    """
    severity_expr = " + ".join(
        f"{units(share, 2)} * coalesce({units(median, 2)}, 0)"
        for share, median in zip(SHARE_COLUMNS, MEDIAN_COLUMNS, strict=True)
    )
    full_history_months = policy.score.full_history_months
    return with_columns(
        benchmarked,
        # The product of two percentages with two decimal places is a fraction with eight.
        score=from_units(severity_expr, places=8, keep=6),
        history_weight=ratio(
            f"least(months_billed, {full_history_months})", str(full_history_months), 4
        ),
    )


def with_adjusted_score(benchmarked: DataFrame, policy: Policy) -> DataFrame:
    """Blend customer and portfolio scores into the next month's ``adjusted_score`` and ``band``."""
    weight = units("history_weight", 4)
    portfolio_score = (
        f"coalesce(portfolio_score, {literal(policy.score.fallback_score)})"
    )
    blend_expr = f"{weight} * {units('score', 6)} + (10000 - {weight}) * {units(portfolio_score, 6)}"
    blended = with_columns(
        benchmarked,
        month="add_months(vintage, 1)",
        adjusted_score=from_units(blend_expr, places=10, keep=6),
    )
    return with_columns(blended, band=by_band("adjusted_score", policy.score.band_cuts))


def with_limit_inputs(
    df: DataFrame, owners: DataFrame, fx_quotes: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``group_id`` and ``exposure_local``, which is 0 if the local currency has no FX rate."""
    with_groups = with_group_id(df, owners)
    converted = with_local_amount(
        with_groups, "exposure_local", "exposure", (4, 2), fx_quotes, policy
    )
    return with_columns(converted, exposure_local="coalesce(exposure_local, 0D)")
