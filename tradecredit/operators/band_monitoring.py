"""Period-over-period monitoring of the portfolio and its risk bands.

Inputs are the output of ``panel.prepare_monitoring_rows``, or the small count tables that this
module derives from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradecredit.functions.grades import stability_class
from tradecredit.functions.numeric import exact_mean, exact_sum, percent
from tradecredit.functions.sql import (
    aggregate,
    array_of,
    case_when,
    with_columns,
    literal,
)
from tradecredit.operators.binning import melt
from tradecredit.operators.discrimination import rank_outcomes, compute_ranking_metrics
from tradecredit.operators.drift import (
    compare_to_baseline,
    compare_to_previous,
    count_outcomes,
    psi_term,
    sum_counts,
)
from tradecredit.operators.panel import BASELINE_PERIOD, NO_BAND
from tradecredit.operators.quantiles import compute_exact_quantiles
from tradecredit.policy import BANDS, Policy

ALL_BANDS = 100
BAND_NUMBERS = {"low": 1, "medium": 2, "high": 3}

_TRANSITION_COLUMNS = ("period", "month", "previous_band", "band_no AS current_band")
_BAND_NAMES = {
    **dict(enumerate(BANDS, start=1)),
    NO_BAND: "Missing",
    ALL_BANDS: "TOTAL",
}


def band_counts(df: DataFrame) -> DataFrame:
    """Count outcomes per period, using the band number as the bin."""
    return count_outcomes(
        df, ["'band' AS variable", "period", "band_no AS bin"], "label"
    )


def count_band_transitions(df: DataFrame) -> DataFrame:
    """Count customers per post-baseline period, ``current_band`` and ``previous_band``.

    The previous band comes from the latest earlier month that has any monitored rows. It is null
    for customers who were not monitored in that month.
    """
    is_post_baseline = f"period != {literal(BASELINE_PERIOD)}"
    calendar_df = aggregate(
        df,
        [],
        months="collect_set(month)",
        first_later=f"min(IF({is_post_baseline}, month, NULL))",
    )
    # Safe to collect: a single row with one array element per calendar month.
    months, start_month = calendar_df.first()
    # No transition starts before the last baseline month, so drop earlier months before the shuffle.
    since = max(
        (month for month in months if not start_month or month < start_month),
        default=None,
    )
    recent_df = (
        df.filter(f"month >= {literal(since)} OR month IS NULL") if since else df
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY month)"
    lagged_df = with_columns(
        recent_df,
        last_seen=f"lag(month) {customer_window}",
        last_band=f"lag(band_no) {customer_window}",
    )
    counts = aggregate(
        lagged_df.filter(is_post_baseline),
        ["period", "month", "band_no", "last_seen", "last_band"],
        customers="count(*)",
    )
    previous_month = "array_max(filter(months, other -> other < month))"
    band_pairs = with_columns(
        with_columns(
            counts, months=f"CAST({array_of(map(literal, months))} AS ARRAY<DATE>)"
        ),
        previous_band=f"IF(last_seen = {previous_month}, last_band, NULL)",
    )
    transitions = aggregate(band_pairs, _TRANSITION_COLUMNS, customers="sum(customers)")
    return with_columns(
        transitions, period_rows="sum(customers) OVER (PARTITION BY period)"
    )


def pool_baseline_transitions(transitions: DataFrame, df: DataFrame) -> DataFrame:
    """Recount the first post-baseline period's transitions from all baseline months, not just the last.

    Each customer then counts once per baseline month, so that period's shares can exceed 100%.
    """
    is_first_month = (
        col("month") == aggregate(transitions, [], first="min(month)").scalar()
    )
    baseline_df = df.filter(f"period = {literal(BASELINE_PERIOD)}").selectExpr(
        "customer_id", "band_no AS previous_band"
    )
    first_month_df = df.filter(is_first_month)
    band_pairs = first_month_df.join(baseline_df, "customer_id", "left")
    pooled_df = aggregate(band_pairs, _TRANSITION_COLUMNS, customers="count(*)")
    period_rows = aggregate(first_month_df, [], n_rows="count(*)").scalar()
    return transitions.filter(~is_first_month).unionByName(
        pooled_df.withColumn("period_rows", period_rows)
    )


def summarize_portfolio(df: DataFrame, policy: Policy) -> DataFrame:
    """Summarize band mix, scores, final limits and amounts per period.

    A group's limit is counted once per member.
    """
    metric_cols = {
        "score": policy.monitoring.score,
        "limit": "final_limit",
        "limit_local": "final_limit_local",
    }
    melted_df = melt(df, list(metric_cols.values()), ["period"])
    medians = aggregate(
        compute_exact_quantiles(melted_df, ["period", "variable"], "value", [0.5]),
        ["period"],
        **{
            f"median_{name}": f"max(IF(variable = {literal(column)}, quantiles[0], NULL))"
            for name, column in metric_cols.items()
        },
    )
    count_exprs = {
        name: f"count_if(band_no = {number})" for name, number in BAND_NUMBERS.items()
    }
    billed = exact_sum("total_amount", 2)
    overdue = exact_sum("overdue_amount", 2)
    summary_df = aggregate(
        df,
        ["period"],
        month="max(month)",
        customers="count(*)",
        **{f"n_{name}": count for name, count in count_exprs.items()},
        **{
            f"pct_{name}": percent(count, "count(*)")
            for name, count in count_exprs.items()
        },
        avg_score=exact_mean(metric_cols["score"], 16),
        avg_limit=exact_mean("final_limit", 4),
        total_limit=exact_sum("final_limit", 4),
        avg_limit_local=exact_mean("final_limit_local", 4),
        total_limit_local=exact_sum("final_limit_local", 4),
        billed_usd=billed,
        overdue_usd=overdue,
        overdue_pct=percent(overdue, billed),
    )
    return summary_df.join(medians, "period", "left").selectExpr(
        "period",
        "month",
        "customers",
        *(f"{stat}_{band}" for stat in ("n", "pct") for band in BAND_NUMBERS),
        "avg_score",
        "median_score",
        *(
            f"{stat}_{metric}"
            for metric in ("limit", "limit_local")
            for stat in ("avg", "median", "total")
        ),
        "billed_usd",
        "overdue_usd",
        "overdue_pct",
    )


def compute_period_ranking(df: DataFrame, policy: Policy) -> DataFrame:
    """Compute the score's KS, AUC and Gini for each period that has labels."""
    ranked_df = rank_outcomes(df, ["period"], policy.monitoring.score, "label")
    return compute_ranking_metrics(ranked_df, ["period"]).select(
        "period", "ks", "auc", "gini"
    )


def compute_period_discrimination(
    counts: DataFrame, ranking_metrics: DataFrame
) -> DataFrame:
    """Compute bad rates and band lift per period, joined to the ``compute_period_ranking`` metrics."""
    bad_rates = aggregate(
        counts,
        ["period"],
        labelled="sum(labelled)",
        bad_rate=percent("sum(bads)", "sum(labelled)"),
        **{
            f"bad_rate_{name}": f"max(IF(bin = {number}, {percent('bads', 'labelled')}, NULL))"
            for name, number in BAND_NUMBERS.items()
        },
    )
    lift_exprs = {
        f"lift_{name}": f"try_divide(bad_rate_{name}, bad_rate)"
        for name in BAND_NUMBERS
    }
    return with_columns(bad_rates, **lift_exprs).join(ranking_metrics, "period", "left")


def compute_score_stability(counts: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute each period's band PSI against the baseline and previous period, and migration rates."""
    psi = f"double(sum({psi_term()}))"
    direction_operators = {"improved": "<", "maintained": "=", "worsened": ">"}
    migration_rates = aggregate(
        transitions.filter("previous_band IS NOT NULL"),
        ["period"],
        **{
            f"pct_{name}": percent(
                f"sum(IF(current_band {operator} previous_band, customers, 0))",
                "sum(customers)",
            )
            for name, operator in direction_operators.items()
        },
    )
    psi_df = aggregate(compare_to_baseline(counts), ["period"], psi_baseline=psi).join(
        aggregate(compare_to_previous(counts), ["period"], psi_rolling=psi), "period"
    )
    classified_df = with_columns(
        psi_df,
        psi_baseline_class=stability_class("psi_baseline"),
        psi_rolling_class=stability_class("psi_rolling"),
    )
    return classified_df.join(migration_rates, "period", "left")


def band_metrics(counts: DataFrame) -> DataFrame:
    """Compare population share, bad rate and share of defaults to the baseline, per band and in total."""
    comparison_df = with_columns(compare_to_baseline(counts), psi=psi_term())
    bands = aggregate(
        with_columns(comparison_df, band=f"explode(array(bin, {ALL_BANDS}))"),
        ["period", "band", "month", "base_period", "own_total", "base_total"],
        own=sum_counts("own"),
        base=sum_counts("base"),
        psi_contribution="double(sum(psi))",
    )
    current = _band_metric_exprs("own")
    baseline = _band_metric_exprs("base")
    metric_exprs = [
        expr
        for name in current
        for expr in (
            f"{current[name]} AS {name}",
            f"IF(period = base_period, 0, {current[name]} - {baseline[name]}) AS {name}_diff_pp",
        )
    ]
    band_name = case_when(
        {f"band = {number}": literal(text) for number, text in _BAND_NAMES.items()}
    )
    return bands.selectExpr(
        "period",
        "band",
        "month",
        f"{band_name} AS band_name",
        *metric_exprs,
        "psi_contribution",
    )


def band_migrations(transitions: DataFrame) -> DataFrame:
    """Build each period's migration matrix.

    Customers entering the portfolio get previous band -1; those who left it are omitted.
    """
    return aggregate(
        transitions,
        [
            "period",
            f"coalesce(previous_band, {NO_BAND}) AS previous_band",
            "current_band",
            "month",
        ],
        customers="sum(customers)",
        pct_pop=percent("sum(customers)", "max(period_rows)"),
    )


def _band_metric_exprs(side: str) -> dict[str, str]:
    bad_share = percent(f"{side}.bads", f"{side}_total.bads")
    return {
        "pct_pop": percent(f"{side}.n_rows", f"{side}_total.n_rows"),
        "bad_rate": percent(f"{side}.bads", f"{side}.labelled"),
        "pct_bad_share": f"IF(band = {ALL_BANDS}, 100, {bad_share})",
    }
