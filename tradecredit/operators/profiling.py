"""Exploratory profiling of the labelled sample: size, default rates and band scenarios."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.grades import by_band
from tradecredit.functions.numeric import percent, ratio, units
from tradecredit.functions.sql import aggregate, with_columns, literal
from tradecredit.operators.quantiles import (
    get_quantile_probabilities,
    compute_exact_quantiles,
)

OVERALL_FOLD = "all"


def profile_sample(sample: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Summarize size, class balance and score distribution per ``fold`` and overall."""
    folds = sample.selectExpr(
        "customer_id",
        score_col,
        label_col,
        f"explode(array(fold, {literal(OVERALL_FOLD)})) AS fold",
    )
    fold_stats = aggregate(
        folds,
        ["fold"],
        n_rows="count(*)",
        customers="count(DISTINCT customer_id)",
        goods=f"count_if({label_col} = 0)",
        bads=f"count_if({label_col} = 1)",
        null_scores=f"count_if({score_col} IS NULL)",
        bad_rate=percent(f"count_if({label_col} = 1)", "count(*)"),
        score_mean=f"avg({score_col})",
        score_stddev=f"stddev_samp({score_col})",
    )
    quantile_names = ("min", "p25", "p50", "p75", "max")
    quartiles = compute_exact_quantiles(
        folds, ["fold"], score_col, get_quantile_probabilities(4)
    ).selectExpr(
        "fold",
        *(
            f"quantiles[{index}] AS score_{name}"
            for index, name in enumerate(quantile_names)
        ),
    )
    return fold_stats.join(quartiles, "fold", "left")


def compute_monthly_bad_rate(labels: DataFrame, start_month: date) -> DataFrame:
    """Compute each month's one-month default rate, by customer count and by billed amount."""
    overdue_cents, billed_cents = (
        f"sum(bigint({units(name, 2)}))" for name in ("overdue_1m", "billed_1m")
    )
    return aggregate(
        labels.filter(f"month >= {literal(start_month)} AND bad_1m IS NOT NULL"),
        ["month"],
        labelled="count(*)",
        bads="count_if(bad_1m = 1)",
        bad_rate=ratio("count_if(bad_1m = 1)", "count(*)", 2, times=100),
        overdue_pct=ratio(overdue_cents, billed_cents, 2, times=100),
    )


def with_band_scenarios(
    df: DataFrame, score_col: str, scenarios: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Add a ``band_<name>`` column for each scenario, using its pair of score thresholds."""
    band_exprs = {
        f"band_{name}": by_band(score_col, cuts) for name, cuts in scenarios.items()
    }
    return with_columns(df, **band_exprs)
