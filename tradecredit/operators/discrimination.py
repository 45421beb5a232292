"""Discriminatory power of a score: KS, AUC, Gini and their curves.

Rows are first aggregated to counts per distinct score. This treats ties as a single threshold and
avoids skew when a large part of the portfolio shares the same score.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.numeric import to_decimal, percent
from tradecredit.functions.sql import aggregate, with_columns, literal
from tradecredit.operators.labels import mask_immature_labels
from tradecredit.operators.panel import with_fold
from tradecredit.operators.skew import with_running_totals
from tradecredit.policy import LABEL_HORIZONS, LABELS, Policy
from tradecredit.runtime import materialize

_TRUE_POSITIVE_RATE = "try_divide(running_bads, total_bads)"
_FALSE_POSITIVE_RATE = "try_divide(running_goods, total_goods)"
_KS_GAP = f"{_TRUE_POSITIVE_RATE} - {_FALSE_POSITIVE_RATE}"


def rank_outcomes(
    df: DataFrame, group_keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Count goods and bads per group and score (``threshold``), with running totals from the top."""
    counts = aggregate(
        df.filter(f"{score_col} IS NOT NULL AND {label_col} IS NOT NULL"),
        [*group_keys, f"{score_col} AS threshold"],
        goods=f"count_if({label_col} = 0)",
        bads=f"count_if({label_col} = 1)",
    )
    return with_running_totals(
        materialize(counts), group_keys, ["-threshold"], goods="goods", bads="bads"
    )


def rank_folds(
    df: DataFrame, score_col: str, label_col: str, cutoff: date
) -> DataFrame:
    """Apply ``rank_outcomes`` separately to the months before ``cutoff`` and those from it onward."""
    return rank_outcomes(with_fold(df, cutoff), ["fold"], score_col, label_col)


def compute_ranking_curves(ranked: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the KS and ROC curve points from rejecting scores at or above each threshold."""
    return ranked.selectExpr(
        *group_keys,
        "threshold",
        "(running_goods + running_bads) / (total_goods + total_bads) AS population_share",
        f"{_TRUE_POSITIVE_RATE} AS true_positive_rate",
        f"{_FALSE_POSITIVE_RATE} AS false_positive_rate",
        f"{_KS_GAP} AS ks_gap",
    )


def compute_ranking_metrics(ranked: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute metrics per group. The ranking metrics are null unless both classes are present.

    ``ks`` is the largest absolute gap between the two classes. ``signed_ks`` counts only gaps in
    the expected direction, and ``ks_score`` is the highest score that reaches it. ``auc`` is the
    probability that a bad row scores higher than a good one, with ties counting as half.
    """
    has_both_classes = "sum(goods) > 0 AND sum(bads) > 0"
    exact_gap = f"{to_decimal('running_bads')} * total_goods - {to_decimal('running_goods')} * total_bads"
    auc_numerator = f"double(sum({to_decimal('goods')} * (2 * running_bads - bads)))"
    metrics = aggregate(
        ranked,
        group_keys,
        samples="sum(goods + bads)",
        goods="sum(goods)",
        bads="sum(bads)",
        bad_rate=percent("sum(bads)", "sum(goods + bads)"),
        ks=f"max(abs({_KS_GAP}))",
        signed_ks=f"max({_KS_GAP})",
        ks_score=f"IF({has_both_classes}, max(struct({exact_gap} AS gap, threshold)).threshold, NULL)",
        auc=f"try_divide({auc_numerator}, 2D * sum(goods) * sum(bads))",
    )
    return with_columns(metrics, gini="2 * auc - 1")


def evaluate_folds(ranked_folds: DataFrame) -> DataFrame:
    """Compute model validation metrics per fold, reporting the signed KS as ``ks``."""
    return compute_ranking_metrics(ranked_folds, ["fold"]).selectExpr(
        "fold", "samples", "bad_rate", "signed_ks AS ks", "ks_score", "auc", "gini"
    )


def compare_scores(
    df: DataFrame, group_keys: Sequence[str], score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute KS and AUC for several scores on the same rows in one pass, keyed by ``score_name``."""
    stack_args = ", ".join(
        f"{literal(score_col)}, {score_col}" for score_col in score_cols
    )
    stacked = df.selectExpr(
        *group_keys,
        label_col,
        f"stack({len(score_cols)}, {stack_args}) AS (score_name, value)",
    )
    keys = ["score_name", *group_keys]
    metrics = compute_ranking_metrics(
        rank_outcomes(stacked, keys, "value", label_col), keys
    )
    return metrics.selectExpr(*keys, "samples", "bad_rate", "ks", "auc")


def backtest_horizons(
    df_with_folds: DataFrame, score_cols: Sequence[str], policy: Policy
) -> DataFrame:
    """Evaluate each score per label horizon and fold, using only rows with mature labels."""
    stack_args = ", ".join(
        f"{horizon}, {label_col}"
        for horizon, label_col in zip(LABEL_HORIZONS, LABELS, strict=True)
    )
    by_horizon = mask_immature_labels(df_with_folds, policy).selectExpr(
        "fold", *score_cols, f"stack({len(LABELS)}, {stack_args}) AS (horizon, label)"
    )
    return compare_scores(by_horizon, ["horizon", "fold"], score_cols, "label")
