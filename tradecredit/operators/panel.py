"""The monitoring panel: decisions joined to their prior features and subsequent outcomes."""

from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.sql import case_when, with_columns, literal
from tradecredit.operators.labels import LABEL_COLUMNS
from tradecredit.operators.lanes import MonthPartitioner, join_by_customer_month
from tradecredit.operators.scoring import with_benchmark
from tradecredit.policy import BANDS, MEDIAN_COLUMNS, SHARE_COLUMNS, Policy

BASELINE_PERIOD = "Train"
IN_TIME, OUT_OF_TIME = "In-Time", "Out-of-Time"
NO_BAND = -1
MONITORED_AMOUNTS = (
    "final_limit",
    "final_limit_local",
    "total_amount",
    "overdue_amount",
)

_JOIN_KEYS = ["customer_id", "month"]
_MONTH_PERIOD_EXPR = "date_format(month, 'yyyy/MM')"
_FEATURES = (
    "total_amount",
    "overdue_amount",
    "overdue_pct",
    "months_billed",
    "months_defaulted",
    *SHARE_COLUMNS,
    "transacted",
    "score",
    "history_weight",
    "exposure",
    "exposure_local",
    "payment_term",
)
# Decision columns that late-arriving data may update. All others keep their first recorded value.
MUTABLE_DECISION_COLUMNS = (
    "integrated_score",
    "integrated_band",
    "credit_limit",
    "credit_limit_local",
    "final_limit",
    "final_limit_local",
)


def build_immutable_panel(
    decisions: DataFrame,
    features: DataFrame,
    benchmark: DataFrame,
    partitioner: MonthPartitioner | None = None,
) -> DataFrame:
    """Join each decision's export score to the previous month's features and benchmark."""
    export_scores = decisions.selectExpr(
        *_JOIN_KEYS,
        "add_months(month, -1) AS vintage",
        "customer_name",
        "country",
        "adjusted_score",
        "band",
    )
    lagged_features = features.selectExpr(
        "customer_id", "add_months(vintage, 1) AS month", *_FEATURES
    )
    return with_columns(
        with_benchmark(
            join_by_customer_month(export_scores, lagged_features, partitioner),
            benchmark,
        ),
        exposure="coalesce(exposure, 0D)",
        exposure_local="coalesce(exposure_local, 0D)",
        payment_term="coalesce(payment_term, 1D)",
    )


def build_mutable_panel(
    decisions: DataFrame, labels: DataFrame, partitioner: MonthPartitioner | None = None
) -> DataFrame:
    """Join each decision's integrated score and limits to its outcome labels."""
    mutable_values = decisions.selectExpr(*_JOIN_KEYS, *MUTABLE_DECISION_COLUMNS)
    return join_by_customer_month(
        mutable_values, labels.selectExpr(*_JOIN_KEYS, *LABEL_COLUMNS), partitioner
    )


def get_monitored_columns(policy: Policy) -> list[str]:
    """Return the panel columns required by the four monitoring tables."""
    config = policy.monitoring
    configured_cols = (config.score, config.band, config.label, *config.features)
    return list(
        dict.fromkeys(
            [*_JOIN_KEYS, *configured_cols, *MONITORED_AMOUNTS, *MEDIAN_COLUMNS]
        )
    )


def build_period_expr(policy: Policy) -> str:
    """Build SQL that maps months before the cut-off to the baseline and others to monthly periods."""
    in_baseline = f"month < {literal(policy.monitoring.cutoff)}"
    return f"IF({in_baseline}, {literal(BASELINE_PERIOD)}, {_MONTH_PERIOD_EXPR})"


def prepare_monitoring_rows(panel: DataFrame, policy: Policy) -> DataFrame:
    """Filter to scored rows and add ``period``, ``band_no`` and ``label``."""
    config = policy.monitoring
    band_numbers = {
        f"{config.band} = {literal(band)}": str(n)
        for n, band in enumerate(BANDS, start=1)
    }
    return with_columns(
        panel.filter(f"{config.score} IS NOT NULL"),
        period=build_period_expr(policy),
        band_no=case_when(band_numbers, str(NO_BAND)),
        label=config.label,
    )


def with_monthly_periods(df: DataFrame) -> DataFrame:
    """Set ``period`` to the calendar month for every row, including baseline rows."""
    return with_columns(df, period=_MONTH_PERIOD_EXPR)


def with_fold(df: DataFrame, cutoff: date, time_col: str = "month") -> DataFrame:
    """Add ``fold``: in-time before the cut-off, out-of-time on or after it."""
    fold_expr = f"IF({time_col} < {literal(cutoff)}, {literal(IN_TIME)}, {literal(OUT_OF_TIME)})"
    return with_columns(df, fold=fold_expr)


def filter_study_months(panel: DataFrame, policy: Policy) -> DataFrame:
    """Filter the panel to the months used in model studies and add ``fold``."""
    config = policy.monitoring
    return with_fold(
        panel.filter(f"month >= {literal(config.sample_since)}"), config.cutoff
    )


def labelled_sample(panel: DataFrame, policy: Policy) -> DataFrame:
    """Return the rows of ``filter_study_months`` that have a non-null label."""
    return filter_study_months(panel, policy).filter(
        f"{policy.monitoring.label} IS NOT NULL"
    )


def get_training_rows(panel: DataFrame, policy: Policy) -> DataFrame:
    """Return the training set: the rows of ``labelled_sample`` before the cut-off."""
    return labelled_sample(panel, policy).filter(
        f"month < {literal(policy.monitoring.cutoff)}"
    )
