"""Specs for the eleven monthly close tables and for the effective limits after overrides."""

from collections.abc import Iterable
from dataclasses import dataclass

from tradecredit.policy import (
    FRACTION_COLUMNS,
    LABEL_AMOUNT_COLUMNS,
    LABELS,
    MEDIAN_COLUMNS,
    SHARE_COLUMNS,
)
from tradecredit.sources.schemas import Columns


@dataclass(frozen=True)
class TableSpec:
    """A stored table's description, schema, primary key and month partition column.

    ``incidental`` columns are internal to the jobs or denormalized from another table, and are left
    out of the data dictionary. If ``moving`` is set, only those columns are mutable, and they are
    stored separately from the immutable ones.
    """

    name: str
    purpose: str
    columns: Columns
    keys: tuple[str, ...]
    month: str = "month"
    nullable_keys: tuple[str, ...] = ()
    incidental: tuple[str, ...] = ()
    moving: tuple[str, ...] = ()

    @property
    def per_customer(self) -> bool:
        """Whether the table is keyed by customer, so its size scales with the customer count."""
        return "customer_id" in self.keys


def _double_columns(names: Iterable[str]) -> Columns:
    return dict.fromkeys(names, "double")


_CUSTOMER_MONTH_COLUMNS = {"customer_id": "bigint", "month": "date"}
_IDENTITY_COLUMNS = {"customer_name": "string", "country": "string"}
_AMOUNT_COLUMNS = _double_columns(["total_amount", "overdue_amount", "overdue_pct"])
_SEVERITY_COLUMNS = {
    "months_billed": "bigint",
    "months_defaulted": "bigint",
    **_double_columns(SHARE_COLUMNS),
}
_LIMIT_INPUT_COLUMNS = _double_columns(["exposure", "exposure_local", "payment_term"])
_SCORE_COLUMNS = {
    "adjusted_score": "double",
    "band": "string",
    "integrated_score": "double",
    "integrated_band": "string",
}
_CREDIT_LIMIT_COLUMNS = _double_columns(["credit_limit", "credit_limit_local"])
_EXPORT_LIMIT_COLUMNS = _double_columns(["export_limit", "export_limit_local"])
_FINAL_LIMIT_COLUMNS = _double_columns(["final_limit", "final_limit_local"])
_OUTCOME_COLUMNS = {
    **dict.fromkeys(LABELS, "int"),
    **_double_columns(LABEL_AMOUNT_COLUMNS),
}
_METRIC_TAG_COLUMNS = {"market": "string", "metric_key": "string"}

FEATURES = TableSpec(
    "features",
    "What was known about each customer at each month end",
    {
        "customer_id": "bigint",
        "vintage": "date",
        **_IDENTITY_COLUMNS,
        **_AMOUNT_COLUMNS,
        "any_overdue": "int",
        **_SEVERITY_COLUMNS,
        **_double_columns(["score", "history_weight"]),
        "transacted": "int",
        **_LIMIT_INPUT_COLUMNS,
        "group_id": "bigint",
    },
    keys=("customer_id", "vintage"),
    month="vintage",
)
PORTFOLIO = TableSpec(
    "portfolio",
    "The typical overdue severity of each vintage",
    {
        "vintage": "date",
        **_double_columns([*MEDIAN_COLUMNS, *FRACTION_COLUMNS, "portfolio_score"]),
    },
    keys=("vintage",),
    month="vintage",
)
CATEGORY_LIMITS = TableSpec(
    "category_limits",
    "Recent sales and the credit ceiling of each product category",
    {
        "month": "date",
        "category": "string",
        "order_count": "bigint",
        "customer_count": "bigint",
        **_double_columns(["total_usd", "share_of_total", "limit_rate", "ceiling_usd"]),
    },
    keys=("month", "category"),
    nullable_keys=("category",),
)
TOP_CATEGORIES = TableSpec(
    "top_categories",
    "The product category that each customer buys most of",
    {
        "month": "date",
        "customer_id": "bigint",
        "top_category": "string",
        "amount_usd": "double",
        "group_id": "bigint",
    },
    keys=("month", "customer_id"),
)
DECISIONS = TableSpec(
    "decisions",
    "The score, band and credit limit of each customer and month",
    {
        **_CUSTOMER_MONTH_COLUMNS,
        "tax_id": "string",
        **_IDENTITY_COLUMNS,
        **_SCORE_COLUMNS,
        **_CREDIT_LIMIT_COLUMNS,
        **_double_columns(["domestic_score", "domestic_limit", "domestic_limit_local"]),
        **_FINAL_LIMIT_COLUMNS,
        "domestic_id": "bigint",
        "market_scope": "string",
        "group_id": "bigint",
        **_EXPORT_LIMIT_COLUMNS,
    },
    keys=("customer_id", "month"),
    incidental=tuple(_EXPORT_LIMIT_COLUMNS),
)
DEFAULT_LABELS = TableSpec(
    "default_labels",
    "Whether each scored customer went on to default",
    {**_CUSTOMER_MONTH_COLUMNS, **_IDENTITY_COLUMNS, **_OUTCOME_COLUMNS},
    keys=("customer_id", "month"),
    incidental=tuple(_IDENTITY_COLUMNS),
)
PANEL = TableSpec(
    "panel",
    "Each decision with the features before it and the outcomes after it",
    {
        **_CUSTOMER_MONTH_COLUMNS,
        "vintage": "date",
        **_IDENTITY_COLUMNS,
        **_AMOUNT_COLUMNS,
        **_SEVERITY_COLUMNS,
        "transacted": "int",
        **_double_columns(["score", "history_weight"]),
        **_LIMIT_INPUT_COLUMNS,
        **_double_columns([*MEDIAN_COLUMNS, "portfolio_score"]),
        **_SCORE_COLUMNS,
        **_CREDIT_LIMIT_COLUMNS,
        **_FINAL_LIMIT_COLUMNS,
        **_OUTCOME_COLUMNS,
    },
    keys=("customer_id", "month"),
    incidental=("customer_name",),
    moving=(
        "integrated_score",
        "integrated_band",
        *_CREDIT_LIMIT_COLUMNS,
        *_FINAL_LIMIT_COLUMNS,
        *_OUTCOME_COLUMNS,
    ),
)
PERIOD_METRICS = TableSpec(
    "period_metrics",
    "The portfolio, the score's ranking power and its stability in each period",
    {
        "period": "string",
        "month": "date",
        **dict.fromkeys(["customers", "n_low", "n_medium", "n_high"], "bigint"),
        **_double_columns(
            ["pct_low", "pct_medium", "pct_high", "avg_score", "median_score"]
        ),
        **_double_columns(["avg_limit", "median_limit", "total_limit"]),
        **_double_columns(
            ["avg_limit_local", "median_limit_local", "total_limit_local"]
        ),
        **_double_columns(["billed_usd", "overdue_usd", "overdue_pct"]),
        **_double_columns(
            ["bad_rate", "bad_rate_low", "bad_rate_medium", "bad_rate_high"]
        ),
        **_double_columns(
            ["lift_low", "lift_medium", "lift_high", "ks", "auc", "gini"]
        ),
        **_double_columns(["psi_baseline", "psi_rolling"]),
        "psi_baseline_class": "string",
        "psi_rolling_class": "string",
        **_double_columns(["pct_improved", "pct_maintained", "pct_worsened"]),
        **_METRIC_TAG_COLUMNS,
    },
    keys=("period",),
)
BAND_METRICS = TableSpec(
    "band_metrics",
    "Each risk band's population and defaults in each period, against the baseline",
    {
        "period": "string",
        "band": "int",
        "month": "date",
        "band_name": "string",
        **_double_columns(
            ["pct_pop", "pct_pop_diff_pp", "bad_rate", "bad_rate_diff_pp"]
        ),
        **_double_columns(
            ["pct_bad_share", "pct_bad_share_diff_pp", "psi_contribution"]
        ),
        **_METRIC_TAG_COLUMNS,
    },
    keys=("period", "band"),
    incidental=tuple(_METRIC_TAG_COLUMNS),
)
FEATURE_METRICS = TableSpec(
    "feature_metrics",
    "Each feature bin's population, default risk and drift in each period",
    {
        "period": "string",
        "feature": "string",
        "bin": "string",
        "month": "date",
        "feature_group": "string",
        "coefficient": "double",
        "volume": "bigint",
        **_double_columns(["pct_pop", "pct_pop_diff_pp", "lift"]),
        "lift_alert": "boolean",
        **_double_columns(["psi_feature", "psi_within_group"]),
        **_METRIC_TAG_COLUMNS,
    },
    keys=("period", "feature", "bin"),
    incidental=tuple(_METRIC_TAG_COLUMNS),
)
BAND_MIGRATIONS = TableSpec(
    "band_migrations",
    "How customers moved between risk bands from one month to the next",
    {
        "period": "string",
        "previous_band": "int",
        "current_band": "int",
        "month": "date",
        "customers": "bigint",
        "pct_pop": "double",
        **_METRIC_TAG_COLUMNS,
    },
    keys=("period", "previous_band", "current_band"),
    incidental=tuple(_METRIC_TAG_COLUMNS),
)

LIMITS_IN_FORCE = TableSpec(
    "limits_in_force",
    "The limit that holds for each customer and month, be it the model's or one set by hand",
    {
        **_CUSTOMER_MONTH_COLUMNS,
        "model_limit": "double",
        **_FINAL_LIMIT_COLUMNS,
        "override_id": "bigint",
        "approver": "string",
        "reason": "string",
        "changed": "boolean",
    },
    keys=("customer_id", "month"),
)

MONITORING_TABLES = (PERIOD_METRICS, BAND_METRICS, FEATURE_METRICS, BAND_MIGRATIONS)
ALL_TABLES = (
    FEATURES,
    PORTFOLIO,
    CATEGORY_LIMITS,
    TOP_CATEGORIES,
    DECISIONS,
    DEFAULT_LABELS,
    PANEL,
    *MONITORING_TABLES,
)
