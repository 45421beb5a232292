"""Business rule configuration for a credit run.

Jobs never read the system clock or hard-code thresholds, so the same extract and ``Policy`` always
produce the same results. Override rules with ``Policy.with_rules``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from tradecredit.functions.months import month_start

# These determine column names and values in the stored tables, so they are not configurable.
SEVERITY_BUCKETS = (10, 20, 30, 50)  # lower bounds of the overdue percentage buckets
LABEL_HORIZONS = (1, 3, 6, 9, 12)  # default label horizons, in months
AMOUNT_HORIZONS = (
    1,
    3,
    6,
    12,
)  # horizons that also store the label's underlying amounts
BANDS = ("1-LOW", "2-MEDIUM", "3-HIGH")

SHARE_COLUMNS = tuple(f"share_{bucket}" for bucket in SEVERITY_BUCKETS)
MEDIAN_COLUMNS = tuple(f"median_{bucket}" for bucket in SEVERITY_BUCKETS)
FRACTION_COLUMNS = tuple(f"fraction_{bucket}" for bucket in SEVERITY_BUCKETS)
LABELS = tuple(f"bad_{horizon}m" for horizon in LABEL_HORIZONS)
LABEL_AMOUNT_COLUMNS = tuple(
    f"{measure}_{horizon}m"
    for horizon in AMOUNT_HORIZONS
    for measure in ("billed", "overdue", "overdue_ratio")
)


@dataclass(frozen=True)
class Currency:
    """A foreign currency and its USD conversion settings."""

    code: str  # currency code used in orders and installments
    quoted_as: str  # currency code used in exchange rate quotes
    rate_type: str
    usd_per_unit: bool  # True to multiply the amount by the rate, False to divide by it
    fallback_rate: float | None = None


@dataclass(frozen=True)
class CurrencyRules:
    """The currencies converted to USD, and the local currency in which limits are also reported."""

    foreign: tuple[Currency, ...] = (
        Currency("EUR", "EUR", "EURX", usd_per_unit=True),
        Currency("AUD", "AUD", "B", usd_per_unit=True),
        Currency("CNY", "CNY", "B", usd_per_unit=False, fallback_rate=7),
        Currency("AED", "AED", "B", usd_per_unit=False),
        Currency("ARS", "ARS", "B", usd_per_unit=False),
        Currency("REAL", "BRL", "B", usd_per_unit=False),
    )
    local: str = "CLP"

    def __post_init__(self) -> None:
        # Policy files can only supply currencies as mappings, so convert them to ``Currency``.
        currencies = (
            Currency(**item) if isinstance(item, Mapping) else item
            for item in self.foreign
        )
        object.__setattr__(self, "foreign", tuple(currencies))


@dataclass(frozen=True)
class LedgerRules:
    """Rules for which orders and receivables carry credit risk, and when a payment is late."""

    orders_since: date = date(2019, 7, 1)
    intercompany_prefixes: tuple[str, ...] = ("INTRA", "AFFIL")
    positions: tuple[str, ...] = ("RECEIVABLE", "LITIGATION")
    credit_risk_texts: tuple[str, ...] = ("HIGH RISK", "MODERATE SECURED")
    performance_risk_texts: tuple[str, ...] = ("MODERATE UNSECURED", "CASH NO RISK")
    dormant_statuses: tuple[str, ...] = ("CANCELLED", "WAITING")
    grace_days: int = 7
    arrears_days: tuple[int, ...] = (
        30,
        60,
        90,
    )  # inclusive upper bound of each arrears bucket
    prepayment_days: int = (
        180  # installments paid this early count as prepaid, not as credit
    )
    ownership_link_type: int = 4


@dataclass(frozen=True)
class ClaimRules:
    """Rules for which customer claims count as a loss."""

    classes: tuple[str, ...] = ("RESTRICTION", "COST RECOVERY")
    cancelled_status: str = "CANCELLED"
    excused_reason: str = "RULE CHANGE"


@dataclass(frozen=True)
class ScoreRules:
    """Rules for deriving a score (higher is riskier) and a risk band from payment history."""

    window_months: int = 12
    full_history_months: int = (
        3  # billed months needed to score on the customer's history alone
    )
    fallback_score: float = 0.30
    band_cuts: tuple[float, float] = (0.02, 0.30)


@dataclass(frozen=True)
class LimitRules:
    """Rules for deriving a credit limit from exposure, payment term and score."""

    exposure_months_back: int = 24
    billing_only_country: str = "ZELMARA"
    term_months_back: tuple[int, int] = (2, 25)
    plausible_term_days: tuple[int, int] = (30, 150)  # both bounds are exclusive
    band_multipliers: tuple[float, float, float] = (1.2, 1.1, 0.9)
    domestic_lead_share: float = 0.70


@dataclass(frozen=True)
class CategoryRules:
    """Rules for capping customer limits based on recent sales in their product category."""

    # Maps each product category to its order types.
    order_types: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "GRAIN": ("WHEAT", "MAIZE", "BARLEY", "OATS", "RYE"),
            "BYPRODUCTS": ("BRAN", "HUSKS", "STRAW", "MOLASSES"),
            "RICE": ("RICE",),
            "SUGAR": ("SUGAR",),
            "OIL": ("OIL",),
            "COTTON": ("COTTON",),
            "CANNED": ("CANNED",),
            "SEED": ("SEED",),
            "SAMPLE": ("SAMPLE",),
            "RESALE": ("RESALE",),
        }
    )
    unmapped_prefix: str = "[UNMAPPED] "
    default_rate: float = 0.03
    rates: dict[str, float] = field(
        default_factory=dict
    )  # per-category overrides of default_rate
    ceiling_months: int = 3
    top_category_months: int = 24
    first_month: date = date(2020, 1, 1)


@dataclass(frozen=True)
class LabelRules:
    """The threshold for a default, and how long late-arriving data can still change a label."""

    default_ratio: float = 0.10
    relabel_months: int = 24


@dataclass(frozen=True)
class MonitoringRules:
    """The baseline period, columns and thresholds used for model monitoring."""

    cutoff: date = date(
        2024, 1, 1
    )  # earlier months are the baseline; the rest are out-of-time
    sample_since: date = date(2022, 1, 1)
    score: str = "integrated_score"
    band: str = "integrated_band"
    label: str = "bad_1m"
    # Monitored features, grouped by what they measure.
    feature_groups: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "severity": ("share_10", "share_20", "share_30", "share_50", "overdue_pct"),
            "history": ("months_billed", "months_defaulted", "history_weight"),
            "exposure": ("exposure", "payment_term"),
            "benchmark": ("portfolio_score",),
            "individual": ("score",),
        }
    )
    bins: int = 5
    discrete_values: int = 6
    lift_bounds: tuple[float, float] = (0.5, 2.0)
    market: str = "export"
    # If True, transitions into the first out-of-time month are counted from all baseline months.
    pooled_baseline: bool = False

    @property
    def features(self) -> list[str]:
        return [name for names in self.feature_groups.values() for name in names]


@dataclass(frozen=True)
class Policy:
    """The as-of date and business rules for a run."""

    as_of: date
    currency: CurrencyRules = field(default_factory=CurrencyRules)
    ledger: LedgerRules = field(default_factory=LedgerRules)
    claims: ClaimRules = field(default_factory=ClaimRules)
    score: ScoreRules = field(default_factory=ScoreRules)
    limits: LimitRules = field(default_factory=LimitRules)
    categories: CategoryRules = field(default_factory=CategoryRules)
    labels: LabelRules = field(default_factory=LabelRules)
    monitoring: MonitoringRules = field(default_factory=MonitoringRules)

    @property
    def month(self) -> date:
        """The month for which the run sets limits."""
        return month_start(self.as_of)

    @property
    def last_vintage(self) -> date:
        """The latest complete month before the as-of date."""
        return month_start(self.as_of, -1)

    def with_rules(self, **overrides: Mapping[str, Any]) -> "Policy":
        """Return a copy with rules overridden, e.g. ``with_rules(ledger={"grace_days": 10})``."""
        updated_sections = {
            name: replace(getattr(self, name), **rules)
            for name, rules in overrides.items()
        }
        return replace(self, **updated_sections)
