"""Credit limits computed per economic group, assigned to members and capped by product category."""

from pyspark.sql import DataFrame

from tradecredit.functions.grades import by_band
from tradecredit.functions.numeric import (
    to_decimal,
    combine_amount_parts,
    rounded,
    rounded_product,
    split_amount,
    whole_units,
)
from tradecredit.functions.sql import aggregate, with_columns
from tradecredit.operators.fx import with_local_amount
from tradecredit.operators.skew import HeavyKeys, with_group_totals
from tradecredit.policy import Policy

GROUP_MONTH_KEY = ("group_id", "month")

# Decimal places of the USD and local-currency exposures, keyed by column suffix.
_DECIMAL_PLACES = {"": 4, "_local": 2}

# A group uses its members' total exposure, longest payment term and worst score.
_GROUP_AGGREGATES = {
    **{
        f"group_{part}{suffix}": f"sum({expr})"
        for suffix, scale in _DECIMAL_PLACES.items()
        for part, expr in zip(
            ("units", "rest"), split_amount(f"exposure{suffix}", scale)
        )
    },
    "group_term": "max(payment_term)",
    "worst_score": "max(adjusted_score)",
}


def compute_group_limits(members: DataFrame, policy: Policy) -> DataFrame:
    """Compute monthly group limits as exposure * payment term * worst member's band multiplier."""
    groups = aggregate(
        members, GROUP_MONTH_KEY, members="count(*)", **_GROUP_AGGREGATES
    )
    return _with_limits(groups, policy).selectExpr(
        *GROUP_MONTH_KEY,
        "members",
        "double(group_exposure) AS exposure",
        "group_term AS payment_term",
        "worst_score",
        "multiplier",
        "credit_limit",
        "credit_limit_local",
    )


def select_limit_inputs(features: DataFrame) -> DataFrame:
    """Select the features used to compute limits, keyed by decision ``month`` (vintage + 1)."""
    input_cols = ("exposure", "exposure_local", "payment_term")
    return features.selectExpr(
        "customer_id", "add_months(vintage, 1) AS month", *input_cols
    )


def with_limit_factors(
    members: DataFrame, policy: Policy, heavy_groups: HeavyKeys = None, /, **totals: str
) -> DataFrame:
    """Add the group limit, ``group_exposure``, ``group_term`` and any extra aggregate ``totals``.

    ``group_units`` and ``group_rest`` hold the exposure in the two parts given by ``split_amount``.
    """
    grouped = with_group_totals(
        members, GROUP_MONTH_KEY, heavy_groups, **_GROUP_AGGREGATES, **totals
    )
    return _with_limits(grouped, policy)


def with_group_limit(
    members: DataFrame, policy: Policy, heavy_groups: HeavyKeys = None
) -> DataFrame:
    """Add the group's full credit limit and its ``multiplier`` to every member."""
    with_factors = with_limit_factors(members, policy, heavy_groups)
    return with_factors.drop(
        *_GROUP_AGGREGATES, "group_exposure", "group_exposure_local"
    )


def export_decisions(
    members: DataFrame, policy: Policy, heavy_groups: HeavyKeys = None
) -> DataFrame:
    """Build export-market decisions, before the cross-market overlay and ceilings are applied."""
    null_placeholders = {
        "domestic_score": "double(NULL)",
        "domestic_limit": "double(NULL)",
        "domestic_limit_local": "double(NULL)",
        "domestic_id": "bigint(NULL)",
        "market_scope": "string(NULL)",
        "final_limit": "double(NULL)",
        "final_limit_local": "double(NULL)",
    }
    member_limits = with_group_limit(members, policy, heavy_groups).drop("multiplier")
    return with_columns(
        member_limits,
        integrated_score="adjusted_score",
        integrated_band="band",
        export_limit="credit_limit",
        export_limit_local="credit_limit_local",
        **null_placeholders,
    )


def with_group_ceiling(rows: DataFrame, ceilings: DataFrame) -> DataFrame:
    """Add the ``group_ceiling`` for each customer and month, or null if there is none.

    Ceilings are collected into one map per customer, bounded by the number of months, so rows
    already partitioned by customer are not shuffled.
    """
    month_map_expr = "map_from_entries(collect_list(struct(month, group_ceiling)))"
    ceiling_maps = aggregate(ceilings, ["customer_id"], group_ceiling=month_map_expr)
    return with_columns(
        rows.join(ceiling_maps, "customer_id", "left"),
        group_ceiling="group_ceiling[month]",
    )


def apply_ceilings(
    decisions: DataFrame, quotes: DataFrame, policy: Policy
) -> DataFrame:
    """Set the final limits to the lower of credit limit and ``group_ceiling``, ignoring nulls."""
    with_local_ceiling = with_local_amount(
        decisions, "_local", "group_ceiling", (2, 4), quotes, policy
    )
    return with_columns(
        with_local_ceiling,
        final_limit="least(credit_limit, group_ceiling)",
        final_limit_local="least(credit_limit_local, _local)",
    ).drop("group_ceiling", "_local")


def _with_limits(groups: DataFrame, policy: Policy) -> DataFrame:
    band_multiplier = by_band(
        "worst_score", policy.score.band_cuts, policy.limits.band_multipliers
    )
    # Low-precision factors keep the exact product within Spark's 38-digit decimal limit.
    factor = (
        f"CAST(group_term AS DECIMAL(6, 4)) * CAST({band_multiplier} AS DECIMAL(6, 4))"
    )
    term, multiplier = (
        whole_units(name, 4, digits=6) for name in ("group_term", "multiplier")
    )
    exposures, credit_limits = {}, {}
    for suffix, scale in _DECIMAL_PLACES.items():
        units_col = f"group_units{suffix}"
        remainder_col = f"group_rest{suffix}"
        exposure = exposures[f"group_exposure{suffix}"] = combine_amount_parts(
            units_col, remainder_col, scale
        )
        integer_product = rounded_product(units_col, "_factor", scale + 8, 4)
        decimal_product = rounded(f"{to_decimal(exposure, scale)} * {factor}", 4)
        limit = f"coalesce(IF({remainder_col} IS NULL, {integer_product}, NULL), {decimal_product})"
        credit_limits[f"credit_limit{suffix}"] = limit
    with_multiplier = with_columns(groups, multiplier=f"double({band_multiplier})")
    with_factor = with_columns(with_multiplier, _factor=f"{term} * {multiplier}")
    return with_columns(with_factor, **exposures, **credit_limits).drop("_factor")
