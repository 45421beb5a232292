"""Customer credit files: monthly metrics and the group members that determine the limit."""

from pyspark.sql import DataFrame

from tradecredit.functions.sql import with_columns
from tradecredit.operators.categories import with_own_ceiling
from tradecredit.operators.limits import GROUP_MONTH_KEY, with_limit_factors
from tradecredit.operators.skew import (
    heavy_keys,
    get_shuffle_partitions,
    with_group_totals,
)
from tradecredit.policy import Policy

_CUSTOMER_MONTH_KEY = ["customer_id", "month"]
_CUSTOMER_FEATURES = (
    "months_billed",
    "score",
    "history_weight",
    "exposure",
    "payment_term",
)


def build_credit_files(
    decisions: DataFrame,
    features: DataFrame,
    customer_categories: DataFrame,
    limits: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Build one denormalized row per decision that explains it without other customers' rows.

    Each row identifies the group members with the longest payment term, the worst score and the
    highest ceiling, breaking ties by lowest id. The member with the highest ceiling may itself be
    unscored. The output keeps the partitioning of ``repartition_by_shard``.
    """
    lagged_features = features.selectExpr(
        "customer_id",
        "add_months(vintage, 1) AS month",
        *_CUSTOMER_FEATURES,
        "exposure_local",
    )
    decision_values = decisions.selectExpr(
        *(*_CUSTOMER_MONTH_KEY, "group_id", "adjusted_score", "band"),
        *(
            "export_limit",
            "domestic_limit",
            "credit_limit AS overlaid_limit",
            "final_limit",
        ),
    )
    members = with_limit_factors(
        decision_values.join(lagged_features, _CUSTOMER_MONTH_KEY, "left"),
        policy,
        heavy_keys(decisions, "group_id"),
        slowest=_argmax_member_sql("payment_term"),
        riskiest=_argmax_member_sql("adjusted_score"),
    )
    ceiling_sources = repartition_by_shard(
        _find_ceiling_sources(customer_categories, limits)
    )
    return (
        repartition_by_shard(members)
        .join(ceiling_sources, [*_CUSTOMER_MONTH_KEY, "shelf"], "left")
        .selectExpr(
            *(
                *_CUSTOMER_MONTH_KEY,
                "group_id",
                *_CUSTOMER_FEATURES,
                "adjusted_score",
                "band",
            ),
            "double(group_exposure) AS group_exposure",
            "group_term",
            "slowest.customer_id AS term_member_id",
            "multiplier",
            "riskiest.customer_id AS risk_member_id",
            "export_limit",
            "domestic_limit",
            "overlaid_limit AS credit_limit",
            "setter.own_ceiling AS group_ceiling",
            "setter.customer_id AS ceiling_member_id",
            "setter.top_category AS ceiling_category",
            "final_limit",
        )
    )


def with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Add the shard number ``shelf``: the CRC32 of the customer id modulo ``num_shards``."""
    return with_columns(df, shelf=f"int(crc32(string(customer_id)) % {num_shards})")


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Apply ``with_shard`` with one shard per shuffle partition, each in its own partition."""
    num_shards = get_shuffle_partitions(df.sparkSession)
    return with_shard(df, num_shards).repartitionById(num_shards, "shelf")


def _find_ceiling_sources(
    customer_categories: DataFrame, limits: DataFrame
) -> DataFrame:
    """Find the member (``setter``) whose category sets each customer's monthly ceiling, if any."""
    source_expr = _argmax_member_sql("own_ceiling", "top_category")
    member_ceilings = with_own_ceiling(customer_categories.drop("amount_usd"), limits)
    grouped = with_group_totals(
        member_ceilings,
        GROUP_MONTH_KEY,
        heavy_keys(customer_categories, "group_id"),
        setter=source_expr,
    )
    ceiling_sources = with_columns(
        grouped, setter="IF(setter.own_ceiling IS NULL, NULL, setter)"
    )
    return ceiling_sources.select(*_CUSTOMER_MONTH_KEY, "setter")


def _argmax_member_sql(metric: str, *extra_columns: str) -> str:
    fields = (metric, "~customer_id AS lowest_first", "customer_id", *extra_columns)
    return f"max(struct({', '.join(fields)}))"
