"""Read-only data quality checks for the raw extract and the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

from tradecredit.functions.numeric import exact_mean, exact_sum, percent
from tradecredit.functions.sql import (
    aggregate,
    all_of,
    array_of,
    with_columns,
    literal,
    is_in,
    create_literal_df,
)
from tradecredit.operators.band_monitoring import BAND_NUMBERS
from tradecredit.operators.impact import IS_CAPPED
from tradecredit.operators.keys import count_customers, build_key_bitmaps, can_pack_keys
from tradecredit.operators.markets import IS_OVERLAID
from tradecredit.policy import BANDS


def key_health(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a raw table's row count, null keys and duplicate keys."""
    key_counts = with_columns(
        aggregate(df, keys, n="count(*)"),
        whole=all_of(f"{key} IS NOT NULL" for key in keys),
    )
    return aggregate(
        key_counts,
        [],
        table_name=literal(table_name),
        n_rows="coalesce(sum(n), 0)",
        null_key_rows="coalesce(sum(IF(whole, 0, n)), 0)",
        distinct_keys="count_if(whole)",
        duplicate_keys="count_if(whole AND n > 1)",
        largest_key_rows="coalesce(max(IF(whole, n, 0)), 0)",
    )


def control_figures(
    df: DataFrame, table_name: str, source_columns: Mapping[str, str]
) -> DataFrame:
    """Profile each column in a single pass: null count, numeric or date range, and decimal total."""

    def build_stats_expr(field: StructField) -> str:
        column, data_type = field.name, field.dataType
        range_expr = (
            column
            if isinstance(data_type, IntegralType | DecimalType | DateType)
            else "int(NULL)"
        )
        total_expr = f"sum({column})" if isinstance(data_type, DecimalType) else "NULL"
        return f"""struct(
            {literal(column)} AS column_name, {literal(source_columns[column])} AS source_column,
            {literal(data_type.simpleString())} AS data_type,
            count(*) AS n_rows, count(*) - count({column}) AS null_rows,
            string(min({range_expr})) AS min_value, string(max({range_expr})) AS max_value,
            CAST({total_expr} AS DECIMAL(38, 2)) AS amount_total)"""

    column_stats = aggregate(df, [], figures=array_of(map(build_stats_expr, df.schema)))
    return column_stats.selectExpr(
        f"{literal(table_name)} AS table_name", "inline(figures)"
    )


def check_table_health(
    df: DataFrame, table_name: str, keys: Sequence[str], month_col: str
) -> DataFrame:
    """Return a one-row summary of a stored table's rows, months, customers and duplicate keys."""
    if can_pack_keys(df, keys, month_col):
        return _check_customer_table_health(df, table_name, keys, month_col)
    key_stats = aggregate(
        df, keys, n="count(*)", earliest=f"min({month_col})", latest=f"max({month_col})"
    )
    return aggregate(
        key_stats,
        [],
        table_name=literal(table_name),
        n_rows="coalesce(sum(n), 0)",
        first_month="min(earliest)",
        last_month="max(latest)",
        months="count(DISTINCT latest)",
        customers=(
            "count(DISTINCT customer_id)" if "customer_id" in keys else "bigint(NULL)"
        ),
        duplicate_keys="count_if(n > 1)",
    )


def zero_exposures(features: DataFrame) -> DataFrame:
    """Count customers with zero exposure, and therefore no limit, per vintage.

    The row with a null vintage is the grand total.
    """
    zero_count_expr = "count_if(exposure = 0)"
    return features.rollup("vintage").agg(
        expr("count(*) AS n_rows"),
        expr(f"{zero_count_expr} AS zero_exposures"),
        expr(f"{percent(zero_count_expr, 'count(*)')} AS pct_zero"),
    )


def check_decisions(decisions: DataFrame, features: DataFrame) -> DataFrame:
    """Reconcile each month's decisions with the previous month's features.

    Also reports null counts, duplicate keys and the band distribution.
    """
    band_count_exprs = {
        f"n_{name}": f"count_if(band = {literal(band)})"
        for name, band in zip(BAND_NUMBERS, BANDS, strict=True)
    }
    decision_stats = aggregate(
        decisions,
        ["month"],
        n_rows="count(*)",
        n_groups="count(DISTINCT group_id)",
        null_scores="count_if(adjusted_score IS NULL)",
        null_tax_ids="count_if(tax_id IS NULL)",
        **band_count_exprs,
    )
    key_counts = aggregate(decisions, ["month", "customer_id"], n="count(*)")
    duplicate_counts = aggregate(
        key_counts, ["month"], duplicate_keys="count_if(n > 1)"
    )
    feature_stats = aggregate(
        features,
        ["add_months(vintage, 1) AS month"],
        feature_rows="count(*)",
        zero_exposures="count_if(exposure = 0)",
    )
    joined = decision_stats.join(duplicate_counts, "month", "left").join(
        feature_stats, "month", "left"
    )
    return joined.selectExpr(
        "month",
        "n_rows",
        "n_groups",
        "duplicate_keys",
        "coalesce(feature_rows, 0) AS feature_rows",
        "coalesce(zero_exposures, 0) AS zero_exposures",
        "null_scores",
        "null_tax_ids",
        *band_count_exprs,
    )


def check_last_load(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Report, per month, what the last load wrote and the latest run date of both audited tables.

    The last load consists of the decisions with the table's maximum ``updated_at``.
    """
    last_load_time = aggregate(decisions, [], latest="max(updated_at)").scalar()
    completeness_cols = ("final_limit", "domestic_id", "market_scope")
    count_exprs = {
        "n_rows": "count(*)",
        "last_load_rows": "count_if(in_last_load)",
        "null_scores": "count_if(in_last_load AND adjusted_score IS NULL)",
        "null_tax_ids": "count_if(in_last_load AND tax_id IS NULL)",
        **{f"with_{name}": f"count({name})" for name in completeness_cols},
    }
    flagged = decisions.withColumn("in_last_load", col("updated_at") == last_load_time)
    decision_stats = aggregate(
        flagged, ["month"], **count_exprs, decisions_updated="max(run_date)"
    )
    label_stats = aggregate(
        labels, ["month"], label_rows="count(*)", labels_updated="max(run_date)"
    )
    return decision_stats.join(label_stats, "month", "full").selectExpr(
        "month",
        *(f"coalesce({name}, 0) AS {name}" for name in (*count_exprs, "label_rows")),
        "decisions_updated",
        "labels_updated",
    )


def feed_reach(decisions: DataFrame, cross_market: DataFrame) -> DataFrame:
    """Return a one-row summary of the decisions, customers and months matched by the feed."""
    feed_keys = cross_market.selectExpr("customer_id", "reference_month AS month")
    return aggregate(
        decisions.join(feed_keys.distinct(), ["customer_id", "month"], "left_semi"),
        [],
        decisions="count(*)",
        customers="count(DISTINCT customer_id)",
        first_month="min(month)",
        last_month="max(month)",
    )


def check_integration(decisions: DataFrame, cross_market: DataFrame) -> DataFrame:
    """Report monthly coverage and consistency checks for the cross-market overlay and the cap."""
    count_exprs = {
        "n_rows": "count(*)",
        "overlaid_rows": f"count_if({IS_OVERLAID})",
        "shared_rows": "count(market_scope)",
        "shared_without_limit": "count_if(market_scope IS NOT NULL AND domestic_limit IS NULL)",
        "scope_mismatches": "count_if(isnull(market_scope) != isnull(domestic_id))",
        "null_scores": "count_if(integrated_score IS NULL)",
        "scores_out_of_range": "count_if(integrated_score < 0 OR integrated_score > 1)",
        "no_final_limit": "count_if(final_limit IS NULL)",
        "capped_rows": f"count_if({IS_CAPPED})",
    }
    feed_key_counts = aggregate(
        cross_market, ["customer_id", "reference_month AS month"], copies="count(*)"
    )
    group_stats = aggregate(
        decisions.join(feed_key_counts, ["customer_id", "month"], "left"),
        ["month", "group_id"],
        **count_exprs,
        matched="sum(coalesce(copies, 0))",
    )
    monthly_stats = aggregate(
        group_stats,
        ["month"],
        **{name: f"sum({name})" for name in (*count_exprs, "matched")},
        overlaid_groups="count_if(overlaid_rows > 0)",
        inherited_rows="sum(IF(overlaid_rows > 0, n_rows - overlaid_rows, 0))",
    )
    monthly_feed_counts = aggregate(
        cross_market, ["reference_month AS month"], sent="count(*)"
    )
    n_rows_col, overlaid_rows_col, *check_cols = count_exprs
    return monthly_stats.join(monthly_feed_counts, "month", "left").selectExpr(
        "month",
        n_rows_col,
        overlaid_rows_col,
        "overlaid_groups",
        "inherited_rows",
        *check_cols,
        "coalesce(sent, 0) AS feed_rows",
        "coalesce(sent, 0) - matched AS unmatched_feed_rows",
    )


def compute_label_coverage(
    labels: DataFrame, horizons: Sequence[int] = (1, 6)
) -> DataFrame:
    """Count bad, good and unlabelled customers per month at each horizon.

    Also reports the mean overdue ratio and total billed amount at the one-month horizon.
    """
    outcome_conditions = {"bads": "= 1", "goods": "= 0", "unlabelled": "IS NULL"}
    return aggregate(
        labels,
        ["month"],
        n_rows="count(*)",
        **{
            f"{outcome}_{horizon}m": f"count_if(bad_{horizon}m {condition})"
            for horizon in horizons
            for outcome, condition in outcome_conditions.items()
        },
        avg_ratio_1m=exact_mean("overdue_ratio_1m", 4),
        total_billed_1m=exact_sum("billed_1m", 2),
    )


def _check_customer_table_health(
    df: DataFrame, table_name: str, keys: Sequence[str], month_col: str
) -> DataFrame:
    """Check table health using key bitmaps, grouping by key only in months with duplicates."""
    count_exprs = {"n_rows": "sum(n_rows)", "n_keys": "sum(n_keys)"}
    # Safe to collect: one row per calendar month.
    monthly_counts = aggregate(
        build_key_bitmaps(df, keys, month_col), [month_col], **count_exprs
    ).collect()
    duplicate_months = [
        row[month_col] for row in monthly_counts if row.n_rows > row.n_keys
    ]
    candidates = df.filter(
        f"coalesce({is_in(month_col, duplicate_months)}, {literal(None in duplicate_months)})"
    )
    duplicate_count = aggregate(
        aggregate(candidates, keys, n="count(*)"), [], repeated="count_if(n > 1)"
    )
    schema = {
        "month": dict(df.dtypes)[month_col],
        **dict.fromkeys(count_exprs, "bigint"),
    }
    totals = aggregate(
        create_literal_df(df.sparkSession, monthly_counts, schema),
        [],
        table_name=literal(table_name),
        n_rows="coalesce(sum(n_rows), 0)",
        first_month="min(month)",
        last_month="max(month)",
        months="count(month)",
    )
    return totals.withColumns(
        {
            "customers": count_customers(df).scalar(),
            "duplicate_keys": duplicate_count.scalar(),
        }
    )
