"""Default risk analysis of binned variables: weight of evidence, information value and history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradecredit.functions.grades import predictive_strength
from tradecredit.functions.numeric import to_decimal_term, percent
from tradecredit.functions.sql import aggregate, case_when, with_columns
from tradecredit.operators.binning import MISSING, OUT_OF_RANGE, finite_or_null
from tradecredit.operators.drift import (
    PSI_EPSILON,
    compare_to_earliest,
    count_outcomes,
    psi_term,
)
from tradecredit.operators.skew import with_running_totals, with_group_totals

BIN_DEFINITION_COLUMNS = (
    "variable",
    "bin_no",
    "category",
    "lower_edge",
    "upper_edge",
    "is_missing",
    "n_rows",
)
CONTINGENCY_COLUMNS = (
    "variable",
    "bin_no",
    "goods",
    "bads",
    "pct_good_row",
    "pct_bad_row",
    "pct_pop",
    "good_share",
    "bad_share",
    "woe",
    "iv_part",
    "iv_total",
    "good_bad_ratio",
)

# Bin identifier and sort key within a variable: ascending, then out of range, then missing.
_BIN_STRUCT = f"""struct(
    position <=> {MISSING} AS is_missing, position <=> {OUT_OF_RANGE} AS is_out_of_range,
    position, category, lower_edge, upper_edge)"""


def count_bins(binned: DataFrame, label_col: str) -> DataFrame:
    """Compute bin counts with each ``month`` as a period. All other tables here derive from them."""
    keys = [
        "variable",
        "month AS period",
        "position",
        "category",
        "lower_edge",
        "upper_edge",
    ]
    return count_outcomes(binned, keys, label_col).selectExpr(
        "variable",
        "period",
        "month",
        f"{_BIN_STRUCT} AS bin",
        "n_rows",
        "labelled",
        "bads",
    )


def number_bins(counts: DataFrame) -> DataFrame:
    """Return one row per variable and non-empty bin, numbered from 1 and with a readable label."""
    bins = aggregate(
        counts,
        ["variable", "bin"],
        n_rows="sum(n_rows)",
        goods="sum(labelled - bads)",
        bads="sum(bads)",
    )
    numbered = with_running_totals(
        bins, ["variable"], ["bin"], bins="1", goods="goods", bads="bads"
    )
    bin_label = case_when(
        {
            "bin.is_missing": "'Missing'",
            "bin.is_out_of_range": "'Out of range'",
            "bin.position IS NULL": "coalesce(bin.category, string(bin.lower_edge))",
        },
        "format_string('%.4f to %.4f', bin.lower_edge, bin.upper_edge)",
    )
    return with_columns(
        numbered,
        bin_no="int(running_bins)",
        bin_label=bin_label,
        position="bin.position",
        category="bin.category",
        lower_edge=finite_or_null("bin.lower_edge"),
        upper_edge=finite_or_null("bin.upper_edge"),
        is_missing="bin.is_missing",
        bad_rate=percent("bads", "goods + bads"),
    ).drop("running_bins", "running_goods", "running_bads", "total_bins")


def compute_weight_of_evidence(bins: DataFrame) -> DataFrame:
    """Add both contingency tables, ``woe`` and information value to numbered bins.

    If the sample has only one class, the class shares, WoE and information value are all 0.
    """
    has_both_classes = "total_goods > 0 AND total_bads > 0"
    shares = with_columns(
        bins,
        pct_good_row=percent("goods", "goods + bads"),
        pct_bad_row=percent("bads", "goods + bads"),
        pct_pop=percent("goods + bads", "total_goods + total_bads"),
        good_share=f"IF({has_both_classes}, goods / total_goods, 0)",
        bad_share=f"IF({has_both_classes}, bads / total_bads, 0)",
        good_bad_ratio="goods / greatest(bads, 1)",
    )
    smoothed_good, smoothed_bad = (
        f"IF({name} = 0, {PSI_EPSILON}, {name})" for name in ("good_share", "bad_share")
    )
    woe = f"ln({smoothed_good} / {smoothed_bad})"
    with_woe = with_columns(
        shares, woe=woe, iv_part=f"(good_share - bad_share) * {woe}"
    )
    with_iv = with_group_totals(
        with_woe, ["variable"], iv_total=f"sum({to_decimal_term('iv_part')})"
    )
    return with_columns(with_iv, iv_total="double(iv_total)")


def rank_by_information_value(woe_table: DataFrame) -> DataFrame:
    """Return each variable's information value, strength grade and least-squares fit of its WoE."""
    is_constant_woe = "count(*) > 1 AND min(woe) = max(woe)"
    return aggregate(
        woe_table,
        ["variable"],
        bins="count(*)",
        iv="max(iv_total)",
        strength=predictive_strength("max(iv_total)"),
        slope=f"IF({is_constant_woe}, 0, regr_slope(woe, bin_no - 1))",
        intercept="regr_intercept(woe, bin_no - 1)",
        r_squared=f"IF({is_constant_woe}, 0, regr_r2(woe, bin_no - 1))",
    )


def bin_history(counts: DataFrame, bins: DataFrame) -> DataFrame:
    """Return the population and bad rate per bin and month, including months where a bin is empty."""
    # Small enough to broadcast: one row per variable, with an array of calendar months.
    months = broadcast(aggregate(counts, ["variable"], months="collect_set(month)"))
    bin_months = bins.join(months, "variable").selectExpr(
        "variable", "bin", "bin_no", "explode(months) AS month"
    )
    return bin_months.join(counts, ["variable", "bin", "month"], "left").selectExpr(
        "variable",
        "bin_no",
        "month",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(bads, 0) AS bads",
        f"{percent('bads', 'labelled')} AS bad_rate",
    )


def psi_history(counts: DataFrame) -> DataFrame:
    """Compute each month's PSI against the variable's earliest month, excluding missing values."""
    compared = compare_to_earliest(counts.filter("NOT bin.is_missing")).filter(
        "n_periods > 1"
    )
    psi = f"double(sum({psi_term(smooth_all=False)}))"
    return aggregate(compared, ["variable", "month"], psi=psi)
