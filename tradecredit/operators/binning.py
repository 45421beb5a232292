"""Fit bins for many variables at once and assign rows to them.

Variables are first melted to long format so that a single pass handles all of them. Intervals are
right-closed: ``(lower_edge, upper_edge]``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import isnan

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import NumericType

from tradecredit.functions.numeric import interpolate
from tradecredit.functions.sql import (
    aggregate,
    array_of,
    case_when,
    with_columns,
    literal,
    create_literal_df,
)
from tradecredit.operators.quantiles import (
    Probability,
    count_values,
    compute_quantiles_from_counts,
)

MISSING, OUT_OF_RANGE = -1, 0


@dataclass(frozen=True)
class Bins:
    """Reusable bin definitions.

    ``table`` has one row per ``variable`` with its ascending ``edges``, including both outer edges.
    A variable without edges gets one bin per value.
    """

    table: DataFrame
    most_edges: int
    include_lowest: bool = True


def melt(df: DataFrame, variables: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``variables`` to long format, with numbers in ``value`` and other types in ``category``."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    stack_args = ", ".join(
        (
            f"{literal(name)}, string(NULL), nanvl(double({name}), NULL)"
            if name in numeric_cols
            else f"{literal(name)}, string({name}), double(NULL)"
        )
        for name in variables
    )
    return df.selectExpr(
        *id_cols,
        f"stack({len(variables)}, {stack_args}) AS (variable, category, value)",
    )


def fit_quantile_bins(
    melted_df: DataFrame,
    probabilities: Sequence[Probability],
    max_discrete_values: int = 1,
) -> Bins:
    """Fit bins with edges at the distinct exact quantiles.

    A variable with at most ``max_discrete_values`` distinct values gets no edges; its values are
    listed in ``few_values``.
    """
    counts = count_values(melted_df, ["variable"], "value")
    quantiles = compute_quantiles_from_counts(
        counts, ["variable"], sorted(probabilities), max_discrete_values
    )
    edges = f"IF(n_distinct > {max_discrete_values}, array_distinct(quantiles), NULL)"
    edges_df = quantiles.selectExpr("variable", f"{edges} AS edges", "few_values")
    return Bins(edges_df, len(probabilities))


def fit_equal_width_bins(melted_df: DataFrame, n_bins: int) -> Bins:
    """Fit ``n_bins`` equal-width bins between each variable's minimum and maximum."""
    ranges = aggregate(
        melted_df.filter("value IS NOT NULL"),
        ["variable"],
        low="min(value)",
        high="max(value)",
    )
    edge = interpolate("low", "high", "step", str(n_bins))
    edges = f"transform(sequence(0, {n_bins}), step -> {edge})"
    return Bins(ranges.selectExpr("variable", f"{edges} AS edges"), n_bins + 1)


def bins_from_edges(spark: SparkSession, edges: Mapping[str, Sequence[float]]) -> Bins:
    """Build bins from explicit edges. Values on the lowest edge or outside the edges are out of range."""
    for variable, var_edges in edges.items():
        if len(var_edges) < 2 or any(low >= high for low, high in pairwise(var_edges)):
            raise ValueError(
                f"the edges of {variable} must be two or more ascending numbers"
            )
    rows = [
        (variable, [float(edge) for edge in var_edges])
        for variable, var_edges in edges.items()
    ]
    edges_df = create_literal_df(
        spark, rows, {"variable": "string", "edges": "array<double>"}
    )
    return Bins(
        edges_df, max(map(len, edges.values()), default=1), include_lowest=False
    )


def open_ended_edges(inner_edges: str) -> str:
    """Return SQL that pads the edges with -inf and inf, so values outside the fitted range get a bin."""
    return f"concat(array(double('-inf')), {inner_edges}, array(double('inf')))"


def finite_or_null(edge: str) -> str:
    return f"IF(abs({edge}) = double('inf'), NULL, {edge})"


def count_edges_below(
    df: DataFrame, edges: str, value: str, max_edges: int, or_equal: bool = False
) -> DataFrame:
    """Add ``edges_below`` by binary search of the sorted ``edges``, using one projection per step."""
    comparison = "<=" if or_equal else "<"
    df = with_columns(df, edges_below="0")
    for bit in reversed(range(max_edges.bit_length())):
        candidate = f"edges_below + {2**bit}"
        is_edge_below = f"get({edges}, {candidate} - 1) {comparison} {value}"
        df = with_columns(
            df, edges_below=f"IF({is_edge_below}, {candidate}, edges_below)"
        )
    return df


def melt_and_count(
    df: DataFrame, variables: Sequence[str], bins: Bins, group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot like ``melt``, then count the rows per ``group_cols``, variable and bin as ``n_rows``.

    Each output row uses its bin's upper edge as its value, so ``assign_bins`` puts it in the same
    bin as the rows it represents. Variables are keyed by index rather than by name until after the
    aggregation.
    """
    # Safe to collect: one row per variable.
    edges = dict(bins.table.select("variable", "edges").collect())
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    value_exprs = (
        (
            _round_up_to_edge(f"nanvl(double({name}), NULL)", edges.get(name) or [])
            if name in numeric_cols
            else "double(NULL)"
        )
        for name in variables
    )
    category_cases = {
        f"_number = {index}": f"string({name})"
        for index, name in enumerate(variables)
        if name not in numeric_cols
    }
    exploded_df = df.selectExpr(
        "*", f"posexplode({array_of(value_exprs)}) AS (_number, _value)"
    )
    keys = [
        *group_cols,
        "_number",
        f"{case_when(category_cases, 'string(NULL)')} AS category",
        "_value AS value",
    ]
    counts = aggregate(exploded_df, keys, n_rows="count(*)")
    return with_columns(
        counts, variable=f"{array_of(map(literal, variables))}[_number]"
    ).drop("_number")


def assign_bins(melted_df: DataFrame, bins: Bins) -> DataFrame:
    """Add each melted value's ``lower_edge``, ``upper_edge`` and ``position``.

    ``position`` is the 1-based interval index, ``MISSING`` or ``OUT_OF_RANGE``. It is null for a
    single-value bin, where both edges equal that value.
    """
    # Safe to broadcast: one row per variable.
    joined_df = melted_df.join(
        broadcast(bins.table.select("variable", "edges")), "variable", "left"
    )
    position = case_when(
        {
            "value IS NULL AND category IS NULL": str(MISSING),
            "value IS NULL OR edges IS NULL": "NULL",
            f"{bins.include_lowest} AND value = edges[0]": "1",
            "edges_below IN (0, size(edges))": str(OUT_OF_RANGE),
        },
        "edges_below",
    )
    binned_df = with_columns(
        count_edges_below(joined_df, "edges", "value", bins.most_edges),
        position=position,
    )
    return with_columns(
        binned_df,
        lower_edge=case_when(
            {"position IS NULL": "value", "position > 0": "edges[position - 1]"}
        ),
        upper_edge=case_when(
            {"position IS NULL": "value", "position > 0": "edges[position]"}
        ),
    ).drop("edges", "edges_below")


def _round_up_to_edge(value: str, edges: Sequence[float | None]) -> str:
    """Return SQL for the upper edge of the interval containing ``value``, or ``value`` if there is none."""
    valid_edges = sorted(edge for edge in edges if edge is not None and not isnan(edge))
    bounds = [f"double('{edge!r}')" for edge in valid_edges]
    branches = {f"{value} <= {bound}": value for bound in bounds[:1]}
    for bound in bounds[1:]:
        branches.setdefault(f"{value} <= {bound}", bound)
    return case_when(branches, value)
