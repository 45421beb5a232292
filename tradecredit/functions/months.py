"""Calendar month helpers. A month is always represented by its first day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import literal


def month_start(day: date, shift: int = 0) -> date:
    """Return the first day of the month containing ``day``, offset by ``shift`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + shift, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the months from ``start`` to ``end`` inclusive, or an empty list if reversed."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [month_start(start, offset) for offset in range(num_months)]


def month_table(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return ``month_range`` as a DataFrame with a single ``month`` column."""
    offsets_df = spark.range(len(month_range(start, end)))
    return offsets_df.selectExpr(
        f"add_months({literal(month_start(start))}, int(id)) AS month"
    )


def month_of(day: str) -> str:
    return f"trunc({day}, 'month')"


def month_index(day: str) -> str:
    """Build a sequential month index expression, for month differences and range frames."""
    return f"(year({day}) * 12 + month({day}) - 1)"


def month_from_index(index: str) -> str:
    """Build an expression that converts a ``month_index`` back to the first day of its month."""
    return f"make_date(int({index} div 12), {index} % 12 + 1, 1)"


def rolling_month_total(agg_expr: str, start: int, end: int) -> str:
    """Build a window expression for a rolling integer sum or count per customer.

    The window covers ``start`` through ``end`` months after ``month_no``, and the result is 0 if
    it contains no values. Spark re-aggregates a sliding frame for every row, so this subtracts two
    running totals instead, making the cost independent of the window length.

    RANGE frames prevent missing months from widening the window. Each customer has at most one
    row per calendar month, so even the largest customer's partition stays small.
    """
    if start > end:
        raise ValueError(f"a span cannot run from month {start} through month {end}")

    def build_running_total(offset: int) -> str:
        upper_bound = f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"
        frame = f"ORDER BY month_no RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound}"
        return f"coalesce({agg_expr} OVER (PARTITION BY customer_id {frame}), 0)"

    return f"({build_running_total(end)} - {build_running_total(start - 1)})"
