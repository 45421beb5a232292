"""Product categories: trailing sales, the resulting credit ceilings and top category per customer."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.months import (
    month_index,
    month_of,
    month_start,
    month_table,
    month_from_index,
)
from tradecredit.functions.numeric import cents_to_dollars, to_decimal, ratio, rounded
from tradecredit.functions.sql import (
    aggregate,
    all_of,
    case_when,
    with_columns,
    literal,
    is_in,
    union_all,
)
from tradecredit.functions.text import is_third_party
from tradecredit.operators.customers import with_group_id
from tradecredit.operators.fx import convert_at_quote
from tradecredit.operators.skew import (
    HeavyKeys,
    repartition_for_compute,
    with_group_totals,
)
from tradecredit.policy import Policy


@dataclass(frozen=True)
class TrailingWindows:
    """Windows of the ``length`` months preceding each month from ``first`` through ``last``."""

    length: int
    first: date
    last: date

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(
                f"a trailing span needs at least one month, not {self.length}"
            )

    def select(self, orders: DataFrame) -> DataFrame:
        """Filter to orders opened in any window. The predicate is pushed down to the scan."""
        start = literal(month_start(self.first, -self.length))
        end = literal(month_start(self.last))
        return orders.filter(f"opened_date >= {start} AND opened_date < {end}")

    def aggregate(
        self, rows: DataFrame, keys: Sequence[str], /, **measures: str
    ) -> DataFrame:
        """Aggregate by ``month`` and keys the rows whose ``order_month`` is in that month's window."""
        with_ranges = self._with_reach(rows)
        exploded = with_columns(
            with_ranges,
            month_no="explode(IF(_start <= _end, sequence(_start, _end), NULL))",
        )
        totals = aggregate(exploded, ["month_no", *keys], **measures)
        return totals.selectExpr(
            f"{month_from_index('month_no')} AS month", *keys, *measures
        )

    def sum_cents(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum ``cents`` like ``aggregate``, but without duplicating each row for every window.

        Each row is added to a running total at its first window and subtracted after its last.
        """
        deltas_expr = "stack(2, _start, 1, _end + 1, -1) AS (_since, _sign)"
        deltas = (
            self._with_reach(rows)
            .filter("_start <= _end")
            .selectExpr(*keys, "cents", deltas_expr)
        )
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY _since"
        running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        intervals = with_columns(
            deltas,
            _rows=f"sum(_sign) {running_window}",
            _priced=f"sum(IF(cents IS NULL, 0, _sign)) {running_window}",
            _cents=f"sum(_sign * cents) {running_window}",
            _until=f"lead(_since) OVER ({window_spec}) - 1",
        ).filter("_rows > 0 AND _since <= _until")
        return with_columns(
            intervals, month_no="explode(sequence(_since, _until))"
        ).selectExpr(
            f"{month_from_index('month_no')} AS month",
            *keys,
            "IF(_priced > 0, _cents, NULL) AS cents",
        )

    def count_distinct(
        self, rows: DataFrame, keys: Sequence[str], column: str
    ) -> DataFrame:
        """Count the distinct non-null values in each window as ``n``, per ``month`` and keys.

        Values with the same set of order months fall in the same windows, so they are
        pre-aggregated and only the few distinct month sets are exploded.
        """
        order_months_expr = f"sort_array(collect_set({month_index('order_month')}))"
        months_by_value = aggregate(
            rows.filter(f"{column} IS NOT NULL"),
            [*keys, column],
            seen=order_months_expr,
        )
        month_sets = aggregate(months_by_value, [*keys, "seen"], n="count(*)")
        window_months_expr = (
            f"flatten(transform(seen, m -> sequence(m + 1, m + {self.length})))"
        )
        exploded = with_columns(
            month_sets, month_no=f"explode(array_distinct({window_months_expr}))"
        )
        counts = aggregate(
            exploded, [f"{month_from_index('month_no')} AS month", *keys], n="sum(n)"
        )
        first = literal(month_start(self.first))
        last = literal(self.last)
        return counts.filter(f"month BETWEEN {first} AND {last}")

    def volumes(
        self, orders: DataFrame, keys: Sequence[str], totals: DataFrame
    ) -> DataFrame:
        """Add distinct order and customer counts to ``totals`` (one row per month and keys)."""
        count_columns = {"order_count": "order_id", "customer_count": "customer_id"}
        counts = (
            self.count_distinct(self.select(orders), keys, column).withColumnRenamed(
                "n", name
            )
            for name, column in count_columns.items()
        )
        return aggregate(
            union_all([totals, *counts]),
            ["month", *keys],
            **{name: f"coalesce(max({name}), 0)" for name in count_columns},
            **{name: f"max({name})" for name in totals.drop("month", *keys).columns},
        )

    def bounds(self, spark: SparkSession) -> DataFrame:
        """Return each window's date range and whether it covers exactly the preceding whole months.

        The ranges come from running a wider calendar through the filter and aggregation that
        are applied to orders.
        """
        start = month_start(self.first, -self.length - 2)
        end = month_start(self.last, 2)
        days = month_table(spark, start, end).selectExpr(
            "month AS order_month",
            "explode(sequence(month, last_day(month))) AS opened_date",
        )
        actual_bounds = self.aggregate(
            self.select(days),
            [],
            first_day="min(opened_date)",
            last_day="max(opened_date)",
        )
        bounds_checks = [
            f"first_day <=> add_months(month, -{self.length})",
            "last_day <=> date_sub(month, 1)",
        ]
        return (
            month_table(spark, self.first, self.last)
            .join(actual_bounds, "month", "left")
            .selectExpr(
                "month",
                f"{self.length} AS span_months",
                "first_day",
                "last_day",
                "datediff(last_day, first_day) + 1 AS n_days",
                f"{all_of(bounds_checks)} AS bounds_ok",
            )
        )

    def _with_reach(self, rows: DataFrame) -> DataFrame:
        """Add the indexes of the first and last month whose window contains each row."""
        order_month_index = month_index("order_month")
        return with_columns(
            rows,
            _start=f"greatest({order_month_index} + 1, {month_index(literal(self.first))})",
            _end=f"least({order_month_index} + {self.length}, {month_index(literal(self.last))})",
        )


def categorize_orders(
    sales_orders: DataFrame, quotes: DataFrame, policy: Policy
) -> DataFrame:
    """Return raw invoiced third-party order rows with ``category``, in USD at the invoice date.

    An order type that the policy does not map gets its own prefixed category, so that it shows
    up in reports instead of being dropped. Also supports streaming DataFrames.
    """
    rules = policy.categories
    sale_conditions = [
        "order_id IS NOT NULL AND opened_date IS NOT NULL AND invoice_date IS NOT NULL",
        "amount > 0",
        is_third_party("customer_name", policy.ledger.intercompany_prefixes),
    ]
    category = case_when(
        {
            is_in("order_type", types): literal(name)
            for name, types in rules.order_types.items()
        },
        f"concat({literal(rules.unmapped_prefix)}, order_type)",
    )
    orders = with_columns(
        sales_orders.filter(all_of(sale_conditions)),
        category=category,
        order_month=month_of("opened_date"),
    )
    return convert_at_quote(orders, quotes, "invoice_date", policy)


def with_ceiling(volumes: DataFrame, policy: Policy) -> DataFrame:
    """Replace a category's ``total_cents`` with ``total_usd``, ``limit_rate`` and ``ceiling_usd``."""
    rules = policy.categories
    category_rates = {
        f"category = {literal(name)}": literal(rate)
        for name, rate in rules.rates.items()
    }
    rate = f"CAST({case_when(category_rates, literal(rules.default_rate))} AS DECIMAL(9, 6))"
    return with_columns(
        volumes,
        total_usd=cents_to_dollars("total_cents"),
        limit_rate=f"double({rate})",
        ceiling_usd=rounded(f"{to_decimal('total_cents')} * 0.01 * {rate}", 2),
    ).drop("total_cents")


def category_limits(
    orders: DataFrame, first: date, last: date, policy: Policy
) -> DataFrame:
    """Compute trailing sales and the resulting ceiling per month and category."""
    windows = TrailingWindows(policy.categories.ceiling_months, first, last)
    monthly = aggregate(
        windows.select(orders), ["category", "order_month"], cents="sum(usd_cents)"
    )
    totals = windows.aggregate(monthly, ["category"], total_cents="sum(cents)")
    volumes = windows.volumes(orders, ["category"], totals)
    volumes = with_columns(
        volumes, month_cents="sum(total_cents) OVER (PARTITION BY month)"
    )
    shares = with_columns(
        volumes, share_of_total=ratio("total_cents", "month_cents", 4)
    )
    return with_ceiling(shares, policy).selectExpr(
        "month",
        "category",
        "order_count",
        "customer_count",
        "total_usd",
        "share_of_total",
        "limit_rate",
        "ceiling_usd",
    )


def top_categories(
    orders: DataFrame, owners: DataFrame, first: date, last: date, policy: Policy
) -> DataFrame:
    """Return each customer's group and top category by trailing sales, per month."""
    windows = TrailingWindows(policy.categories.top_category_months, first, last)
    monthly = aggregate(
        windows.select(orders).filter("customer_id IS NOT NULL"),
        ["customer_id", "category", "order_month"],
        cents="sum(usd_cents)",
    )
    # Repartition the monthly sums by customer before exploding them, so later steps need no shuffle.
    by_customer = repartition_for_compute(monthly, "customer_id")
    trailing_sales = windows.sum_cents(by_customer, ["customer_id", "category"])
    rank_window = (
        "PARTITION BY customer_id, month ORDER BY cents DESC, category NULLS LAST"
    )
    top_ranked = with_columns(
        trailing_sales, place=f"row_number() OVER ({rank_window})"
    ).filter("place = 1")
    return with_group_id(top_ranked, owners).selectExpr(
        "month",
        "customer_id",
        "category AS top_category",
        f"{cents_to_dollars('cents')} AS amount_usd",
        "group_id",
    )


def with_own_ceiling(customer_categories: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``own_ceiling``: that month's ceiling for the customer's top category, if any."""
    ceilings = limits.selectExpr(
        "month", "category AS top_category", "ceiling_usd AS own_ceiling"
    )
    return customer_categories.join(ceilings, ["month", "top_category"], "left")


def compute_group_ceilings(
    customer_categories: DataFrame, limits: DataFrame, heavy_groups: HeavyKeys = None
) -> DataFrame:
    """Assign each customer with a top category the highest ceiling among its group's members.

    A member without a top category gets no row, so its group's ceiling does not apply to it.
    """
    member_ceilings = with_own_ceiling(customer_categories, limits).select(
        "month", "customer_id", "group_id", "top_category", "own_ceiling"
    )
    return with_group_totals(
        member_ceilings,
        ["group_id", "month"],
        heavy_groups,
        group_ceiling="max(own_ceiling)",
    )


def span_volume(
    orders: DataFrame, first: date, last: date, policy: Policy
) -> DataFrame:
    """Return volumes and data quality counts for each month's ceiling window, even if empty."""
    windows = TrailingWindows(policy.categories.ceiling_months, first, last)
    quality_checks = {
        "unmapped_rows": _is_unmapped(policy),
        "untyped_rows": "category IS NULL",
        "fx_missing_rows": "fx_missing",
    }
    monthly = aggregate(
        windows.select(orders),
        ["category", "order_month"],
        cents="sum(usd_cents)",
        **{
            name: f"count_if({condition})" for name, condition in quality_checks.items()
        },
    )
    totals = windows.aggregate(
        monthly,
        [],
        category_count="count(DISTINCT category)",
        total_usd=cents_to_dollars("sum(cents)"),
        **{name: f"sum({name})" for name in quality_checks},
    )
    volumes = windows.volumes(orders, [], totals)
    return (
        windows.bounds(orders.sparkSession)
        .join(volumes, "month", "left")
        .selectExpr(
            "month",
            "first_day",
            "last_day",
            "n_days",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in volumes.drop("month").columns
            ),
        )
    )


def validate_windows(
    windows: TrailingWindows, orders: DataFrame, stored: DataFrame, key_expr: str
) -> DataFrame:
    """Return each month's window bounds, order statistics, and expected and stored row counts.

    ``stored`` should have one row per distinct non-null value of ``key_expr`` in the window.
    """
    monthly_by_key = aggregate(
        windows.select(orders),
        [f"{key_expr} AS subject", "order_month"],
        n="count(*)",
        earliest="min(opened_date)",
        latest="max(opened_date)",
    )
    monthly_stats = aggregate(
        monthly_by_key,
        ["order_month"],
        n="sum(n)",
        earliest="min(earliest)",
        latest="max(latest)",
    )
    window_stats = windows.aggregate(
        monthly_stats,
        [],
        order_rows="sum(n)",
        first_opened="min(earliest)",
        last_opened="max(latest)",
    )
    bounds = windows.bounds(orders.sparkSession)
    return (
        bounds.join(window_stats, "month", "left")
        .join(windows.count_distinct(monthly_by_key, [], "subject"), "month", "left")
        .join(aggregate(stored, ["month"], stored_rows="count(*)"), "month", "left")
        .selectExpr(
            *bounds.columns,
            "coalesce(order_rows, 0) AS order_rows",
            "first_opened",
            "last_opened",
            "coalesce(n, 0) AS expected_rows",
            "coalesce(stored_rows, 0) AS stored_rows",
        )
    )


def find_unmapped_types(orders: DataFrame, policy: Policy) -> DataFrame:
    """Return the order types that map to no category, most frequent first."""
    counts = aggregate(
        orders.filter(_is_unmapped(policy)),
        ["order_type"],
        n_rows="count(*)",
        total_usd=cents_to_dollars("sum(usd_cents)"),
    )
    return counts.orderBy(["n_rows", "order_type"], ascending=[False, True])


def _is_unmapped(policy: Policy) -> str:
    return f"startswith(category, {literal(policy.categories.unmapped_prefix)})"
