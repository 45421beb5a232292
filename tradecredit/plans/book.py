"""The end-to-end credit pipeline for one extract, computed without any stored tables."""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from tradecredit.functions.sql import union_all
from tradecredit.operators import (
    aging,
    categories,
    changes,
    customers,
    fx,
    ledger,
    limits,
    markets,
    orders,
    scoring,
    severity,
)
from tradecredit.operators.labels import LABEL_COLUMNS
from tradecredit.operators.skew import HeavyKeys, skew_semi_join, heavy_keys
from tradecredit.plans.stage import stage
from tradecredit.policy import Policy
from tradecredit.runtime import run_concurrently, set_codegen_method_limit, materialize
from tradecredit.sources.extract import Extract
from tradecredit.sources.schemas import ORDER_TABLES


def _stage_per_order(build: Callable[["CreditBook"], DataFrame]) -> stage:
    """Define a stage that is built per extract part and unioned. Orders must be independent."""

    @wraps(build)
    def build_and_union(book: "CreditBook") -> DataFrame:
        return union_all(map(build, book.parts or [book]))

    return stage(build_and_union)


class CreditBook:
    """Expose every pipeline stage, from raw orders to final limits, as a lazily built DataFrame.

    Stages with multiple consumers are materialized once in shared scratch storage. Reuse an
    instance to run several queries on the same extract; each computes only the stages it needs.
    Scores and decisions include the label columns listed in ``outcomes`` (all by default).
    """

    def __init__(
        self,
        extract: Extract,
        policy: Policy,
        outcomes: Collection[str] = LABEL_COLUMNS,
    ) -> None:
        set_codegen_method_limit(extract.spark)
        self.spark = extract.spark
        self.extract = extract
        self.policy = policy
        self.outcomes = [name for name in LABEL_COLUMNS if name in outcomes]
        # Cache populated by ``LedgerPass.of``, so each stored ledger is loaded once per book.
        self.ledger_passes = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        policy: Policy,
        outcomes: Collection[str] = LABEL_COLUMNS,
    ) -> "CreditBook":
        return cls(Extract(spark, folder), policy, outcomes)

    def as_known_on(self, run_date: date, feed_file: str | None = None) -> "CreditBook":
        """Return a point-in-time book containing only the rows loaded before ``run_date``.

        ``feed_file`` names the domestic market feed for that date, if it differs from the current
        one.
        """
        extract = self.extract.as_known_on(run_date)
        if feed_file:
            feed_df = extract.other_delivery("cross_market", feed_file)
            extract = extract.with_table("cross_market", feed_df)
        return CreditBook(extract, replace(self.policy, as_of=run_date), self.outcomes)

    def of_orders(self, order_ids: DataFrame) -> "CreditBook":
        """Return a book filtered to ``order_ids``, materializing the matching raw rows once.

        ``order_ids`` must be distinct and already stored or materialized.
        """

        def filter_table(table: str) -> DataFrame:
            return materialize(skew_semi_join(self.extract[table], order_ids))

        tables = run_concurrently(
            self.spark, *(partial(filter_table, table) for table in ORDER_TABLES)
        )
        return self._at_same_rates(
            self.extract.with_tables(dict(zip(ORDER_TABLES, tables)))
        )

    @stage
    def parts(self) -> list["CreditBook"]:
        """One book per part of a staged extract. Processing each separately preserves bucketing."""
        return [self._at_same_rates(part) for part in self.extract.order_parts()]

    @stage
    def quotes(self) -> DataFrame:
        return fx.clean_quotes(self.extract["fx_quotes"], self.policy)

    @stage
    def rates(self) -> DataFrame:
        return materialize(fx.build_daily_rates(self.quotes, self.policy))

    @stage
    def order_inputs(self) -> list[DataFrame]:
        """The raw order tables, listed once so orders and their hashes read the same files."""
        tables = ("sales_orders", "order_due_dates", "payment_methods")
        return [self.extract[table] for table in tables]

    @_stage_per_order
    def orders(self) -> DataFrame:
        return orders.get_latest_orders(*self.order_inputs, self.policy)

    @_stage_per_order
    def order_marks(self) -> DataFrame:
        return changes.order_marks(*self.order_inputs, self.policy)

    @stage
    def unbilled(self) -> DataFrame:
        return orders.get_unbilled_orders(
            self.extract["sales_orders"], self.rates, self.policy
        )

    @stage
    def receivables(self) -> DataFrame:
        return ledger.receivables(self.extract["installments"], self.policy)

    @stage
    def heavy_orders(self) -> HeavyKeys:
        return heavy_keys(self.receivables.filter("order_id IS NOT NULL"), "order_id")

    @_stage_per_order
    def ledger(self) -> DataFrame:
        orders_df, rates_df, skewed_keys = self._ledger_inputs()
        return ledger.build_usd_ledger(
            self.receivables, orders_df, rates_df, self.policy, skewed_keys
        )

    @_stage_per_order
    def ranked_ledger(self) -> DataFrame:
        """The ledger with ``pay_rank``, which requires a sort that scoring does not need."""
        orders_df, rates_df, skewed_keys = self._ledger_inputs()
        ranked_df = ledger.rank_payments(self.receivables, skewed_keys)
        return ledger.build_usd_ledger(
            ranked_df, orders_df, rates_df, self.policy, skewed_keys
        )

    @_stage_per_order
    def entries(self) -> DataFrame:
        """Rows for the stored ledger: all receivables, ranked, screened, in USD and hashed."""
        orders_df, _, skewed_keys = self._ledger_inputs()
        ranked_df = ledger.rank_payments(self.receivables, skewed_keys)
        return self._marked(
            ledger.screen_installments(ranked_df, orders_df, self.policy, skewed_keys)
        )

    @stage
    def installment_marks(self) -> DataFrame:
        """The change-detection hashes of ``entries``, computed without its sort and order join."""
        receivables_df = self.receivables.filter("order_id IS NOT NULL")
        return self._marked(receivables_df).select("order_id", "loaded_at", "mark")

    @stage
    def owners(self) -> DataFrame:
        """The direct owner of every party that has one."""
        return customers.resolve_direct_owners(self.extract["party_links"], self.policy)

    @stage
    def heavy_groups(self) -> HeavyKeys:
        return heavy_keys(self.owners, "parent_id")

    @stage
    def tax_ids(self) -> DataFrame:
        return customers.tax_ids(self.extract["parties"])

    @_stage_per_order
    def screened(self) -> DataFrame:
        """All receivables with their order's customer and a flag for inclusion in the ledger."""
        skewed_keys = self.heavy_orders
        return ledger.screen_installments(
            self.receivables, self.orders, self.policy, skewed_keys
        )

    @stage
    def channels(self) -> DataFrame:
        return customers.get_latest_channels(self.extract["sales_channels"])

    @stage
    def master(self) -> DataFrame:
        return materialize(customers.customer_master(self.screened, self.channels))

    @stage
    def identities(self) -> DataFrame:
        return customers.identities(self.master)

    @stage
    def activity(self) -> DataFrame:
        """The ledger aggregated by customer and month, in one scan for features and labels."""
        return materialize(
            aging.aggregate_monthly_activity(self.ledger, self.unbilled, self.policy)
        )

    @stage
    def history(self) -> DataFrame:
        """One row per customer and vintage: severity, exposure, payment term and later outcomes."""
        return severity.build_customer_history(self.activity, self.policy)

    @stage
    def labels(self) -> DataFrame:
        month_expr = "add_months(vintage, 1) AS month"
        return self.history.selectExpr("customer_id", month_expr, *LABEL_COLUMNS)

    @stage
    def observed(self) -> DataFrame:
        """Features and labels from ``history``, materialized once for the benchmark and scores."""
        return materialize(
            self.history.select(*severity.FEATURE_COLUMNS, *self.outcomes)
        )

    @stage
    def benchmark(self) -> DataFrame:
        return severity.portfolio_benchmark(self.observed, self.policy)

    @stage
    def scores(self) -> DataFrame:
        """One row per customer and month: features, benchmark, export score, band and labels."""
        benchmarked_df = scoring.with_benchmark(self.observed, self.benchmark)
        scored_df = scoring.with_customer_score(benchmarked_df, self.policy)
        return scoring.with_adjusted_score(scored_df, self.policy)

    @stage
    def integrated_scores(self) -> DataFrame:
        """``scores`` with the integrated score and band, which include domestic market data."""
        feed_df = markets.deduplicate_feed(self.extract["cross_market"])
        return markets.with_integrated_score(self.scores, feed_df)

    @stage
    def members(self) -> DataFrame:
        """``scores`` with each customer's group and its exposure in the local currency."""
        return scoring.with_limit_inputs(
            self.scores, self.owners, self.quotes, self.policy
        )

    @stage
    def sold(self) -> DataFrame:
        """Invoiced orders with their category and USD value."""
        return categories.categorize_orders(
            self.extract["sales_orders"], self.quotes, self.policy
        )

    @property
    def category_months(self) -> tuple[date, date]:
        return self.policy.categories.first_month, self.policy.month

    @stage
    def category_limits(self) -> DataFrame:
        """Limits per category, materialized so Spark knows their size and can broadcast them."""
        month_range = self.category_months
        return materialize(
            categories.category_limits(self.sold, *month_range, self.policy)
        )

    @stage
    def top_categories(self) -> DataFrame:
        return categories.top_categories(
            self.sold, self.owners, *self.category_months, self.policy
        )

    @stage
    def ceilings(self) -> DataFrame:
        """The top category, category ceiling and group ceiling for each customer and month."""
        top_categories_df = self.top_categories
        limits_df = self.category_limits
        return materialize(
            categories.compute_group_ceilings(
                top_categories_df, limits_df, self.heavy_groups
            )
        )

    @stage
    def export_decisions(self) -> DataFrame:
        return limits.export_decisions(self.members, self.policy, self.heavy_groups)

    @stage
    def overlaid_decisions(self) -> DataFrame:
        return self._overlaid(self.members)

    @stage
    def final_decisions(self) -> DataFrame:
        """``members`` with all limits: the full monitoring panel except for name and country."""
        members_df, ceilings_df = run_concurrently(
            self.spark, lambda: self.members, lambda: self.ceilings
        )
        overlaid_df = self._overlaid(limits.with_group_ceiling(members_df, ceilings_df))
        return limits.apply_ceilings(overlaid_df, self.quotes, self.policy)

    @stage
    def panel(self) -> DataFrame:
        decisions_df, identities_df = run_concurrently(
            self.spark, lambda: self.final_decisions, lambda: self.identities
        )
        return decisions_df.join(identities_df, "customer_id", "left")

    def _overlaid(self, members_df: DataFrame) -> DataFrame:
        """Compute export decisions and apply the domestic market overlay.

        All customer-level joins run first so that both group-level steps share one shuffle.
        """
        enriched_df = markets.with_feed(members_df, self.extract["cross_market"])
        decisions_df = limits.export_decisions(
            enriched_df, self.policy, self.heavy_groups
        )
        return markets.apply_feed(decisions_df, self.heavy_groups)

    def _marked(self, installments_df: DataFrame) -> DataFrame:
        usd_df = fx.convert_at_daily_rate(
            installments_df, self.rates, "billing_date", self.policy
        )
        return changes.with_installment_hash(usd_df)

    def _ledger_inputs(self) -> list:
        """Return the orders, exchange rates and skewed order keys.

        The last two each trigger a Spark job, so the stages are built concurrently.
        """
        stages = (lambda: self.orders, lambda: self.rates, lambda: self.heavy_orders)
        return run_concurrently(self.spark, *stages)

    def _at_same_rates(self, extract: Extract) -> "CreditBook":
        book = CreditBook(extract, self.policy, self.outcomes)
        book.rates = self.rates
        return book
