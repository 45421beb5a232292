"""Streaming materialized views that apply the batch jobs' business rules to raw input streams.

Every view is built on per-key sums, counts or maxima, so results do not depend on arrival order or
micro-batch boundaries. No view uses a watermark, because rows that arrive years late must still be
counted. Except in ``live_receivables``, no in-stream join drops rows either: tables that grow with
the business are joined after the aggregation, and only for the keys that a batch has changed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradecredit.functions.numeric import cents_to_dollars
from tradecredit.functions.sql import aggregate, with_columns, is_in, union_all
from tradecredit.operators.categories import categorize_orders, with_ceiling
from tradecredit.operators.ledger import build_usd_ledger
from tradecredit.operators.limits import GROUP_MONTH_KEY
from tradecredit.operators.orders import deduplicate_orders
from tradecredit.operators.skew import find_top_heavy_keys, get_shuffle_partitions
from tradecredit.plans.book import CreditBook
from tradecredit.runtime import Scratch, create_scratch_folder
from tradecredit.sources.buckets import BucketedTable
from tradecredit.sources.warehouse import Warehouse
from tradecredit.streaming.matching import (
    MEASURES,
    CUSTOMER_MONTH_BOUNDS,
    build_measure_exprs,
    aggregate_invoice_states,
    get_unchanged_invoice_keys,
    get_candidate_months,
    compute_invoice_measures,
)
from tradecredit.streaming.sink import BatchTransform, LiveTable

_USD_AMOUNT_EXPRS = (
    f"{cents_to_dollars('billed_cents')} AS billed",
    f"{cents_to_dollars('overdue_cents')} AS overdue",
)


@dataclass(frozen=True)
class LiveView:
    """A streaming aggregation and the table it maintains.

    ``finish`` transforms the aggregation's changed rows into table rows. ``shown`` is a SQL
    predicate applied on read, which allows rows to be soft-deleted.
    """

    updates: DataFrame
    table: LiveTable
    finish: BatchTransform = lambda batch_df, _scratch: batch_df
    shown: str = "true"

    def start(self, interval: str) -> StreamingQuery:
        """Process new files at a trigger interval such as ``"1 minute"`` until stopped."""
        return self.table.follow(self.updates, self.finish, interval)

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the stored table."""
        self.table.follow(self.updates, self.finish).awaitTermination()
        if not self.table.exists():
            empty_df = self.table.spark.createDataFrame([], self.updates.schema)
            self.table.upsert(self.finish(empty_df, Scratch(self.table.spark)))
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self.table.read().filter(self.shown)


def live_orders(book: CreditBook, warehouse: Warehouse) -> LiveView:
    """Build a view of each order's current version. Late stale rows never overwrite it."""
    orders_df = deduplicate_orders(
        book.extract.stream("sales_orders"), book.policy
    ).selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "payment_method_id",
        "currency",
        "amount",
        "opened_date",
        "invoice_date",
        "loaded_at",
        "versions",
    )
    return LiveView(orders_df, _build_live_table(warehouse, "orders", "order_id"))


def live_invoices(book: CreditBook, warehouse: Warehouse) -> LiveView:
    """Build a view of each invoice's customer, billed and overdue amounts, and order match status."""

    def transform_batch(states_df: DataFrame, scratch: Scratch) -> DataFrame:
        invoices_df = _compute_batch_measures(scratch.materialize(states_df), book)
        dimension_columns = invoices_df.drop(*MEASURES).columns
        return invoices_df.selectExpr(
            *dimension_columns, "n_installments", *_USD_AMOUNT_EXPRS
        )

    return LiveView(
        _stream_invoice_states(book),
        _build_live_table(warehouse, "invoices", "order_id"),
        transform_batch,
    )


def live_receivables(book: CreditBook, warehouse: Warehouse) -> LiveView:
    """Build billed and overdue totals per customer and order month, streaming only receivables.

    Orders are snapshotted at startup and bucketed so that micro-batches do not shuffle them. State
    holds one row per customer and month. Use ``live_overdue`` if an installment can arrive before
    its order, or if orders can be corrected.
    """
    spark = book.spark
    policy = book.policy
    keys = ["customer_id", "order_month"]
    orders_table = BucketedTable(spark, create_scratch_folder(spark))
    orders_table.write(book.orders, get_shuffle_partitions(spark))
    installments_df = book.extract.stream("installments")
    heavy_keys = find_top_heavy_keys(book.receivables, "order_id")
    ledger_df = build_usd_ledger(
        installments_df, orders_table.light, book.rates, policy, heavy_keys
    )
    sum_exprs = {
        name: f"coalesce(sum({expr}), 0)"
        for name, expr in build_measure_exprs(policy).items()
    }
    totals_df = aggregate(
        ledger_df.filter("amount > 0 AND order_month IS NOT NULL"), keys, **sum_exprs
    )
    output_df = totals_df.selectExpr(
        *keys, "n_installments", "n_overdue", *_USD_AMOUNT_EXPRS
    )
    return LiveView(output_df, _build_live_table(warehouse, "receivables", *keys))


def live_overdue(book: CreditBook, warehouse: Warehouse) -> LiveView:
    """Build billed and overdue totals per customer and order month, streaming orders and receivables.

    A second table stores each invoice's contribution. When a correction moves an invoice to another
    customer or month, its old contribution is zeroed and both totals are recomputed. The streaming
    state identifies which invoices may have moved, and between which months, so only those are
    looked up. A batch reads only the months of that table that its own orders have referenced.
    """
    keys = ["customer_id", "order_month"]
    invoice_table = _build_live_table(
        warehouse, "overdue_per_invoice", "order_id", *keys, month="order_month"
    )
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in MEASURES}

    def transform_batch(states_df: DataFrame, scratch: Scratch) -> DataFrame:
        states_df = scratch.materialize(states_df)
        measures_df = _compute_batch_measures(states_df, book).filter(
            "n_installments > 0"
        )
        contribution_dfs = [
            measures_df.select(*invoice_table.keys, *MEASURES),
            get_unchanged_invoice_keys(states_df),
        ]
        if invoice_table.exists():
            contribution_dfs.append(
                invoice_table.read(among=get_candidate_months(states_df)).select(
                    *invoice_table.keys
                )
            )
        changes_df = scratch.materialize(
            aggregate(union_all(contribution_dfs), invoice_table.keys, **sum_exprs)
        )
        invoice_table.upsert(changes_df)
        totals_df = aggregate(
            invoice_table.read(among=changes_df.select(*keys).distinct()),
            keys,
            **sum_exprs,
        )
        return totals_df.selectExpr(
            *keys, "n_installments", "n_overdue", *_USD_AMOUNT_EXPRS
        )

    totals_table = _build_live_table(warehouse, "overdue_per_customer", *keys)
    updates_df = _stream_invoice_states(book, **CUSTOMER_MONTH_BOUNDS)
    return LiveView(
        updates_df, totals_table, transform_batch, shown="n_installments > 0"
    )


def live_ceilings(book: CreditBook, warehouse: Warehouse) -> LiveView:
    """Build each category's rolling volume and ceiling for every month an order contributes to."""
    month_offsets_expr = (
        f"explode(sequence(1, {book.policy.categories.ceiling_months}))"
    )
    volumes_df = aggregate(
        with_columns(_stream_categorized_orders(book), shift=month_offsets_expr),
        ["add_months(order_month, shift) AS month", "category"],
        order_rows="count(*)",
        total_cents="sum(usd_cents)",
    )
    ceilings_df = with_ceiling(volumes_df, book.policy).drop("limit_rate")
    return LiveView(
        ceilings_df, _build_live_table(warehouse, "ceilings", "month", "category")
    )


def build_limit_usage_view(
    book: CreditBook, warehouse: Warehouse, decisions_df: DataFrame
) -> LiveView:
    """Build a view comparing each group's monthly order total with its members' lowest final limit.

    ``decisions_df`` should be a persisted table. Order totals are stored per customer and month
    whether or not a decision exists, and a new view first recomputes usage from all of them using
    its own decisions. Restarting after a monthly close therefore backfills the orders that arrived
    before their month's decisions.
    """
    keys = ["customer_id", "month"]
    order_totals_table = _build_live_table(
        warehouse, "ordered_by_customer", *keys, month="month"
    )
    usage_table = _build_live_table(warehouse, "usage_by_group", *GROUP_MONTH_KEY)
    limits_df = decisions_df.select("customer_id", *GROUP_MONTH_KEY, "final_limit")

    def transform_batch(batch_df: DataFrame, scratch: Scratch) -> DataFrame:
        batch_df = scratch.materialize(batch_df)
        order_totals_table.upsert(batch_df)
        months = (row.month for row in batch_df.select("month").distinct().collect())
        month_limits_df = limits_df.filter(is_in("month", months))
        affected_groups_df = (
            month_limits_df.join(batch_df, keys, "semi")
            .select(*GROUP_MONTH_KEY)
            .distinct()
        )
        members_df = month_limits_df.join(
            scratch.materialize(affected_groups_df), list(GROUP_MONTH_KEY), "semi"
        )
        members_df = scratch.materialize(members_df)
        return _compute_limit_usage(
            members_df, order_totals_table.read(among=members_df.select(*keys))
        )

    if order_totals_table.exists():
        usage_table.replace(_compute_limit_usage(limits_df, order_totals_table.read()))
    order_totals_df = aggregate(
        _stream_categorized_orders(book).filter("customer_id IS NOT NULL"),
        ["customer_id", "order_month AS month"],
        order_rows="count(*)",
        cents="sum(usd_cents)",
    )
    return LiveView(order_totals_df, usage_table, transform_batch)


def _compute_limit_usage(
    members_df: DataFrame, order_totals_df: DataFrame
) -> DataFrame:
    usage_df = aggregate(
        members_df.join(order_totals_df, ["customer_id", "month"], "left"),
        GROUP_MONTH_KEY,
        order_rows="sum(order_rows)",
        ordered_usd=cents_to_dollars("sum(cents)"),
        group_limit="min(final_limit)",
    )
    breached_expr = "coalesce(ordered_usd > group_limit, false)"
    return with_columns(usage_df.filter("order_rows > 0"), breached=breached_expr)


def _stream_invoice_states(book: CreditBook, **extra_aggs: str) -> DataFrame:
    orders_df, installments_df = map(
        book.extract.stream, ("sales_orders", "installments")
    )
    return aggregate_invoice_states(
        orders_df, installments_df, book.rates, book.policy, **extra_aggs
    )


def _compute_batch_measures(states_df: DataFrame, book: CreditBook) -> DataFrame:
    """Compute invoice measures for a micro-batch.

    The batch should be materialized so that its aggregation runs once and Spark knows its size.
    """
    lookup_dfs = (
        book.extract[table] for table in ("order_due_dates", "payment_methods")
    )
    return compute_invoice_measures(states_df, *lookup_dfs, book.policy)


def _stream_categorized_orders(book: CreditBook) -> DataFrame:
    return categorize_orders(
        book.extract.stream("sales_orders"), book.quotes, book.policy
    )


def _build_live_table(
    warehouse: Warehouse, name: str, *keys: str, month: str | None = None
) -> LiveTable:
    return LiveTable(warehouse.spark, f"{warehouse.folder}/live/{name}", keys, month)
