"""Incremental load of the stored ledger, and the datasets that jobs derive from it."""

import threading
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tradecredit.functions.sql import literal, union_all
from tradecredit.operators import aging, changes, customers, ledger
from tradecredit.operators.master_updates import (
    merge_latest_records,
    resolve_latest_records,
)
from tradecredit.operators.skew import prefilter_by_bitmap
from tradecredit.plans.book import CreditBook
from tradecredit.plans.stage import stage
from tradecredit.runtime import materialize
from tradecredit.sources.stored_ledger import LedgerVersion, StoredLedger


class LedgerPass:
    """Incrementally update the stored ledger from a book's extract.

    Only orders changed since the last load are rejoined to their installments and merged into the
    master data. Features and labels aggregate only the months in their lookback window. This makes
    each additional month cheaper than the initial load.
    """

    def __init__(self, book: CreditBook, stored_ledger: StoredLedger) -> None:
        self._book = book
        self._stored = stored_ledger
        self._rules = repr((book.policy.ledger, book.policy.currency))
        self._folding = threading.Lock()
        self._folds: dict[date, DataFrame] = {}

    @classmethod
    def of(cls, book: CreditBook, stored_ledger: StoredLedger) -> "LedgerPass":
        """Get or create the instance shared by all jobs that use this book and ledger."""
        return book.ledger_passes.setdefault(
            stored_ledger.path, cls(book, stored_ledger)
        )

    @stage
    def before(self) -> LedgerVersion:
        return self._stored.latest()

    @stage
    def touched(self) -> DataFrame | None:
        """The changed orders to reprocess, or None for a full load (first run or changed rules)."""
        book, previous_version = self._book, self.before
        if previous_version.rules != self._rules:
            return None
        source_hashes = union_all([book.order_marks, book.installment_marks])
        stored_hashes = union_all(
            [
                previous_version.orders,
                previous_version.entries.select("order_id", "mark"),
            ]
        )
        return materialize(
            changes.find_changed_orders(
                source_hashes, stored_hashes, previous_version.read_until
            )
        )

    @stage
    def after(self) -> LedgerVersion:
        """The ledger version after this load. An incremental load with no changes skips writing."""
        if self.touched is None:
            book = self._book
            hashes_df = self._book.order_marks
            base_version = replace(
                self.before, loads=[], rules=self._rules, read_until=None
            )
        elif self.touched.isEmpty():
            return self.before
        else:
            book = self._book.of_orders(self.touched)
            base_version = self.before
            # Include orders deleted from the source so that their stored entries are superseded.
            hashes_df = union_all([book.order_marks, self.touched])
        orders_df = changes.aggregate_order_hashes(hashes_df)
        return self._stored.add(
            base_version, orders_df, book.entries, book.heavy_orders
        )

    @stage
    def leaders(self) -> DataFrame:
        """Each customer's latest invoice records, updated in storage to reflect every load."""
        ledger_version = self.after
        store = self._stored.leaders
        snapshot = store.latest()
        if snapshot.ledger_loads == ledger_version.load_names:
            return snapshot.rows
        if increment := ledger_version.since(snapshot.ledger_loads):
            merged_df = merge_latest_records(
                snapshot.rows, increment.orders, increment.entries
            )
            latest_df = resolve_latest_records(merged_df, ledger_version.entries)
        else:
            latest_df = customers.get_latest_customer_records(ledger_version.entries)
        store.replace(latest_df, ledger_version.load_names, after=snapshot.number)
        return store.latest().rows

    @stage
    def master(self) -> DataFrame:
        """The incremental equivalent of ``CreditBook.master``.

        Sales history has no load timestamp, so it is looked up on every run.
        """
        invoices_df = customers.extract_last_invoices(self.leaders)
        sales_df = prefilter_by_bitmap(
            self._book.extract["sales_channels"], invoices_df.select("order_id")
        )
        return materialize(
            customers.with_channels(
                invoices_df, customers.get_latest_channels(sales_df)
            )
        )

    @stage
    def identities(self) -> DataFrame:
        return customers.identities(self.master)

    def activity_since(self, start_month: date) -> DataFrame:
        """Return ``CreditBook.activity`` from ``start_month`` onward.

        Reuses a cached aggregate if one already covers that range.
        """
        with self._folding:
            if start_month < min(self._folds, default=date.max):
                self._folds[start_month] = materialize(self._fold(start_month))
            return self._folds[min(self._folds)].filter(
                f"month >= {literal(start_month)}"
            )

    def _fold(self, start_month: date) -> DataFrame:
        book, start_sql = self._book, literal(start_month)
        valid_df = ledger.filter_valid_entries(self.after.entries)
        if start_month > date.min:
            valid_df = ledger.filter_invoices_active_since(
                valid_df, start_month, self.after.heavy_orders
            )
        unbilled_df = book.unbilled.filter(f"approved_date >= {start_sql}")
        return aging.aggregate_monthly_activity(
            valid_df, unbilled_df, book.policy
        ).filter(f"month >= {start_sql}")
