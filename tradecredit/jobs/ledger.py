"""Incrementally update the receivables ledger and the customer master derived from it."""

import logging

from pyspark.sql import DataFrame

from tradecredit.functions.sql import aggregate
from tradecredit.jobs.reporting import Reports
from tradecredit.operators.customers import build_master_records
from tradecredit.operators.ledger import compare_ledgers, filter_valid_entries
from tradecredit.operators.skew import skew_semi_join
from tradecredit.plans.book import CreditBook
from tradecredit.plans.ledger_pass import LedgerPass
from tradecredit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUTS = (
    "sales_orders",
    "installments",
    "order_due_dates",
    "payment_methods",
    "fx_quotes",
)
MASTER_INPUTS = (*INPUTS, "sales_channels", "name_aliases")


def store_ledger(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Reprocess the orders changed since the last load, so the ledger matches a full rebuild.

    An order has changed if one of its rows was inserted, updated or deleted, or if its rate, due
    date or risk type changed. The report counts those orders' rows by change type.
    """
    ledger_pass = LedgerPass.of(book, warehouse.ledger)
    log.info("ledger: read until %s", ledger_pass.after.read_until)

    def summarize_changes() -> DataFrame:
        snapshots = []
        for version in (ledger_pass.before, ledger_pass.after):
            entries_df = filter_valid_entries(version.entries)
            changed_orders = ledger_pass.touched
            snapshots.append(
                entries_df
                if changed_orders is None
                else skew_semi_join(entries_df, changed_orders, version.heavy_orders)
            )
        counts = {"n_rows": "count(*)", "orders": "count(DISTINCT order_id)"}
        return aggregate(compare_ledgers(*snapshots), ["change_type"], **counts)

    return Reports(changes=summarize_changes)


def store_master(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Load the ledger and update each customer's stored last invoice from the reprocessed orders.

    The report contains the master records with current payers, channels and cleaned names.
    """
    master = LedgerPass.of(book, warehouse.ledger).master
    return Reports(
        master=lambda: build_master_records(master, book.extract["name_aliases"])
    )
