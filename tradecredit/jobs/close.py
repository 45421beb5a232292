"""Run the monthly close: every job of the credit cycle, in order."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tradecredit.jobs import categories, decisions, features, labels, ledger, monitoring
from tradecredit.jobs.reporting import Reports, check_inputs, health
from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.sources.extract import CatalogSource, Extract
from tradecredit.sources.tables import ALL_TABLES
from tradecredit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUTS = tuple(
    dict.fromkeys(
        features.INPUTS
        + categories.INPUTS
        + decisions.DECISION_INPUTS
        + decisions.FINAL_LIMIT_INPUTS
        + labels.INPUTS
    )
)


def run_close(
    spark: SparkSession,
    input_folder: str | None,
    output_folder: str,
    policy: Policy,
    sources: Mapping[str, CatalogSource] | None = None,
) -> Reports:
    """Close the policy's as-of month and run monitoring against the policy's cutoff.

    Raw tables listed in ``sources`` are read from the catalog, and the rest from ``input_folder``.
    """
    book = CreditBook(Extract(spark, input_folder, sources=sources or {}), policy)
    return monthly_close(book, Warehouse(spark, output_folder))


def monthly_close(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Update the ledger and all eleven tables to the book's as-of date.

    There is no checkpoint file. Each stage derives its pending work from the tables and every write
    is atomic, so an interrupted close can simply be rerun.
    """
    book.extract.require(INPUTS)
    stages = {
        "ledger": lambda: ledger.store_ledger(book, warehouse),
        "features": lambda: features.store_features(book, warehouse),
        "categories": lambda: categories.catch_up_categories(book, warehouse),
        "decisions": lambda: decisions.store_decisions(book, warehouse),
        "final_limits": lambda: decisions.finalize_limits(book, warehouse),
        "labels": lambda: labels.store_labels(book, warehouse),
        "panel": lambda: monitoring.store_panel(warehouse, book.policy),
        "monitoring": lambda: monitoring.store_monitoring(warehouse, book.policy),
    }
    reports = Reports(inputs=check_inputs("close", book.extract, INPUTS))
    for name, run_stage in stages.items():
        log.info("close as of %s: %s", book.policy.as_of, name)
        reports |= run_stage().prefixed(name)
    # Refresh any view left one load behind by an interruption right after its table was written.
    for namespace in warehouse.namespaces():
        warehouse.publish(ALL_TABLES, namespace)
    return reports | Reports(health=health(warehouse, *ALL_TABLES))
