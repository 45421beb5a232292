"""Store every customer's credit file for single-customer lookups by analysts."""

from tradecredit.jobs.reporting import Reports, check_upstream
from tradecredit.operators.credit_files import build_credit_files
from tradecredit.operators.quality import check_table_health
from tradecredit.policy import Policy
from tradecredit.sources.tables import (
    CATEGORY_LIMITS,
    DECISIONS,
    FEATURES,
    TOP_CATEGORIES,
)
from tradecredit.sources.warehouse import Warehouse


def store_customer_files(warehouse: Warehouse, policy: Policy) -> Reports:
    """Rebuild ``warehouse.customer_files`` from the stored tables without modifying them."""
    sources = (DECISIONS, FEATURES, TOP_CATEGORIES, CATEGORY_LIMITS)
    upstream = check_upstream("customer files", warehouse, *sources)
    table = warehouse.customer_files
    credit_files_df = build_credit_files(
        *(warehouse[spec].read() for spec in sources), policy
    )
    table.replace(credit_files_df, gathered=True)
    return Reports(
        upstream=upstream,
        health=lambda: check_table_health(
            table.read(), "customer_files", DECISIONS.keys, "month"
        ),
    )
