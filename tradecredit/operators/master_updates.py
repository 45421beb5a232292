"""Incremental updates to the customer master that avoid rescanning every customer's history.

The master is derived from two maxima per customer (see ``get_latest_customer_records``). A maximum
is easy to update on insert but not on retraction, and a changed order may have been the latest
record. However, no unchanged invoice exceeds the previous maximum, so a new record that is at least
as large must be correct. Only customers whose latest record decreased, moved to another customer or
was deleted are flagged ``unseated`` and have their invoices rescanned.
"""

from pyspark.sql import DataFrame

from tradecredit.functions.sql import (
    aggregate,
    case_when,
    with_columns,
    literal,
    union_all,
)
from tradecredit.operators.customers import (
    LATEST_RECORD_COLUMNS,
    MASTER_VALUE_COLUMNS,
    get_latest_customer_records,
)
from tradecredit.operators.skew import prefilter_by_bitmap
from tradecredit.runtime import materialize


def merge_latest_records(
    stored: DataFrame, changed_orders: DataFrame, entries: DataFrame
) -> DataFrame:
    """Merge the ``stored`` latest records with the new ``entries`` of distinct ``changed_orders``.

    Returns one row per customer. Rows flagged ``unseated`` must be recomputed; the rest are correct.
    """
    change_flags = changed_orders.selectExpr("order_id AS _order", "true AS _reworked")
    for name in LATEST_RECORD_COLUMNS:
        # Fall back to the last invoice so customers with no such order do not skew the null join key.
        keyed = with_columns(
            stored, _order=f"coalesce({name}.order_id, last_invoice.order_id)"
        )
        retraction_exprs = {f"old_{name}": name, name: f"IF(_reworked, NULL, {name})"}
        stored = with_columns(
            keyed.join(change_flags, "_order", "left"), **retraction_exprs
        ).drop(*change_flags.columns)
    max_exprs = {name: f"max({name})" for name in stored.drop("customer_id").columns}
    merged = aggregate(
        union_all([stored, get_latest_customer_records(entries)]),
        ["customer_id"],
        **max_exprs,
    )
    rescan_conditions = (
        f"greatest({name}, old_{name}) IS DISTINCT FROM {name}"
        for name in LATEST_RECORD_COLUMNS
    )
    return merged.selectExpr(
        "customer_id",
        *LATEST_RECORD_COLUMNS,
        f"{' OR '.join(rescan_conditions)} AS unseated",
    )


def resolve_latest_records(merged: DataFrame, all_entries: DataFrame) -> DataFrame:
    """Return each customer's latest records, recomputing those flagged ``unseated``.

    ``all_entries`` is read only if a customer is flagged, and even then nearly all other customers'
    entries are filtered out at the scan. Customers with no remaining invoices are omitted.
    """
    merged = materialize(merged)
    up_to_date = merged.filter("NOT unseated").drop("unseated")
    stale_customers = merged.filter("unseated").select("customer_id")
    if stale_customers.isEmpty():
        return up_to_date
    recomputed = get_latest_customer_records(
        prefilter_by_bitmap(all_entries, stale_customers)
    )
    return up_to_date.unionByName(recomputed.join(stale_customers, "customer_id"))


def compare_masters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the latest record and ``change_type`` of every customer in either master snapshot."""
    old, new = (
        df.selectExpr(
            "customer_id", f"struct({', '.join(MASTER_VALUE_COLUMNS)}) AS {name}"
        )
        for name, df in (("old", before), ("new", after))
    )
    change_types = {
        "old IS NULL": "'inserted'",
        "new IS NULL": "'deleted'",
        "old = new": "'unchanged'",
    }
    return with_columns(
        old.join(new, "customer_id", "full"), latest="coalesce(new, old)"
    ).selectExpr(
        "customer_id",
        f"{case_when(change_types, literal('updated'))} AS change_type",
        "latest.*",
        "old.order_id AS previous_order_id",
        "old.customer_name AS previous_customer_name",
        "old.payer_id AS previous_payer_id",
    )
