"""Schemas of the raw tables. All columns are nullable and rows may be duplicated."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

Columns = dict[str, str]

RAW_TABLE_SCHEMAS: dict[str, Columns] = {
    "sales_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "customer_name": "string",
        "payer_name": "string",
        "destination_country": "string",
        "order_type": "string",
        "order_status": "string",
        "payment_method_id": "bigint",
        "currency": "string",
        "amount": "decimal(18,2)",
        "opened_date": "date",
        "confirmed_date": "date",
        "approved_date": "date",
        "invoice_date": "date",
        "arrival_date": "date",
        "last_payment_date": "date",
        "loaded_at": "timestamp",
    },
    "installments": {
        "order_id": "bigint",
        "installment_id": "bigint",
        "debtor_id": "bigint",
        "billing_date": "date",
        "due_date": "date",
        "paid_date": "date",
        "arrival_date": "date",
        "amount": "decimal(18,2)",
        "currency": "string",
        "financial_position": "string",
        "customer_country": "string",
        "destination_country": "string",
        "loaded_at": "timestamp",
    },
    "order_due_dates": {"order_id": "bigint", "due_date": "date"},
    "claims": {
        "credit_note_id": "bigint",
        "customer_id": "bigint",
        "order_id": "bigint",
        "credit_amount": "string",
        "recovered_amount": "string",
        "claim_class": "string",
        "note_status": "string",
        "process_status": "string",
        "reason": "string",
    },
    "risk_snapshots": {
        "order_id": "bigint",
        "snapshot_date": "date",
        "billing_date": "date",
        "customer_name": "string",
        "destination_country": "string",
        "origin": "string",
    },
    "sales_channels": {
        "order_id": "bigint",
        "order_date": "date",
        "payer_id": "bigint",
        "payer_name": "string",
        "payer_channel": "string",
        "buyer_channel": "string",
    },
    "name_aliases": {"customer_name": "string", "clean_name": "string"},
    "parties": {
        "party_id": "bigint",
        "party_name": "string",
        "founded_date": "date",
        "registered_date": "date",
        "inactive": "boolean",
        "is_foreign": "boolean",
        "tax_id": "string",
        "credit_reviews": "array<struct<proposal_no:bigint,grade:string>>",
    },
    "party_links": {"child_id": "bigint", "parent_id": "bigint", "link_type": "int"},
    "cross_market": {
        "customer_id": "bigint",
        "domestic_id": "bigint",
        "reference_month": "date",
        "tax_id": "string",
        "integrated_score": "double",
        "integrated_band": "string",
        "credit_limit": "double",
        "credit_limit_local": "double",
        "domestic_score": "double",
        "domestic_limit": "double",
        "domestic_limit_local": "double",
    },
    "limit_overrides": {
        "override_id": "bigint",
        "customer_id": "bigint",
        "first_month": "date",
        "last_month": "date",
        "limit_usd": "decimal(18,2)",
        "approver": "string",
        "approved_at": "timestamp",
        "reason": "string",
    },
    "fx_quotes": {
        "from_currency": "string",
        "to_currency": "string",
        "rate_type": "string",
        "rate_text": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    "payment_methods": {
        "payment_method_id": "bigint",
        "method_name": "string",
        "risk_text": "string",
    },
}

# Tables that are joined on ``order_id`` to build the ledger.
ORDER_TABLES = ("sales_orders", "installments", "order_due_dates")

# Expected unique key of each table that grows with business volume.
EXPECTED_KEYS = {
    "sales_orders": ("order_id",),
    "installments": ("order_id", "installment_id"),
    "order_due_dates": ("order_id",),
    "claims": ("credit_note_id",),
    "risk_snapshots": ("order_id", "snapshot_date"),
    "sales_channels": ("order_id",),
    "name_aliases": ("customer_name",),
    "parties": ("party_id",),
    "party_links": ("child_id", "link_type"),
    "cross_market": ("customer_id", "reference_month"),
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, columns: Columns, table: str) -> DataFrame:
    """Select and cast the declared columns, raising if any are missing."""
    require_columns(df, columns, table)
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )
