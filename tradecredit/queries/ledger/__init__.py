"""Queries for exchange rates, orders, claims, master data and the receivables ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradecredit.jobs.intake import stage_extract
from tradecredit.jobs.ledger import store_ledger, store_master
from tradecredit.operators import claims, customers, ledger
from tradecredit.operators.master_updates import compare_masters
from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.queries import DEFAULT_POLICY, EARLIER_RUN
from tradecredit.runtime import create_scratch_folder
from tradecredit.sources.extract import Extract
from tradecredit.sources.jdbc import DatabaseQuery
from tradecredit.sources.warehouse import Warehouse


def fx_quotes_clean(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the FX quotes used by the jobs, with rates parsed and invalid ones flagged."""
    return CreditBook.open(spark, folder, policy).quotes


def daily_fx_rates(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return gap-filled daily FX rates for every currency through the as-of date."""
    return CreditBook.open(spark, folder, policy).rates


def latest_orders(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest record for each order, with its due date and payment risk type."""
    return CreditBook.open(spark, folder, policy).orders


def net_claims(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each order's credit notes, net of recoveries."""
    return claims.compute_net_claims(Extract(spark, folder)["claims"], policy)


def receivables_with_claims(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each receivable with its customer and share of the invoice's credit notes and loss."""
    book = CreditBook.open(spark, folder, policy)
    net_claims_df = claims.compute_net_claims(book.extract["claims"], policy)
    return claims.allocate_claims(
        book.receivables, net_claims_df, book.orders
    ).selectExpr(
        "order_id",
        "installment_id",
        "customer_id",
        "billing_date",
        "amount",
        "currency",
        "installment_count",
        "credit_share",
        "loss_share",
    )


def invoice_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate risk snapshots to one name, destination and origin per invoice and billing year."""
    return customers.deduplicate_invoice_attributes(
        Extract(spark, folder)["risk_snapshots"]
    )


def latest_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest payer and sales channels for each order."""
    return customers.get_latest_channels(Extract(spark, folder)["sales_channels"])


def name_alias_import(
    spark: SparkSession, folder: str, database: DatabaseQuery | None = None
) -> DataFrame:
    """Map each alias to one canonical name, reading ``database`` if given, else the extract."""
    extract = Extract(spark, folder)
    if database:
        extract = extract.with_table("name_aliases", database.read(spark))
    return customers.build_clean_name_lookup(extract["name_aliases"])


def customer_master(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's canonical name, payer and channels, based on its latest invoice."""
    book = CreditBook.open(spark, folder, policy)
    return customers.build_master_records(book.master, book.extract["name_aliases"])


def master_incremental_load(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    earlier_run: date = EARLIER_RUN,
) -> DataFrame:
    """Load the customer master on the earlier and current run dates, and return the diff."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    run_books = (book.as_known_on(earlier_run), book)
    return compare_masters(
        *(store_master(run_book, warehouse)["master"] for run_book in run_books)
    )


def customer_profiles(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's country of risk, plus key dates if it has a graded credit review."""
    book = CreditBook.open(spark, folder, policy)
    return customers.customer_profiles(book.master, book.extract["parties"])


def economic_groups(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Map each customer to the economic group with which it shares a credit limit."""
    book = CreditBook.open(spark, folder, policy)
    return customers.economic_groups(book.extract["sales_orders"], book.owners)


def customer_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each party's normalized tax ID."""
    return customers.tax_ids(Extract(spark, folder)["parties"])


def installment_ledger(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the cleaned receivables in USD, each with the date from which it is overdue."""
    ledger_df = CreditBook.open(spark, folder, policy).ranked_ledger
    return ledger_df.selectExpr(*ledger.LEDGER_KEY, *ledger.LEDGER_VALUE_COLUMNS)


def staged_installment_ledger(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Stage the extract bucketed by order, then build the ledger from it without a shuffle."""
    staged_extract = stage_extract(Extract(spark, folder), create_scratch_folder(spark))
    ledger_df = CreditBook(staged_extract, policy).ranked_ledger
    return ledger_df.selectExpr(*ledger.LEDGER_KEY, *ledger.LEDGER_VALUE_COLUMNS)


def ledger_incremental_load(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    earlier_run: date = EARLIER_RUN,
) -> DataFrame:
    """Load the ledger on the earlier and current run dates, and return the row-level diff."""
    book = CreditBook.open(spark, folder, policy)
    warehouse = Warehouse.temporary(spark)
    snapshots = []
    for run_book in (book.as_known_on(earlier_run), book):
        store_ledger(run_book, warehouse)
        snapshots.append(ledger.filter_valid_entries(warehouse.ledger.latest().entries))
    return ledger.compare_ledgers(*snapshots)


def ledger_exclusions(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile raw installments per debtor: included in the ledger, or excluded with a reason."""
    book = CreditBook.open(spark, folder, policy)
    return ledger.ledger_exclusions(book.extract["installments"], book.orders, policy)
