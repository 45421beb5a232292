"""Store the category ceilings and each customer's top category, for one or more months."""

import logging
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tradecredit.functions.months import month_range, month_start
from tradecredit.functions.sql import create_literal_df, union_all
from tradecredit.jobs.reporting import Reports, health
from tradecredit.operators import categories
from tradecredit.plans.book import CreditBook
from tradecredit.runtime import run_concurrently
from tradecredit.sources.tables import CATEGORY_LIMITS, TOP_CATEGORIES
from tradecredit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUTS = ("sales_orders", "fx_quotes", "party_links")

_MONTHS_PER_BATCH = 120


class BackfillError(RuntimeError):
    """Raised when some months fail. The rest are stored; ``outcomes`` has each month's status."""

    def __init__(self, outcomes: dict[date, str]) -> None:
        self.outcomes = outcomes
        self.failed_months = [
            month for month, outcome in outcomes.items() if outcome == "failed"
        ]
        super().__init__(
            f"failed months: {', '.join(f'{m:%Y-%m}' for m in self.failed_months)}"
        )


def store_categories(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Store the as-of month and report on the underlying orders."""
    policy, month = book.policy, book.policy.month
    _store_months(book, warehouse, month, month)
    ceiling_window = categories.TrailingWindows(
        policy.categories.ceiling_months, month, month
    )
    return Reports(
        spans=lambda: check_spans(book, warehouse, month, month),
        volume=lambda: categories.span_volume(book.sold, month, month, policy),
        unmapped_types=lambda: categories.find_unmapped_types(
            ceiling_window.select(book.sold), policy
        ),
        health=health(warehouse, CATEGORY_LIMITS, TOP_CATEGORIES),
    )


def check_spans(
    book: CreditBook, warehouse: Warehouse, first: date, last: date
) -> DataFrame:
    """Report the bounds, orders and stored rows of both trailing windows for each month."""
    rules = book.policy.categories
    # Orders with a null category get their own row; orders with a null customer do not.
    checks = (
        (rules.ceiling_months, CATEGORY_LIMITS, "struct(category)"),
        (rules.top_category_months, TOP_CATEGORIES, "customer_id"),
    )
    return union_all(
        categories.validate_windows(
            categories.TrailingWindows(length, first, last),
            book.sold,
            warehouse[spec].read(),
            key,
        )
        for length, spec, key in checks
    )


def backfill_categories(
    book: CreditBook,
    warehouse: Warehouse,
    start: date,
    end: date,
    months_per_batch: int = _MONTHS_PER_BATCH,
) -> Reports:
    """Backfill every month from ``start`` through ``end``, inclusive.

    A batch of months needs the same scans as a single month. A failed batch does not stop the
    others; its months are listed in the ``BackfillError`` raised at the end.
    """
    return _store_batches(book, warehouse, month_range(start, end), months_per_batch)


def catch_up_categories(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Store the as-of month and any earlier month that has not been processed yet.

    Earlier months already processed, even empty ones, are not recomputed for late-arriving orders.
    """
    limit_months, top_months = (
        warehouse[spec].covered_months() for spec in (CATEGORY_LIMITS, TOP_CATEGORIES)
    )
    completed = set(limit_months) & set(top_months) - {book.policy.month}
    pending = [
        month for month in month_range(*book.category_months) if month not in completed
    ]
    return _store_batches(book, warehouse, pending, _MONTHS_PER_BATCH)


def _contiguous_batches(months: list[date], size: int) -> list[list[date]]:
    batches = []
    for month in months:
        if (
            batches
            and len(batches[-1]) < size
            and month == month_start(batches[-1][-1], 1)
        ):
            batches[-1].append(month)
        else:
            batches.append([month])
    return batches


def _store_batches(
    book: CreditBook, warehouse: Warehouse, months: list[date], months_per_batch: int
) -> Reports:
    failed_months, last_error = set(), None
    for batch in _contiguous_batches(months, months_per_batch):
        try:
            _store_months(book, warehouse, batch[0], batch[-1])
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.exception("categories: %s through %s failed", batch[0], batch[-1])
            failed_months.update(batch)
            last_error = error
    stored_months = set(warehouse[CATEGORY_LIMITS].months())
    outcomes = {
        month: "stored" if month in stored_months else "no orders" for month in months
    }
    outcomes.update(dict.fromkeys(failed_months, "failed"))
    if failed_months:
        raise BackfillError(outcomes) from last_error
    columns = {"month": "date", "outcome": "string"}
    return Reports(
        outcomes=lambda: create_literal_df(book.spark, list(outcomes.items()), columns),
        health=health(warehouse, CATEGORY_LIMITS, TOP_CATEGORIES),
    )


def _store_months(
    book: CreditBook, warehouse: Warehouse, first: date, last: date
) -> None:
    policy = book.policy
    months = month_range(first, last)

    def store_limits() -> None:
        limits_df = categories.category_limits(book.sold, first, last, policy)
        warehouse[CATEGORY_LIMITS].upsert(limits_df, policy.as_of, months)

    def store_top_categories() -> None:
        top_categories_df = categories.top_categories(
            book.sold, book.owners, first, last, policy
        )
        warehouse[TOP_CATEGORIES].upsert(top_categories_df, policy.as_of, months)

    for spec in (CATEGORY_LIMITS, TOP_CATEGORIES):
        warehouse[spec].create()
    run_concurrently(book.spark, store_limits, store_top_categories)
