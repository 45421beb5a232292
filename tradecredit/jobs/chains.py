"""Job chains that run a subset of the monthly close."""

from collections.abc import Callable, Sequence
from functools import partial

from tradecredit.jobs.categories import catch_up_categories
from tradecredit.jobs.decisions import finalize_limits, store_decisions
from tradecredit.jobs.features import store_features
from tradecredit.jobs.reporting import Reports
from tradecredit.plans.book import CreditBook
from tradecredit.runtime import run_concurrently
from tradecredit.sources.warehouse import Warehouse

Job = Callable[[CreditBook, Warehouse], Reports | None]


def store_final_decisions(
    book: CreditBook, warehouse: Warehouse, *after_features: Job
) -> None:
    """Run all jobs needed for the final limits, plus extra jobs that depend only on features."""

    def run_decision_jobs() -> None:
        store_decisions(book, warehouse)
        finalize_limits(book, warehouse)

    upstream_jobs = (store_features, catch_up_categories)
    run_concurrently(
        book.spark, *(partial(job, book, warehouse) for job in upstream_jobs)
    )
    run_concurrently(
        book.spark,
        run_decision_jobs,
        *(partial(job, book, warehouse) for job in after_features)
    )


def replay_then_catch_up(
    jobs: Sequence[Job],
    book: CreditBook,
    warehouse: Warehouse,
    earlier_book: CreditBook,
    catch_up_jobs: Sequence[Job] | None = None,
) -> None:
    """Run ``jobs`` on ``earlier_book``, then ``catch_up_jobs`` (default: ``jobs``) on ``book``."""
    for job in jobs:
        job(earlier_book, warehouse)
    for job in jobs if catch_up_jobs is None else catch_up_jobs:
        job(book, warehouse)
