"""Store the effective limits after applying manual overrides to the model's limits."""

from tradecredit.jobs.reporting import Reports, check_upstream, health
from tradecredit.operators import overrides
from tradecredit.operators.lanes import MonthPartitioner
from tradecredit.plans.book import CreditBook
from tradecredit.runtime import materialize
from tradecredit.sources.tables import DECISIONS, LIMITS_IN_FORCE
from tradecredit.sources.warehouse import Warehouse

INPUTS = ("limit_overrides", "fx_quotes")


def store_limits_in_force(book: CreditBook, warehouse: Warehouse) -> Reports:
    """Rebuild the effective limits by applying the current overrides to the stored decisions.

    The decisions are never modified, so withdrawing an override fully reverts its effect.
    """
    upstream = check_upstream("overrides", warehouse, DECISIONS)
    decisions = warehouse[DECISIONS]
    limits_table = warehouse[LIMITS_IN_FORCE]
    validated_df = materialize(
        overrides.validate_overrides(book.extract["limit_overrides"])
    )
    accepted_df = validated_df.filter("cause IS NULL")
    months = decisions.months()
    limits_table.create(emptied=not months)
    if months:
        latest_overrides_df = overrides.get_latest_overrides(
            accepted_df, months[0], months[-1]
        )
        decisions_df = decisions.read()
        partitioner = MonthPartitioner(decisions_df)
        effective_limits_df = overrides.apply_overrides(
            decisions_df, latest_overrides_df, book.quotes, book.policy, partitioner
        )
        limits_table.replace(effective_limits_df, book.policy.as_of)
    return Reports(
        upstream=upstream,
        rejected=lambda: validated_df.filter("cause IS NOT NULL"),
        effects=lambda: overrides.summarize_override_effects(
            accepted_df, limits_table.read()
        ),
        health=health(warehouse, LIMITS_IN_FORCE),
    )
