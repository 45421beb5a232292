"""Tests for manual limit overrides. All approvers and reasons are synthetic."""

from tests.support import POLICY, make_book, index_by_key, quote, table, values
from tradecredit.functions.sql import create_empty_df, union_all
from tradecredit.jobs.overrides import store_limits_in_force
from tradecredit.sources.tables import DECISIONS, LIMITS_IN_FORCE

ACCEPTED = [
    {
        "override_id": 1,
        "first_month": "1990-01-31",
        "last_month": "9999-12-31",
        "limit_usd": 0,
    },
    {
        "override_id": 2,
        "approved_at": "2025-09-01",
        "last_month": "2025-03-01",
        "limit_usd": 0.01,
    },
    {
        "override_id": 3,
        "approved_at": "2025-09-01",
        "last_month": "2025-02-01",
        "limit_usd": 500,
    },
    {"override_id": 4, "approved_at": "2025-08-01", "last_month": "2025-03-31"},
    {"override_id": 5, "first_month": "2030-01-01"},
    {"override_id": 6, "customer_id": 3},
]
REJECTED = {
    "no_customer": {"customer_id": None},
    "no_first_month": {"first_month": None},
    "no_limit": {"limit_usd": None},
    "negative_limit": {"limit_usd": -0.01},
    "no_approver": {"approver": "  "},
    "no_month_covered": {"last_month": "2025-01-31"},
}


def test_latest_approved_override_applies_until_withdrawn(spark, warehouse):
    decision_rows = [(1, f"2025-0{month}-01", 500, 7) for month in (1, 2, 3, 4)]
    decision_rows += [(2, "2025-02-01", 500, 7), (3, "2025-02-01", None, None)]
    schema = (
        "customer_id bigint, month date, final_limit double, final_limit_local double"
    )
    decisions = union_all(
        [create_empty_df(spark, DECISIONS.columns), table(spark, schema, decision_rows)]
    )
    warehouse[DECISIONS].insert(decisions, POLICY.as_of)
    invalid_cases = enumerate(REJECTED.values())
    invalid_overrides = [
        {"customer_id": 2, **fields, "override_id": -n} for n, fields in invalid_cases
    ]
    rates = [quote("CLP", "900,005", "2026-01-01", "2026-12-31")]

    def run_override_job(overrides: list[dict]):
        book = make_book(spark, limit_overrides=overrides, fx_quotes=rates)
        reports = store_limits_in_force(book, warehouse)
        columns = ("final_limit", "final_limit_local", "override_id", "changed")
        stored = warehouse[LIMITS_IN_FORCE].read()
        return reports, values(stored, "customer_id", "month(month)", *columns)

    reports, limits = run_override_job((ACCEPTED + invalid_overrides) * 2)
    assert limits == [
        (1, 1, 0, 0, 1, True),
        (1, 2, 500, 450002.5, 3, False),
        (1, 3, 0.01, 9.0001, 2, True),
        (1, 4, 0, 0, 1, True),
        (2, 2, 500, 7, None, False),
        (3, 2, 100, 90000.5, 6, True),
    ]
    assert list(
        index_by_key(reports["rejected"], "-override_id", "cause").values()
    ) == list(REJECTED)
    effects = index_by_key(
        reports["effects"], "override_id", "decisions_won", "decisions_changed"
    )
    assert effects == {1: (2, 2), 2: (1, 1), 3: (1, 0), 4: (0, 0), 5: (0, 0), 6: (1, 1)}

    assert run_override_job([])[1] == [
        (customer, int(month[5:7]), *limit, None, False)
        for customer, month, *limit in decision_rows
    ]
    assert warehouse[DECISIONS].version == 1
