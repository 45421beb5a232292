"""Reference DuckDB SQL for the expected query results under the default policy.

Each definition implements the business rules literally and ignores scalability: it joins every row
to every vintage and sorts entire groups. That makes it an independent check of the Spark code, and
the tests compare the two. Definitions reference each other by name; ``definition`` resolves those
dependencies into a single statement.
"""

import re
from datetime import date
from pathlib import Path
from string import Template

from tradecredit.queries import DEFAULT_POLICY, EARLIER_FEED, EARLIER_RUN

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

# Scenario prefixes for queries that replay two runs. ``earlier_<name>`` is ``<name>`` as computed
# by the first run, and ``first_fed_<name>`` is the same using that day's feed. ``carried_<name>``
# is ``<name>`` as computed by the second run from the tables written by both runs, and
# ``refreshed_<name>`` is computed from the panel after both runs have merged their rows into it.
_SCENARIO_PATTERN = re.compile("(earlier_|first_fed_|carried_|refreshed_|)(.*)")
_INCREMENTAL_STEPS = {
    "credit_decisions_job": "added_decisions",
    "top_categories": "added_top_categories",
    "category_backfill_job": "added_category_limits",
}
_TABLES_WITH_LOAD_TIME = ("sales_orders", "installments")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return a SQL statement that computes ``name`` from views named after the raw tables."""
    return _build_statement(name, DEFAULT_POLICY.as_of, {})


def _build_statement(name: str, as_of: date, ctes: dict[str, str]) -> str:
    _add_cte(name, as_of, ctes)
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql}\n)" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _add_cte(name: str, as_of: date, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    scenario, base_name = _SCENARIO_PATTERN.fullmatch(name).groups()
    if scenario:
        ctes[name] = _build_statement(base_name, *_get_scenario_inputs(scenario))
        return
    sql = Template(_SQL_FILES[name].read_text()).safe_substitute(
        as_of=f"DATE '{as_of}'", earlier_run=f"DATE '{EARLIER_RUN}'"
    )
    for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if _SCENARIO_PATTERN.fullmatch(table)[2] in _SQL_FILES:
            _add_cte(table, as_of, ctes)
    ctes[name] = sql


def _get_scenario_inputs(scenario: str) -> tuple[date, dict[str, str]]:
    """Return a scenario's as-of date and the CTEs that override the default tables."""
    if scenario == "carried_":
        stored_ctes = {
            table: definition(name) for table, name in _INCREMENTAL_STEPS.items()
        }
        return DEFAULT_POLICY.as_of, stored_ctes
    if scenario == "refreshed_":
        return DEFAULT_POLICY.as_of, {
            "monitoring_panel_job": definition("merged_panel")
        }
    predicate = f"loaded_at < TIMESTAMPTZ '{EARLIER_RUN} 00:00:00+00'"
    ctes = {
        table: f"SELECT * FROM {table} WHERE {predicate}"
        for table in _TABLES_WITH_LOAD_TIME
    }
    if scenario == "first_fed_":
        ctes["cross_market"] = f"SELECT * FROM {EARLIER_FEED}"
    return EARLIER_RUN, ctes
