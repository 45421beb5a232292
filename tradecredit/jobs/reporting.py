"""Lazy job reports and data quality checks on job inputs and outputs."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tradecredit.functions.sql import with_columns, create_literal_df, union_all
from tradecredit.operators.quality import check_table_health
from tradecredit.runtime import run_concurrently
from tradecredit.sources.extract import Extract
from tradecredit.sources.tables import TableSpec
from tradecredit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Report = Callable[[], DataFrame]


class Reports(Mapping[str, DataFrame]):
    """A job's reports, keyed by name. Each report is evaluated lazily on access."""

    def __init__(self, **reports: Report) -> None:
        self._reports = reports

    def __getitem__(self, name: str) -> DataFrame:
        return self._reports[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._reports)

    def __len__(self) -> int:
        return len(self._reports)

    def __or__(self, other: "Reports") -> "Reports":
        return Reports(**self._reports, **other._reports)

    def prefixed(self, prefix: str) -> "Reports":
        return Reports(
            **{f"{prefix}.{name}": report for name, report in self._reports.items()}
        )


def health(warehouse: Warehouse, *specs: TableSpec) -> Report:
    """Report rows, months, customers and duplicate keys from a snapshot of each table taken now."""

    def check_snapshot(spec: TableSpec, read_snapshot: Report) -> DataFrame:
        return check_table_health(read_snapshot(), spec.name, spec.keys, spec.month)

    checks = [
        partial(check_snapshot, spec, warehouse[spec].snapshot()) for spec in specs
    ]
    return lambda: union_all(run_concurrently(warehouse.spark, *checks))


def check_inputs(job: str, extract: Extract, tables: Sequence[str]) -> Report:
    """Report which raw input tables of ``job`` have rows, and log a warning for each empty one."""
    empty_flags = run_concurrently(
        extract.spark, *(extract[table].isEmpty for table in tables)
    )
    results = [
        (table, not is_empty)
        for table, is_empty in zip(tables, empty_flags, strict=True)
    ]
    for table, has_rows in results:
        if not has_rows:
            log.warning("%s: %s has no rows", job, table)
    schema = {"table_name": "string", "has_rows": "boolean"}
    return lambda: create_literal_df(extract.spark, results, schema)


def check_upstream(job: str, warehouse: Warehouse, *specs: TableSpec) -> Report:
    """Log whether each upstream table of ``job`` has rows, and return their full health report."""
    for spec in specs:
        months = warehouse[spec].months()
        if months:
            log.info(
                "%s: %s has rows from %s through %s",
                job,
                spec.name,
                months[0],
                months[-1],
            )
        else:
            log.warning("%s: %s has no rows", job, spec.name)
    upstream_health = health(warehouse, *specs)
    return lambda: with_columns(upstream_health(), has_rows="n_rows > 0")
