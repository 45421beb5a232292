"""The command line: one command per job, and ``query`` for the ready-made questions."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tradecredit.jobs import (
    categories,
    close,
    customer_files,
    decisions,
    features,
    intake,
    labels,
    ledger,
    monitoring,
    overrides,
    publishing,
    studies,
    training,
)
from tradecredit.operators.panel import labelled_sample
from tradecredit.plans.bivariate import BINNING_METHODS, BivariateStudy
from tradecredit.plans.book import CreditBook
from tradecredit.policy import Policy
from tradecredit.queries.catalog import discover_queries, run_query
from tradecredit.runtime import build_session
from tradecredit.sources import tables
from tradecredit.sources.extract import CatalogSource, Extract
from tradecredit.sources.warehouse import Warehouse
from tradecredit.streaming import views

Tables = Mapping[str, DataFrame]

_LIVE_VIEWS = {
    "orders": views.live_orders,
    "invoices": views.live_invoices,
    "receivables": views.live_receivables,
    "overdue": views.live_overdue,
    "ceilings": views.live_ceilings,
    "limit-usage": lambda book, warehouse: views.build_limit_usage_view(
        book, warehouse, warehouse[tables.DECISIONS].read()
    ),
}


@dataclass(frozen=True)
class Commands:
    """The commands, given the parsed options. Each returns the tables to show."""

    spark: SparkSession
    options: argparse.Namespace

    def close(self) -> Tables:
        """Run the whole monthly cycle."""
        return close.monthly_close(self._book(), self._warehouse)

    def intake(self) -> Tables:
        """Check the catalog sources and show control figures of their columns."""
        return intake.profile_catalog_sources(self.spark, self._sources)

    def stage(self) -> Tables:
        """Copy the raw tables into buckets by order, for many questions to one extract."""
        intake.stage_extract(
            self._book().extract, self.options.to, self.options.buckets
        )
        return {}

    def ledger(self) -> Tables:
        """Rework the stored ledger's orders that were touched since its last load."""
        return ledger.store_ledger(self._book(*ledger.INPUTS), self._warehouse)

    def master(self) -> Tables:
        """Bring the customer master up to date with the ledger, and show it."""
        return ledger.store_master(self._book(*ledger.MASTER_INPUTS), self._warehouse)

    def features(self) -> Tables:
        """Store the features and the benchmark of the pending vintages."""
        return features.store_features(self._book(*features.INPUTS), self._warehouse)

    def categories(self) -> Tables:
        """Store the month's category ceilings and top categories."""
        return categories.store_categories(
            self._book(*categories.INPUTS), self._warehouse
        )

    def backfill(self) -> Tables:
        """Store category ceilings and top categories for a range of months."""
        book = self._book(*categories.INPUTS)
        options = self.options
        return categories.backfill_categories(
            book, self._warehouse, options.start, options.end
        )

    def decisions(self) -> Tables:
        """Score the stored features and set the export limits."""
        return decisions.store_decisions(
            self._book(*decisions.DECISION_INPUTS), self._warehouse
        )

    def final_limits(self) -> Tables:
        """Overlay the domestic market and apply the category ceilings."""
        return decisions.finalize_limits(
            self._book(*decisions.FINAL_LIMIT_INPUTS), self._warehouse
        )

    def overrides(self) -> Tables:
        """Store the limits in force under the manual overrides."""
        return overrides.store_limits_in_force(
            self._book(*overrides.INPUTS), self._warehouse
        )

    def customer_files(self) -> Tables:
        """Rebuild every customer's credit file."""
        return customer_files.store_customer_files(self._warehouse, self._policy)

    def open_file(self) -> Tables:
        """Show one customer's credit file."""
        rows = self._warehouse.customer_files.open(
            self.options.customer, self.options.months
        )
        return {"credit_file": rows.orderBy("month", ascending=False)}

    def roll_rates(self) -> Tables:
        """Show how open receivables move between states of arrears."""
        return studies.roll_rate_report(self._warehouse, self._policy)

    def labels(self) -> Tables:
        """Store the default labels."""
        return labels.store_labels(self._book(*labels.INPUTS), self._warehouse)

    def panel(self) -> Tables:
        """Bring the monitoring panel up to date."""
        return monitoring.store_panel(self._warehouse, self._policy)

    def monitoring(self) -> Tables:
        """Bring the four monitoring tables up to date with the panel."""
        return monitoring.store_monitoring(
            self._warehouse, self._policy, self.options.afresh
        )

    def export_legacy(self) -> Tables:
        """Write the sixteen single-value tables of older dashboards."""
        return monitoring.export_legacy_metrics(self._warehouse, self.options.to)

    def publish(self) -> Tables:
        """Give the stored tables commented names in the catalog."""
        return publishing.publish_tables(self._warehouse, self.options.namespace)

    def look_up(self) -> Tables:
        """Show one customer's features and decisions from the published tables."""
        options = self.options
        return publishing.look_up_customer(
            self.spark, options.namespace, options.customer
        )

    def explain(self) -> Tables:
        """Tell why final limits moved since the month before."""
        customer = self.options.customer
        months = self.options.months
        return studies.explain_limits(self._warehouse, self._policy, customer, months)

    def check_extract(self) -> Tables:
        """Count the rows, missing keys and repeated keys of the raw tables."""
        return studies.check_extract(self._book().extract)

    def bivariate(self) -> Tables:
        """Study single variables of the panel against default."""
        options, policy = self.options, self._policy
        sample = labelled_sample(self._stored(tables.PANEL), policy)
        label = policy.monitoring.label
        study = BivariateStudy(
            sample, options.variables, label, options.time, options.method
        )
        return studies.bivariate_report(study)

    def validate(self) -> Tables:
        """Compare a score's ranking power in time and out of time."""
        sample = labelled_sample(self._stored(tables.PANEL), self._policy)
        rules = self._policy.monitoring
        return studies.validate_model(
            sample, self.options.score, rules.label, rules.cutoff
        )

    def cap_impact(self) -> Tables:
        """Measure what the category ceiling removes."""
        specs = (tables.DECISIONS, tables.TOP_CATEGORIES, tables.CATEGORY_LIMITS)
        return studies.cap_impact(*map(self._stored, specs), self.options.month)

    def audit(self) -> Tables:
        """Recompute the stored limits and exposures."""
        book = self._book(*labels.INPUTS)
        options = self.options
        return studies.audit_limits(
            book, self._warehouse, options.customer, options.months
        )

    def challenger(self) -> Tables:
        """Fit and store the challenger model."""
        return training.train_challenger(
            self._stored(tables.PANEL), self._warehouse, self._policy
        )

    def calibrate(self) -> Tables:
        """Fit and store the map from score to default probability."""
        return training.calibrate_score(
            self._stored(tables.PANEL), self._warehouse, self._policy
        )

    def stream(self) -> Tables:
        """Keep a live table current."""
        view = _LIVE_VIEWS[self.options.view](self._book(), self._warehouse)
        if self.options.every:
            view.start(self.options.every).awaitTermination()
            return {}
        return {self.options.view: view.catch_up()}

    def query(self) -> Tables:
        """Answer one ready-made question straight from the extract."""
        name = self.options.name
        return {name: run_query(name, self.spark, self.options.input, self._policy)}

    @property
    def _policy(self) -> Policy:
        options = self.options
        rules = tomllib.loads(options.policy.read_text()) if options.policy else {}
        if options.cutoff:
            rules.setdefault("monitoring", {})["cutoff"] = options.cutoff
        return Policy(options.as_of).with_rules(**rules)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.output)

    @property
    def _sources(self) -> dict[str, CatalogSource]:
        listed = (
            tomllib.loads(self.options.sources.read_text())
            if self.options.sources
            else {}
        )
        return {table: CatalogSource(**source) for table, source in listed.items()}

    def _book(self, *required_tables: str) -> CreditBook:
        extract = Extract(self.spark, self.options.input, sources=self._sources)
        extract.require(required_tables)
        return CreditBook(extract, self._policy)

    def _stored(self, spec: tables.TableSpec) -> DataFrame:
        return self._warehouse[spec].read()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradecredit", description="Trade-credit risk on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    day = date.fromisoformat

    def command(
        run: Callable[[Commands], Tables], *folders: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        sub.set_defaults(run=run)
        if "input" in folders:
            sub.add_argument("--input", help="folder of the raw tables")
            sub.add_argument(
                "--sources", type=Path, help="TOML file naming catalog tables instead"
            )
        if "output" in folders:
            sub.add_argument(
                "--output", required=True, help="folder of the stored tables"
            )
        sub.add_argument("--as-of", type=day, required=True, help="the date of the run")
        sub.add_argument(
            "--cutoff", type=day, help="the first month after the baseline"
        )
        sub.add_argument("--policy", type=Path, help="TOML file with rules to change")
        sub.add_argument(
            "--rows", type=int, default=100, help="rows to print of each report"
        )
        sub.add_argument(
            "--save", help="new folder to write the whole reports to, not print them"
        )
        return sub

    both = ("input", "output")
    for run in (
        Commands.close,
        Commands.ledger,
        Commands.features,
        Commands.categories,
    ):
        command(run, *both)
    command(Commands.master, *both)
    command(Commands.intake).add_argument(
        "--sources", type=Path, required=True, help="TOML file"
    )
    stage = command(Commands.stage, "input")
    stage.add_argument("--to", required=True, help="new folder")
    stage.add_argument(
        "--buckets", type=int, help="by default one per shuffle partition"
    )
    backfill = command(Commands.backfill, *both)
    backfill.add_argument("--start", type=day, required=True)
    backfill.add_argument("--end", type=day, required=True)
    for run in (
        Commands.decisions,
        Commands.final_limits,
        Commands.overrides,
        Commands.labels,
    ):
        command(run, *both)
    for run in (Commands.panel, Commands.challenger, Commands.calibrate):
        command(run, "output")
    monitor = command(Commands.monitoring, "output")
    monitor.add_argument(
        "--afresh", action="store_true", help="count unchanged months again too"
    )
    for run in (Commands.customer_files, Commands.roll_rates):
        command(run, "output")
    open_file = command(Commands.open_file, "output")
    open_file.add_argument("--customer", type=int, required=True)
    open_file.add_argument("--months", type=day, nargs="+", default=())
    command(Commands.export_legacy, "output").add_argument(
        "--to", required=True, help="new folder"
    )
    command(Commands.check_extract, "input")

    bivariate = command(Commands.bivariate, "output")
    bivariate.add_argument("--variables", nargs="+", default=studies.DEFAULT_VARIABLES)
    bivariate.add_argument("--time", default="month")
    fitted_methods = [method for method in BINNING_METHODS if method != "explicit"]
    bivariate.add_argument("--method", choices=fitted_methods, default="auto")
    command(Commands.validate, "output").add_argument(
        "--score", default="adjusted_score"
    )
    command(Commands.cap_impact, "output").add_argument("--month", type=day)
    for study in (command(Commands.audit, *both), command(Commands.explain, "output")):
        study.add_argument("--customer", type=int)
        study.add_argument("--months", type=day, nargs="+", default=())
    look_up = command(Commands.look_up)
    look_up.add_argument("--customer", type=int, required=True)
    for named in (command(Commands.publish, "output"), look_up):
        named.add_argument(
            "--namespace", required=True, help="where in the catalog the tables are"
        )

    stream = command(Commands.stream, *both)
    stream.add_argument("view", choices=_LIVE_VIEWS)
    stream.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    query = command(Commands.query)
    query.add_argument(
        "--input", required=True, help="folder of the raw tables, staged or not"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradecredit").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tradecredit {options.command}"
    )
    for name, table in options.run(Commands(spark, options)).items():
        if options.save:
            table.write.parquet(f"{options.save}/{name}")
        else:
            print(name)
            table.show(options.rows, truncate=False)
