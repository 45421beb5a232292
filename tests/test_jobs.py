"""Tests for the warehouse jobs and the CLI, using a small synthetic extract."""

import re
from pathlib import Path

import pytest

from tests.support import (
    POLICY,
    append_raw_file,
    make_billing_history,
    day,
    index_by_key,
    get_executed_plan,
    quote,
    values,
)
from tradecredit import CatalogSource, CreditBook, Warehouse
from tradecredit.cli import Commands, build_parser, main
from tradecredit.functions.sql import with_columns
from tradecredit.jobs import (
    categories,
    decisions,
    features,
    labels,
    monitoring,
    publishing,
    studies,
)
from tradecredit.jobs.close import INPUTS, monthly_close, run_close
from tradecredit.runtime import run_concurrently
from tradecredit.sources import tables
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS, MissingColumnsError
from tradecredit.sources.warehouse import StoredTable


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    monthly_billing = [
        (
            customer,
            f"{year}-{month:02}",
            1000 * customer + month,
            170 * (customer * month % 5),
        )
        for customer in range(1, 7)
        for year in (2023, 2024, 2025, 2026)
        for month in (1, 2, 3, 4)
    ]
    cross_market_row = {
        "integrated_score": 0.5,
        "credit_limit": 9000,
        "domestic_limit": 10,
    }
    rows_by_table = {
        **make_billing_history(monthly_billing),
        "fx_quotes": [quote("CLP", "900", "2020-01-01", "2030-01-01")],
        "party_links": [{"child_id": 2, "parent_id": 1}],
        "cross_market": [cross_market_row],
    }
    extract_dir = tmp_path_factory.mktemp("extract")
    for name in RAW_TABLE_SCHEMAS:
        append_raw_file(spark, extract_dir, name, rows_by_table.get(name, []))
    return extract_dir


@pytest.fixture(scope="module")
def book(spark, folder) -> CreditBook:
    return CreditBook.open(spark, str(folder), POLICY)


@pytest.fixture(scope="module")
def unbroken_close(spark, folder, tmp_path_factory):
    """Run an uninterrupted monthly close that resolves its inputs only by catalog table name."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("closed")))
    for name in INPUTS:
        spark.catalog.createTable(f"raw_{name}", f"{folder}/{name}.parquet")
    sources = {name: CatalogSource(f"raw_{name}") for name in INPUTS}
    return warehouse, run_close(spark, None, warehouse.folder, POLICY, sources)


@pytest.fixture(scope="module")
def closed(unbroken_close) -> Warehouse:
    return unbroken_close[0]


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list]:
    return {spec.name: values(warehouse[spec].read()) for spec in tables.ALL_TABLES}


def collect_reports(spark, reports) -> dict[str, list]:
    results = run_concurrently(
        spark, *(lambda name=name: reports[name].collect() for name in reports)
    )
    return dict(zip(reports, results, strict=True))


def test_close_returns_reports_for_every_stage(spark, unbroken_close):
    reports = collect_reports(spark, unbroken_close[1])
    table_names = [spec.name for spec in tables.ALL_TABLES]
    assert [row.table_name for row in reports["health"]] == table_names
    assert all(row.n_rows > 0 and row.duplicate_keys == 0 for row in reports["health"])
    assert all(
        row.has_rows for name in reports if "upstream" in name for row in reports[name]
    )
    assert all(row.n_rows == row.feature_rows for row in reports["decisions.checks"])
    assert dict(reports["inputs"])["parties"] is False
    assert reports["final_limits.feed_reach"][0].customers == 1
    assert {row.month for row in reports["final_limits.largest_reductions"]} == {
        POLICY.month
    }
    assert len(reports["monitoring.recent_performance"]) == 24


def test_close_retried_after_failures_matches_uninterrupted_run(
    book, warehouse, closed, monkeypatch
):
    original_publish = StoredTable._publish
    tables_to_fail = {"features", "decisions", "period_metrics"}

    def fail_once_per_table(stored_table, loads, after):
        if loads and stored_table.spec.name in tables_to_fail:
            tables_to_fail.remove(stored_table.spec.name)
            raise OSError("stopped")
        original_publish(stored_table, loads, after)

    monkeypatch.setattr(StoredTable, "_publish", fail_once_per_table)
    while tables_to_fail:
        with pytest.raises(OSError, match="stopped"):
            monthly_close(book, warehouse)
    monthly_close(book, warehouse)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(closed)


def test_jobs_skip_writes_when_nothing_is_pending(book, closed):
    specs = (tables.FEATURES, tables.PORTFOLIO, tables.DECISIONS, tables.PANEL)
    versions = [closed[spec].version for spec in specs]
    assert features.store_features(book, closed)["pending_vintages"].isEmpty()
    decisions.store_decisions(book, closed)
    monitoring.store_panel(closed, POLICY)
    assert [closed[spec].version for spec in specs] == versions


def test_incremental_runs_match_full_run_without_late_arriving_data(
    book, warehouse, closed
):
    for run_book in (book.as_known_on(day("2025-03-20")), book):
        features.store_features(run_book, warehouse)
        categories.catch_up_categories(run_book, warehouse)
        decisions.store_decisions(run_book, warehouse)
        decisions.finalize_limits(run_book, warehouse)
        labels.store_labels(run_book, warehouse)
        monitoring.store_panel(warehouse, run_book.policy)
    for spec in tables.ALL_TABLES[:5]:
        assert values(warehouse[spec].read()) == values(closed[spec].read())

    # Labels older than the second run's lookback window keep their values from the first run.
    panel = warehouse[tables.PANEL]
    lookback_filter = "month >= '2024-06-01'"
    expected = closed[tables.PANEL]
    assert values(panel.read().filter(lookback_filter)) == values(
        expected.read().filter(lookback_filter)
    )
    assert values(panel.frozen.read()) == values(expected.frozen.read())
    frozen_months, mutable_months = (
        values(
            subtable.read(audited=True).filter(f"run_date = '{POLICY.as_of}'"), "month"
        )
        for subtable in (panel.frozen, panel.moving)
    )
    assert (frozen_months[0], mutable_months[0]) == (
        day("2025-04-01"),
        day("2024-06-01"),
    )
    assert len(list(Path(panel.frozen.path).glob("load-*/month=*"))) == len(
        panel.months()
    )


def test_close_rejects_missing_columns_before_writing(book, warehouse):
    extract = book.extract.with_table("parties", book.extract["parties"].drop("tax_id"))
    with pytest.raises(MissingColumnsError, match="tax_id"):
        monthly_close(CreditBook(extract, POLICY), warehouse)
    assert not Path(warehouse.folder).exists()


def test_monitoring_raises_on_empty_baseline(closed):
    early_cutoff_policy = POLICY.with_rules(monitoring={"cutoff": day("2020-01-01")})
    with pytest.raises(monitoring.EmptyBaselineError):
        monitoring.store_monitoring(closed, early_cutoff_policy)


def test_backfill_reports_failed_months_and_completes_on_rerun(
    book, warehouse, closed, monkeypatch
):
    start = day("2025-02-15")
    end = day("2025-05-31")
    original_store_months = categories._store_months

    def fail_april_batch(book, warehouse, first_month, last_month):
        if first_month == day("2025-04-01"):
            raise OSError("stopped")
        original_store_months(book, warehouse, first_month, last_month)

    with monkeypatch.context() as patch, pytest.raises(
        categories.BackfillError
    ) as exc_info:
        patch.setattr(categories, "_store_months", fail_april_batch)
        categories.backfill_categories(book, warehouse, start, end, months_per_batch=2)
    assert exc_info.value.failed_months == [day("2025-04-01"), day("2025-05-01")]

    reports = categories.backfill_categories(
        book, warehouse, day("2025-03-01"), day("2025-08-01")
    )
    assert index_by_key(reports["outcomes"], "month(month)", "outcome") == {
        **dict.fromkeys(range(3, 8), "stored"),
        8: "no orders",
    }
    for spec in (tables.CATEGORY_LIMITS, tables.TOP_CATEGORIES):
        expected_df = (
            closed[spec].read().filter("month BETWEEN '2025-02-01' AND '2025-08-01'")
        )
        assert values(warehouse[spec].read()) == values(expected_df)


def test_published_tables_reflect_later_loads_across_sessions(spark, warehouse, closed):
    data_dictionary_df = publishing.publish_tables(warehouse, "credit_test")[
        "dictionary"
    ]
    assert set(values(data_dictionary_df, "n_rows")) == {0}
    decisions_df = closed[tables.DECISIONS].read().filter("month >= '2026-04-01'")
    warehouse[tables.DECISIONS].insert(decisions_df, POLICY.as_of)
    updates_df = with_columns(
        decisions_df.filter("month = '2026-05-01'"), final_limit="0.5"
    )
    Warehouse(spark, warehouse.folder)[tables.DECISIONS].upsert(
        updates_df, POLICY.as_of
    )

    other_session = spark.newSession()
    customer_reports = publishing.look_up_customer(other_session, "credit_test", 3)
    assert [
        row.final_limit == 0.5 for row in customer_reports["decisions"].collect()
    ] == [True, False]
    assert customer_reports["features"].isEmpty()
    assert (
        other_session.catalog.getTable("credit_test.decisions").description
        == tables.DECISIONS.purpose
    )
    column_comments = index_by_key(
        other_session.sql("DESCRIBE credit_test.decisions"), "col_name", "comment"
    )
    assert column_comments["final_limit"].endswith("in USD")

    april_df = other_session.table("credit_test.decisions").filter(
        "month = '2026-04-01'"
    )
    assert {Path(file).parent.name for file in april_df.inputFiles()} == {
        "month=2026-04-01"
    }
    registered_tables_df = other_session.sql(
        "SHOW TABLES IN credit_test_files LIKE 'decisions*'"
    )
    assert values(registered_tables_df, "tableName") == ["decisions_v2", "decisions_v3"]
    partition = "credit_test_files.decisions_v3 PARTITION (month = '2026-04-01')"
    details = dict(
        values(
            other_session.sql(f"DESCRIBE EXTENDED {partition}"), "col_name", "data_type"
        )
    )
    assert details["Partition Statistics"].endswith(" 6 rows")


def test_failed_publish_keeps_previous_version_visible(
    spark, warehouse, closed, monkeypatch
):
    panel_df = closed[tables.PANEL].read().filter("month >= '2026-04-01'")
    warehouse[tables.PANEL].merge(with_columns(panel_df, final_limit="1"), POLICY.as_of)
    warehouse.publish([tables.PANEL], "credit_stopped")
    original_sql = spark.sql

    def fail_on_alter_table(statement: str):
        if statement.startswith("ALTER TABLE"):
            raise OSError("stopped")
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(spark, "sql", fail_on_alter_table)
        warehouse[tables.PANEL].merge(
            with_columns(panel_df, final_limit="2"), POLICY.as_of
        )
    assert values(spark.table("credit_stopped.panel"), "final_limit") == [1] * 12
    warehouse.publish([tables.PANEL], "credit_stopped")
    assert values(spark.table("credit_stopped.panel"), "final_limit") == [2] * 12


def test_single_customer_studies_push_down_group_filter(book, closed, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    for run_study in (
        lambda customer_id: studies.audit_limits(book, closed, customer_id)["limits"],
        lambda customer_id: studies.explain_limits(closed, POLICY, customer_id)[
            "changes"
        ],
    ):
        customer_df = run_study(2)
        filters = re.findall(
            r"PushedFilters: \[(.*?)\]", get_executed_plan(customer_df)
        )
        assert len(filters) >= 2 and all(
            "EqualTo(group_id,1)" in pushed for pushed in filters
        )
        assert (
            values(customer_df)
            == values(run_study(None).filter("customer_id = 2"))
            != []
        )


def test_single_customer_audit_accounts_for_entire_group(spark, book, closed):
    reports = collect_reports(
        spark, studies.audit_limits(book, closed, 2, [day("2025-03-10")])
    )
    assert [(row.customer_id, row.finding) for row in reports["limits"]] == [
        (2, "match")
    ]
    (reconciliation,) = reports["exposure_reconciliation"]
    assert (reconciliation.vintage, reconciliation.residual) == (day("2025-02-01"), 0)
    assert (
        sum(row.billed for row in reports["exposure_trail"])
        == reconciliation.billing_total
    )
    assert (
        sum(row.amount_usd for row in reports["exposure_installments"])
        == reconciliation.billing_total
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("categories --input {input} --output {fresh}", "bounds_ok"),
        ("check-extract --input {input}", "largest_key_rows"),
        ("audit --input {input} --output {closed} --customer 1", "residual"),
        ("explain --output {closed} --customer 1 --months 2025-03-01", "main_driver"),
        ("overrides --input {input} --output {closed}", "decisions_changed"),
        ("roll-rates --output {closed}", "unbilled"),
        ("challenger --output {closed}", "score_name"),
        ("cap-impact --output {closed} --month 2026-05-20", "reduction_rank"),
        ("validate --output {closed} --score integrated_score", "Out-of-Time"),
        (
            "bivariate --output {closed} --variables band score --method width",
            "r_squared",
        ),
        ("calibrate --output {closed}", "probability"),
        ("export-legacy --output {closed} --to {fresh} --rows 1", "coefficient"),
        ("stream ceilings --input {input} --output {fresh}", "ceiling_usd"),
    ],
    ids=lambda param: param.split()[0],
)
def test_cli_command_prints_reports(folder, closed, tmp_path, capsys, command, shown):
    args = command.format(
        input=folder, closed=closed.folder, fresh=tmp_path / "new"
    ).split()
    main([*args, "--as-of", "2026-05-20"])
    assert shown in capsys.readouterr().out


def test_open_file_command_reads_built_customer_files(closed, capsys):
    for command in ("customer-files", "open-file --customer 2 --months 2025-03-10"):
        main([*command.split(), "--output", closed.folder, "--as-of", "2026-05-20"])
    assert capsys.readouterr().out.count("|2          |2025-03-01|1  ") == 1


def test_individual_commands_match_full_close(
    spark, folder, warehouse, closed, tmp_path
):
    main(f"stage --input {folder} --to {tmp_path}/staged --as-of 2026-05-20".split())
    input_arg = f"--input {tmp_path}/staged"
    for command in (
        f"ledger {input_arg}",
        f"master {input_arg}",
        f"features {input_arg}",
        f"backfill {input_arg} --start 2020-01-01 --end 2026-05-20",
        f"decisions {input_arg}",
        f"final-limits {input_arg}",
        f"labels {input_arg}",
        "panel",
        "monitoring --cutoff 2024-01-01",
    ):
        args = f"{command} --output {warehouse.folder} --as-of 2026-05-20".split()
        options = build_parser().parse_args(args)
        options.run(Commands(spark, options))
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(closed)


def test_policy_file_overrides_default_rules(spark, folder, tmp_path):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text(
        '[categories.order_types]\nCEREALS = ["RICE"]\n'
        "[[currency.foreign]]\n"
        'code = "USD"\nquoted_as = "CLP"\nrate_type = "B"\nusd_per_unit = true\n'
    )
    command = f"query categorized_orders --input {folder} --as-of 2026-05-20"
    main(
        [
            *command.split(),
            "--policy",
            str(policy_path),
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved" / "categorized_orders"))
    assert set(values(saved_df, "category", "amount_usd / amount")) == {
        ("CEREALS", 900)
    }
