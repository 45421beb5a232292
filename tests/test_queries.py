"""Run every query on a sample extract, checking its plans and comparing to SQL or brute force."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests import brute_force
from tests.support import assert_tables_equal, run_reference_sql
from tradecredit import CreditBook, Extract
from tradecredit.operators.skew import MAX_ROWS_PER_KEY_CONF
from tradecredit.policy import Policy
from tradecredit.queries import DEFAULT_POLICY
from tradecredit.queries.catalog import discover_queries, run_query
from tradecredit.queries.definitions import has_definition
from tradecredit.sources.schemas import RAW_TABLE_SCHEMAS

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_definition(name)]

# Together these queries cover every code path that handles skewed keys.
SKEW_SENSITIVE = [
    "installment_ledger",
    "ledger_incremental_load",
    "receivables_with_claims",
    "ledger_exclusions",
    "customer_master",
    "master_incremental_load",
    "customer_profiles",
    "economic_groups",
    "portfolio_benchmark",
    "combine_markets",
    "market_overlay",
    "capped_customers",
    "model_validation_job",
    "bivariate_report_job",
    "exposure_installments",
    "stream_realized_overdue",
    "stream_limit_usage",
    "ultimate_parents",
    "related_party_clusters",
]


@dataclass
class QueryRuns:
    """Results and plans of queries run concurrently on one book to compute shared stages once."""

    results: dict[str, Future] = field(default_factory=dict)
    plans: list[str] = field(default_factory=list)

    def note_plan(self, df: DataFrame) -> None:
        self.plans.append(df._jdf.queryExecution().sparkPlan().toString())


def run_queries(spark: SparkSession, folder: str, names: Iterable[str]) -> QueryRuns:
    # Copy the policy so that the identity check below catches queries falling back to the default.
    runs = QueryRuns()
    book = CreditBook(Extract(spark, folder), replace(DEFAULT_POLICY))

    def with_plan_capture(write: Callable[..., None]) -> Callable[..., None]:
        def wrapper(writer: DataFrameWriter, *args: str, **kwargs: str) -> None:
            runs.note_plan(writer._df)
            write(writer, *args, **kwargs)

        return wrapper

    def open_shared_book(
        session: SparkSession, path: str, policy: Policy
    ) -> CreditBook:
        assert (session, path) == (spark, folder) and policy is book.policy
        return book

    def run_with_reference(name: str) -> tuple[pa.Table, pa.Table | None]:
        df = run_query(name, spark, folder, book.policy)
        runs.note_plan(df)
        return df.toArrow(), (
            run_reference_sql(name, folder) if has_definition(name) else None
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(CreditBook, "open", open_shared_book)
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_capture(getattr(DataFrameWriter, method)),
            )
        runs.results.update(
            (name, pool.submit(run_with_reference, name)) for name in names
        )
    return runs


def get_selected_queries(
    request: pytest.FixtureRequest, names: Iterable[str]
) -> list[str]:
    """Return the queries the fixture's selected tests need, or all if a test has no ``name``."""
    requested_names = {
        test.callspec.params.get("name") if hasattr(test, "callspec") else None
        for test in request.session.items
        if test.path == request.path and request.fixturename in test.fixturenames
    }
    return [
        name for name in names if name in requested_names or None in requested_names
    ]


@pytest.fixture(scope="module")
def sample_folder(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def sample(
    request: pytest.FixtureRequest, spark: SparkSession, sample_folder: str
) -> QueryRuns:
    return run_queries(spark, sample_folder, get_selected_queries(request, QUERIES))


@pytest.fixture(scope="module")
def skewed(request, spark, data_folder, tmp_path_factory) -> QueryRuns:
    folder = tmp_path_factory.mktemp("skewed")
    write_skewed_extract(data_folder / "sf0.001", folder)
    spark.conf.set(MAX_ROWS_PER_KEY_CONF, "3")
    try:
        return run_queries(
            spark, str(folder), get_selected_queries(request, SKEW_SENSITIVE)
        )
    finally:
        spark.conf.unset(MAX_ROWS_PER_KEY_CONF)


def write_skewed_extract(source: Path, target: Path) -> None:
    """Copy an extract, moving a third of the rows to one key and injecting nulls and duplicates."""
    skewed_columns = {
        "sales_orders": ["customer_id", "customer_name"],
        "installments": ["order_id"],
        "sales_channels": ["payer_id"],
        "parties": ["tax_id"],
        "party_links": ["parent_id"],
    }
    rng = np.random.default_rng(7)
    for name in RAW_TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        if name not in ("payment_methods", "cross_market", "limit_overrides"):
            columns = dict(zip(table.column_names, table.columns, strict=True))
            for column in skewed_columns.get(name, []):
                counts = pc.value_counts(columns[column].drop_null()).to_pylist()
                hot_key = max(counts, key=lambda entry: entry["counts"])["values"]
                skew_mask = rng.random(table.num_rows) < 1 / 3
                columns[column] = pc.if_else(skew_mask, hot_key, columns[column])
            for column in sorted(set(columns) - {"loaded_at", "party_id"}):
                null_mask = rng.random(table.num_rows) < 0.02
                columns[column] = pc.if_else(null_mask, None, columns[column])
            table = pa.table(columns)
            table = pa.concat_tables(
                [table, table.filter(rng.random(table.num_rows) < 0.05)]
            )
        pq.write_table(table, target / f"{name}.parquet")


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
def test_query_matches_reference_sql_with_skewed_keys(skewed, name):
    assert_tables_equal(*skewed.results[name].result())


@pytest.mark.parametrize(
    "pattern",
    [
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython|InPandas|InArrow",
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) NULLS)",
    ],
    ids=["cross join", "nested loop", "Python per row", "window over a whole table"],
)
def test_plans_avoid_expensive_operators(sample, pattern):
    assert len(sample.plans) > len(QUERIES)
    assert not [plan for plan in sample.plans if re.search(pattern, plan)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder):
    plan = (
        QUERIES["realized_overdue"](spark, sample_folder)
        ._jdf.queryExecution()
        .explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
                "formatted"
            )
        )
    )
    scan = next(part for part in plan.split("\n\n") if "installments.parquet" in part)
    assert "In(financial_position" in scan
    assert "debtor_id" not in scan


def get_query_result(runs: QueryRuns, name: str) -> pd.DataFrame:
    return runs.results[name].result()[0].to_pandas()


@pytest.fixture(scope="module")
def labelled(sample_folder) -> pd.DataFrame:
    return run_reference_sql("labelled_sample", sample_folder).to_pandas()


@pytest.fixture(scope="module")
def feature_values(sample_folder) -> pd.DataFrame:
    return (
        run_reference_sql("monitored_values", sample_folder)
        .to_pandas()
        .dropna(subset="value")
    )


def test_published_tables_are_stored_in_warehouse_dir(spark, sample):
    sample.results["catalog_publish_job"].result()
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    for name in ("panel", "portfolio"):
        files = spark.table(f"tradecredit_trial.{name}").inputFiles()
        assert files and all(warehouse_dir in file for file in files)


def test_approx_medians_are_within_rank_error(sample, sample_folder):
    buckets = run_reference_sql("severity_buckets", sample_folder).to_pandas()
    exact = buckets.groupby(["vintage", "bucket"])["overdue_pct"].agg(sorted)
    estimates = get_query_result(sample, "approx_severity_medians")
    assert len(estimates) == len(exact)
    for row in estimates.itertuples():
        sorted_values = exact[row.vintage, row.bucket]
        assert row.customers == len(sorted_values)
        assert brute_force.is_within_rank_error(
            row.median_estimate, sorted_values, 0.5, 0.001
        )


def test_approx_quantiles_are_within_rank_error(sample, feature_values):
    exact = (
        feature_values.query("period == 'Train'")
        .groupby("feature")["value"]
        .agg(sorted)
    )
    estimates = get_query_result(sample, "approx_baseline_quantiles")
    assert sorted(estimates.pct) == sorted([20, 40, 60, 80] * len(exact))
    for row in estimates.itertuples():
        assert row.n_values == len(exact[row.feature])
        assert brute_force.is_within_rank_error(
            row.edge, exact[row.feature], row.pct / 100, 0.001
        )


def test_approx_category_reach_is_close_to_exact_distinct_counts(sample, sample_folder):
    sales = (
        run_reference_sql("trailing_sales", sample_folder)
        .to_pandas()
        .fillna({"category": ""})
    )
    estimates = get_query_result(sample, "approx_category_reach").fillna(
        {"category": ""}
    )
    for span in (3, 24):
        exact = sales[sales.months_before <= span].groupby(["month", "category"])
        actual = estimates[estimates.span_months == span].set_index(
            ["month", "category"]
        )
        actual = actual.sort_index()
        assert actual.order_rows.to_dict() == exact.size().to_dict()
        assert np.allclose(
            actual.order_estimate, exact.order_id.nunique(), rtol=0.04, atol=1
        )
        assert np.allclose(
            actual.customer_estimate, exact.customer_id.nunique(), rtol=0.04, atol=1
        )


def test_approx_ks_and_auc_are_close_to_exact(sample, feature_values):
    groups = feature_values.dropna().groupby(["period", "feature"])
    exact = {key: group for key, group in groups if group.bad_1m.nunique() == 2}
    estimates = get_query_result(sample, "approx_discrimination")
    assert len(estimates) == len(exact)
    for row in estimates.itertuples():
        group = exact[row.period, row.feature]
        assert (row.goods, row.bads) == ((group.bad_1m == 0).sum(), group.bad_1m.sum())
        ks_and_auc = brute_force.ks_and_auc(group.value, group.bad_1m)
        assert (row.ks_estimate, row.auc_estimate) == pytest.approx(
            ks_and_auc, abs=0.005
        )


def test_optimal_bins_are_valid_and_maximize_information_value(sample, labelled):
    actual = get_query_result(sample, "optimal_bins").sort_values("bin_no")
    assert actual.variable.nunique() == 6
    for variable, bins in actual.groupby("variable"):
        values = labelled[variable]
        labels = labelled.bad_1m
        goods, bads = brute_force.class_counts(values, labels, bins.upper_edge.dropna())
        assert (list(bins.goods), list(bins.bads)) == (list(goods), list(bads))
        assert brute_force.is_valid_binning(goods, bads)
        max_iv = brute_force.max_information_value(values, labels, max_bins=5)
        assert bins.iv_total.max() == pytest.approx(max_iv)


def test_learned_band_cuts_maximize_information_value(sample, labelled):
    (row,) = get_query_result(sample, "optimal_band_cuts").itertuples()
    scores = labelled.adjusted_score
    labels = labelled.bad_1m
    current_counts = brute_force.class_counts(scores, labels, [0.02, 0.30])
    learned_counts = brute_force.class_counts(
        scores, labels, [row.low_cut, row.high_cut]
    )
    assert row.samples == len(labelled)
    assert row.current_iv == pytest.approx(
        brute_force.information_value(*current_counts)
    )
    assert row.learned_iv == pytest.approx(
        brute_force.information_value(*learned_counts)
    )
    assert row.learned_iv == pytest.approx(
        brute_force.max_information_value(scores, labels, 3)
    )
    assert row.iv_gain == pytest.approx(row.learned_iv - row.current_iv)


def test_challenger_out_of_time_auc_does_not_regress(sample, labelled):
    scored = get_query_result(sample, "challenger_scorecard")
    in_time, out_of_time = (
        scored[scored.fold == fold] for fold in ("In-Time", "Out-of-Time")
    )
    champion_auc = (
        get_query_result(sample, "model_validation_job")
        .set_index("fold")
        .auc["Out-of-Time"]
    )
    assert len(scored) == len(labelled)
    assert scored.probability.between(0, 1).all()
    assert in_time.probability.mean() == pytest.approx(in_time.bad_1m.mean(), abs=0.001)
    assert (
        brute_force.ks_and_auc(out_of_time.probability, out_of_time.bad_1m)[1]
        >= champion_auc - 0.01
    )


def test_calibration_matches_reference_isotonic_regression(sample, labelled):
    training = labelled[labelled.fold == "In-Time"]
    scored = get_query_result(sample, "score_calibration")
    expected = brute_force.reference_isotonic_fit(
        training.adjusted_score, training.bad_1m, at=scored.adjusted_score
    )
    assert len(scored) == len(get_query_result(sample, "risk_scores"))
    assert np.allclose(scored.probability, expected, rtol=0, atol=1e-12)
