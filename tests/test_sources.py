from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader

from tests.support import append_raw_file, make_book, day, table, values
from tradecredit import Extract
from tradecredit.operators.quality import key_health
from tradecredit.queries.ledger import name_alias_import
from tradecredit.runtime import CHECKPOINT_DIR_CONF, materialize, create_scratch_folder
from tradecredit.sources.jdbc import DatabaseQuery
from tradecredit.sources.schemas import MissingColumnsError


def test_rejects_file_missing_a_schema_column(spark, tmp_path):
    append_raw_file(spark, tmp_path, "name_aliases", [{"customer_name": "A"}])
    spark.range(1).toDF("order_id").write.parquet(
        str(tmp_path / "order_due_dates.parquet")
    )
    extract = Extract(spark, str(tmp_path))
    extract.require(["name_aliases"])
    with pytest.raises(
        MissingColumnsError, match="order_due_dates lacks the columns: due_date"
    ):
        extract.require(["name_aliases", "order_due_dates"])


def test_external_table_columns_are_renamed_and_cast(spark):
    external_df = table(
        spark, "number int, due_date string, other int", [(1, "2025-01-02", 3)]
    )
    renames = {"number": "order_id"}
    extract = Extract(spark, "unused").with_table(
        "order_due_dates", external_df, renames
    )
    assert extract["order_due_dates"].dtypes == [
        ("order_id", "bigint"),
        ("due_date", "date"),
    ]
    assert values(extract["order_due_dates"]) == [(1, day("2025-01-02"))]


def test_point_in_time_run_reads_only_rows_loaded_before_as_of_date(spark):
    load_times = {1: "2025-11-19T23:59:59.999999", 2: "2025-11-20T00:00:00"}
    orders = [
        {"order_id": order_id, "loaded_at": loaded_at}
        for order_id, loaded_at in load_times.items()
    ]
    book = make_book(spark, sales_orders=orders)
    as_of_book = book.as_known_on(day("2025-11-20"))
    assert values(as_of_book.extract["sales_orders"], "order_id") == [1]
    assert as_of_book.policy.last_vintage == day("2025-10-01")


def test_reads_aliases_over_jdbc_when_database_is_given(spark, monkeypatch):
    # Dummy URL and credentials; no connection is opened.
    url = "jdbc:example://nowhere.invalid/names"
    credentials = {"user": "someone", "password": "made-up"}
    database = DatabaseQuery(url, "SELECT * FROM aliases", credentials)
    captured_options = {}
    aliases_df = table(
        spark, "CUSTOMER_NAME string, CLEAN_NAME string", [("a ", "A"), (None, "B")]
    )

    def capture_options(reader, **options):
        captured_options.update(options)
        return reader

    monkeypatch.setattr(DataFrameReader, "options", capture_options)
    monkeypatch.setattr(DataFrameReader, "load", lambda self: aliases_df)

    assert values(name_alias_import(spark, "unused", database)) == [("a ", "A", 1)]
    assert captured_options == {
        "url": url,
        "query": "SELECT * FROM aliases",
        **credentials,
    }
    assert "made-up" not in repr(database)

    captured_options.clear()
    DatabaseQuery(url, "SELECT 1 AS n", {"partitionColumn": "n"}).read(spark)
    assert captured_options == {
        "url": url,
        "dbtable": "(SELECT 1 AS n) listed",
        "partitionColumn": "n",
    }


def test_key_health_counts_null_and_duplicate_keys(spark):
    keys = [(1, "a"), (1, "a"), (1, "a"), (1, "A"), (None, "a"), (None, "a"), (2, None)]
    df = table(spark, "number int, name string", keys)
    assert values(key_health(df, "t", df.columns)) == [("t", 7, 3, 2, 1, 3)]
    assert values(key_health(df.limit(0), "t", df.columns)) == [("t", 0, 0, 0, 0, 0)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
