from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import day, get_executed_plan, table, values
from tradecredit.operators.merges import merge_update
from tradecredit.sources.files import Folder, VersionedRecord
from tradecredit.sources.schemas import MissingColumnsError
from tradecredit.sources.tables import TableSpec
from tradecredit.sources.warehouse import InvalidKeysError, StoredTable, merge_action

NOTES_SPEC = TableSpec(
    "notes",
    "A table for the tests",
    {"month": "date", "name": "string", "frozen": "int", "moving": "int"},
    keys=("month", "name"),
    nullable_keys=("name",),
)
PER_CUSTOMER_SPEC = replace(
    NOTES_SPEC,
    columns={**NOTES_SPEC.columns, "customer_id": "bigint"},
    keys=(*NOTES_SPEC.keys, "customer_id"),
)
SPLIT_SPEC = replace(NOTES_SPEC, nullable_keys=(), moving=("moving",))
FIRST_RUN = day("2025-03-20")
SECOND_RUN = day("2025-04-20")
STORED_ROWS = [(1, "a", 1, 1), (2, "a", 1, 1), (2, None, 1, 1)]
CHANGED_ROWS = [(2, None, 2, None), (3, "b", 2, 2)]


def notes(spark, rows):
    dated_rows = [(month and f"2025-{month:02}-01", *rest) for month, *rest in rows]
    return table(spark, "month date, name string, frozen int, moving int", dated_rows)


def collect_notes(df):
    return values(df, "month(month)", "name", "frozen", "moving")


@pytest.fixture
def stored(spark, warehouse):
    warehouse[NOTES_SPEC].insert(notes(spark, STORED_ROWS), FIRST_RUN)
    return warehouse[NOTES_SPEC]


@pytest.mark.parametrize(
    ("method", "arguments", "changed"),
    [
        ("insert", [], [(2, None, 1, 1), (3, "b", 2, 2)]),
        ("upsert", [], [(2, None, 2, None), (3, "b", 2, 2)]),
        ("update", [["moving"]], [(2, None, 1, None)]),
        ("refresh", [["moving"]], [(2, None, 1, None), (3, "b", 2, 2)]),
    ],
)
def test_merge_is_idempotent(spark, stored, method, arguments, changed):
    for _ in range(2):
        getattr(stored, method)(notes(spark, CHANGED_ROWS), *arguments, SECOND_RUN)
        assert collect_notes(stored.read()) == STORED_ROWS[:2] + changed


def test_conditional_update_changes_only_matching_rows(spark):
    source_df = notes(spark, [(1, "a", 9, 9), (2, "a", 9, 9)])
    target_df = notes(spark, STORED_ROWS)
    updated_df = merge_update(
        target_df, source_df, NOTES_SPEC.keys, ["moving"], when="month(month) = 1"
    )
    assert collect_notes(updated_df) == [(1, "a", 1, 9), *STORED_ROWS[1:]]


def test_audit_columns_track_the_runs_that_wrote_each_row(spark, stored):
    stored.refresh(notes(spark, CHANGED_ROWS), ["moving"], SECOND_RUN)
    audited_df = stored.read(audited=True).filter("updated_at IS NOT NULL")
    assert values(audited_df, "month(month)", merge_action(SECOND_RUN)) == [
        (1, "kept"),
        (2, "kept"),
        (2, "refreshed"),
        (3, "inserted"),
    ]


@pytest.mark.parametrize(
    "rows", [[(2, None, 1, 1), (2, None, 2, 2)], [(None, "a", 1, 1)]]
)
def test_rejects_source_with_duplicate_or_null_keys(spark, stored, rows):
    for write in (stored.upsert, stored.replace):
        with pytest.raises(InvalidKeysError):
            write(notes(spark, rows), SECOND_RUN)
    assert collect_notes(stored.read()) == STORED_ROWS


def test_rejects_source_with_missing_column(spark, stored):
    with pytest.raises(MissingColumnsError, match="frozen"):
        stored.insert(notes(spark, CHANGED_ROWS).drop("frozen"), SECOND_RUN)


def test_empty_source_is_a_noop(spark, stored):
    version = stored.version
    for write in (stored.insert, stored.upsert, stored.replace):
        write(notes(spark, []), SECOND_RUN)
    assert stored.version == version


def test_replace_overwrites_rows_and_schema(spark, warehouse, stored):
    evolved_table = warehouse[
        replace(
            NOTES_SPEC, columns={"month": "date", "name": "string", "new": "string"}
        )
    ]
    evolved_table.replace(
        notes(spark, CHANGED_ROWS).selectExpr("*", "'x' AS new"), SECOND_RUN
    )
    assert values(evolved_table.read()) == [
        (day("2025-02-01"), None, "x"),
        (day("2025-03-01"), "b", "x"),
    ]


def test_create_preserves_rows_unless_truncating(spark, warehouse, stored):
    stored.create()
    warehouse.create_views([NOTES_SPEC])
    assert collect_notes(spark.table("notes")) == STORED_ROWS
    stored.create(emptied=True)
    assert (stored.read().dtypes, stored.read().count()) == (
        list(NOTES_SPEC.columns.items()),
        0,
    )


def test_failure_before_index_commit_leaves_table_unchanged(spark, stored, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_publish)
        stored.upsert(notes(spark, CHANGED_ROWS), SECOND_RUN)
    assert collect_notes(stored.read()) == STORED_ROWS
    assert len(stored.unused_loads()) == 1


def test_readers_have_snapshot_isolation(spark, stored):
    before_df = stored.read()
    read_snapshot = stored.snapshot()
    stored.replace(notes(spark, CHANGED_ROWS), SECOND_RUN)
    assert collect_notes(before_df) == collect_notes(read_snapshot()) == STORED_ROWS


def test_customer_table_is_partitioned_by_month_regardless_of_size(spark, warehouse):
    customer_table = warehouse[PER_CUSTOMER_SPEC]
    customer_table.insert(
        notes(spark, STORED_ROWS).withColumn("customer_id", lit(1)), FIRST_RUN
    )
    customer_table.upsert(
        notes(spark, CHANGED_ROWS).withColumn("customer_id", lit(1)), SECOND_RUN
    )
    partitions = sorted(
        folder.name for folder in Path(customer_table.path).glob("load-*/month=*")
    )
    assert partitions == [f"month=2025-0{month}-01" for month in (1, 2, 2, 3)]
    assert not list(Path(customer_table.path).glob("load-*/*.parquet"))
    assert collect_notes(customer_table.read()) == STORED_ROWS[:2] + CHANGED_ROWS


def test_merge_writes_only_requested_months_and_records_empty_ones(spark, stored):
    stored.upsert(
        notes(spark, CHANGED_ROWS), SECOND_RUN, [day("2025-03-01"), day("2025-04-01")]
    )
    assert collect_notes(stored.read()) == [*STORED_ROWS, CHANGED_ROWS[1]]
    assert stored.covered_months() == [*stored.months(), day("2025-04-01")]
    with pytest.raises(InvalidKeysError):
        stored.refresh(
            notes(spark, CHANGED_ROWS * 2), ["moving"], SECOND_RUN, stored.months()
        )


def test_revise_preserves_first_run_date_and_requires_all_columns(warehouse, stored):
    stored.revise(lambda df: df.withColumn("moving", lit(5)), SECOND_RUN)
    actual = values(stored.read(audited=True), "moving", "first_run_date", "run_date")
    assert actual == [(5, FIRST_RUN, SECOND_RUN)] * 3
    evolved_table = warehouse[
        replace(NOTES_SPEC, columns={**NOTES_SPEC.columns, "new": "int"})
    ]
    with pytest.raises(MissingColumnsError, match="new"):
        evolved_table.revise(lambda df: df, SECOND_RUN)


def test_split_table_adopts_existing_data_without_rewriting_frozen_columns(
    spark, warehouse, monkeypatch
):
    warehouse[NOTES_SPEC].insert(notes(spark, STORED_ROWS[:2]), FIRST_RUN)
    split_table = warehouse[SPLIT_SPEC]
    changes_df = notes(spark, [(2, "a", 2, None), (3, "b", 2, 2)])
    split_table.create()
    frozen_files = set(split_table.frozen.read().inputFiles())
    original_publish = StoredTable._publish

    def fail_between_commits(subtable, loads, after):
        if subtable is split_table.moving:
            raise OSError("stopped")
        original_publish(subtable, loads, after)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "_publish", fail_between_commits)
        split_table.merge(changes_df, SECOND_RUN)
    assert collect_notes(split_table.read()) == STORED_ROWS[:2]
    with pytest.raises(InvalidKeysError):
        split_table.merge(changes_df.union(changes_df), SECOND_RUN)

    split_table.merge(changes_df, SECOND_RUN)
    assert collect_notes(split_table.read()) == [
        STORED_ROWS[0],
        (2, "a", 1, None),
        (3, "b", 2, 2),
    ]
    actions = values(split_table.read(audited=True), "month", merge_action(SECOND_RUN))
    assert [action for _, action in actions] == ["kept", "refreshed", "inserted"]
    new_files = set(split_table.frozen.read().inputFiles()) - frozen_files
    assert values(spark.read.parquet(*new_files), "name") == ["b"]


def test_second_writer_fails_on_version_conflict(spark, tmp_path):
    record = VersionedRecord(spark, str(tmp_path))
    record.publish({"writer": 1}, after=0)
    with pytest.raises(FileExistsError):
        record.publish({"writer": 2}, after=0)
    assert record.latest() == (1, {"writer": 1})


def test_latest_returns_highest_version(spark, tmp_path):
    record = VersionedRecord(spark, str(tmp_path / "new"))
    assert record.latest() == (0, {})
    for version in range(1, 10):
        record.publish({"number": version}, after=version - 1)
        assert record.latest() == (version, {"number": version})


def test_split_merge_skips_join_for_months_whose_keys_all_match(
    spark, warehouse, monkeypatch
):
    split_table = warehouse[SPLIT_SPEC]
    plans = []
    original_write = StoredTable._write

    def capture_plan_and_write(subtable, df):
        plans.append(get_executed_plan(df))
        return original_write(subtable, df)

    split_table.merge(notes(spark, [(1, "a", 1, 1), (2, "a", 1, 1)]), FIRST_RUN)
    monkeypatch.setattr(StoredTable, "_write", capture_plan_and_write)
    split_table.merge(
        notes(spark, [(1, "a", 2, 2), (2, "a", 2, None), (3, "a", 2, 2)]), SECOND_RUN
    )
    assert collect_notes(split_table.read()) == [
        (1, "a", 1, 2),
        (2, "a", 1, None),
        (3, "a", 2, 2),
    ]
    assert len(plans) == 2
    assert not [plan for plan in plans if "Join" in plan]
