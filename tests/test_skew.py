import random
from collections import Counter

import numpy as np
import pytest

from tests.support import index_by_key, table, values
from tradecredit.operators import skew
from tradecredit.operators.quantiles import (
    get_quantile_probabilities,
    compute_exact_quantiles,
)
from tradecredit.runtime import materialize


@pytest.fixture(params=["ordinary path", "heavy path", "too many heavy keys to list"])
def either_path(request, configure, monkeypatch):
    if request.param != "ordinary path":
        configure(skew.MAX_ROWS_PER_KEY_CONF, 20)
    if request.param == "too many heavy keys to list":
        monkeypatch.setattr(skew, "_MOST_LISTED", 0)


@pytest.fixture(scope="module")
def facts():
    rng = random.Random(2)
    keys = [1] * 200 + [None] * 100 + [rng.randint(2, 60) for _ in range(300)]
    rng.shuffle(keys)
    return [(key, position, rng.randint(0, 9)) for position, key in enumerate(keys)]


@pytest.fixture(scope="module")
def rows(spark, facts):
    return materialize(table(spark, "key bigint, position int, amount bigint", facts))


def test_heavy_keys_are_sorted_by_descending_row_count(rows, configure):
    assert skew.heavy_keys(rows, "key") == []
    configure(skew.MAX_ROWS_PER_KEY_CONF, 20)
    assert skew.heavy_keys(rows, "key") == [1, None]


def test_detects_heavy_key_in_highly_compressible_data(spark):
    duplicates_df = materialize(spark.range(3_000_000).selectExpr("7 AS key"))
    assert skew.heavy_keys(duplicates_df, "key") == [7]


def test_thousands_of_heavy_keys_are_all_split_across_partitions(spark, configure):
    configure(skew.MAX_ROWS_PER_KEY_CONF, 20)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts_df = spark.range(2500 * 40).selectExpr("id div 40 AS key")
    totals_df = skew.with_group_totals(facts_df, ["key"], size="count(*)")
    row_counts = Counter(values(totals_df, "key", "size", "spark_partition_id()"))
    assert {size for _, size, _ in row_counts} == {40}
    assert row_counts.total() == 100_000 and max(row_counts.values()) < 40


def test_skew_left_join_has_left_join_semantics(spark, rows, facts, either_path):
    names = {1: "heavy", 2: "light"}
    lookup_df = table(
        spark, "key bigint, name string", [*names.items(), (None, "matches nothing")]
    )
    actual = index_by_key(
        skew.skew_left_join(rows, lookup_df, ["key"]), "position", "name"
    )
    assert actual == {position: names.get(key) for key, position, _ in facts}


def test_group_totals_are_added_to_every_row(rows, facts, either_path):
    sizes = Counter(key for key, _, _ in facts)
    actual = index_by_key(
        skew.with_group_totals(rows, ["key"], size="count(*)"), "position", "size"
    )
    assert actual == {position: sizes[key] for key, position, _ in facts}


def test_running_totals_respect_sort_order(rows, facts, either_path):
    key_totals, running_totals = Counter(), {}
    for key, position, amount in reversed(facts):
        key_totals[key] += amount
        running_totals[position] = key_totals[key]
    totals_df = skew.with_running_totals(rows, ["key"], ["-position"], amount="amount")
    actual = index_by_key(totals_df, "position", "running_amount", "total_amount")
    assert actual == {
        position: (running_totals[position], key_totals[key])
        for key, position, _ in facts
    }


def test_duplicate_rows_are_ranked_across_multiple_partitions(spark, configure):
    configure(skew.MAX_ROWS_PER_KEY_CONF, 20)
    duplicates_df = materialize(
        spark.range(4000, numPartitions=8).selectExpr("1 AS key", "0 AS value")
    )
    ranked_df = skew.with_running_totals(duplicates_df, ["key"], ["value"], rank="1")
    actual = values(ranked_df, "running_rank", "spark_partition_id()")
    assert [rank for rank, _ in actual] == list(range(1, 4001))
    assert max(Counter(partition_id for _, partition_id in actual).values()) <= 2000


def test_exact_quantiles_match_numpy(spark, either_path):
    rng = random.Random(3)
    groups = {
        "tied": [0.0] * 300 + [round(rng.lognormvariate(0, 3), 2) for _ in range(200)],
        "signed": [rng.gauss(0, 1e6) for _ in range(97)],
        "single": [4.5],
    }
    valid_rows = [
        (name, value) for name, samples in groups.items() for value in samples
    ]
    missing_value_rows = [("tied", None), ("signed", float("nan")), ("unknown", None)]
    df = table(spark, "name string, x double", valid_rows + missing_value_rows)
    actual = index_by_key(
        compute_exact_quantiles(df, ["name"], "x", get_quantile_probabilities(7)),
        "name",
        "quantiles",
    )
    assert actual == {
        name: pytest.approx(list(np.quantile(samples, np.linspace(0, 1, 8))), rel=1e-9)
        for name, samples in groups.items()
    }


def test_rejects_quantile_probability_above_one(rows):
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_exact_quantiles(rows, ["key"], "amount", [50])


def test_semi_and_anti_joins_are_exact_despite_bitmap_false_positives(
    spark, either_path, monkeypatch
):
    ids = [None, -(2**63), 2**63 - 1, *range(-70, 300), *[5] * 30, *[6] * 30]
    filter_ids = [-(2**63), -65, -1, 5, 63, 64, 999]
    df, keys_df = (
        table(spark, "id bigint", [(key,) for key in side])
        for side in (ids, filter_ids)
    )
    expected = sorted(key for key in ids if key in filter_ids)
    assert values(skew.prefilter_by_bitmap(df, keys_df), "id") == expected
    monkeypatch.setattr(skew, "_BITMAP_WORDS", 1)
    assert skew.prefilter_by_bitmap(df, keys_df).count() > len(expected)
    assert values(skew.skew_semi_join(df, keys_df), "id") == expected
    assert skew.skew_anti_join(df, keys_df).count() == len(ids) - len(expected)
