import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tests.llm.support import reference_components
from tests.support import index_by_key, table, values
from tradecredit.llm import grouping
from tradecredit.llm.components import connected_components, spanning_edges


def non_root_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = reference_components({node for edge in edges for node in edge}, edges)
    return {node: root for node, root in roots.items() if root != node}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_connect_each_node_to_its_root(edges):
    star_edges = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(star_edges["high"], star_edges["low"])) == non_root_components(
        edges
    )


def test_finds_components_spanning_multiple_tasks(spark):
    rng = random.Random(4)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (-1, 900),
    ]
    edges = rng.sample([(max(edge), min(edge)) for edge in edges], len(edges))
    components_df = connected_components(
        table(spark, "high bigint, low bigint", edges), links_per_task=16
    )
    assert index_by_key(components_df, "node", "component_id") == non_root_components(
        edges
    )


def test_skewed_group_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(4001).selectExpr("id", "id div 4000 AS key")
    result_df = grouping.with_group_summary(
        df, ["key"], "id", "size > 1", size=count("*")
    )
    actual = values(result_df, "size", "spark_partition_id()")
    assert [size for size, _ in actual] == [4000] * 4000
    assert np.bincount([partition_id for _, partition_id in actual]).max() < 2000


def test_filter_by_ids_is_independent_of_broadcast_threshold(spark, monkeypatch):
    docs = table(spark, "doc_id bigint", [(1,), (2,), (2,), (None,)])
    ids_df = table(spark, "doc_id bigint", [(2,), (3,)])
    for threshold in (0, 10):
        monkeypatch.setattr(grouping, "_BROADCAST_IDS", threshold)
        assert values(grouping.filter_by_ids(docs, ids_df, "anti"), "doc_id") == [
            1,
            None,
        ]
