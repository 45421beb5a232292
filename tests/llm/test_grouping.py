import pytest
from pyspark.sql.functions import count

from tests.support import index_by_key
from tradecredit.llm.grouping import (
    with_adaptive_salt,
    join_stored_summary,
    with_salt,
    salt_bitmask,
)
from tradecredit.runtime import materialize


@pytest.mark.parametrize(("max_broadcast", "broadcasts"), [(2, True), (1, False)])
def test_stored_summary_is_broadcast_only_within_threshold(
    spark, max_broadcast, broadcasts
):
    salted_df = with_salt(
        spark.range(200).selectExpr("id", "least(id, 2) AS cell"), "id"
    )
    counts_df = salted_df.groupBy("cell").agg(
        count("*").alias("members"), salt_bitmask()
    )
    summary_df = materialize(counts_df.filter("cell > 0"))
    joined_df = join_stored_summary(salted_df, summary_df, ["cell"], max_broadcast)
    assert joined_df.columns == ["cell", "id", "members"]
    assert index_by_key(joined_df, "id", "members") == {1: 1} | dict.fromkeys(
        range(2, 200), 198
    )
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcasts


def test_adaptive_salt_splits_only_large_groups(spark, configure):
    configure("spark.sql.shuffle.partitions", 4)
    df = spark.range(1000).selectExpr("id", "int(id >= 50) + int(id >= 150) AS leader")
    bucket_sizes = (
        with_adaptive_salt(df, "leader", "id", 50)
        .groupBy("leader", "lane")
        .count()
        .collect()
    )
    assert sorted(row[:2] for row in bucket_sizes) == [
        (0, 0),
        (1, 0),
        (1, 1),
        *((2, n) for n in range(4)),
    ]
    assert sum(row[2] for row in bucket_sizes) == 1000
    assert max(row[2] for row in bucket_sizes) < 260
