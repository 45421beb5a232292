"""Partition a byte n-gram model into shards that can each score their n-grams independently.

An n-gram backs off through successively shorter contexts, so its shard needs the entries for all of
them. Rows are hash-partitioned by the last two bytes of their context, and the few entries with
shorter contexts are replicated to every shard. A skewed context is split recursively on the
preceding byte, and its own entries (at most 256) are replicated to each resulting shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tradecredit.runtime import materialize

_CONTEXT_KEYS = ["corpus", "context"]
_INITIAL_DEPTH = 2
# Hash partitioning is only balanced if each shard holds several contexts.
_CONTEXTS_PER_SHARD = 4


def assign_shards(df: DataFrame, order: int, shard_rows: int) -> DataFrame:
    """Assign a ``shard`` within each ``corpus``, replicating entries needed by multiple shards.

    ``df`` contains materialized model entries, which have a ``width``, and query n-grams, whose
    width is null. Each query n-gram is assigned to exactly one shard.
    """
    num_shards = ceil(count("*") / shard_rows).alias("shards")
    df = df.join(materialize(df.groupBy("corpus").agg(num_shards)), "corpus")
    is_low_order = coalesce(col("width") <= _INITIAL_DEPTH, lit(False))
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    partitioned = _partition_by_context(
        df.filter(~is_low_order),
        _INITIAL_DEPTH,
        order,
        shard_rows // _CONTEXTS_PER_SHARD,
    )
    replicated = df.filter(is_low_order).withColumn("shard", all_shards)
    return partitioned.drop("context").unionByName(replicated).drop("shards")


def _partition_by_context(
    df: DataFrame, depth: int, order: int, max_rows: int
) -> DataFrame:
    """Shard rows by ``depth`` context bytes, recursively splitting contexts over ``max_rows``."""
    df = df.withColumn("context", _context(depth))
    hashed = df.withColumn("shard", pmod(xxhash64("context"), col("shards")))
    if depth >= order - 1:
        return hashed
    hot_keys = materialize(
        df.groupBy(*_CONTEXT_KEYS).count().filter(col("count") > max_rows)
    )
    if hot_keys.isEmpty():
        return hashed
    skewed = df.join(hot_keys, _CONTEXT_KEYS, "semi")
    is_context_entry = col("width").eqNullSafe(depth + 1)
    resharded = materialize(
        _partition_by_context(
            skewed.filter(~is_context_entry), depth + 1, order, max_rows
        )
    )
    resharded = resharded.withColumn("context", _context(depth))
    replicated = skewed.filter(is_context_entry).join(
        resharded.select(*_CONTEXT_KEYS, "shard").distinct(), _CONTEXT_KEYS
    )
    return (
        hashed.join(hot_keys, _CONTEXT_KEYS, "anti")
        .unionByName(resharded)
        .unionByName(replicated)
    )


def _context(depth: int) -> Column:
    """Return the ``depth`` bytes preceding an n-gram's last byte."""
    return col("gram").bitwiseAND(((1 << 8 * depth) - 1) << 8)
