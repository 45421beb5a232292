"""Join and aggregation helpers for skewed data, where one group may hold a large share of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_KEYS = ["left_chunk", "right_chunk"]

_NUM_SALTS = 64
_BROADCAST_IDS = 1_000_000
_MAX_BROADCAST_GROUPS = 200_000


def with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``salt`` column that spreads a group's rows across tasks in ``join_summary``."""
    return rows.withColumn("salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))


def salt_bitmask() -> Column:
    """Return an aggregate expression with one bit set for each salt present in the group."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join rows salted by ``with_salt`` to a ``summary`` with at most one row per group.

    Each summary row is replicated once per salt in its ``salts`` bitmask. This spreads a large
    group over many tasks, which adaptive query execution can split further, and adds no overhead
    for single-row groups.
    """
    active_salts = F.expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    replicated = summary.withColumn("salt", explode(active_salts)).drop("salts")
    return rows.join(replicated, [*keys, "salt"]).drop("salt")


def join_stored_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    max_broadcast: int = _MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Like ``join_summary``, but broadcast a small ``summary`` to avoid shuffling wide rows.

    ``summary`` is counted first, so it should be materialized.
    """
    if summary.count() <= max_broadcast:
        return rows.drop("salt").join(broadcast(summary.drop("salts")), list(keys))
    return join_summary(rows, summary.hint("merge"), keys)


def with_group_summary(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: str = "true",
    **figures: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this does not shuffle a whole group into one partition. Rows with a
    null key are dropped.
    """
    rows = with_salt(rows, salt_by)
    agg_exprs = (expr.alias(name) for name, expr in figures.items())
    return join_summary(
        rows, rows.groupBy(*keys).agg(salt_bitmask(), *agg_exprs).filter(having), keys
    )


def with_adaptive_salt(
    rows: DataFrame, key: str, salt_by: str, rows_per_salt: int
) -> DataFrame:
    """Add a ``lane`` salt column whose range scales with group size. Small groups use only lane 0.

    Use this to salt a join against wide data such as text, which is then replicated once per lane
    instead of once for nearly every row of a small group.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(count("*") / rows_per_salt), lit(num_partitions))
    with_counts = with_group_summary(rows, [key], salt_by, lanes=num_salts)
    return with_counts.withColumn("lane", pmod(xxhash64(salt_by), col("lanes"))).drop(
        "lanes"
    )


def replicate_to_tiles(
    rows: DataFrame, chunk: Column, num_partners: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its ``chunk`` with the first ``num_partners`` chunks.

    Tiles are identified by ``TILE_KEYS``. A group split into chunks of bounded size can then be
    self-joined two chunks per task, without comparing any pair of rows twice.
    """
    chunked = rows.withColumn("chunk", chunk)
    chunked = chunked.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    tile_cols = (least("chunk", "partner"), greatest("chunk", "partner"))
    return chunked.withColumns(dict(zip(TILE_KEYS, tile_cols))).drop("partner")


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Semi or anti join on ``doc_id``, broadcasting a small ``ids`` table to avoid shuffling texts.

    ``ids`` is counted first, so it should be materialized.
    """
    ids = ids.select("doc_id")
    right = broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids
    return docs.alias("docs").join(
        right.alias("ids"), F.expr("docs.doc_id = ids.doc_id"), how
    )
