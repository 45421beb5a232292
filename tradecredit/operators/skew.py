"""Skew-aware joins and windows that stay parallel when one key holds a large share of the rows.

Aggregations need no skew handling, because Spark partially aggregates before the shuffle. Joins and
windows, however, send all rows for a key to a single task. The functions here use that cheap default
plan for non-skewed keys and distribute heavy keys across tasks. If there are too many heavy keys to
collect, all keys are distributed, with no broadcast of per-key data. Every strategy returns the
same rows.

Unless the caller passes ``heavy_values``, detecting heavy keys takes an extra pass over the key
column, so the input should be a scan or a materialized table.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tradecredit.functions.sql import Scalar, aggregate, with_columns
from tradecredit.runtime import materialize

MAX_ROWS_PER_KEY_CONF = "spark.tradecredit.maxRowsPerKey"
PARTITION_COLUMN_PREFIX = "_lane_of_"
_DEFAULT_MAX_ROWS_PER_KEY = "200000"
_MOST_LISTED = 2000
_BITMAP_WORDS = 1 << 21


class AllKeysHeavy(Enum):
    """Sentinel that marks every key as heavy when there are too many heavy keys to collect."""

    ALL_KEYS = "all keys"


HeavyKeys = Sequence[Scalar] | AllKeysHeavy | None


def heavy_keys(rows: DataFrame, key: str) -> HeavyKeys:
    """Return the values of ``key``, including null, that exceed the per-key row limit."""
    top_keys = find_top_heavy_keys(rows, key, _MOST_LISTED + 1)
    return top_keys if len(top_keys) <= _MOST_LISTED else AllKeysHeavy.ALL_KEYS


def find_top_heavy_keys(
    rows: DataFrame, key: str, max_keys: int = _MOST_LISTED
) -> list[Scalar]:
    """Return up to ``max_keys`` heavy keys, largest first.

    Any heavy key left out holds less than ``1 / max_keys`` of the rows.
    """
    heavy_counts = aggregate(rows, [key], key_rows="count(*)").filter(
        f"key_rows > {_get_max_rows_per_key(rows)}"
    )
    return [row[0] for row in heavy_counts.orderBy(desc("key_rows")).take(max_keys)]


def split_by_heavy_keys(
    rows: DataFrame, key: str, heavy_values: HeavyKeys
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with non-skewed keys and those with heavy keys, in that order."""
    if heavy_values is AllKeysHeavy.ALL_KEYS:
        return rows.filter("false"), rows
    if not heavy_values:
        return rows, rows.filter("false")
    key_col = col(key)
    is_heavy = key_col.isin([value for value in heavy_values if value is not None])
    if None in heavy_values:
        return rows.filter(key_col.isNotNull() & ~is_heavy), rows.filter(
            key_col.isNull() | is_heavy
        )
    return rows.filter(key_col.isNull() | ~is_heavy), rows.filter(is_heavy)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to process for their size, such as before an explode.

    Without an explicit partition count, Spark would coalesce the partitions by data size.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def get_partition_column(key: str) -> str:
    """Return the partition column name for rows partitioned by month and ``key``; see ``lanes``."""
    return f"{PARTITION_COLUMN_PREFIX}{key}"


def skew_left_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    heavy_values: HeavyKeys = None,
) -> DataFrame:
    """Left join ``facts`` to ``dimension``, which must have at most one row per key.

    ``heavy_values`` holds values of the first join key. Their dimension rows are broadcast to avoid
    shuffling their facts, so any other join key must have low cardinality, such as a month.
    """
    join_keys = list(join_keys)
    heavy_values = (
        heavy_keys(facts, join_keys[0]) if heavy_values is None else heavy_values
    )
    if not heavy_values:
        return facts.join(dimension, join_keys, "left")
    if heavy_values is AllKeysHeavy.ALL_KEYS:
        return _salted_left_join(facts, dimension, join_keys)
    light_facts, heavy_facts = split_by_heavy_keys(facts, join_keys[0], heavy_values)
    _, heavy_dimension = split_by_heavy_keys(dimension, join_keys[0], heavy_values)
    heavy_joined = heavy_facts.join(broadcast(heavy_dimension), join_keys, "left")
    return light_facts.join(dimension, join_keys, "left").unionByName(heavy_joined)


def broadcast_if_small(rows: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``max_rows``. Triggers a count."""
    return broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def prefilter_by_bitmap(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` by the integer ``keys`` without shuffling them, allowing false positives.

    Broadcasts a bitmap of at most about two million words, regardless of the number of keys.
    Consecutive keys share a word.
    """
    (key,) = keys.columns
    word_index = f"pmod(xxhash64(shiftright({key}, 6)), {_BITMAP_WORDS})"
    bit_index = f"int({key} & 63)"
    bitmap = aggregate(
        keys, [f"{word_index} AS _word"], _bits=f"bit_or(shiftleft(1L, {bit_index}))"
    )
    is_set = F.expr(f"{word_index} = _word AND getbit(_bits, {bit_index}) = 1")
    return rows.join(broadcast(bitmap), is_set, "semi")


def skew_semi_join(
    rows: DataFrame, keys: DataFrame, heavy_values: HeavyKeys = None
) -> DataFrame:
    """Return exactly the rows that match ``keys``, which must be distinct.

    A bitmap prefilter drops almost all unmatched rows before the shuffle.
    """
    joined = skew_left_join(
        prefilter_by_bitmap(rows, keys),
        with_columns(keys, _listed="true"),
        keys.columns,
        heavy_values,
    )
    return joined.filter("_listed").select(*rows.columns)


def skew_anti_join(
    rows: DataFrame, keys: DataFrame, heavy_values: HeavyKeys = None
) -> DataFrame:
    """Anti join ``rows`` to ``keys``, which must be distinct, with skew handling for heavy keys."""
    joined = skew_left_join(
        rows, with_columns(keys, _listed="true"), keys.columns, heavy_values
    )
    return joined.filter("_listed IS NULL").select(*rows.columns)


def with_group_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    heavy_values: HeavyKeys = None,
    /,
    **totals: str,
) -> DataFrame:
    """Add group aggregates to each row, equivalent to ``aggregate OVER (PARTITION BY ...)``.

    ``heavy_values`` holds values of the first grouping column. Their groups are aggregated and the
    results broadcast back, so any other grouping column must have low cardinality, such as a month.
    """
    heavy_values = (
        heavy_keys(rows, group_cols[0]) if heavy_values is None else heavy_values
    )
    is_prepartitioned = (
        "month" in group_cols and get_partition_column(group_cols[0]) in rows.columns
    )
    partition_by = ", ".join(
        [*group_cols, get_partition_column(group_cols[0])]
        if is_prepartitioned
        else group_cols
    )
    window_exprs = {
        name: f"{expr} OVER (PARTITION BY {partition_by})"
        for name, expr in totals.items()
    }
    if not heavy_values:
        return with_columns(
            rows if is_prepartitioned else repartition_for_compute(rows, *group_cols),
            **window_exprs,
        )
    if heavy_values is AllKeysHeavy.ALL_KEYS:
        keyed = with_columns(
            materialize(rows), _group=f"struct({', '.join(group_cols)})"
        )
        group_totals = aggregate(keyed, ["_group"], **totals)
        return _salted_left_join(keyed, group_totals, ["_group"]).drop("_group")
    light_rows, heavy_rows = split_by_heavy_keys(
        materialize(rows), group_cols[0], heavy_values
    )
    heavy_rows = with_columns(heavy_rows, _group=f"struct({', '.join(group_cols)})")
    heavy_with_totals = heavy_rows.join(
        broadcast(aggregate(heavy_rows, ["_group"], **totals)), "_group"
    )
    return with_columns(light_rows, **window_exprs).unionByName(
        heavy_with_totals.drop("_group")
    )


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    heavy_values: HeavyKeys = None,
    /,
    **counts: str,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each of ``counts`` within each group.

    Running sums follow the ``order`` expressions (ascending, nulls first) and include the current
    row. ``heavy_values`` holds values of the first grouping column.
    """
    heavy_values = (
        heavy_keys(rows, group_cols[0]) if heavy_values is None else heavy_values
    )
    if not heavy_values:
        return _compute_running_totals(rows, group_cols, order, counts)
    if heavy_values is AllKeysHeavy.ALL_KEYS:
        return _compute_sliced_running_totals(rows, group_cols, order, counts)
    light_rows, heavy_rows = split_by_heavy_keys(rows, group_cols[0], heavy_values)
    heavy_with_totals = _compute_sliced_running_totals(
        heavy_rows, group_cols, order, counts
    )
    return _compute_running_totals(light_rows, group_cols, order, counts).unionByName(
        heavy_with_totals
    )


def _get_max_rows_per_key(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MAX_ROWS_PER_KEY_CONF, _DEFAULT_MAX_ROWS_PER_KEY)
    )


def _salted_left_join(
    facts: DataFrame, dimension: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join on salted keys, replicating dimension rows only for the salts that facts use."""
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    salt_expr = f"pmod(xxhash64(monotonically_increasing_id()), {num_partitions})"
    # Even identical rows get different salts. Materialize so both join sides see the same ones.
    salted = materialize(with_columns(facts, _salt=salt_expr))
    replicated_dimension = (
        salted.select(*join_keys, "_salt").distinct().join(dimension, join_keys)
    )
    return salted.join(replicated_dimension, [*join_keys, "_salt"], "left").drop(
        "_salt"
    )


def _compute_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    counts: dict[str, str],
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order)}"
    frame_ends = {"running": "CURRENT ROW", "total": "UNBOUNDED FOLLOWING"}
    sum_exprs = {
        f"{prefix}_{name}": f"sum({expr}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"
        for name, expr in counts.items()
        for prefix, end in frame_ends.items()
    }
    return with_columns(rows, **sum_exprs)


def _compute_sliced_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    counts: dict[str, str],
) -> DataFrame:
    """Range-partition groups into slices, sum within each, and add the preceding slices' totals."""
    # Break ties by input partition ID so that even large runs of identical rows can be split.
    keyed = with_columns(
        rows, _group=f"struct({', '.join(group_cols)})", _origin="spark_partition_id()"
    )
    num_slices = get_shuffle_partitions(rows.sparkSession)
    range_partitioned = keyed.repartitionByRange(
        num_slices, *group_cols, *(F.expr(expr) for expr in order), "_origin"
    )
    # Range bounds are resampled on every evaluation, so materialize to keep the slices stable.
    sliced = materialize(
        with_columns(range_partitioned, _slice="spark_partition_id()").drop("_origin")
    )

    slice_keys = ["_group", "_slice"]
    slice_totals = aggregate(
        sliced, slice_keys, **{name: f"sum({expr})" for name, expr in counts.items()}
    )
    offsets = _compute_running_totals(
        slice_totals, ["_group"], ["_slice"], {name: name for name in counts}
    )
    offsets = offsets.selectExpr(
        *slice_keys,
        *(f"running_{name} - {name} AS _before_{name}" for name in counts),
        *(f"total_{name} AS _all_{name}" for name in counts),
        "count(*) OVER (PARTITION BY _group) AS _slices",
    )
    # Safe to broadcast: only groups that cross a slice boundary need offsets, at most two per slice.
    boundary_offsets = broadcast(offsets.filter("_slices > 1").drop("_slices"))
    local_totals = _compute_running_totals(
        sliced.repartitionById(num_slices, "_slice"),
        [*group_cols, "_slice"],
        order,
        counts,
    )
    joined = local_totals.join(boundary_offsets, slice_keys, "left")
    for name in counts:
        group_total_exprs = {
            f"running_{name}": f"running_{name} + coalesce(_before_{name}, 0)",
            f"total_{name}": f"coalesce(_all_{name}, total_{name})",
        }
        joined = with_columns(joined, **group_total_exprs).drop(
            f"_before_{name}", f"_all_{name}"
        )
    return joined.drop(*slice_keys)
