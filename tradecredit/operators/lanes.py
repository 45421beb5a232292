"""Partitioning that lets a monthly table's final transformation and its write share one shuffle.

Stored tables are partitioned by month, so each write task should cover few months. Rows are split
into evenly sized partitions (*lanes*), ordered by month and then by the hash of one key. Rows with
the same month and key are co-located, so joins and windows on those columns need no further shuffle.
The write also skips its shuffle if the rows still have their partition ID column.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tradecredit.functions.sql import aggregate, with_columns, create_literal_df
from tradecredit.operators.skew import (
    PARTITION_COLUMN_PREFIX,
    HeavyKeys,
    get_partition_column,
    get_shuffle_partitions,
)

_FEWEST_ROWS, _MOST_ROWS = 50_000, 2_000_000


class MonthPartitioner:
    """Partitioner sized from the monthly row counts of ``rows``.

    The counts are computed eagerly, so ``rows`` should be a plain scan. Large months span several
    partitions and small months share one. The partition count defaults to the number of shuffle
    partitions and is adjusted to avoid very small or very large partitions.
    """

    def __init__(self, rows: DataFrame) -> None:
        # Safe to collect: one row per calendar month.
        month_counts = aggregate(rows, ["month"], n_rows="count(*)").collect()
        month_counts.sort(key=lambda row: str(row.month))
        *offsets, self._total = accumulate(
            (row.n_rows for row in month_counts), initial=0
        )
        default_partitions = min(
            get_shuffle_partitions(rows.sparkSession), self._total // _FEWEST_ROWS
        )
        # Use at least two partitions, since Spark may reshuffle a single partition for a join.
        self._count = max(default_partitions, ceil(self._total / _MOST_ROWS), 2)
        self._months = create_literal_df(
            rows.sparkSession,
            [(*row, offset) for row, offset in zip(month_counts, offsets, strict=True)],
            {"_month": "date", "_size": "bigint", "_start": "bigint"},
        )

    def deal(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by month and ``key``, adding the partition ID as a column."""
        joined_df = rows.join(broadcast(self._months), expr("month = _month"), "left")
        total_rows = max(self._total, 1)
        position = f"coalesce(_start, 0) + pmod(xxhash64(bigint({key})), coalesce(_size, {total_rows}))"
        assigned_df = with_columns(
            joined_df,
            **{
                get_partition_column(
                    key
                ): f"int(({position}) * {self._count} div {total_rows})"
            },
        )
        return assigned_df.drop(*self._months.columns).repartitionById(
            self._count, get_partition_column(key)
        )

    def deal_groups(self, rows: DataFrame, heavy_groups: HeavyKeys) -> DataFrame:
        """Repartition by month and group, unless a skewed group might overload one partition."""
        return self.deal(rows, "group_id") if heavy_groups == [] else rows


def get_partition_columns(rows: DataFrame) -> dict[str, str]:
    """Return the name and type of the partition ID column in ``rows``, if present."""
    return {
        name: "int" for name in rows.columns if name.startswith(PARTITION_COLUMN_PREFIX)
    }


def join_by_customer_month(
    rows: DataFrame, details: DataFrame, lanes: MonthPartitioner | None = None
) -> DataFrame:
    """Left join on customer and month. Pass ``lanes`` to co-partition both sides for a write."""
    if lanes is None:
        return rows.join(details, ["customer_id", "month"], "left")
    rows, details = (lanes.deal(df, "customer_id") for df in (rows, details))
    # This join key order leaves the output in the stored table's sort order.
    return rows.join(
        details, ["month", "customer_id", get_partition_column("customer_id")], "left"
    )
