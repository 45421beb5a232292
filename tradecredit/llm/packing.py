"""Best-fit decreasing packing of document pieces into training sequences (Ding et al., 2024).

The corpus is packed globally, giving the same result as a single-machine run. Best fit depends
only on lengths, and pieces of equal length are interchangeable. The algorithm therefore runs on
the length histogram, whose size is bounded by the sequence length, and Spark assigns the pieces
to the resulting slots.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from tradecredit.runtime import materialize

_MAX_BROADCAST_SLOTS = 1_000_000


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences starting at ``first_sequence`` each hold ``per_sequence`` pieces,
    beginning at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class CapacityTree:
    """Segment tree in which each node stores the largest remaining capacity in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, is_open: bool) -> None:
        """Record whether any sequence has exactly ``free_space`` tokens of capacity left."""
        node = self._leaves + free_space
        self._largest[node] = free_space if is_open else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[SlotRange]:
    """Yield best-fit slots for ``histogram[length]`` pieces of each length, longest first.

    A sequence remains the best fit until the current length no longer fits, and sequences with
    equal free space are filled identically. One lookup therefore places a whole batch of pieces.
    """
    tree = CapacityTree(capacity)
    open_sequences: dict[int, deque[range]] = defaultdict(deque)
    open_sequences[capacity].append(range(sum(histogram.values())))
    tree.mark(capacity, True)
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space = tree.tightest(length)
            per_sequence = min(free_space // length, count - n_placed)
            sequences = open_sequences[free_space].popleft()
            filled = sequences[: (count - n_placed) // per_sequence]
            if unused := sequences[len(filled) :]:
                open_sequences[free_space].appendleft(unused)
            tree.mark(free_space, bool(open_sequences[free_space]))
            if remaining := free_space - per_sequence * length:
                open_sequences[remaining].append(filled)
                tree.mark(remaining, True)
            end_rank = n_placed + per_sequence * len(filled)
            yield SlotRange(
                length,
                n_placed,
                end_rank,
                filled.start,
                per_sequence,
                capacity - free_space,
            )
            n_placed = end_rank


def pack_pieces(pieces: DataFrame, capacity: int, num_shards: int = 1024) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous, zero-based ``offset`` in it.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Pieces of equal length are ordered by a hash of their id,
    which also spreads a skewed length over ``num_shards`` tasks. Duplicate rows each get a slot.
    """
    payload = pieces.drop("sequence_id", "offset")
    shard = pmod(xxhash64("doc_id", "piece"), lit(num_shards))
    sharded = materialize(
        payload.select(struct("*").alias("row"), "length", shard.alias("shard"))
    )
    shard_counts = materialize(sharded.groupBy("length", "shard").count())
    plan = _plan_slots(shard_counts, capacity)

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = sharded.join(
        shard_counts.withColumn("earlier", rank_offset), ["length", "shard"]
    ).select(
        "row",
        "length",
        (col("earlier") + row_number().over(shard_window) - 1).alias("rank"),
    )
    assigned = ranked.join(plan, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``n_tokens`` and ``pieces``.

    ``pieces`` gives a trainer the document boundaries for attention masking. A null ``doc_id`` is
    preserved, and null ``ids`` in any piece make the sequence's ``ids`` null. Other columns are
    ignored, and empty input returns no rows. The sequence capacity bounds the pieces per sequence.
    """
    piece_struct = struct("offset", "length", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(piece_struct)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        aggregate("parts.length", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_tokens"
        ),
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _plan_slots(shard_counts: DataFrame, capacity: int) -> DataFrame:
    """Compute all slot ranges. Their count scales with distinct lengths, not with corpus size."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(shard_counts.groupBy(valid_length).agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = [
        slot_range._asdict() for slot_range in best_fit_decreasing(histogram, capacity)
    ]
    schema = pa.schema([(name, pa.int64()) for name in SlotRange._fields])
    plan = shard_counts.sparkSession.createDataFrame(
        pa.Table.from_pylist(slots, schema)
    )
    return broadcast(plan) if len(slots) <= _MAX_BROADCAST_SLOTS else plan
