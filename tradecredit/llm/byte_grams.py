"""Extract and count byte n-grams packed into integers.

The last byte of an n-gram is the least significant, so ``gram >> 8`` is that byte's context and
``truncate_grams`` drops the leading bytes.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from tradecredit.llm.arrays import flatten_bytes, run_starts, count_unique
from tradecredit.llm.batches import Columns, map_slices

MAX_WIDTH = 7

# Sentinel bytes that mark the start and end of each text. Neither occurs in valid UTF-8.
BEGIN, END = 0xFE, 0xFF

_COUNTS_PER_FLUSH = 1_500_000


def truncate_grams(grams: np.ndarray, width: int) -> np.ndarray:
    """Keep the last ``width`` bytes of each n-gram."""
    return grams & ((1 << 8 * width) - 1)


def extract_grams(
    texts: pa.Array, width: int, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and at each ``END`` sentinel, and per-text offsets."""
    affixes = (bytes([BEGIN]) * (width - 1), bytes([END]), b"")
    prefix, suffix, empty = (pa.scalar(affix, pa.large_binary()) for affix in affixes)
    raw = texts.cast(pa.large_binary()).fill_null(empty)
    data, padded_offsets = flatten_bytes(
        pc.binary_join_element_wise(prefix, raw, suffix, empty)
    )
    padded = (data.tobytes().lower() if fold_case else data.tobytes()) + bytes(7)
    # Sliding 8-byte big-endian windows: the high bytes of each hold the n-gram at that offset.
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    grams = (windows >> np.uint64(64 - 8 * width)).view(np.int64)
    cross_boundary_indices = padded_offsets[1:, None] - np.arange(1, width)
    offsets = padded_offsets - (width - 1) * np.arange(len(padded_offsets))
    return np.delete(grams, cross_boundary_indices.ravel()), offsets


def count_grams(
    docs: DataFrame, width: int, fold_case: bool, corpus: Column
) -> DataFrame:
    """Count the ``occurrences`` of each ``gram`` per ``corpus``, an integer grouping key.

    Counts are pre-aggregated map-side, so a frequent n-gram shuffles one row per task.
    """
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"grams have 1 to {MAX_WIDTH} bytes, not {width}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending, pending_size = defaultdict(list), 0
        for batch in batches:
            corpus_ids = batch["corpus"].to_numpy()
            for corpus_id in np.unique(corpus_ids):
                grams, _ = extract_grams(
                    batch["text"].filter(corpus_ids == corpus_id), width, fold_case
                )
                pending[corpus_id].append(count_unique(grams))
                pending_size += len(pending[corpus_id][-1][0])
            if pending_size > _COUNTS_PER_FLUSH:
                yield from _merge_pending_counts(pending)
                pending, pending_size = defaultdict(list), 0
        yield from _merge_pending_counts(pending)

    texts_df = docs.select("text", corpus.cast("long").alias("corpus"))
    partial_counts_df = map_slices(
        texts_df, "corpus long, gram long, occurrences long", count_partition
    )
    return partial_counts_df.groupBy("corpus", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )


def filter_most_frequent(df: DataFrame, frequency_col: str, limit: int) -> DataFrame:
    """Keep the rows above the lowest frequency threshold that leaves at most ``limit`` rows.

    Frequencies are bucketed on a log scale, eight buckets per doubling. This collects at most 512
    counts, keeps ties together and avoids sorting ``df``, but reads it twice.
    """
    bucket = floor(8 * log2(frequency_col))
    cumulative_count = 0
    for row in sorted(
        df.groupBy(bucket.alias("level")).count().collect(), reverse=True
    ):
        cumulative_count += row["count"]
        if cumulative_count > limit:
            return df.filter(bucket > row["level"])
    return df


def _merge_pending_counts(
    pending: dict[int, list[tuple[np.ndarray, np.ndarray]]],
) -> Iterator[Columns]:
    for corpus_id, partial_counts in pending.items():
        grams, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        starts = run_starts(grams)
        yield {
            "corpus": np.full(len(starts), corpus_id),
            "gram": grams[starts],
            "occurrences": np.add.reduceat(counts[order], starts),
        }
