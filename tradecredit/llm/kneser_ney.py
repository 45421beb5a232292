"""A byte n-gram model per language with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams of all documents and computes continuation counts, discounts and back-off
weights. Each shard of the fitted model is loaded into sorted hash arrays for binary search.
Byte-level n-grams need no vocabulary and work equally well for scripts without spaces.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    least,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from tradecredit.llm.batches import Columns
from tradecredit.llm.byte_grams import BEGIN, count_grams, truncate_grams
from tradecredit.llm.gram_model import GramModel, HashArray, ShardLayout
from tradecredit.runtime import materialize


@dataclass(frozen=True)
class BackoffArrays:
    """Log10 n-gram probabilities and log10 context back-off weights per order, starting at 1."""

    probabilities: tuple[HashArray, ...] = ()
    backoffs: tuple[HashArray, ...] = ()

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last byte given the preceding bytes."""
        if not self.probabilities:
            return np.full(len(grams), -np.log10(256))
        grams = truncate_grams(grams, len(self.probabilities))
        log_probs = self.probabilities[-1].get(grams, np.nan)
        missing = np.isnan(log_probs)
        lower_order = BackoffArrays(self.probabilities[:-1], self.backoffs[:-1])
        backoff = self.backoffs[-1].get(grams[missing] >> 8, 0.0)
        log_probs[missing] = backoff + lower_order.log10_probability(grams[missing])
        return log_probs

    def extended(self, entries: pa.RecordBatch) -> "BackoffArrays":
        """Return a copy with the next order's ``entries`` interpolated with the lower orders."""
        grams, discounted_prob, backoff = (
            entries[name].to_numpy() for name in ("gram", "share", "backoff")
        )
        probability = discounted_prob + backoff * 10 ** self.log10_probability(grams)
        return BackoffArrays(
            (*self.probabilities, HashArray.of(grams, np.log10(probability))),
            (*self.backoffs, HashArray.of(grams >> 8, np.log10(backoff))),
        )


def language_key() -> Column:
    """Hash ``lang`` to an integer key. Null is treated as a separate language."""
    return xxhash64("lang")


def fit_kneser_ney(
    docs: DataFrame, order: int = 5, layout: ShardLayout = ShardLayout()
) -> GramModel:
    """Fit a model per ``lang`` on the full text of every document, without pruning."""
    counts = _adjusted_counts(count_grams(docs, order, False, language_key()), order)
    # Window partitions are bounded: a context has at most 256 possible next bytes.
    context_window = Window.partitionBy("corpus", "width", shiftright("gram", 8))
    discount = element_at("discounts", least("adjusted", lit(3)).cast("int"))
    total = F.sum("adjusted").over(context_window)
    entries = counts.join(
        materialize(_estimate_discounts(counts)), ["corpus", "width"]
    ).select(
        *("corpus", "width", "gram", "occurrences"),
        ((col("adjusted") - discount) / total).cast("float").alias("share"),
        (F.sum(discount).over(context_window) / total).cast("float").alias("backoff"),
    )
    return GramModel(materialize(entries), _log10_probabilities, order, layout=layout)


def with_log_probability(
    docs: DataFrame,
    model: GramModel,
    measures: dict[str, Callable[[pa.Array], Columns]] | None = None,
) -> DataFrame:
    """Replace ``text`` with its ``log10_probability`` under the model for the document's ``lang``.

    The end-of-text marker counts as a byte and is the only byte scored for null or empty text. In
    an unseen language, every byte has probability 1/256. Duplicate rows are preserved.
    See ``GramModel.score_texts`` for ``measures``.
    """
    return model.score_texts(
        docs, language_key(), lambda total, _: {"log10_probability": total}, measures
    )


def _log10_probabilities(
    levels: Sequence[pa.RecordBatch], grams: np.ndarray
) -> np.ndarray:
    return reduce(BackoffArrays.extended, levels, BackoffArrays()).log10_probability(
        grams
    )


def _adjusted_counts(gram_counts: DataFrame, order: int) -> DataFrame:
    """Return the n-grams of every ``width`` with their ``occurrences`` and ``adjusted`` counts.

    Below the highest order, the adjusted count is the continuation count: the number of distinct
    preceding bytes. N-grams at the start of a text have no preceding byte and keep their raw count.
    """
    highest_order = materialize(gram_counts)
    levels = [
        highest_order.withColumns({"adjusted": col("occurrences"), "width": lit(order)})
    ]
    for width in range(order - 1, 0, -1):
        suffix = col("gram").bitwiseAND((1 << 8 * width) - 1).alias("gram")
        by_suffix = levels[-1].groupBy("corpus", suffix)
        by_suffix = by_suffix.agg(
            F.sum("occurrences").alias("occurrences"), count("*").alias("before")
        )
        is_text_start = shiftright("gram", 8 * (width - 1)) == BEGIN
        adjusted = when(is_text_start, col("occurrences")).otherwise(col("before"))
        level = by_suffix.withColumns({"adjusted": adjusted, "width": lit(width)})
        levels.append(level.drop("before"))
    return materialize(reduce(lambda acc, df: acc.unionByName(df), levels))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3 or more, per language and order.

    Falls back to half the count when the counts of counts are too sparse for a valid estimate.
    """
    count_of_counts = {k: count_if(col("adjusted") == k) for k in range(1, 5)}
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    discounts = []
    for k in range(1, 4):
        estimate = k - (k + 1) * scale * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)
        )
    return counts.groupBy("corpus", "width").agg(array(*discounts).alias("discounts"))
