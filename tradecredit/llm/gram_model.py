"""Score texts with a byte n-gram model of any size, without pruning.

The model grows with the corpus, so it is stored as a table. ``gram_shards`` partitions it so that
each n-gram is scored within a single shard that contains all of its back-off contexts.

Texts are never shuffled. Scores for the most frequent n-grams are precomputed, broadcast and summed
map-side; only the remaining n-grams are shuffled to their shards.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tradecredit.llm.arrays import (
    lengths_to_offsets,
    list_array,
    splitmix64,
    row_sums,
    count_unique,
)
from tradecredit.llm.batches import Columns, map_groups, with_computed_columns
from tradecredit.llm.byte_grams import filter_most_frequent, extract_grams
from tradecredit.llm.gram_shards import assign_shards
from tradecredit.llm.grouping import join_summary, with_salt, salt_bitmask
from tradecredit.runtime import materialize

# Takes a shard's entries (one batch per width, starting at 1) and n-grams; returns their scores.
Evaluator = Callable[[Sequence[pa.RecordBatch], np.ndarray], np.ndarray]

_PARTIAL_SUMS_SCHEMA = (
    "n_grams long, frequent_sum double, rare array<struct<gram: long, times: long>>"
)


@dataclass(frozen=True)
class HashArray:
    """A lookup table sorted by 64-bit key hash. The keys themselves are not stored."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes, first_indices = np.unique(splitmix64(keys), return_index=True)
        return cls(hashes, values[first_indices])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        key_hashes = splitmix64(keys)
        # Search in ascending order for better CPU cache locality.
        order = np.argsort(key_hashes)
        indices = np.empty(len(keys), np.int64)
        indices[order] = np.searchsorted(self.hashes[:-1], key_hashes[order])
        return np.where(
            self.hashes[indices] == key_hashes,
            self.values[indices],
            np.float64(default),
        )


@dataclass(frozen=True)
class ShardLayout:
    """Sharding and broadcast settings. Neither affects the scores.

    A shard holds about ``shard_rows`` model entries and query n-grams, even when contexts are
    skewed. At most ``broadcast_grams`` scores are broadcast, at 16 bytes each.
    """

    shard_rows: int = 400_000
    broadcast_grams: int = 2_000_000


@dataclass(frozen=True)
class GramModel:
    """A materialized table of model ``entries`` and an ``evaluate`` function that scores a shard.

    Each entry has ``corpus``, ``gram``, ``width`` (1 to ``order``) and ``occurrences`` columns,
    plus any others that ``evaluate`` needs.
    """

    entries: DataFrame
    evaluate: Evaluator
    order: int
    fold_case: bool = False
    layout: ShardLayout = ShardLayout()

    def score_grams(self, grams: DataFrame) -> DataFrame:
        """Add a ``score`` column to a materialized table of distinct ``corpus``, ``gram`` pairs."""
        combined = self.entries.unionByName(grams, allowMissingColumns=True)
        return map_groups(
            assign_shards(combined, self.order, self.layout.shard_rows),
            ["corpus", "shard"],
            f"{combined.select(*grams.columns).schema.toDDL()}, score double",
            partial(_score_shard, self.evaluate, self.order),
        )

    def score_texts(
        self,
        docs: DataFrame,
        corpus: Column,
        result_fn: Callable[[Column, Column], dict[str, Column]],
        measures: dict[str, Callable[[pa.Array], Columns]] | None = None,
    ) -> DataFrame:
        """Replace ``text`` with the columns returned by ``result_fn(total_score, n_grams)``.

        ``measures`` maps the schemas of additional columns to functions that compute them from the
        texts in the same pass. New columns overwrite existing columns of the same name.
        """
        frequent_scores = self.frequent_scores
        order = self.order
        fold_case = self.fold_case
        measures = measures or {}

        def compute_partial_scores(texts: pa.Array, corpora: pa.Array) -> Columns:
            outputs = _score_frequent(
                *extract_grams(texts, order, fold_case), corpora, frequent_scores.value
            )
            for measure in measures.values():
                outputs |= measure(texts)
            return outputs

        document = struct("*").withField("text", lit("")).alias("document")
        packed = docs.select(document, "text", corpus.cast("long").alias("corpus"))
        schema = ", ".join([*measures, _PARTIAL_SUMS_SCHEMA])
        df = with_computed_columns(
            packed, schema, compute_partial_scores, "text", "corpus"
        ).drop("text")
        # Ids may be duplicated or null, so add a surrogate key and materialize to keep it stable.
        df = materialize(df.withColumn("row", monotonically_increasing_id()))

        measure_names = df.drop(
            "document", "corpus", "n_grams", "frequent_sum", "rare", "row"
        ).columns
        new_cols = {name: col(name) for name in measure_names}
        new_cols |= result_fn(
            col("frequent_sum") + zeroifnull("rare_sum"), col("n_grams")
        )
        passthrough_cols = {
            name: col("document")[name] for name in docs.drop("text", *new_cols).columns
        }
        columns = (
            column.alias(name) for name, column in (passthrough_cols | new_cols).items()
        )
        return df.join(self._rare_sums(df), "row", "left").select(*columns)

    @cached_property
    def frequent_scores(self) -> Broadcast:
        """A broadcast ``HashArray`` of scores for the most frequent n-grams."""
        highest_order = self.entries.where(col("width") == self.order)
        most_frequent = filter_most_frequent(
            highest_order, "occurrences", self.layout.broadcast_grams
        )
        scored = self.score_grams(most_frequent.select("corpus", "gram")).toArrow()
        corpora, grams, scores = (column.to_numpy() for column in scored.columns)
        lookup = HashArray.of(grams ^ _corpus_mask(corpora), scores)
        return self.entries.sparkSession.sparkContext.broadcast(lookup)

    def _rare_sums(self, df: DataFrame) -> DataFrame:
        """Sum the scores of the ``rare`` n-grams for each ``row``.

        The join is salted because an n-gram that is rare in the model may be common in new texts.
        """
        rare = with_salt(df.select("row", "corpus", inline("rare")), "row")
        join_keys = ["corpus", "gram"]
        scores = self.score_grams(
            materialize(rare.groupBy(*join_keys).agg(salt_bitmask()))
        )
        # Sum as decimals so the result does not depend on row order.
        total = F.sum((col("times") * col("score")).cast("decimal(28, 12)")).cast(
            "double"
        )
        return (
            join_summary(rare, scores, join_keys)
            .groupBy("row")
            .agg(total.alias("rare_sum"))
        )


def _corpus_mask(corpora: np.ndarray) -> np.ndarray:
    """Return XOR masks that give the same n-gram a different key in each corpus."""
    return splitmix64(corpora).view(np.int64)


def _score_shard(evaluate: Evaluator, order: int, shard: pa.RecordBatch) -> Columns:
    levels = [
        shard.filter(pc.equal(shard["width"], width)) for width in range(1, order + 1)
    ]
    queries = shard.filter(shard["width"].is_null())
    return queries.append_column(
        "score", pa.array(evaluate(levels, queries["gram"].to_numpy()))
    )


def _score_frequent(
    grams: np.ndarray,
    offsets: np.ndarray,
    corpora: pa.Array,
    frequent_scores: HashArray,
) -> dict:
    """Sum the scores of each text's frequent n-grams and count occurrences of its rare ones."""
    lengths = np.diff(offsets)
    masks = _corpus_mask(corpora.to_numpy())
    grams ^= np.repeat(masks, lengths)
    codes, keys = pd.factorize(grams, size_hint=len(grams) // 8)
    scores = frequent_scores.get(keys, np.nan)
    rare_indices = np.flatnonzero(np.isnan(scores)[codes])
    pairs, counts = count_unique(
        (np.searchsorted(offsets, rare_indices, "right") - 1) * len(keys)
        + codes[rare_indices]
    )
    text_indices, rare_codes = np.divmod(pairs, len(keys))
    rare_grams = pa.StructArray.from_arrays(
        [keys[rare_codes] ^ masks[text_indices], counts], ["gram", "times"]
    )
    return {
        "n_grams": lengths,
        "frequent_sum": row_sums(np.nan_to_num(scores)[codes], offsets),
        "rare": list_array(
            rare_grams,
            lengths_to_offsets(np.bincount(text_indices, minlength=len(lengths))),
        ),
    }
