"""Document scoring by code length under prediction by partial matching (PPM).

The model is pretrained: Spark counts the bytes that follow each context, and a trie is built from
each shard of the counts. A byte is encoded in its longest known context, or escapes to shorter
ones (Cleary and Witten, 1984). Escape probabilities use method D, and bytes already ruled out by a
longer context are excluded from the shorter ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, log10, sequence

from tradecredit.llm.byte_grams import count_grams
from tradecredit.llm.gram_model import GramModel, ShardLayout
from tradecredit.runtime import materialize


@dataclass(frozen=True)
class TrieLevel:
    """All contexts of one length. A node's parent is its context without the oldest byte."""

    edges: pd.Index  # per node: parent << 8 | oldest byte
    followers: pd.Index  # per successor (a byte seen after a node): node << 8 | byte
    counts: np.ndarray  # per successor: occurrence count
    totals: np.ndarray  # per node: sum of its successor counts
    distinct: np.ndarray  # per node: number of distinct successors
    excluded: (
        np.ndarray
    )  # per node: sum of the parent's counts for this node's successors


@dataclass(frozen=True)
class ContextTrie:
    """PPM context trie with one level per context length, starting with the empty context."""

    levels: tuple[TrieLevel, ...] = ()

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.ones(len(grams), bool)
        # A context's successors are a subset of its parent's, so the last escape covers all exclusions.
        excluded_count, excluded_bytes = np.zeros((2, len(grams)))
        for level, level_nodes in zip(
            reversed(self.levels), reversed(self._descend(grams))
        ):
            rows = np.flatnonzero(pending & (level_nodes >= 0))
            nodes = level_nodes[rows]
            total = np.maximum(level.totals[nodes] - excluded_count[rows], 1)
            n_candidates = level.distinct[nodes] - excluded_bytes[rows]
            successor_idx = level.followers.get_indexer(nodes << 8 | grams[rows] & 255)
            escape_weight = np.where(n_candidates > 0, n_candidates / 2, total)
            weight = np.where(
                successor_idx >= 0, level.counts[successor_idx] - 0.5, escape_weight
            )
            bits[rows] -= np.log2(weight / total)
            pending[rows] = successor_idx < 0
            excluded_count[rows] = level.excluded[nodes]
            excluded_bytes[rows] = level.distinct[nodes]
        bits[pending] += np.log2(256 - excluded_bytes[pending])
        return bits

    def extended(self, entries: pa.RecordBatch) -> "ContextTrie":
        """Return a new trie with one more level, built from that level's n-gram counts."""
        grams = entries["gram"].to_numpy()
        counts = entries["occurrences"].to_numpy()
        parents = (
            self._descend(grams)[-1] if self.levels else np.zeros(len(grams), np.int64)
        )
        nodes, edges = pd.factorize(_encode_edge_keys(parents, grams, len(self.levels)))
        parent_counts = np.zeros(len(grams))
        if self.levels:
            parent_level = self.levels[-1]
            parent_counts = parent_level.counts[
                parent_level.followers.get_indexer(parents << 8 | grams & 255)
            ]
        level = TrieLevel(
            edges=pd.Index(edges),
            followers=pd.Index(nodes << 8 | grams & 255),
            counts=counts,
            totals=np.bincount(nodes, counts),
            distinct=np.bincount(nodes),
            excluded=np.bincount(nodes, parent_counts),
        )
        return ContextTrie((*self.levels, level))

    def _descend(self, grams: np.ndarray) -> list[np.ndarray]:
        """Return each n-gram's context node at every level, or -1 once the context is unseen."""
        path, nodes = [], np.zeros(len(grams), np.int64)
        for depth, level in enumerate(self.levels):
            nodes = level.edges.get_indexer(_encode_edge_keys(nodes, grams, depth))
            path.append(nodes)
        return path


def fit_context_trie(
    docs: DataFrame,
    max_context: int = 4,
    fold_case: bool = False,
    layout: ShardLayout = ShardLayout(),
) -> GramModel:
    """Fit a PPM model by counting the bytes that follow contexts of up to ``max_context`` bytes.

    Documents are read in full and rare contexts are not pruned. ``fold_case`` lowercases ASCII
    letters during both fitting and scoring.
    """
    order = max_context + 1
    max_order_counts = count_grams(docs, order, fold_case, lit(0))
    by_width = max_order_counts.withColumn(
        "width", explode(sequence(lit(1), lit(order)))
    )
    suffix = expr("gram & (shiftleft(1L, 8 * width) - 1)").alias("gram")
    by_suffix = by_width.groupBy("corpus", "width", suffix)
    entries = materialize(by_suffix.agg(F.sum("occurrences").alias("occurrences")))
    return GramModel(entries, _compute_code_lengths, order, fold_case, layout)


def with_code_length(docs: DataFrame, model: GramModel) -> DataFrame:
    """Replace ``text`` with its ``code_bits``, ``bits_per_byte`` and ``log10_probability``.

    The end of a text is encoded as one extra byte, which is the only cost of a null or empty text.
    A model fitted on an empty corpus assigns 8 bits per byte. Duplicate rows are preserved.
    """

    def build_score_columns(bits: Column, length: Column) -> dict[str, Column]:
        return {
            "code_bits": bits,
            "bits_per_byte": bits / length,
            "log10_probability": -bits * log10(lit(2)),
        }

    return model.score_texts(docs, lit(0), build_score_columns)


def _compute_code_lengths(
    levels: Sequence[pa.RecordBatch], grams: np.ndarray
) -> np.ndarray:
    return reduce(ContextTrie.extended, levels, ContextTrie()).code_lengths(grams)


def _encode_edge_keys(parents: np.ndarray, grams: np.ndarray, depth: int) -> np.ndarray:
    return parents << 8 | grams >> 8 * depth & 255 if depth else parents
