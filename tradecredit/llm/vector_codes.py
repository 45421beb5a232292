"""Compress vectors to one byte per subvector with product quantization (Jégou et al., 2011).

Each subspace has a codebook trained on all vectors with Lloyd's algorithm (k-means). An iteration
is a single pass that shuffles no vectors: tasks reassign their subvectors, skip those that
``code_bounds`` proves unchanged, and emit partial sums for those that moved. Subvectors and
distance bounds are checkpointed to shared scratch storage for the next iteration, so losing an
executor costs only its running tasks, and at most two iterations are on disk at a time. Code
assignment uses only integer arithmetic, so codes do not depend on partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, size, struct

from tradecredit.llm.arrays import binary_array, lengths_to_offsets, flatten_bytes
from tradecredit.llm.batches import Columns, map_slices, with_computed_columns
from tradecredit.llm.code_bounds import BOUNDS_DTYPE, CodebookHistory
from tradecredit.llm.vectors import (
    to_matrix,
    to_vectors,
    is_valid_vector,
    sum_arrays,
    get_modal_length,
)
from tradecredit.runtime import Scratch, materialize

_COMPONENT_DTYPE = np.dtype("<i4")
_CODES_SCHEMA = "code binary, error long"
# Each task's last row has no vector; its ``moves`` column holds the task's count and sum deltas.
_ITERATION_STATE_SCHEMA = "parts binary, bounds binary, moves array<long>"


@dataclass(frozen=True)
class ProductQuantizer:
    """Product quantization settings: ``parts`` subspaces with ``entries`` centroids each.

    Vectors are converted to ``floor(scale * x)`` and zero-padded if they do not split evenly.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: float = 4096

    def __post_init__(self) -> None:
        if not (
            self.parts >= 1 and 1 <= self.entries <= 256 and 0 <= self.rounds <= 255
        ):
            raise ValueError(
                "expected at least one part, 1 to 256 entries and 0 to 255 rounds"
            )

    def cut(self, matrix: np.ndarray) -> np.ndarray:
        """Split vectors into scaled integer subvectors, shaped ``[vector, subspace, component]``."""
        scaled = np.pad(
            np.floor(matrix * self.scale), ((0, 0), (0, -matrix.shape[1] % self.parts))
        )
        if scaled.size and abs(scaled).max() > math.isqrt(2**60 // scaled.shape[1]):
            raise OverflowError(
                "squared distances would not fit 64 bits: lower the scale"
            )
        return scaled.astype(np.int64).reshape(
            len(scaled), self.parts, scaled.shape[1] // self.parts
        )


@dataclass(frozen=True)
class Codebooks:
    """Centroids for vectors of length ``dimensions``.

    ``entries`` is shaped ``[subspace, centroid, component]``.
    """

    quantizer: ProductQuantizer
    dimensions: int
    entries: np.ndarray


class CompressionResult(NamedTuple):
    codebooks: Codebooks
    codes: DataFrame


def compress_vectors(
    vectors: DataFrame,
    quantizer: ProductQuantizer = ProductQuantizer(),
    keep: Sequence[str] = ("vec_id",),
) -> CompressionResult:
    """Train codebooks on every valid ``embedding`` and materialize the code of each.

    Centroids are initialized from the vectors with the lowest ``vec_id`` (nulls last, ties broken
    by embedding); codebooks are smaller if there are fewer vectors than centroids. Each iteration
    assigns every subvector to its nearest centroid (lowest index on ties) and updates each centroid
    to the floored mean of its subvectors. A centroid with an empty cluster is left unchanged. A
    final assignment pass produces the codes.

    The output has the ``keep`` columns, followed by ``code`` (one byte per subvector), ``error``
    (squared, in scaled units) and ``rescans`` (subvector searches that the distance bounds could not
    prune). Other columns are ignored. Vectors that are null, empty, not of the modal length, or
    contain a null or non-finite element are dropped. Duplicate rows each contribute to training and
    get their own output row, and empty input yields no rows. A vector too large for exact distance
    computation raises an error.
    """
    codebooks = _init_codebooks(vectors, quantizer)
    state_df = vectors.select("embedding", struct(*keep).alias("kept"))
    history = codebooks.entries[None]
    totals = 0
    prev_scratch = None
    for _ in range(quantizer.rounds if codebooks.dimensions else 0):
        scratch = Scratch(vectors.sparkSession)
        checkpoint_df = scratch.materialize(
            _assign_codes(state_df, codebooks, history, is_last=False)
        )
        if prev_scratch:
            prev_scratch.release()
        state_df = checkpoint_df.filter("parts IS NOT NULL").drop("moves")
        prev_scratch = scratch
        totals = totals + sum_arrays(checkpoint_df, "moves").reshape(
            *history.shape[1:3], -1
        )
        counts, sums = totals[..., :1], totals[..., 1:]
        centroids = np.where(counts > 0, sums // np.maximum(counts, 1), history[-1])
        history = np.concatenate([history, centroids[None]])
    codes_df = materialize(_assign_codes(state_df, codebooks, history, is_last=True))
    if prev_scratch:
        prev_scratch.release()
    code_cols = codes_df.drop("kept").columns
    passthrough_cols = (
        col("kept")[name].alias(name)
        for name in codes_df.select("kept.*").drop(*code_cols).columns
    )
    trained_codebooks = Codebooks(quantizer, codebooks.dimensions, history[-1])
    return CompressionResult(
        trained_codebooks, codes_df.select(*passthrough_cols, *code_cols)
    )


def with_codes(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` and ``error`` using trained codebooks; both are null for invalid vectors."""
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode_batch(embeddings: pa.Array) -> Columns:
        matrix, is_valid = to_matrix(embeddings, broadcast_codebooks.value.dimensions)
        if not is_valid.any():
            return dict.fromkeys(["code", "error"], [None] * len(is_valid))
        histories = [
            CodebookHistory(centroids[None])
            for centroids in broadcast_codebooks.value.entries
        ]
        columns = _Block.scanned(
            broadcast_codebooks.value.quantizer.cut(matrix), histories
        ).codes(histories)
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return {
            name: pa.array(values).take(indices) for name, values in columns.items()
        }

    return with_computed_columns(vectors, _CODES_SCHEMA, encode_batch, "embedding")


def with_decoded_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from each ``code``; null for a null code."""
    broadcast_codebooks = codes.sparkSession.sparkContext.broadcast(codebooks)

    def decode_batch(batch_codes: pa.Array) -> Columns:
        all_centroids = broadcast_codebooks.value.entries
        quantizer = broadcast_codebooks.value.quantizer
        indices = flatten_bytes(batch_codes)[0].reshape(-1, quantizer.parts)
        scaled = np.hstack(
            [centroids[idx] for centroids, idx in zip(all_centroids, indices.T)]
        )
        matrix = scaled[:, : broadcast_codebooks.value.dimensions] / quantizer.scale
        return {
            "decoded": to_vectors(
                matrix, batch_codes.is_valid().to_numpy(zero_copy_only=False)
            )
        }

    return with_computed_columns(codes, "decoded array<double>", decode_batch, "code")


@dataclass
class _Block:
    """Assignment state for a batch of vectors: subvectors, distance bounds and rescan counts."""

    parts: np.ndarray
    bounds: np.ndarray
    rescans: np.ndarray

    @classmethod
    def scanned(
        cls, subvectors: np.ndarray, histories: list[CodebookHistory]
    ) -> "_Block":
        bounds = np.stack(
            [history.scan(subvectors[:, i]) for i, history in enumerate(histories)],
            axis=1,
        )
        return cls(subvectors, bounds, np.zeros(len(subvectors), np.int64))

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "_Block":
        bounds = (
            flatten_bytes(batch["bounds"])[0].view(BOUNDS_DTYPE).reshape(len(batch), -1)
        )
        subvectors = (
            flatten_bytes(batch["parts"])[0]
            .view(_COMPONENT_DTYPE)
            .reshape(*bounds.shape, -1)
        )
        return cls(
            subvectors.astype(np.int64),
            bounds.copy(),
            batch["rescans"].to_numpy().copy(),
        )

    def reassign(self, histories: list[CodebookHistory]) -> None:
        for i, history in enumerate(histories):
            self.rescans[history.reassign(self.parts[:, i], self.bounds[:, i])] += 1

    def add_moves(
        self, deltas: np.ndarray, prev_assignments: np.ndarray | None
    ) -> None:
        """Accumulate per-centroid count and sum deltas for subvectors whose assignment changed."""
        assignments = self.bounds["entry"]
        moved = np.nonzero(
            np.ones_like(assignments)
            if prev_assignments is None
            else assignments != prev_assignments
        )
        contributions = np.insert(self.parts[moved], 0, 1, axis=1)
        np.add.at(deltas, (moved[1], assignments[moved]), contributions)
        if prev_assignments is not None:
            np.subtract.at(deltas, (moved[1], prev_assignments[moved]), contributions)

    def state(self) -> Columns:
        subvectors = _to_binary_rows(self.parts.astype(_COMPONENT_DTYPE))
        deltas = pa.nulls(len(self.parts))
        return {
            "parts": subvectors,
            "bounds": _to_binary_rows(self.bounds),
            "moves": deltas,
        }

    def codes(self, histories: list[CodebookHistory]) -> Columns:
        assignments = self.bounds["entry"]
        errors = (
            history.errors(self.parts[:, i], assignments[:, i])
            for i, history in enumerate(histories)
        )
        return {"code": _to_binary_rows(assignments), "error": sum(errors)}


def _init_codebooks(vectors: DataFrame, quantizer: ProductQuantizer) -> Codebooks:
    finite_df = vectors.filter(is_valid_vector("embedding")).withColumn(
        "length", size("embedding")
    )
    dimensions, _ = get_modal_length(finite_df.groupBy("length").count())
    valid_df = finite_df.filter(col("length") == dimensions).select(
        "vec_id", "embedding"
    )
    seed_rows = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").take(
        quantizer.entries
    )
    matrix = np.array([row.embedding for row in seed_rows], np.float64).reshape(
        len(seed_rows), dimensions
    )
    return Codebooks(quantizer, dimensions, quantizer.cut(matrix).swapaxes(0, 1))


def _assign_codes(
    df: DataFrame, initial_codebooks: Codebooks, history: np.ndarray, is_last: bool
) -> DataFrame:
    """Assign subvectors to the latest centroids, from embeddings or the prior iteration's state."""
    broadcast_history = df.sparkSession.sparkContext.broadcast(history)
    quantizer = initial_codebooks.quantizer
    dimensions = initial_codebooks.dimensions
    is_first = len(history) == 1
    _, n_subspaces, n_centroids, subvector_dim = history.shape

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        histories = [
            CodebookHistory(broadcast_history.value[:, i]) for i in range(n_subspaces)
        ]
        deltas = np.zeros((n_subspaces, n_centroids, 1 + subvector_dim), np.int64)
        for batch in batches:
            passthrough = batch["kept"]
            prev_assignments = None
            if is_first:
                matrix, is_valid = to_matrix(batch["embedding"], dimensions)
                if not is_valid.any():
                    continue
                block = _Block.scanned(quantizer.cut(matrix), histories)
                passthrough = passthrough.filter(is_valid)
            else:
                block = _Block.read(batch)
                prev_assignments = block.bounds["entry"].copy()
                block.reassign(histories)
            block.add_moves(deltas, prev_assignments)
            columns = block.codes(histories) if is_last else block.state()
            yield {**columns, "rescans": block.rescans, "kept": passthrough}
        if not is_last:
            null_columns = dict.fromkeys(["parts", "bounds", "rescans", "kept"], [None])
            yield {**null_columns, "moves": [deltas.ravel()]}

    passthrough_col = (
        lit(None).cast(df.schema["kept"].dataType.toNullable()).alias("kept")
    )
    common_schema = f"rescans long, {df.select(passthrough_col).schema.toDDL()}"
    return map_slices(
        df,
        f"{_CODES_SCHEMA if is_last else _ITERATION_STATE_SCHEMA}, {common_schema}",
        assign_partition,
    )


def _to_binary_rows(values: np.ndarray) -> pa.Array:
    sizes = np.full(len(values), math.prod(values.shape[1:]) * values.itemsize)
    return binary_array(
        np.ascontiguousarray(values).ravel().view(np.uint8), lengths_to_offsets(sizes)
    )
