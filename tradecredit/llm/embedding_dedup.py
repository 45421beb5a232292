"""Exact near-duplicate detection for embeddings using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least ``c`` have a squared distance of at most ``2 - 2c``.
If their coordinates are split into blocks, at least one block is within its proportional share of
that bound. Each block is therefore range-joined independently in a low-dimensional space, and the
union of the candidate pairs is verified by exact cosine similarity, so no pair is missed. The
vectors are rotated first to balance the variance across blocks.

The range join partitions each block on a grid, splits oversized cells into tiles, and sweeps each
tile along one more axis. If the threshold is too loose for a grid to separate any vectors, all
blocks share the same tiles, so vectors are not shuffled separately for each block. Each pair is
processed in exactly one tile, which emits counts and a spanning forest instead of the pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    ceil,
    col,
    count,
    greatest,
    inline,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tradecredit.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    splitmix64,
    owners,
    row_sums,
)
from tradecredit.llm.batches import Columns, map_groups, with_computed_columns
from tradecredit.llm.components import (
    connected_components,
    union_roots,
    with_component_id,
)
from tradecredit.llm.grouping import (
    TILE_KEYS,
    replicate_to_tiles,
    join_stored_summary,
    join_summary,
    with_salt,
    salt_bitmask,
)
from tradecredit.runtime import materialize

_QUANTIZATION_SCALE = 1 << 16
_ALL_BLOCKS = -1
# Measured in standard deviations of a coordinate. Above it, overlapping cells add comparisons.
_MAX_GRID_RADIUS = 0.75
_PACKED_SCHEMA = "coordinates binary, dimensions int, norm double"
_EXACT_DUPLICATE_KEYS = ["label", "digest"]
_CELLS_SCHEMA = "cells array<struct<block: int, cell: long, guest: int>>"
_TILE_RESULT_SCHEMA = "vec_id long, n_links long, low long"


@dataclass(frozen=True)
class PigeonholeJoin:
    """Join configuration. Only ``min_cosine`` affects the result; the rest tunes performance.

    Each block has ``block_size`` coordinates (a power of two), of which ``grid_axes`` define its
    grid. Each axis replicates a vector 1.5 times and prunes better at higher ``min_cosine``; by
    default, one axis is used if it saves comparisons at that threshold. A task holds two chunks of
    about ``chunk_values`` coordinates and compares their vectors in batches of ``sweep_rows``.
    """

    min_cosine: float = 0.93
    block_size: int = 16
    grid_axes: int | None = None
    chunk_values: int = 2_000_000
    sweep_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1:
            raise ValueError(f"no cosine is {self.min_cosine}")
        if self.block_size.bit_count() != 1 or not 0 <= self.axes <= self.block_size:
            raise ValueError(
                "block_size must be a power of two, and at least grid_axes"
            )

    @property
    def axes(self) -> int:
        """The number of grid axes per block, which is independent of the data."""
        if self.grid_axes is not None:
            return self.grid_axes
        return int(
            math.sqrt((2 - 2 * self.min_cosine) * self.block_size) < _MAX_GRID_RADIUS
        )

    def blocks(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Apply a randomized Hadamard transform and return a (block, vector, coordinate) array.

        Coordinates are quantized to integers so that every task computes identical distances.
        """
        num_vectors, dimensions = vectors.shape
        width = self._padded(dimensions)
        signs = 1.0 - 2.0 * (
            splitmix64(np.arange(dimensions) + self.seed) & np.uint64(1)
        )
        rotated = np.zeros((num_vectors, width))
        rotated[:, :dimensions] = (
            np.rint(vectors / norms[:, None] * _QUANTIZATION_SCALE) * signs
        )
        for step in range(width.bit_length() - 1):
            halves = rotated.reshape(-1, 2, 1 << step)
            rotated = np.stack(
                [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
            )
        return rotated.reshape(
            num_vectors, width // self.block_size, self.block_size
        ).swapaxes(0, 1)

    def radius(self, dimensions: int) -> int:
        """Return the per-block search radius, including a margin for quantization error."""
        max_distance = (
            math.sqrt(2 - 2 * self.min_cosine) * _QUANTIZATION_SCALE
            + math.sqrt(dimensions)
            + 1
        )
        return math.ceil(max_distance * math.sqrt(self.block_size))

    def _padded(self, dimensions: int) -> int:
        return max(1 << (dimensions - 1).bit_length(), self.block_size)


def find_embedding_duplicates(
    vectors: DataFrame, join: PigeonholeJoin = PigeonholeJoin()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if they have the same ``label`` and vector length, and their ``embedding`` values
    have a cosine similarity of at least ``join.min_cosine`` in double precision. ``n_links`` counts
    direct matches, ``component_id`` is the lowest id in the connected component, and the row with
    that id is marked ``kept``.

    A row has no matches and is kept if its id or label is null, or if its vector is null, empty,
    zero, or contains a null or non-finite value. Duplicate rows match each other. Other columns are
    ignored.
    """
    prepared = materialize(with_salt(_prepare_vectors(vectors), "vec_id"))
    valid = prepared.filter(col("digest").isNotNull())
    distinct = materialize(
        valid.groupBy(*_EXACT_DUPLICATE_KEYS, "coordinates", "dimensions").agg(
            F.min("vec_id").alias("vec_id"),
            F.min("norm").alias("norm"),
            count("*").alias("copies"),
            salt_bitmask(),
        )
    )
    matches = materialize(_range_join(distinct.drop("digest", "salts"), join))
    edges = matches.filter("low < vec_id").withColumnRenamed("vec_id", "high")
    degrees = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = with_component_id(distinct, "vec_id", connected_components(edges))
    groups = groups.join(degrees, "vec_id", "left").select(
        *_EXACT_DUPLICATE_KEYS,
        "salts",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        "component_id",
    )
    clustered = join_summary(
        valid.select("vec_id", *_EXACT_DUPLICATE_KEYS, "salt"),
        groups,
        _EXACT_DUPLICATE_KEYS,
    )
    invalid = prepared.filter(col("digest").isNull())
    result = clustered.select("vec_id", "n_links", "component_id").union(
        invalid.selectExpr("vec_id", "0L", "vec_id")
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Pack each vector as binary and add a ``digest`` for exact deduplication (null if invalid).

    Spark stores, groups and shuffles a single binary value much faster than a numeric array.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(col("vec_id").cast("long"), "label", embedding)
    df = with_computed_columns(df, _PACKED_SCHEMA, _pack, "embedding").drop("embedding")
    has_valid_norm = (col("norm") > 0) & (col("norm") < math.inf)
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & has_valid_norm
    return df.withColumn("digest", when(is_valid, unhex(sha2("coordinates", 256))))


def _pack(embeddings: pa.Array) -> Columns:
    """Pack embeddings as binary with their length and norm. A null coordinate gives a NaN norm.

    Squaring doubles can overflow or underflow, so each double vector is first scaled by a power of
    two that brings its largest coordinate near 1. This preserves cosine similarity.
    """
    offsets = lengths_to_offsets(embeddings.value_lengths().fill_null(0).to_numpy())
    values = embeddings.flatten().to_numpy(zero_copy_only=False)
    if values.dtype == np.float64:
        max_abs = np.zeros(len(embeddings))
        row_indices = owners(offsets)
        np.fmax.at(max_abs, row_indices, abs(values))
        values = np.ldexp(values, -np.frexp(max_abs)[1][row_indices])
    return {
        "coordinates": binary_array(values, offsets),
        "dimensions": np.diff(offsets),
        "norm": np.sqrt(row_sums(np.square(values, dtype=np.float64), offsets)),
    }


def _unpack(coordinates: pa.Array, dimensions: int) -> np.ndarray:
    """Decode packed vectors of equal length into a float64 matrix."""
    data, offsets = flatten_bytes(coordinates)
    return (
        data.view(f"f{offsets[1] // dimensions}")
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _range_join(distinct: DataFrame, join: PigeonholeJoin) -> DataFrame:
    """Return each matched vector's match count and lowest reachable id within each tile."""
    salted = with_salt(_explode_grid_cells(distinct, join), "vec_id")
    cell_keys = ["label", "dimensions", "block", "cell"]
    cell_sizes = salted.groupBy(*cell_keys).agg(
        count("*").alias("members"),
        bit_and("guest").alias("guests_only"),
        salt_bitmask(),
    )
    candidate_cells = materialize(
        cell_sizes.filter("members > 1 AND guests_only = 0").drop("guests_only")
    )
    candidates = join_stored_summary(salted, candidate_cells, cell_keys)
    width = greatest("dimensions", lit(join.block_size))
    num_chunks = ceil(col("members") * width / join.chunk_values)
    tiles = replicate_to_tiles(
        candidates, pmod(xxhash64("vec_id"), num_chunks), num_chunks
    ).drop("members")
    return map_groups(
        tiles, [*cell_keys, *TILE_KEYS], _TILE_RESULT_SCHEMA, partial(_join_tile, join)
    )


def _explode_grid_cells(vectors: DataFrame, join: PigeonholeJoin) -> DataFrame:
    """Return one row per vector and assigned cell. Without a grid, all blocks share one cell."""
    if not join.axes:
        return vectors.selectExpr(
            "*", f"{_ALL_BLOCKS} AS block", "0L AS cell", "0 AS guest"
        )
    input_cols = ("coordinates", "dimensions", "norm")
    with_cells = with_computed_columns(
        vectors, _CELLS_SCHEMA, partial(_compute_grid_cells, join), *input_cols
    )
    return with_cells.select("*", inline("cells")).drop("cells")


def _compute_grid_cells(
    join: PigeonholeJoin, packed: pa.Array, sizes: pa.Array, norms: pa.Array
) -> Columns:
    """Assign each vector to its grid cells in each block.

    Cells are two radii wide. A vector within one radius of its cell's lower edge is also replicated
    to the cell below, as recorded in the ``guest`` bitmask (one bit per axis). Two vectors in range
    then share exactly one cell in which they are not both replicas along the same axis.
    """
    lengths = sizes.to_numpy()
    cell_shifts = np.arange(1 << join.axes)[:, None] >> np.arange(join.axes) & 1
    assignments = []
    for dimensions in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dimensions)
        blocks = join.blocks(
            _unpack(packed.take(rows), dimensions), norms.to_numpy()[rows]
        )
        radius = join.radius(dimensions)
        base_cell, offset = np.divmod(
            blocks[:, :, : join.axes].astype(np.int64), 2 * radius
        )
        block, row, replica_mask = np.nonzero(
            ((offset < radius)[:, :, None] >= cell_shifts).all(axis=3)
        )
        cell = np.zeros(len(row), np.int64)
        for coordinate in (base_cell[block, row] - cell_shifts[replica_mask]).T:
            cell = splitmix64(cell + coordinate).view(np.int64)
        assignments.append(np.c_[rows[row], block, cell, replica_mask])
    assignments = np.concatenate(assignments)
    row, *fields = assignments[np.argsort(assignments[:, 0], kind="stable")].T
    cells = pa.StructArray.from_arrays(fields, ["block", "cell", "guest"])
    return {"cells": list_array(cells, lengths_to_offsets(np.bincount(row)))}


def _join_tile(join: PigeonholeJoin, tile: pa.RecordBatch) -> Columns:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right, adjacency in _iter_verified_pairs(join, tile):
        n_links[left] += adjacency @ copies[right]
        n_links[right] += copies[left] @ adjacency
        rows, columns = np.nonzero(adjacency & (roots[left, None] != roots[right]))
        roots = union_roots(roots, left[rows], right[columns])
    has_match = n_links > 0
    return {
        "vec_id": ids[has_match],
        "n_links": n_links[has_match],
        "low": ids[roots[has_match]],
    }


def _iter_verified_pairs(
    join: PigeonholeJoin, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of left and right row indices with a mask of the matches this tile owns."""
    norms = tile["norm"].to_numpy()
    replica_mask = tile["guest"].to_numpy()
    dimensions = tile["dimensions"][0].as_py()
    tile_block = tile["block"][0].as_py()
    vectors = _unpack(tile["coordinates"], dimensions)
    blocks = join.blocks(vectors, norms)
    radius = join.radius(dimensions)
    for block in range(len(blocks)) if tile_block == _ALL_BLOCKS else [tile_block]:
        for left, right in _sweep(tile, blocks[block][:, -1], radius, join.sweep_rows):
            pairs = _within_distance(blocks[block], left, right, radius**2)
            if left[0] == right[0]:
                pairs = np.triu(pairs, 1)
            if not pairs.any():
                continue
            has_right = pairs.any(axis=1)
            has_left = pairs.any(axis=0)
            left = left[has_right]
            right = right[has_left]
            pairs = pairs[has_right][:, has_left]
            pairs &= replica_mask[left, None] & replica_mask[right] == 0
            # Count each pair only in the first block where it is within range.
            for earlier_block in blocks[:block]:
                pairs &= ~_within_distance(earlier_block, left, right, radius**2)
            if pairs.any():
                cosines = (
                    vectors[left]
                    @ vectors[right].T
                    / np.outer(norms[left], norms[right])
                )
                yield left, right, pairs & (cosines >= join.min_cosine)


def _sweep(
    tile: pa.RecordBatch, axis: np.ndarray, radius: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split both chunks into batches along ``axis`` and yield the batch pairs within ``radius``."""
    order = np.argsort(axis)
    chunks = [tile[side][0].as_py() for side in TILE_KEYS]
    chunk_rows = (order[tile["chunk"].to_numpy()[order] == chunk] for chunk in chunks)
    left_batches, right_batches = (
        [rows[n : n + batch_size] for n in range(0, len(rows), batch_size)]
        for rows in chunk_rows
    )
    for i, left in enumerate(left_batches):
        for right in right_batches[i if chunks[0] == chunks[1] else 0 :]:
            if (
                max(axis[right[0]] - axis[left[-1]], axis[left[0]] - axis[right[-1]])
                <= radius
            ):
                yield left, right


def _within_distance(
    points: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_distance: int
) -> np.ndarray:
    """Return a mask of the pairs whose squared distance is at most ``max_sq_distance``."""
    lhs, rhs = points[left], points[right]
    # Append the squared norms as extra coordinates so one matrix product gives the distances.
    lhs = np.column_stack([-2 * lhs, np.square(lhs).sum(axis=1), np.ones(len(lhs))])
    rhs = np.column_stack([rhs, np.ones(len(rhs)), np.square(rhs).sum(axis=1)])
    return lhs @ rhs.T <= max_sq_distance
