"""Near-duplicate detection with SetSketch LSH, likelihood screening and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match in an LSH band share a bucket. Each is compared with the bucket's
   leader (its lowest id), which clusters a group of near duplicates of any size in linear time.
3. If a bucket still spans several clusters, all remaining cross-cluster pairs are compared in
   bounded-size tiles, each of which returns a spanning forest. Bucket size is never capped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    ceil,
    col,
    count,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from tradecredit.llm.arrays import binary_array, flatten_bytes, owners
from tradecredit.llm.batches import Columns, map_groups, with_computed_columns
from tradecredit.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    spanning_edges_from_matrix,
    with_component_id,
)
from tradecredit.llm.grouping import (
    TILE_KEYS,
    filter_by_ids,
    with_adaptive_salt,
    replicate_to_tiles,
    join_summary,
    with_salt,
    salt_bitmask,
    with_group_summary,
)
from tradecredit.llm.set_sketch import REGISTER_DTYPE, SetSketch
from tradecredit.llm.shingles import compute_shingle_sets
from tradecredit.runtime import materialize

_BUCKET_KEY = ["band", "bucket"]
_PAIR_BATCH_SIZE = 4096
_SHINGLE_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and task sizing for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``min_percent`` percent.

    Each task compares two chunks of a bucket. A chunk holds about ``chunk_rows`` documents or
    ``chunk_shingles`` shingles, whichever limit is reached first. A bucket leader with more than
    ``chunk_rows`` candidates is salted across several tasks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch: SetSketch = SetSketch()
    chunk_rows: int = 500
    chunk_shingles: int = 400_000

    def plausible(
        self,
        n_higher: np.ndarray,
        n_lower: np.ndarray,
        sizes: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair could match, given its set sizes and joint sketch estimate."""
        estimate = self.sketch.similarity(n_higher, n_lower, sizes, other_sizes)
        sizes_compatible = self.linked(
            np.minimum(sizes, other_sizes), sizes, other_sizes
        )
        return sizes_compatible & (
            estimate >= self.sketch.lowest_estimate(self.min_percent / 100)
        )

    def linked(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (sizes + other_sizes - overlap)


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the connected component of matching documents, and that
    document is marked ``kept``. Null or blank texts have no shingles, so they match nothing and
    are kept, as are rows with a null id. Rows with the same id are treated as one document. Other
    columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "n_shingles long, digest binary, registers binary"
    sketches = with_computed_columns(
        texts, schema, partial(_compute_sketches, rule), "text"
    ).drop("text")
    sketches = materialize(with_salt(sketches, "doc_id"))
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    by_digest = sketches.where(is_eligible).groupBy("digest", "n_shingles", "registers")
    representatives = materialize(
        by_digest.agg(F.min("doc_id").alias("doc_id"), salt_bitmask())
    )

    clusters = with_component_id(
        representatives, "doc_id", _find_components(representatives, texts, rule)
    )
    clustered = join_summary(
        sketches.where(is_eligible).drop("registers"),
        clusters.select("digest", "salts", "component_id"),
        ["digest"],
    )
    ineligible = sketches.where(~is_eligible).select("doc_id", "n_shingles", "doc_id")
    assignments = clustered.select("doc_id", "n_shingles", "component_id").union(
        ineligible
    )
    return assignments.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, preserving all columns of any type.

    If several rows share an id, keep the one whose string representation has the lowest hash.
    """
    doc_status = (
        cluster_near_duplicates(docs, rule)
        .where(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    doc_status = doc_status.agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_ids = materialize(doc_status.where("NOT kept OR n_rows > 1"))
    unique_docs = filter_by_ids(docs, affected_ids, "anti")
    repeated_ids = affected_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = filter_by_ids(docs, repeated_ids).select(
        "doc_id", struct("*").alias("row")
    )
    min_hash_row = min_by("row", sha2(col("row").cast("string"), 256)).alias("row")
    return unique_docs.union(
        repeated_rows.groupBy("doc_id").agg(min_hash_row).select("row.*")
    )


def _find_components(
    representatives: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    sketches = representatives.select("doc_id", "n_shingles", "registers")
    members = materialize(_find_candidate_buckets(sketches, rule.sketch))
    candidate_ids = materialize(members.select("doc_id").distinct())
    sketches = materialize(filter_by_ids(sketches, candidate_ids))
    texts = materialize(filter_by_ids(texts, candidate_ids))

    non_leaders = members.where("doc_id != leader")
    components = connected_components(
        _link_to_representatives(non_leaders, sketches, texts, rule)
    )
    non_leaders = materialize(
        with_component_id(non_leaders.drop("leader"), "doc_id", components)
    )
    # Screen on sketches first, so texts are joined only for members that still have a candidate.
    group_keys = [*_BUCKET_KEY, *TILE_KEYS]
    tiles = _build_tiles(non_leaders, rule).join(sketches.drop("n_shingles"), "doc_id")
    schema = non_leaders.schema.toDDL()
    unresolved = materialize(
        map_groups(tiles, group_keys, schema, partial(_screen_tile, rule))
    )
    if unresolved.isEmpty():
        return components
    tiles = _build_tiles(unresolved, rule).join(texts, "doc_id")
    new_edges = map_groups(tiles, group_keys, EDGE_SCHEMA, partial(_verify_tile, rule))
    return connected_components(new_edges.union(components))


def _find_candidate_buckets(sketches: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return the members of each multi-document bucket, with its lowest id as ``leader``."""
    band_bytes = sketch.band_size * REGISTER_DTYPE.itemsize
    bands = (
        substring("registers", 1 + band * band_bytes, band_bytes)
        for band in range(sketch.bands)
    )
    buckets = posexplode(array(*map(xxhash64, bands))).alias(*_BUCKET_KEY)
    bucketed = sketches.select("doc_id", "n_shingles", buckets)
    candidates = with_group_summary(
        bucketed,
        _BUCKET_KEY,
        "doc_id",
        "members > 1",
        members=count("*"),
        leader=F.min("doc_id"),
    )
    return candidates.drop("members")


def _link_to_representatives(
    non_leaders: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    rule: NearDuplicateConfig,
) -> DataFrame:
    """Compare each document with its bucket leaders and return the matching pairs.

    The join is salted for skew, since one leader may be paired with a third of the corpus.
    """
    pairs = non_leaders.selectExpr("doc_id AS high", "leader AS low").distinct()
    pairs = materialize(with_adaptive_salt(pairs, "low", "high", rule.chunk_rows))
    leader_salts = pairs.select("low", "lane").distinct()

    def prefix_columns(side: str, attributes: DataFrame) -> DataFrame:
        aliases = (
            f"{name} AS {side}_{name}"
            for name in attributes.columns
            if name != "doc_id"
        )
        return attributes.selectExpr(f"doc_id AS {side}", *aliases)

    def join_both_sides(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
        leaders = leader_salts.join(prefix_columns("low", attributes), "low")
        return pairs.join(prefix_columns("high", attributes), "high").join(
            leaders, ["low", "lane"]
        )

    screened = with_computed_columns(
        join_both_sides(pairs, sketches),
        "plausible boolean",
        partial(_screen_pairs, rule),
        *("high_registers", "low_registers", "high_n_shingles", "low_n_shingles"),
    )
    pairs = join_both_sides(
        screened.where("plausible").select("high", "low", "lane"), texts
    )
    verify = partial(_verify_pairs, rule)
    return with_computed_columns(
        pairs, "linked boolean", verify, "high_text", "low_text"
    ).where("linked")


def _build_tiles(members: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Split multi-cluster buckets into tiles, skipping pairs within a bucket's largest cluster."""
    members = with_salt(members, "doc_id")
    row_cost = greatest(
        col("n_shingles"), lit(-(-rule.chunk_shingles // rule.chunk_rows))
    )
    clusters = members.groupBy(*_BUCKET_KEY, "component_id")
    clusters = clusters.agg(F.sum(row_cost).alias("load"), salt_bitmask())
    buckets = clusters.groupBy(*_BUCKET_KEY).agg(
        F.max(struct("load", "component_id"))["component_id"].alias("largest"),
        ceil(F.max("load") / rule.chunk_shingles).alias("largest_chunks"),
        ceil((F.sum("load") - F.max("load")) / rule.chunk_shingles).alias(
            "other_chunks"
        ),
        bit_or("salts").alias("salts"),
    )
    multi_cluster_members = join_summary(
        members, buckets.where("other_chunks > 0"), _BUCKET_KEY
    )
    in_largest = col("component_id") == col("largest")
    id_hash = xxhash64("doc_id")
    largest_chunks = col("largest_chunks")
    other_chunks = col("other_chunks")
    tiles = replicate_to_tiles(
        multi_cluster_members,
        when(in_largest, other_chunks + pmod(id_hash, largest_chunks)).otherwise(
            pmod(id_hash, other_chunks)
        ),
        when(in_largest, other_chunks).otherwise(other_chunks + largest_chunks),
    )
    return tiles.drop("largest", "largest_chunks", "other_chunks")


def _compute_sketches(rule: NearDuplicateConfig, texts: pa.Array) -> Columns:
    shingles, offsets = compute_shingle_sets(texts, rule.shingle_words)
    registers = rule.sketch.registers(shingles, offsets)
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "registers": binary_array(
            registers.ravel(), np.arange(len(offsets)) * rule.sketch.size
        ),
    }


def _screen_pairs(
    rule: NearDuplicateConfig,
    one: pa.Array,
    other: pa.Array,
    sizes: pa.Array,
    other_sizes: pa.Array,
) -> Columns:
    one = _decode_registers(one)
    other = _decode_registers(other)
    n_higher = (one > other).sum(axis=1)
    n_lower = (one < other).sum(axis=1)
    return {
        "plausible": rule.plausible(
            n_higher, n_lower, sizes.to_numpy(), other_sizes.to_numpy()
        )
    }


def _verify_pairs(rule: NearDuplicateConfig, *texts: pa.Array) -> Columns:
    sides = [compute_shingle_sets(side, rule.shingle_words) for side in texts]
    shingle_sets = (np.split(shingles, offsets[1:-1]) for shingles, offsets in sides)
    overlap = np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(*shingle_sets)]
    )
    return {
        "linked": rule.linked(overlap, *(np.diff(offsets) for _, offsets in sides))
        & (overlap > 0)
    }


def _screen_tile(rule: NearDuplicateConfig, tile: pa.RecordBatch) -> Columns:
    """Keep the rows that have a plausible match with which they share no earlier band."""
    left, right, pair_mask = _get_cross_cluster_pairs(tile)
    sizes = tile["n_shingles"].to_numpy()
    registers = _decode_registers(tile["registers"])
    band = tile["band"][0].as_py()
    has_candidate = np.zeros(len(tile), bool)
    rows, columns = np.nonzero(pair_mask)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        a, b = left[rows[batch]], right[columns[batch]]
        needs_check = ~(has_candidate[a] & has_candidate[b])
        a, b = a[needs_check], b[needs_check]
        higher = registers[a] > registers[b]
        lower = registers[a] < registers[b]
        is_plausible = rule.plausible(
            higher.sum(axis=1), lower.sum(axis=1), sizes[a], sizes[b]
        )
        differs = (higher | lower).reshape(-1, rule.sketch.bands, rule.sketch.band_size)
        is_new = differs[is_plausible, :band].any(axis=2).all(axis=1)
        has_candidate[a[is_plausible][is_new]] = has_candidate[
            b[is_plausible][is_new]
        ] = True
    return tile.filter(has_candidate)


def _verify_tile(rule: NearDuplicateConfig, tile: pa.RecordBatch) -> Columns:
    """Return spanning edges for a tile's matches, counting overlaps by binary matrix products."""
    left, right, pair_mask = _get_cross_cluster_pairs(tile)
    shingles, offsets = compute_shingle_sets(tile["text"], rule.shingle_words)
    codes = pd.factorize(shingles)[0]
    is_shared = np.bincount(codes) > 1
    rows = owners(offsets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    block_ids, columns = np.divmod(columns, _SHINGLE_BLOCK_SIZE)
    overlap = np.zeros(pair_mask.shape, np.int64)
    for block_id in np.unique(block_ids):
        in_block = block_ids == block_id
        incidence = np.zeros((len(tile), columns[in_block].max() + 1), np.float32)
        incidence[rows[in_block], columns[in_block]] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    sizes = np.diff(offsets)
    doc_ids = tile["doc_id"].to_numpy()
    adjacency = (
        pair_mask
        & (overlap > 0)
        & rule.linked(overlap, sizes[left, None], sizes[right])
    )
    return spanning_edges_from_matrix(doc_ids[left], doc_ids[right], adjacency)


def _get_cross_cluster_pairs(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two chunks and a mask of the pairs left to compare."""
    chunk_ids = tile["chunk"].to_numpy()
    component_ids = tile["component_id"].to_numpy()
    left, right = (
        np.flatnonzero(chunk_ids == tile[key][0].as_py()) for key in TILE_KEYS
    )
    pair_mask = component_ids[left, None] != component_ids[right]
    return (
        left,
        right,
        (
            np.triu(pair_mask)
            if tile[TILE_KEYS[0]][0] == tile[TILE_KEYS[1]][0]
            else pair_mask
        ),
    )


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view(REGISTER_DTYPE).reshape(len(sketches), -1)
