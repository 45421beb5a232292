import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import (
    INVALID_VECTORS,
    embeddings,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import index_by_key, values
from tradecredit.llm import queries
from tradecredit.llm.code_bounds import CodebookHistory
from tradecredit.llm.vector_codes import (
    ProductQuantizer,
    compress_vectors,
    with_codes,
    with_decoded_vectors,
)
from tradecredit.runtime import create_scratch_folder


def reference_lloyd(
    vectors, quantizer: ProductQuantizer
) -> tuple[np.ndarray, list[tuple[bytes, int]]]:
    """Return the codebooks and each vector's code and error, using brute-force Lloyd's k-means."""
    fixed_point = np.floor(np.array(vectors) * quantizer.scale).astype(np.int64)
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(fixed_point, quantizer.parts):
        codebook = subvectors[: quantizer.entries].copy()
        for remaining in range(quantizer.rounds, -1, -1):
            squared_distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
            nearest = squared_distances.argmin(axis=1)
            for centroid_id in set(nearest) if remaining else ():
                codebook[centroid_id] = (
                    subvectors[nearest == centroid_id].sum(axis=0)
                    // (nearest == centroid_id).sum()
                )
        codebooks.append(codebook)
        codes.append(nearest.tolist())
        errors += squared_distances.min(axis=1)
    return np.array(codebooks), list(zip(map(bytes, zip(*codes)), errors.tolist()))


def test_oscillating_centroid_does_not_loosen_bounds():
    oscillating_history = np.array([[[0], [100]], [[0], [130]]] * 4)
    subvectors = np.array([[20]])
    bounds = CodebookHistory(oscillating_history[:1]).scan(subvectors)
    # The cumulative drift is 210, far more than the first centroid's distance margin of 60.
    for num_iterations in range(2, 9):
        assert not len(
            CodebookHistory(oscillating_history[:num_iterations]).reassign(
                subvectors, bounds
            )
        )
    assert bounds.tolist() == [(0, 20, 0, 80, 0)]


def test_tightening_the_upper_bound_avoids_a_rescan_but_a_tie_forces_one():
    history = np.array([[[-40], [20]], [[-40], [-10]], [[-10], [-10]]])
    subvectors = np.array([[0]])
    bounds = CodebookHistory(history[:1]).scan(subvectors)
    assert not len(CodebookHistory(history[:2]).reassign(subvectors, bounds))
    assert bounds.tolist() == [(1, 10, 1, 40, 0)]
    assert len(CodebookHistory(history).reassign(subvectors, bounds)) == 1
    assert bounds.tolist() == [(0, 10, 2, 10, 2)]


@pytest.mark.parametrize(
    "quantizer",
    [
        ProductQuantizer(2, 7, 9, scale=1),
        ProductQuantizer(4, 1, 1),
        ProductQuantizer(1, 256, 0),
    ],
    ids=["many ties", "one entry", "no round"],
)
def test_codes_match_reference_lloyd_with_invalid_and_duplicate_vectors(
    spark, quantizer
):
    vectors = np.random.default_rng(3).normal(0, 2, (600, 4))
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, [*INVALID_VECTORS, *vectors.tolist()]).repartition(3)
    vectors_df = with_conflicting_columns(vectors_df, "code", "kept", "parts", "length")
    codebooks, codes_df = compress_vectors(
        vectors_df, quantizer, ("vec_id", "code", "`odd.name`")
    )
    expected_codebooks, expected = reference_lloyd(vectors, quantizer)
    assert codes_df.columns == ["vec_id", "odd.name", "code", "error", "rescans"]
    assert codebooks.entries.tolist() == expected_codebooks.tolist()
    assert list(index_by_key(codes_df, "vec_id", "code", "error").values()) == expected
    reencoded = index_by_key(
        with_codes(vectors_df, codebooks), "vec_id", "code", "error"
    )
    assert list(reencoded.values()) == [(None, None)] * len(INVALID_VECTORS) + expected


def test_bounds_prune_most_rescans_and_intermediate_scratch_folders_are_removed(spark):
    rng = np.random.default_rng(4)
    vectors = np.tile(rng.normal(size=(16, 16)), (50, 1)) + rng.normal(
        0, 0.1, (800, 16)
    )
    scratch_root = Path(create_scratch_folder(spark).removeprefix("file:")).parent
    existing_paths = set(scratch_root.iterdir())
    codes_df = compress_vectors(
        embeddings(spark, vectors.tolist()), ProductQuantizer(parts=2)
    ).codes
    assert sum(values(codes_df, "rescans")) < 0.05 * 800 * 2 * 6
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1


def test_small_input_round_trips_when_dimension_is_not_divisible_by_parts(spark):
    vectors = [[0.5, -1, 2], [0.25, 0, 1], [0.25, 0, 1], [-3, 4, 0.75]]
    vectors_df = embeddings(spark, [*vectors, None], [None, 7, 7, 2, 1])
    codebooks, codes_df = compress_vectors(
        vectors_df, ProductQuantizer(parts=2, rounds=1)
    )
    assert values(
        with_decoded_vectors(codes_df, codebooks), "vec_id", "hex(code)", "decoded"
    ) == [
        (2, "0000", vectors[3]),
        *[(7, "0101", vectors[1])] * 2,
        (None, "0303", vectors[0]),
    ]
    decoded_df = with_decoded_vectors(with_codes(vectors_df, codebooks), codebooks)
    assert [row.decoded for row in decoded_df.collect()] == [*vectors, None]


@pytest.mark.parametrize("vectors", [[], [None, []]])
def test_input_without_valid_vectors_returns_no_rows(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_codes(spark, str(tmp_path)).collect() == []


def test_rejects_vectors_that_overflow_exact_distances(spark):
    with pytest.raises(OverflowError, match="lower the scale"):
        compress_vectors(embeddings(spark, [[1e30] * 8]))


def test_sample_codes_match_reference_lloyd_and_null_labels_aggregate_as_one_group(
    spark, sample, tmp_path
):
    rows = sorted(read_sample_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    partially_labeled_df = queries.read_table(spark, sample, "embeddings").replace(
        3, None, "label"
    )
    partially_labeled_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    codebooks, expected = reference_lloyd(
        [row["embedding"] for row in rows], ProductQuantizer()
    )
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.flat).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, expected):
        error_by_label[row["label"]] += error
    codes_df = queries.embedding_codes(spark, str(tmp_path))
    assert index_by_key(
        codes_df, "vec_id", "code", "error", "label_error", "codebooks_sha256"
    ) == {
        row["vec_id"]: (code.hex(), error, error_by_label[row["label"]], digest)
        for row, (code, error) in zip(rows, expected)
    }
