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
from tradecredit.llm.feast import (
    InertiaCounter,
    compute_eigenpairs,
    find_leading_intervals,
)
from tradecredit.llm.whitening import fit_whitening, identity_error, with_whitened

SPECTRA = {
    "even": np.linspace(50, 70, 64),
    "power law": 1 / np.arange(1, 151) ** 2,
    "nine orders of magnitude": np.logspace(-9, 0, 32),
    "all equal": np.full(40, 3.0),
    "clusters": np.repeat([1, 1 + 1e-13, 1 + 1e-7, 2, 5], [5, 5, 20, 20, 1]),
    "low rank": np.r_[np.zeros(60), 1, 2, 3],
    "tiny": np.linspace(1, 2, 40) * 1e-60,
    "single": np.array([4.0]),
}


def with_spectrum(spectrum: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    matrix = basis * spectrum @ basis.T
    return (matrix + matrix.T) / 2


def reference_whitening(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened rows and explained variance ratios from an SVD of the centered data."""
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        left_vectors[:, :n_components] * np.sqrt(len(matrix)),
        variance_ratios[:n_components],
    )


def assert_equal_up_to_signs(actual: np.ndarray, expected: np.ndarray) -> None:
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, rtol=0, atol=1e-8)


def test_inertia_counts_eigenvalues_above_shift():
    rng = np.random.default_rng(0)
    spectrum = rng.standard_normal(30)
    shifts = rng.standard_normal(200)
    expected = (spectrum > shifts[:, None]).sum(axis=1)
    for matrix in (with_spectrum(spectrum), np.diag(spectrum)):
        assert InertiaCounter(matrix).above(shifts).tolist() == expected.tolist()
    assert InertiaCounter(np.array([[0.0, 1], [1, 0]])).above(np.zeros(1)).tolist() == [
        1
    ]


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
@pytest.mark.parametrize("build", [with_spectrum, np.diag])
def test_contour_integration_finds_all_leading_eigenpairs(spectrum, build):
    matrix = build(spectrum)
    expected = np.sort(spectrum[spectrum > 0])[::-1]
    eigenpairs = [
        compute_eigenpairs(matrix, interval)
        for interval in find_leading_intervals(matrix, 32)
    ]
    eigenvalues, eigenvectors = (np.concatenate(arrays) for arrays in zip(*eigenpairs))
    assert len(eigenvalues) >= min(32, len(expected))
    assert abs(eigenvalues - expected[: len(eigenvalues)]).max() < 1e-13 * expected[0]
    assert (
        abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-12 * expected[0]
    )
    assert abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvectors))).max() < 1e-7


def test_intervals_respect_subspace_limit_and_skip_trailing_eigenvalues():
    intervals = find_leading_intervals(
        with_spectrum(SPECTRA["power law"]), 20, subspace=8
    )
    assert max(interval.subspace for interval in intervals) <= 8
    assert 20 <= sum(interval.count for interval in intervals) < 28


def test_raises_when_eigenvalue_count_does_not_match_inertia():
    matrix = with_spectrum(np.array([1.0, 2, 3]))
    (interval,) = find_leading_intervals(matrix, 3)
    with pytest.raises(ArithmeticError, match="count=3"):
        compute_eigenpairs(matrix, interval._replace(subspace=2))


def test_whitening_skips_invalid_vectors_and_keeps_precision_with_large_offset(spark):
    matrix = np.random.default_rng(2).integers(-9, 9, (40, 4)) * [1.0, 3, 9, 27]
    matrix[1] = matrix[0]
    df = embeddings(spark, [*(matrix + 1e7).tolist(), *INVALID_VECTORS])
    df = with_conflicting_columns(df, "whitened", "length", "products")
    model = fit_whitening(df, 3)
    whitened_df = with_whitened(df, model)
    actual = list(index_by_key(whitened_df, "vec_id", "whitened").values())
    expected, variance_ratios = reference_whitening(matrix, 3)
    assert (model.n, actual[40:]) == (40, [None] * len(INVALID_VECTORS))
    assert_equal_up_to_signs(np.array(actual[:40]), expected)
    assert model.explained == pytest.approx(variance_ratios, rel=1e-12)
    assert identity_error(whitened_df, model) < 1e-12

    scaled_df = with_whitened(embeddings(spark, (2 * matrix + 1e7).tolist()), model)
    assert identity_error(scaled_df, model) == pytest.approx(3)


@pytest.mark.parametrize(
    ("vectors", "whitened"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[1.0, 2, 5], [3, 6, 5]], [[-1], [1]]),
    ],
    ids=["no rows", "no vectors", "all the same", "on a line"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, whitened):
    df = embeddings(spark, vectors)
    whitened_df = with_whitened(df, fit_whitening(df, 32))
    assert (
        values(whitened_df, "transform(whitened, entry -> round(entry, 9))") == whitened
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    query_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert values(query_df, "round(whitened, 9)") == [
        vector[0] for vector in whitened if vector
    ]


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="3 dimensions"):
        fit_whitening(embeddings(spark, [[1.0, 2, 3]]), 1, max_dimensions=2)


def test_whitened_sample_embeddings_match_svd_reference(spark, sample):
    rows = sorted(read_sample_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 10**6
    )
    expected, variance_ratios = reference_whitening(quantized, 32)
    result = (
        queries.whitened_embeddings(spark, sample).sort("vec_id", "component").toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(rows), 32)
        for name in result.column_names
    }
    assert_equal_up_to_signs(actual["whitened"], expected)
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(rows)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(rows) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(actual["explained"], variance_ratios, rtol=1e-10, atol=0)
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-10
