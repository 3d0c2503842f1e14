import numpy as np
import pytest

from exospark.llm import queries
from exospark.llm.chebyshev import compute_top_eigenpairs
from exospark.llm.whitening import fit_whitening, whiten
from tests.llm.corpora import collect_by_id
from tests.llm.embeddings import (
    make_embeddings,
    load_vectors,
    make_edge_case_embeddings,
)

# Case name -> (eigenvalues, maximum matrix products allowed to compute the top 32 eigenpairs).
SPECTRA = {
    "power law": (1 / np.arange(1.0, 501), 40),
    "nearly flat": (np.linspace(1.1, 1, 64), 35),
    "one dominant": (np.r_[1e8, np.linspace(2, 1, 63)], 35),
    "steep": (0.5 ** np.arange(64), 10),
    "low rank": (np.r_[np.ones(5), np.zeros(59)], 10),
    "equal past the block": (np.r_[np.ones(100), np.linspace(0.9, 0, 200)], 150),
    "a few far below": (np.r_[np.linspace(2, 1.8, 60), np.zeros(4)], 120),
    "zero": (np.zeros(64), 1),
}


def compute_reference_whitening(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and explained variance ratios, computed from the full covariance matrix."""
    centred = vectors - vectors.mean(axis=0)
    eigvals, eigvecs = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / len(vectors))
    )
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(len(eigvecs))]
    )
    return (
        centred @ eigvecs[:, :n_components] / np.sqrt(eigvals[:n_components]),
        eigvals[:n_components] / eigvals.sum(),
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_within_matrix_product_limit(name):
    spectrum, max_products = SPECTRA[name]
    eigvecs = np.linalg.qr(np.random.default_rng(3).normal(size=(len(spectrum),) * 2)).Q
    matrix = eigvecs * spectrum @ eigvecs.T
    block_widths = []
    actual = compute_top_eigenpairs(
        lambda block: block_widths.append(block.shape[1]) or matrix @ block,
        len(matrix),
        32,
        1e-13,
    )
    np.testing.assert_allclose(
        actual.values, spectrum[:32], rtol=0, atol=1e-13 * spectrum[0]
    )
    np.testing.assert_allclose(
        actual.vectors.T @ actual.vectors, np.eye(32), atol=1e-13
    )
    assert (
        np.linalg.norm(
            matrix @ actual.vectors - actual.vectors * actual.values, axis=0
        ).max()
        <= 2e-13 * spectrum[0]
    )
    assert actual.n_products == len(block_widths) <= max_products
    assert block_widths[0] < len(matrix)


def test_whitening_handles_large_offset_skew_and_edge_case_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    vectors = 1e7 + np.random.default_rng(4).normal(size=(210, 30)) * 0.7 ** np.arange(
        30
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_edge_case_embeddings(spark, vectors)
    model, (whitened, variance_ratios) = fit_whitening(
        embeddings_df, 5
    ), compute_reference_whitening(vectors - 1e7, 5)
    assert (
        model.n == len(vectors) and model.n_passes > 1 and model.identity_error < 1e-12
    )
    np.testing.assert_allclose(model.explained, variance_ratios, rtol=1e-12)
    actual = collect_by_id(whiten(embeddings_df, model), "whitened")
    np.testing.assert_allclose(
        [actual.pop(i) for i in range(len(vectors))], whitened, atol=1e-7
    )
    assert not actual


@pytest.mark.parametrize(
    "vectors, n_components",
    [([[0.1, 0.7]] * 7, 0), (np.eye(40)[:4], 3), ([[1.0], [3.0]], 1)],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    model = fit_whitening(make_embeddings(spark, vectors))
    whitened = np.array(
        list(
            collect_by_id(
                whiten(make_embeddings(spark, vectors), model), "whitened"
            ).values()
        )
    )
    assert whitened.shape == (len(vectors), n_components)
    np.testing.assert_allclose(
        whitened.T @ whitened / len(vectors), np.eye(n_components), atol=1e-12
    )


def test_query_on_an_empty_table(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/embeddings.parquet").limit(0).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.whitened_components(spark, str(tmp_path)).collect() == []


def test_query_matches_numpy_reference(spark, folder):
    ids, vectors, _ = load_vectors(folder)
    fixed_point = np.floor(64 * vectors).astype(int) + 1_000_000
    n = len(ids)
    whitened, variance_ratios = compute_reference_whitening(fixed_point, 32)
    actual = (
        queries.whitened_components(spark, folder)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    expected = {
        "vec_id": np.repeat(ids, 32),
        "component": np.tile(np.arange(1, 33), n),
        "n": n,
        "deviation": np.repeat(
            ((n * fixed_point - fixed_point.sum(axis=0)) ** 2).sum(axis=1), 32
        ),
        "whitened": whitened.ravel(),
        "explained": np.tile(variance_ratios, n),
        "identity_error": 0,
    }
    assert actual.column_names == list(expected)
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values, rtol=0, atol=1e-9, err_msg=name
        )
