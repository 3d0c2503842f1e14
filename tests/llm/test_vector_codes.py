from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from exospark.llm import queries
from exospark.llm.part_trie import deduplicate_subvectors, traverse_trie
from exospark.llm.vector_codes import (
    QuantisationSettings,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
)
from tests.llm.corpora import collect_by_id
from tests.llm.embeddings import (
    make_embeddings,
    load_vectors,
    make_edge_case_embeddings,
)


def compute_reference_quantisation(
    vectors: np.ndarray, config: QuantisationSettings = QuantisationSettings()
) -> tuple[np.ndarray, list[tuple]]:
    """Return the codebooks and each vector's code and error, using brute-force subvector-to-centroid distances."""
    fixed_point = np.pad(
        np.floor(config.scale * vectors).astype(int),
        ((0, 0), (0, -vectors.shape[1] % config.n_parts)),
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(fixed_point, config.n_parts):
        centroids = subvectors[: config.n_entries].copy()
        for _ in range(config.n_rounds):
            nearest = (
                ((subvectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            for i in set(nearest):
                centroids[i] = (
                    subvectors[nearest == i].sum(axis=0) // (nearest == i).sum()
                )
        distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
        codebooks, codes, errors = (
            [*codebooks, centroids],
            [*codes, distances.argmin(axis=1)],
            errors + distances.min(axis=1),
        )
    return np.array(codebooks), [
        (bytes(code), error) for *code, error in zip(*codes, errors)
    ]


@settings(deadline=None)
@given(st.data(), st.integers(1, 5), st.integers(1, 7))
def test_trie_traversal_matches_brute_force_search(data, n_dims, batch_size):
    subvectors, centroids = (
        data.draw(
            arrays(
                np.int64,
                st.tuples(st.integers(1, max_rows), st.just(n_dims)),
                elements=st.integers(-2, 2),
            )
        )
        for max_rows in (60, 5)
    )
    distinct, inverse_indices = deduplicate_subvectors(subvectors)
    assert distinct.tolist() == sorted(
        map(list, {tuple(subvector) for subvector in subvectors.tolist()})
    )
    row_batches, nearest, distances = zip(
        *traverse_trie(distinct, centroids, batch_size)
    )
    assert np.array_equal(
        np.concatenate([distinct[batch] for batch in row_batches]), distinct
    )
    expected = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(
        np.concatenate(nearest)[inverse_indices], expected.argmin(axis=1)
    )
    assert np.array_equal(
        np.concatenate(distances)[inverse_indices], expected.min(axis=1)
    )


def test_quantisation_handles_ties_skew_and_edge_case_rows(spark, scattered):
    vectors = np.random.default_rng(1).integers(-2, 3, (150, 7)) / 3
    vectors[::3] = vectors[0]
    config = QuantisationSettings(n_parts=3, n_entries=5, n_rounds=4, scale=4)
    embeddings_df = make_edge_case_embeddings(spark, vectors)
    centroids, encoded = compute_reference_quantisation(vectors, config)
    codebooks = fit_codebooks(embeddings_df, config)
    assert np.array_equal(codebooks.entries, centroids)
    assert collect_by_id(
        encode_vectors(embeddings_df, codebooks), "code", "error"
    ) == dict(enumerate(encoded))


def test_fewer_vectors_than_centroids_round_trip_within_quantisation_step(spark):
    vectors = np.random.default_rng(2).normal(size=(5, 20))
    codebooks = fit_codebooks(make_embeddings(spark, vectors))
    codes_df = encode_vectors(make_embeddings(spark, vectors), codebooks)
    assert collect_by_id(codes_df, "code", "error") == {
        i: (bytes([i] * 7 + [0]), 0) for i in range(5)
    }
    decoded = collect_by_id(decode_vectors(codes_df, codebooks), "embedding")
    np.testing.assert_allclose(
        [decoded[i] for i in range(5)], vectors, rtol=0, atol=0.5 / 4096
    )


def test_rejects_components_that_could_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        fit_codebooks(make_embeddings(spark, [[1e9] * 8]))


@pytest.mark.parametrize("n_vectors", [0, 500])
def test_query_with_null_labels(spark, folder, tmp_path, n_vectors):
    ids, vectors, labels = load_vectors(folder)
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet").limit(n_vectors)
    embeddings_df.selectExpr(
        "vec_id", "embedding", "nullif(label, 3) AS label"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    (centroids, encoded), error_by_label = (
        compute_reference_quantisation(vectors),
        Counter(),
    )
    for label, (_, error) in zip(labels, encoded):
        error_by_label[label] += error
    digest = sha256(
        ",".join(
            str(x)
            for codebook in centroids.tolist()
            for centroid in codebook
            for x in centroid
        ).encode()
    ).hexdigest()
    expected = [
        (code.hex(), error, error_by_label[label], digest)
        for label, (code, error) in zip(labels, encoded)
    ]
    actual_df = queries.vector_codes(spark, str(tmp_path))
    assert collect_by_id(actual_df, *actual_df.columns[1:]) == dict(
        zip(ids[:n_vectors], expected)
    )
