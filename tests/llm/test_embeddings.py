"""Test that LSH finds nearly all similar pairs and counts each one exactly once."""

import numpy as np
import pytest

from stratafold.llm.cross_polytope import CrossPolytopeLSH, rotate
from stratafold.llm.embeddings import find_near_duplicate_vectors
from tests.llm.support import reference_components, with_conflicting_columns
from tests.support import make_df, sort_rows, rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def classes(spark, rows, **options):
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    return rows_of(
        find_near_duplicate_vectors(vectors_df, block_column="label", **options)
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    while len(matrix) < 16:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (1, 16, 1))
    assert np.allclose(rotate(np.eye(16), signs), matrix / 4 * signs[0].T)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_pairs_at_threshold_collide_and_multiprobe_improves_recall(dimensions):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(1000, dimensions)))
    codes_a, codes_b = map(
        CrossPolytopeLSH().codes, (vectors, make_vectors_at_cosine(rng, vectors, 0.93))
    )
    collisions = (codes_a == codes_b[:, :, :1]) | (codes_b == codes_a[:, :, :1])
    assert collisions.any(axis=(1, 2)).mean() > (0.99 if dimensions <= 64 else 0.95)
    assert collisions.any(axis=2).mean() > 1.5 * collisions[:, :, 0].mean()


def test_edges_are_exactly_the_similar_pairs_that_share_a_bucket(spark):
    rng = np.random.default_rng(1)
    centres = normalize_rows(rng.normal(size=(60, 24)))
    dense_cluster = make_vectors_at_cosine(rng, centres[[0] * 90], 0.97)
    neighbours = [
        make_vectors_at_cosine(rng, centres, cosine)
        for cosine in (0.9299, 0.9301, 0.98)
    ]
    vectors = np.concatenate(
        [centres, dense_cluster, *neighbours, centres[[0] * 30], dense_cluster[:9]]
    ).astype("f4")
    labels = rng.choice([0, 0, 0, 0, 1], len(vectors))
    unit_vectors = normalize_rows(vectors.astype("f8"))
    is_similar = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    np.fill_diagonal(is_similar, False)
    codes = CrossPolytopeLSH().codes(unit_vectors)
    probe_hits = (codes[:, None] == codes[None, :, :, :1]).any(axis=(2, 3))
    adjacency = is_similar & (probe_hits | probe_hits.T)
    assert adjacency.sum() > 0.99 * is_similar.sum()

    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]
    rows = list(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()))
    assert classes(spark, rows, tile_size=16) == sort_rows(expected)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    rows += [
        (20, [1e-30, 2e-30], 1),
        *[(21, [1e30, 2e30], 1)] * 2,
        (None, [1.0, 2.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(15)]
    assert classes(spark, rows) == sort_rows(
        [*expected, (20, 1, 20, True), (21, 1, 20, False)]
    )
    assert classes(spark, []) == []
