"""Test LSH collision counting against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from headcount.llm import embedding_dedup
from headcount.llm.embedding_dedup import CollisionSearch
from headcount.llm.links import Tile
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpus import brute_force_components, make_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(rng, vector: np.ndarray, cosine: float) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("large", [False, True])
def test_links_and_components_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((150, 24)))
    vectors += [
        make_vector_at_cosine(rng, vec, cosine)
        for vec in vectors[:40]
        for cosine in (0.9301, 0.9299)
    ]
    vectors += [make_vector_at_cosine(rng, vectors[50], 0.965) for _ in range(25)] + [
        vectors[50]
    ] * 60
    for _ in range(30):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.94))
    valid_vectors = [(vector, 1) for vector in vectors] + [
        (vectors[0], 2),
        (vectors[0][:23], 1),
    ]
    unit_vectors = {
        n: (vec / np.linalg.norm(vec), label)
        for n, (vec, label) in enumerate(valid_vectors, -9)
    }
    rows = [
        (n, vec.tolist(), label) for n, (vec, label) in enumerate(valid_vectors, -9)
    ]
    rows[1] = (rows[1][0], (vectors[1] * 1e300).tolist(), 1)

    def are_linked(id_a: int, id_b: int) -> bool:
        (a, label_a), (b, label_b) = unit_vectors[id_a], unit_vectors[id_b]
        return label_a == label_b and len(a) == len(b) and a @ b >= 0.93

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singleton_rows = [(n, vec, 1) for n, vec in enumerate(invalid_vectors, 1000)]
    singleton_rows += [(2000, [1.0], None), (2001, [1.0], None)]
    input_df = make_df(
        spark,
        [*rows, *rows[:9], *singleton_rows, (0, None, 1), (None, [1.0], 1)],
        SCHEMA,
    )
    search = CollisionSearch(block_rows=8) if large else CollisionSearch()
    assert (search.cell_plan(512)[0] > 0) == large
    assert collect_multiset(
        embedding_dedup.find_similar_vectors(input_df, search)
    ) == to_multiset(
        *(
            (n, degree, root, n == root)
            for n, (root, degree) in brute_force_components(
                unit_vectors, are_linked
            ).items()
        ),
        *((n, 0, n, True) for n, *_ in singleton_rows),
    )


def test_collision_filter_keeps_threshold_pairs_with_few_false_positives():
    rng = np.random.default_rng(2)
    search = CollisionSearch()
    queries = [vec / np.linalg.norm(vec) for vec in rng.standard_normal((1000, 64))]
    unit_vectors = np.array(
        [*queries, *(make_vector_at_cosine(rng, vec, 0.93) for vec in queries)]
    )
    tile = Tile(None, np.arange(1000), np.arange(1000, 2000))
    candidate_mask = (
        search._collisions(unit_vectors, tile) >= search.required_collisions
    )
    assert candidate_mask.diagonal().all()
    assert candidate_mask.sum() < 1100


def test_similarity_threshold_is_inclusive():
    cells = pa.array([[], []], pa.list_(pa.int64()))
    table = pa.table({"embedding": [[3, 4], [5, 0]], "earlier_cells": cells})
    indices = np.arange(2)
    assert np.ravel(
        CollisionSearch(0.6).links(Tile(table, indices, indices))
    ).tolist() == [0, 1]


def test_comparisons_per_vector_grow_sublinearly():
    search = CollisionSearch()
    for num_rows in (10**6, 10**8, 10**10):
        num_bits, num_tables = search.cell_plan(num_rows)
        assert num_tables * num_rows / 2**num_bits < 2000 * num_rows**0.2
        assert (1 - (1 - math.acos(0.93) / math.pi) ** num_bits) ** num_tables <= 5e-5


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.find_similar_vectors(make_df(spark, [], SCHEMA)).collect() == []
    )
