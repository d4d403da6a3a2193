"""Test the block matrix nearest-neighbour join against a brute-force search."""

import math

import duckdb
import numpy as np
import pytest

from speedmend.llm.neighbours import QuantizedVectors, cosine_bounds, nearest_neighbours
from speedmend.llm.queries import embedding_neighbours
from speedmend.llm.queries_sql import NEAREST_BY_COSINE
from tests.frames import make_df, get_query_plan, collect_sorted
from tests.oracle import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, score string"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_cosine_bounds_are_tight_and_contain_exact_similarity(length):
    vectors = (
        np.random.default_rng(length).normal(size=(200, length))
        * np.logspace(-20, 20, 200)[:, None]
    )
    lower, upper = cosine_bounds(*[QuantizedVectors(np.arange(200), vectors)] * 2)
    assert (lower <= cosine_similarity_matrix(vectors)).all() and (
        cosine_similarity_matrix(vectors) <= upper
    ).all()
    assert (upper - lower).max() < 0.06


@pytest.mark.parametrize("block_values", [1000, 1 << 22])
def test_full_recall_with_duplicate_and_near_duplicate_vectors(block_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 16))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + rng.normal(size=(300, 16)) / 200
    corpus = make_df(EMBEDDINGS_SCHEMA, enumerate(vectors))
    actual = nearest_neighbours(
        corpus.where("vec_id % 10 = 0"), corpus, 5, block_values=block_values
    )
    scores = cosine_similarity_matrix(vectors)
    expected = []
    for query in range(0, 900, 10):
        nearest = sorted(
            set(range(900)) - {query},
            key=lambda vec_id: (-round(scores[query, vec_id], 12), vec_id),
        )
        expected += [
            (query, rank, n, pytest.approx(scores[query, n], 1e-12))
            for rank, n in enumerate(nearest[:5], 1)
        ]
    assert collect_sorted(actual) == expected
    assert "Broadcast" not in get_query_plan(
        actual
    ) and "Cartesian" not in get_query_plan(actual)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0], "x"),
        (1, [3e300, 4e300]),
        (2, [-1e-310, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    df = make_df(
        EMBEDDINGS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
    )
    actual = collect_sorted(
        nearest_neighbours(df, df, 5), "query_id", "rank", "vec_id", "round(score, 12)"
    )
    assert actual == [
        (0, 1, 1, 0.6),
        (0, 2, 2, -1),
        (1, 1, 0, 0.6),
        (1, 2, 2, -0.6),
        (2, 1, 1, -0.6),
        (2, 2, 0, -1),
    ]


def test_handles_duplicate_rows_self_matches_and_empty_inputs():
    df = make_df(EMBEDDINGS_SCHEMA, [(1, [2.0])] * 2)
    assert collect_sorted(nearest_neighbours(df, df, 3, skip_own_id=False)) == [
        (1, 1, 1, 1.0),
        (1, 2, 1, 1.0),
    ]
    assert nearest_neighbours(df.limit(0), df, 3).collect() == []
    assert nearest_neighbours(df, df.limit(0), 3).collect() == []


def test_sample_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_folder}/embeddings.parquet'"
        )
        expected = connection.sql(NEAREST_BY_COSINE).to_arrow_table()
    assert_same_rows(embedding_neighbours(spark, sample_folder).toArrow(), expected)
