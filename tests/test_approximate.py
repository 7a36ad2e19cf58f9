"""Tests for approximate search recall and cost on catalogs where bounding-box pruning is ineffective."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from shelfmatch.operators import embeddings
from shelfmatch.operators.profiles import user_profiles
from shelfmatch.operators.ratings import aggregate_history
from shelfmatch.operators.staging import stage
from tests.support import rows_of, create_vector_df


def make_centered_uniform_matrix(num_rows, num_dims=20):
    values = np.random.default_rng(num_rows).integers(0, 50, (num_rows, num_dims))
    return values - values.mean(axis=1, keepdims=True)


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def stage_vectors(spark, matrix):
    names = [f"f{dim:03d}" for dim in range(matrix.shape[1])]
    return stage(
        create_vector_df(
            spark, {item: dict(zip(names, row)) for item, row in enumerate(matrix)}
        )
    )


def compute_cosine_similarities(unit_vectors):
    scores = unit_vectors @ unit_vectors.T
    np.fill_diagonal(scores, -np.inf)
    return scores


def verify_scores_and_compute_recall(neighbors_df, scores, k=10):
    """Assert that neighbor pairs are unique and match the exact scores, then return recall@k over all queries."""
    query, _, item, score = (
        column.to_numpy() for column in neighbors_df.toArrow().columns
    )
    assert np.allclose(score, scores[query, item], rtol=0, atol=1.1e-6) and len(
        set(zip(query, item))
    ) == len(item)
    return (
        scores[query, item] >= np.partition(scores, -k, axis=1)[query, -k] - 1e-9
    ).sum() / (k * len(scores))


def test_probing_is_deterministic_and_stays_within_budget_with_many_duplicates(spark):
    matrix = normalize_rows(np.random.default_rng(1).normal(size=(4500, 32)))
    matrix[::3] = matrix[0]
    unit_vectors_df = stage_vectors(spark, matrix).df.drop("names")
    neighbors_df, quality = embeddings.approximate_neighbors(
        stage(unit_vectors_df), 5, 0.97
    )
    rerun_df, _ = embeddings.approximate_neighbors(
        stage(unit_vectors_df.repartition(3)), 5, 0.97
    )
    actual = rows_of(neighbors_df)
    assert actual == rows_of(rerun_df) and len(actual) == 5 * len(matrix)
    assert (
        sum(row[3] for row in actual)
        >= 0.97 * np.sort(compute_cosine_similarities(matrix), axis=1)[:, -5:].sum()
    )
    assert quality.method == "buckets" and quality.effort < len(matrix) / 3
