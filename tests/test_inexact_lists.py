"""Tests that compare approximate and diversified rankings with brute-force results."""

import math

import pytest
import regex

from shelfmatch.operators import embeddings
from shelfmatch.plans import similarity
from shelfmatch.plans.recommendations import approx_recommend_all_users
from shelfmatch.plans.similarity import (
    approx_item_neighbors,
    approx_similar_item_pairs,
    diversify_similar_items,
)
from shelfmatch.sources.tables import read_table
from tests import shops
from tests.support import (
    assert_same_rows,
    centered_vectors,
    cosine,
    dot,
    rows_of,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def directed(toy_dir):
    return {
        item: vector
        for item, vector in centered_vectors(toy_dir).items()
        if dot(vector, vector)
    }


def compute_recall(actual, exact):
    """Return recall, counting a row as a hit if its score is at least the lowest exact score for its query."""
    min_scores = {}
    for query, _, _, score in exact:
        min_scores[query] = min(score, min_scores.get(query, score))
    assert len({(query, item) for query, _, item, _ in actual}) == len(actual)
    return sum(score >= min_scores[query] for query, _, _, score in actual) / len(exact)


def test_tiled_search_is_exact_for_embeddings_of_different_lengths(spark, shop_dir):
    unit_vectors = embeddings.unit_embeddings(read_table(spark, shop_dir, "embeddings"))
    actual = embeddings.exact_neighbors(unit_vectors, 5, tile_rows=40)
    assert_same_rows(
        actual.toArrow(), run_reference_sql("similar_embeddings", shop_dir)
    )


def test_approximate_embedding_neighbors_are_complete_correctly_scored_and_near_optimal(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(embeddings, "LEAST_BUDGET", 4)
    actual = rows_of(similarity.approx_similar_embeddings(spark, shop_dir))
    exact = run_reference_sql("similar_embeddings", shop_dir)
    vectors = {
        row["vec_id"]: dict(enumerate(row["embedding"] or []))
        for row in shops.read(shop_dir, "embeddings")
    }
    assert sorted(row[:2] for row in actual) == sorted(
        row[:2] for row in rows_of(exact)
    )
    assert all(
        a != b and abs(score - cosine(vectors[a], vectors[b])) < 1e-9
        for a, _, b, score in actual
    )
    exact_scores = exact["score"].to_numpy()
    assert (
        0
        < exact_scores.sum() - sum(row[3] for row in actual)
        <= 0.1 * abs(exact_scores).sum()
    )


def test_approximate_pairs_have_high_recall_and_include_all_duplicates(
    spark, toy_dir, directed, many_cells
):
    pairs = [(a, b) for a in directed for b in directed if a < b]
    exact = {
        (a, b) for a, b in pairs if round(cosine(directed[a], directed[b]), 9) >= 0.999
    }
    actual = [(a, b) for a, b, _ in rows_of(approx_similar_item_pairs(spark, toy_dir))]
    duplicates = {(a, b) for a, b in pairs if directed[a] == directed[b]}
    assert len(set(actual)) == len(actual)
    assert duplicates <= set(actual) <= exact
    assert len(set(actual) - duplicates) >= 0.95 * len(exact - duplicates) > 0


def test_diversified_rankings_match_greedy_maximal_marginal_relevance(spark, tmp_path):
    requests = {"similar_requests": [(item, item, shops.NOON) for item in range(1, 9)]}
    data_dir = shops.write(tmp_path, shops.toy_rows(), shops.edge_case_rows(), requests)
    vectors = {
        item: vector
        for item, vector in centered_vectors(data_dir).items()
        if dot(vector, vector)
    }

    def score(a, b):
        return round(cosine(vectors[a], vectors[b]), 9)

    expected = set()
    for query in vectors.keys() & {
        row["item_id"] for row in shops.read(data_dir, "similar_requests")
    }:
        overlapping_items = [
            item
            for item in vectors
            if item != query and vectors[item].keys() & vectors[query].keys()
        ]
        candidates = sorted(
            overlapping_items, key=lambda item: (-score(query, item), item)
        )[:50]
        selected = candidates[:1]
        while len(selected) < min(10, len(candidates)):
            gains = {
                item: 7 * score(query, item)
                - 3 * max(score(item, other) for other in selected)
                for item in candidates
            }
            selected.append(
                min(
                    set(candidates) - set(selected),
                    key=lambda item: (-round(gains[item], 9), item),
                )
            )
        expected |= {
            (query, rank, item, score(query, item))
            for rank, item in enumerate(selected, 1)
        }
    assert set(rows_of(diversify_similar_items(spark, data_dir))) == expected
