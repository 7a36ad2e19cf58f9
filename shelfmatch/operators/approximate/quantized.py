"""Recommend items to all users using product quantisation (Jégou, Douze and Schmid, TPAMI 2011).

Each item is stored as its bucket and a code of at most 40 bytes. Each byte indexes the codeword nearest to
two dimensions of the item's residual from the bucket centroid. Queries probe the highest-scoring buckets
and shortlist the best unrated items by their codes. Only the shortlists are rescored with the full vectors.
Unlike the bound-based pruning of exact search, this still saves work when many features are similarly important.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.functions.sql import aggregate_by
from shelfmatch.operators import recommender
from shelfmatch.operators.approximate.audit import EXACT, Audit, Audited
from shelfmatch.operators.approximate.buckets import (
    Buckets,
    Hashing,
    draw_for_fitting,
    k_means,
    nearest,
    sketcher,
)
from shelfmatch.operators.approximate.rescoring import rescore, with_hashed_names
from shelfmatch.operators.profiles import USER_KEY
from shelfmatch.operators.recommender import (
    ROUND_DIGITS,
    LIST_COLUMNS,
    recommend_from_profile_vectors,
)
from shelfmatch.operators.search import Criteria
from shelfmatch.operators.search.cells import build_exclusion_sets
from shelfmatch.operators.similarity import as_targets
from shelfmatch.operators.staging import Staged, stage
from shelfmatch.session import run_concurrently

CODEWORDS = 256
SAMPLE_ROWS_PER_CODEWORD = 256

# Minimum search budget, in candidate items per requested recommendation.
LEAST_BUDGET = 50


def approximate_recommendations(
    profiles: DataFrame, vectors: Staged, history: Staged, k: int, min_recall: float
) -> Audited:
    """Return the approximate top ``k`` unrated items per user, with exact scores and recall of at least ``min_recall``."""
    narrow_profiles, wide_profiles = recommender.split_by_width(profiles, USER_KEY)
    result = _quantized_search(narrow_profiles, vectors, history, k, min_recall)
    result = result or Audited(
        recommend_from_profile_vectors(narrow_profiles, vectors, history, k), EXACT
    )
    if wide_profiles is None:
        return result
    return result._replace(
        rows=result.rows.unionByName(
            recommender.recommend_by_join(
                wide_profiles, vectors.df, history, k, USER_KEY
            )
        )
    )


def fit_product_quantizer(sample: pa.Table, n_buckets: int) -> Hashing:
    """Fit bucket centroids and codebooks to a sample of vectors with hashed feature names."""
    sketch = sketcher(sample)
    points = sketch(sample)
    centroids = k_means(points, n_buckets)
    subsample = points[:: math.ceil(len(points) / CODEWORDS / SAMPLE_ROWS_PER_CODEWORD)]
    residuals = subsample - centroids[nearest(subsample, centroids)]
    # Pair the highest-variance dimension with the lowest, and so on, to balance variance across subspaces.
    by_variance = np.argsort(-residuals.var(axis=0), kind="stable")
    subspaces = [
        np.unique(by_variance[[rank, -1 - rank]])
        for rank in range(math.ceil(len(by_variance) / 2))
    ]
    codebooks = [_farthest_first(residuals[:, dims]) for dims in subspaces]

    def encode(sketches: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        item_residuals = sketches - centroids[buckets]
        return np.array(
            [
                nearest(item_residuals[:, dims], codebook)
                for dims, codebook in zip(subspaces, codebooks)
            ],
            np.uint8,
        ).T

    def decode(codes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        decoded = centroids[buckets]
        for dims, codebook, subspace_codes in zip(subspaces, codebooks, codes.T):
            decoded[:, dims] += codebook[subspace_codes]
        return decoded

    return Hashing(centroids, sketch, True, encode, decode)


def _farthest_first(residuals: np.ndarray) -> np.ndarray:
    """Select codewords by farthest-first traversal to keep the maximum error small (Gonzalez, 1985).

    k-means would average away the outliers, which tend to be the top-scoring items.
    """
    columns = residuals.T.copy()
    codewords = [np.zeros(residuals.shape[1])]
    errors = np.inf
    while len(codewords) < CODEWORDS and np.max(errors) > 0:
        errors = np.minimum(
            errors,
            sum((column - value) ** 2 for column, value in zip(columns, codewords[-1])),
        )
        codewords.append(residuals[errors.argmax()])
    return np.array(codewords)


def _quantized_search(
    profiles: Staged, vectors: Staged, history: Staged, k: int, min_recall: float
) -> Audited | None:
    if not profiles.rows or vectors.rows <= LEAST_BUDGET * k:
        return None
    targets = with_hashed_names(as_targets(vectors))

    def build_index() -> tuple[Buckets, Staged]:
        buckets = Buckets(targets, fit_product_quantizer(*draw_for_fitting(targets)))
        return buckets, stage(
            build_exclusion_sets(recommender.get_rated_pairs(history), buckets.members)
        )

    def search_approximate(users: Staged, keys: list[str]) -> DataFrame:
        users = with_hashed_names(users)
        # Score gaps narrow as the candidate count grows, so scale the shortlist logarithmically with the budget.
        estimates = index.probe(
            users, keys, f"ceil({k} * log2(budget) / 3)", ROUND_DIGITS, exclusions
        )
        shortlists = aggregate_by(estimates, keys, candidates="collect_list(target_id)")
        top_k = rescore(users, shortlists, targets, keys, Criteria(ROUND_DIGITS, k))
        return top_k.withColumnRenamed("target_id", "item_id").select(
            *keys, *LIST_COLUMNS
        )

    def search_exact(users: Staged) -> DataFrame:
        return recommend_from_profile_vectors(users, vectors, history, k)

    (index, exclusions), audit = run_concurrently(
        profiles.df.sparkSession,
        build_index,
        lambda: Audit(profiles, "user_id", search_exact),
    )
    return audit.cheapest(
        search_approximate, "quantized", LEAST_BUDGET * k, vectors.rows, min_recall
    )
