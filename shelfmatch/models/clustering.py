"""Spherical k-means on sparse unit vectors with an unbounded feature vocabulary.

Centroids are stored in long format, so their dimensionality is not limited. They are initialised from
a bounded sample, then refined on the full dataset until convergence.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.functions.sql import extend, literal_at, aggregate_by
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.search.geometry import most_common_features, compute_sketches
from shelfmatch.operators.staging import Staged, bounded_sample, stage, stage_as_files
from shelfmatch.operators.vectors import explode_features

# Converged when at most this fraction of items is closer to another centroid by more than TOLERANCE.
MAX_REASSIGNED_FRACTION = 0.01
TOLERANCE = 0.01

SAMPLE_ROWS_PER_CLUSTER = 250
_SAMPLE_STARTS = 3
_SAMPLE_PASSES = 25


class Clustering(NamedTuple):
    """``members``: item_id, cluster_id, similarity. ``centres``: cluster_id, n_items, feature, value."""

    members: DataFrame
    centres: DataFrame


def cluster(vectors: Staged, k: int) -> Clustering:
    """Group unit vectors into ``k`` non-empty clusters, each identified by its smallest item id.

    Iterates until convergence. This is guaranteed because each non-converged iteration increases the
    mean similarity by at least ``MAX_REASSIGNED_FRACTION * TOLERANCE``.
    """
    initial_scores = _cosines(
        extend(vectors.df, cluster="0"), _sample_centres(vectors, k), k
    )
    assignments = initial_scores.selectExpr("item_id", "best AS cluster")
    previous_tables = []
    while True:
        members = lookup(vectors.df, assignments, "item_id", skewed=False)
        sums = stage_as_files(
            aggregate_by(
                explode_features(members),
                ["cluster", "feature"],
                value=_deterministic_sum("value"),
            )
        )
        scores = stage_as_files(
            _cosines(members, sums, k),
            unsettled=f"count_if(best_similarity > similarity + {TOLERANCE}D)",
            used="collect_set(cluster)",
        )
        for table in previous_tables:
            table.release()
        empty_clusters = sorted(set(range(k)).difference(scores.figures["used"]))
        seed_ids = (
            _find_farthest_items(vectors, scores.df, len(empty_clusters))
            if empty_clusters
            else []
        )
        if (
            not seed_ids
            and scores.figures["unsettled"] <= MAX_REASSIGNED_FRACTION * scores.rows
        ):
            break
        assignments = _reassign(vectors, scores.df, dict(zip(seed_ids, empty_clusters)))
        previous_tables = [sums, scores]

    clusters = stage(
        aggregate_by(
            scores.df, ["cluster"], cluster_id="min(item_id)", n_items="count(*)"
        )
    )
    return Clustering(
        lookup(scores, clusters, "cluster").select(
            "item_id", "cluster_id", "similarity"
        ),
        lookup(sums, clusters, "cluster").selectExpr(
            "cluster_id", "n_items", "feature", "value / n_items AS value"
        ),
    )


def _deterministic_sum(value: str) -> str:
    """Build an order-independent SQL sum of values in [-1, 1], so that reruns are reproducible."""
    return f"double(sum(cast(bigint({value} * 1e15) AS decimal(28, 0)))) / 1e15"


def _cosines(members: DataFrame, centres: Staged, k: int) -> DataFrame:
    """Return each item's ``similarity`` to its assigned centroid, and its ``best`` cluster with ``best_similarity``."""
    norms = aggregate_by(
        centres.df,
        ["cluster"],
        length="sqrt(sum(cast(value * value AS decimal(38, 15))))",
    )
    pivot_exprs = ", ".join(
        f"sum(if(cluster = {index} AND length > 0, value / length, 0))"
        for index in range(k)
    )
    unit_centroids = aggregate_by(
        lookup(centres.df, centres.part(norms), "cluster"),
        ["feature"],
        centres=f"array({pivot_exprs})",
    )
    terms = lookup(explode_features(members), unit_centroids, "feature", "left")
    dot_products = ", ".join(
        f"coalesce(sum(value * centres[{index}]), 0)" for index in range(k)
    )
    return aggregate_by(
        terms, ["item_id", "cluster"], cosines=f"array({dot_products})"
    ).selectExpr(
        "item_id",
        "cluster",
        "cosines[cluster] AS similarity",
        "array_max(cosines) AS best_similarity",
        "int(array_position(cosines, array_max(cosines))) - 1 AS best",
    )


def _find_farthest_items(vectors: Staged, scores: DataFrame, count: int) -> list[int]:
    """Return one item id for each of the ``count`` distinct vectors farthest from their centroids."""
    candidates = vectors.df.join(scores.filter("similarity < 1 - 1e-12"), "item_id")
    deduplicated = aggregate_by(
        candidates,
        ["names", "vals"],
        item_id="min(item_id)",
        similarity="min(similarity)",
    )
    return [
        row.item_id
        for row in deduplicated.orderBy("similarity", "item_id")
        .select("item_id")
        .take(count)
    ]


def _reassign(
    vectors: Staged, scores: DataFrame, cluster_by_seed: dict[int, int]
) -> DataFrame:
    """Assign items to their nearest centroid or, given seeds, move only those and their duplicates to empty clusters."""
    if not cluster_by_seed:
        return scores.selectExpr("item_id", "best AS cluster")
    seed_ids = ", ".join(f"{item_id}L" for item_id in cluster_by_seed)
    cluster_expr = literal_at(
        cluster_by_seed.values(), f"array_position(array({seed_ids}), item_id) - 1"
    )
    seeds = vectors.df.filter(f"item_id IN ({seed_ids})").selectExpr(
        "names", "vals", f"int({cluster_expr}) AS home"
    )
    reassigned = lookup(vectors.df, seeds, ["names", "vals"]).select("item_id", "home")
    return scores.join(reassigned, "item_id", "left").selectExpr(
        "item_id", "coalesce(home, cluster) AS cluster"
    )


def _sample_centres(vectors: Staged, k: int) -> Staged:
    sample = bounded_sample(vectors, "item_id", SAMPLE_ROWS_PER_CLUSTER * k)
    features = most_common_features(sample)
    points = compute_sketches(sample, features)
    rng = np.random.default_rng(0)
    trials = [
        _fit_sample(points, k, rng) for _ in range(_SAMPLE_STARTS if len(sample) else 0)
    ]
    centres = max(
        trials, key=lambda trial: (points @ trial.T).max(axis=1).sum(), default=points
    )
    clusters, dims = np.nonzero(centres[:, : len(features)])
    table = pa.table(
        {
            "cluster": clusters,
            "feature": pa.array(features, pa.string()).take(dims),
            "value": centres[clusters, dims],
        }
    )
    return Staged(
        vectors.df.sparkSession.createDataFrame(table), len(table), table.nbytes
    )


def _fit_sample(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit centroids with k-means++ seeding and a fixed number of Lloyd iterations."""
    centres = points[[rng.integers(len(points))]]
    while (
        len(centres) < k
        and (
            distances := np.maximum(1 - 1e-12 - (points @ centres.T).max(axis=1), 0)
        ).any()
    ):
        centres = np.vstack(
            [centres, points[rng.choice(len(points), p=distances / distances.sum())]]
        )
    for _ in range(_SAMPLE_PASSES):
        sums = np.eye(len(centres))[(points @ centres.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres.copy(), where=norms > 0)
    return centres
