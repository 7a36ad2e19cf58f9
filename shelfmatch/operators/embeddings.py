"""Nearest-neighbour search over dense embeddings using uncentered cosine similarity.

For vectors of different lengths, the dot product uses the shared leading dimensions and each norm uses the full vector.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import extend
from shelfmatch.operators.approximate.audit import EXACT, Audit, Audited, score_share
from shelfmatch.operators.approximate.buckets import (
    Buckets,
    Hashing,
    draw_for_fitting,
    k_means,
)
from shelfmatch.operators.ordering import top_k
from shelfmatch.operators.search.kernel import round_half_up
from shelfmatch.operators.similarity import (
    RANK_ORDER,
    SCORE_DECIMALS,
    NEIGHBOR_COLUMNS,
    as_targets,
)
from shelfmatch.operators.staging import Staged, stage
from shelfmatch.operators.vectors import unit_vectors
from shelfmatch.session import run_concurrently, parallelism

TILE_ROWS = 4096

# Minimum budget for an approximate search, in candidate vectors per requested neighbour.
LEAST_BUDGET = 32

PAIR_SCHEMA = "query_id bigint, item_id bigint, score double"

_SCORES_PER_STEP = 1 << 20


def unit_embeddings(embeddings: DataFrame) -> Staged:
    """Return the ``item_id`` and L2-normalized ``vals`` of each finite, nonzero embedding."""
    valid = embeddings.filter(
        f"array_size(embedding) > 0 AND {V.all_finite('embedding')}"
    )
    vectors = valid.selectExpr(
        "vec_id AS item_id", "CAST(embedding AS array<double>) AS vals"
    )
    return stage(unit_vectors(vectors, center=False))


def exact_neighbors(vectors: Staged, k: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return the ``k`` nearest neighbours of each unit vector, excluding itself.

    Vectors are hashed into tiles. Each unordered pair of tiles is multiplied once, keeping the top ``k``
    matches per vector. Memory per task is fixed, but the work is quadratic in the number of vectors.
    """
    n_tiles = max(1, math.ceil(vectors.rows / tile_rows))

    def score_tile_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_pair = pa.Table.from_batches(batches).sort_by("item_id")
        low, high = (
            tile_pair.filter(pc.equal(tile_pair["tile"], tile_pair[side]))
            for side in ("low", "high")
        )
        products = _dot_products(low, high)
        yield from _top_k_matches(products, low, high, k)
        if tile_pair["low"][0] != tile_pair["high"][0]:
            yield from _top_k_matches(products.T, high, low, k)

    tiled = extend(
        vectors.df,
        tile=f"pmod(xxhash64(item_id), {n_tiles})",
        other=f"explode(sequence(0L, {n_tiles - 1}))",
    )
    paired = extend(tiled, low="least(tile, other)", high="greatest(tile, other)").drop(
        "other"
    )
    tasks = max(parallelism(paired.sparkSession), n_tiles)
    matches = (
        paired.repartition(tasks, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(score_tile_pair, PAIR_SCHEMA)
    )
    return top_k(matches, ["query_id"], RANK_ORDER, k).select(*NEIGHBOR_COLUMNS)


def approximate_neighbors(vectors: Staged, k: int, target: float) -> Audited:
    """Return full neighbour lists whose true scores sum to at least the fraction ``target`` of the exact total.

    Each unit vector probes its nearest hash buckets. Search effort is the number of candidates it is compared with.
    """
    min_budget = max(LEAST_BUDGET * k, 4 * math.isqrt(vectors.rows))
    result = (
        _search_probed_buckets(vectors, k, min_budget, target)
        if min_budget < vectors.rows
        else None
    )
    return result or Audited(exact_neighbors(vectors, k), EXACT)


def _search_probed_buckets(
    vectors: Staged, k: int, min_budget: int, target: float
) -> Audited | None:
    def build_index() -> Buckets:
        width = vectors.df.selectExpr("max(size(vals))").first()[0]
        sample, n_buckets = draw_for_fitting(as_targets(vectors))
        centroids = k_means(_to_matrix(sample["vals"], width), n_buckets)
        return Buckets(
            as_targets(vectors),
            Hashing(centroids, lambda batch: _to_matrix(batch["vals"], width)),
        )

    def search_exact(sample: Staged) -> DataFrame:
        query_table = sample.df.withColumnRenamed("query_id", "item_id").toArrow()

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                targets = pa.Table.from_batches([batch]).sort_by("item_id")
                yield from _top_k_matches(
                    _dot_products(query_table, targets), query_table, targets, k
                )

        return top_k(
            vectors.df.mapInArrow(score_partition, PAIR_SCHEMA),
            ["query_id"],
            RANK_ORDER,
            k,
        )

    def search_index(query_vectors: Staged, keys: list[str]) -> DataFrame:
        candidates = index.probe(
            query_vectors, keys, str(k + 1), SCORE_DECIMALS
        ).filter("query_id <> target_id")
        ranked = top_k(
            candidates.withColumnRenamed("target_id", "item_id"), keys, RANK_ORDER, k
        )
        return ranked.select(*keys, *NEIGHBOR_COLUMNS[1:])

    queries = vectors.view(vectors.df.withColumnRenamed("item_id", "query_id"))
    index, audit = run_concurrently(
        vectors.df.sparkSession,
        build_index,
        lambda: Audit(queries, "query_id", search_exact, score_share),
    )
    return audit.cheapest(search_index, "buckets", min_budget, vectors.rows, target)


def _to_matrix(vals: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vals).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vals
    ).to_numpy()
    return matrix


def _dot_products(queries: pa.Table, targets: pa.Table) -> np.ndarray:
    left = _to_matrix(queries["vals"])
    right = _to_matrix(targets["vals"])
    shared_dims = min(left.shape[1], right.shape[1])
    return left[:, :shared_dims] @ right[:, :shared_dims].T


def _top_k_matches(
    products: np.ndarray, queries: pa.Table, targets: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` targets per query, excluding self-matches. ``targets`` must be sorted by id."""
    query_ids = queries["item_id"].to_numpy()
    target_ids = targets["item_id"].to_numpy()
    k = min(k, len(target_ids))
    step = max(1, _SCORES_PER_STEP // max(len(target_ids), 1))
    for start in range(0, len(query_ids) if k else 0, step):
        scores = round_half_up(products[start : start + step], SCORE_DECIMALS)
        chunk_ids = query_ids[start : start + step]
        # Pack descending score and ascending id into a single integer sort key.
        sort_keys = np.rint(scores * -(10.0**SCORE_DECIMALS)).astype(np.int64) * len(
            target_ids
        ) + np.arange(len(target_ids))
        sort_keys[chunk_ids[:, None] == target_ids] = np.iinfo(np.int64).max
        rows = np.repeat(np.arange(len(chunk_ids)), k)
        cols = np.argpartition(sort_keys, k - 1, axis=1)[:, :k].ravel()
        matches = pa.record_batch(
            {
                "query_id": chunk_ids[rows],
                "item_id": target_ids[cols],
                "score": scores[rows, cols],
            }
        )
        yield matches.filter(chunk_ids[rows] != target_ids[cols])
