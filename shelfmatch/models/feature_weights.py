"""Learn per-feature weights for cosine similarity.

Training data consists of item pairs rated by the same user. Starting from uniform weights, each iteration
fits a linear regression of the squared rating difference on the weighted cosine, then updates the weights
to reduce the residuals (a damped, diagonal Gauss-Newton step on the log weights). An iteration is a single
aggregation by feature, so the number of features is not limited. Pairs are joined to their vectors once,
and each iteration reads the staged result.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators.blocks import (
    Blocks,
    dictionary_encode_lists,
    flatten_lists,
    packed,
    unpacked,
)
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.search.lanes import to_list_array
from shelfmatch.operators.staging import (
    Rows,
    Staged,
    repartition_by_size,
    stage,
    stage_as_files,
)
from shelfmatch.operators.vectors import explode_features, pack_features, unit_vectors

# Stop when an iteration improves the correlation between cosine and rating similarity by less than this.
TOLERANCE = 0.005
DAMPING = 0.5

# Regularises the weights of features that occur in few pairs.
PENALTY = 0.3

PAIRS_PER_RATING = 1
CHAIN_RATINGS = 1024

_ENTRIES_PER_BATCH = 1 << 17
_GRADIENT_SUMS = ("pull", "pull_squares", "pull_gap", "pull_cosine")
_REGRESSION_SUMS = ("n", "x", "y", "xx", "yy", "xy")


class Compared(NamedTuple):
    """Rated item pairs and their unit vectors, joined into batches (``bundles``) of a few thousand pairs."""

    pairs: Blocks
    units: DataFrame
    bundles: DataFrame

    @classmethod
    def of(cls, pairs: Rows, vectors: Rows) -> "Compared":
        pairs, vectors = stage(pairs), stage(vectors)
        facts = pairs.view(pairs.df.select("item_id", "other_id", "star_gap"))
        blocks = Blocks.of(
            facts,
            ["item_id", "other_id"],
            max(pairs.rows, vectors.rows) * vectors.bytes_per_row,
        )
        return cls(
            blocks,
            vectors.df,
            stage(_batch_pairs(blocks, vectors.df, pairs.nbytes + vectors.nbytes)).df,
        )


class _Cosines(NamedTuple):
    """A batch of scored pairs. ``x`` and ``y`` hold the two items' weighted feature values, flattened across pairs."""

    star_gap: np.ndarray
    cosine: np.ndarray
    sizes: np.ndarray
    names: pa.DictionaryArray
    x: np.ndarray
    y: np.ndarray


# Applies a function to each batch of pairs, given the function and its output schema.
_PairBatchMapper = Callable[[Callable[[_Cosines], pa.RecordBatch], str], DataFrame]


def rating_pairs(
    history: Staged, vectors: Staged, pairs_per_rating: int = PAIRS_PER_RATING
) -> DataFrame:
    """Pair each rated item with the same user's next ``pairs_per_rating`` items in pseudorandom order.

    ``star_gap`` is the squared rating difference. All ratings of users with at least two are included, and the
    pair count grows linearly with the ratings. Long histories are salted into groups of about
    ``CHAIN_RATINGS``, so that no task has to sort a user's entire history.
    """
    if pairs_per_rating < 1:
        raise ValueError(
            f"A rating needs at least one partner, not {pairs_per_rating}."
        )
    ratings = stage_as_files(
        lookup(
            history, vectors.view(vectors.df.select("item_id")), "item_id", "left_semi"
        )
    )
    salt_counts = aggregate_by(
        ratings.df, ["user_id"], n_chains=f"ceil(count(*) / {CHAIN_RATINGS})"
    ).filter("n_chains > 1")
    row_hash = "xxhash64(user_id, item_id)"
    salted = lookup(ratings, salt_counts, "user_id", "left").selectExpr(
        "user_id",
        "item_id",
        "rating_sum / n_ratings AS stars",
        f"pmod({row_hash}, coalesce(n_chains, 1)) AS chain",
    )
    partitioned = extend(
        repartition_by_size(salted, ratings.nbytes, "user_id", "chain"), draw=row_hash
    )
    window = "OVER (PARTITION BY user_id, chain ORDER BY draw, item_id)"
    leads = ", ".join(
        f"lead(struct(item_id, stars), {offset + 1}) {window}"
        for offset in range(pairs_per_rating)
    )
    pairs = extend(
        extend(partitioned, following=f"array({leads})"), other="explode(following)"
    ).dropna(subset="other")
    squared_diff = "pow(stars - other.stars, 2) AS star_gap"
    return pairs.selectExpr(
        "user_id", "item_id", "other.item_id AS other_id", squared_diff
    )


def fit_feature_weights(
    pairs: Compared, vectors: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return every ``feature`` with its ``n_items`` and a positive ``weight``, which averages 1 over all entries.

    Iterates until the correlation improves by less than ``tolerance``. A final update that lowers it is discarded.
    """
    if tolerance <= 0:
        raise ValueError(f"The tolerance must be positive, not {tolerance}.")

    def normalise(table: Staged) -> DataFrame:
        return extend(
            table.df,
            weight=f"greatest(round(weight / {table.figures['mean']!r}D, 6), 1e-6D)",
        )

    next_weights = aggregate_by(
        explode_features(vectors), ["feature"], n_items="count(*)", weight="1D"
    )
    best, best_correlation = None, -math.inf
    while True:
        candidate = stage_as_files(
            next_weights, mean="coalesce(sum(n_items * weight) / sum(n_items), 1)"
        )
        updates, correlation = _moves(
            _with_cosines(pairs, candidate.view(normalise(candidate)) if best else None)
        )
        if correlation < best_correlation + tolerance:
            return normalise(candidate if correlation > best_correlation else best)
        if best:
            best.release()
        best, best_correlation = candidate, correlation
        with_updates = normalise(best).join(updates, "feature", "left")
        next_weights = extend(
            with_updates, weight="weight * exp(coalesce(move, 0))"
        ).drop("move")


def weighted_unit_vectors(centered: DataFrame, weights: DataFrame) -> DataFrame:
    """Return unit vectors whose dot products are weighted cosines, for use with any similarity operator."""
    entries = lookup(
        explode_features(centered),
        weights.select("feature", "weight"),
        "feature",
        "left",
    )
    return unit_vectors(
        pack_features(
            extend(entries, value="value * sqrt(coalesce(weight, 1))"), ["item_id"]
        ),
        center=False,
    )


def rating_correlations(pairs: Compared, weights: DataFrame) -> DataFrame:
    """Compute the correlation of the unweighted and weighted cosines with rating similarity."""

    def to_record_batch(some: _Cosines) -> pa.RecordBatch:
        return pa.record_batch({"star_gap": some.star_gap, "cosine": some.cosine})

    unweighted = extend(
        _with_cosines(pairs, None)(to_record_batch, "star_gap double, cosine double"),
        learned="false",
    )
    weighted = extend(
        _with_cosines(pairs, stage(weights))(
            to_record_batch, "star_gap double, cosine double"
        ),
        learned="true",
    )
    correlation = "try_divide(covar_pop(cosine, -star_gap), stddev_pop(cosine) * stddev_pop(star_gap))"
    return aggregate_by(
        unweighted.unionByName(weighted),
        ["learned"],
        n="count(*)",
        correlation=correlation,
    ).selectExpr(
        "max(n) AS n_pairs",
        "max(correlation) FILTER (WHERE NOT learned) AS plain_correlation",
        "max(correlation) FILTER (WHERE learned) AS learned_correlation",
    )


def _batch_pairs(
    pairs: Blocks, vectors: DataFrame, apart_bytes: float = math.inf
) -> DataFrame:
    """Join pairs to their vectors. Each output row is a serialised batch of ``star_gap`` and aligned feature values."""

    def build_batches(facts: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        right_idx = (
            pc.index_in(facts["other_id"], right["other_id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        # Sort pairs by their second item so that its repeated values compress well.
        order = np.argsort(right_idx, kind="stable")[np.count_nonzero(right_idx < 0) :]
        left_sizes, right_sizes = (
            pc.list_value_length(side["vals"]).to_numpy() for side in (facts, right)
        )
        batch_ids = (
            np.cumsum(left_sizes[order] + right_sizes[right_idx[order]])
            // _ENTRIES_PER_BATCH
        )
        for rows in filter(
            len, np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            yield pa.record_batch(
                {
                    "bundle": [
                        packed(
                            _align_vectors(
                                facts.take(rows), right.take(right_idx[rows])
                            )
                        )
                    ]
                }
            )

    left_vectors = vectors.select("item_id", "names", "vals")
    right_vectors = left_vectors.withColumnRenamed("item_id", "other_id")
    return pairs.gather(
        left_vectors,
        "item_id",
        build_batches,
        "bundle binary",
        right_vectors,
        apart_bytes,
    )


def _align_vectors(left: pa.Table, other: pa.Table) -> pa.Table:
    """Align two tables of sparse vectors row by row on the union of their features, filling missing values with 0."""
    names = pa.concat_arrays([flatten_lists(side["names"]) for side in (left, other)])
    rows = np.concatenate(
        [pc.list_parent_indices(side["vals"]).to_numpy() for side in (left, other)]
    )
    keys = rows * len(names.dictionary) + names.indices.to_numpy()
    _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    sizes = np.bincount(rows[first_idx], minlength=len(left))
    x = np.zeros(len(first_idx))
    y = np.zeros(len(first_idx))
    left_vals, other_vals = (
        flatten_lists(side["vals"]).to_numpy() for side in (left, other)
    )
    x[inverse[: len(left_vals)]], y[inverse[len(left_vals) :]] = left_vals, other_vals
    flat_columns = {"names": names.take(first_idx), "x": x, "y": y}
    aligned = {
        name: to_list_array(sizes, values) for name, values in flat_columns.items()
    }
    # Every iteration looks up all names in a batch's dictionary, so prune the unused ones.
    return dictionary_encode_lists(pa.table({"star_gap": left["star_gap"]} | aligned))


def _with_cosines(pairs: Compared, weights: Staged | None) -> _PairBatchMapper:
    """Return a mapper over the weighted pair batches. Weights too large to broadcast are joined to the vectors."""
    bundles, scales = pairs.bundles, {}
    if weights and weights.is_small:
        scales = dict(weights.df.selectExpr("feature", "sqrt(weight)").collect())
    elif weights:
        bundles = _batch_pairs(
            pairs.pairs, stage(weighted_unit_vectors(pairs.units, weights.df)).df
        )
    # A broadcast variable is deserialised once per worker, whereas a closure is deserialised for every task.
    scales_bc = bundles.sparkSession.sparkContext.broadcast(scales)

    def map_batches(
        func: Callable[[_Cosines], pa.RecordBatch], schema: str
    ) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    func(_weighted_cosines(unpacked(bundle), scales_bc.value))
                    for bundle in batch["bundle"]
                )

        return bundles.mapInArrow(map_partition, schema)

    return map_batches


def _weighted_cosines(bundle: pa.Table, scales: dict[str, float]) -> _Cosines:
    names = flatten_lists(bundle["names"])
    sizes = pc.list_value_length(bundle["names"]).to_numpy()
    scale = np.array(
        [
            scales.get(name, 1.0)
            for name in names.dictionary.to_numpy(zero_copy_only=False)
        ]
    )
    scale, offsets = scale.take(names.indices.to_numpy()), np.cumsum(sizes) - sizes
    x, y = (flatten_lists(bundle[side]).to_numpy() * scale for side in "xy")
    for values in (x, y):
        values /= np.repeat(np.sqrt(np.add.reduceat(values * values, offsets)), sizes)
    return _Cosines(
        bundle["star_gap"].to_numpy(),
        np.add.reduceat(x * y, offsets),
        sizes,
        names,
        x,
        y,
    )


def _partial_sums(some: _Cosines) -> pa.RecordBatch:
    """Compute the ``_GRADIENT_SUMS`` per feature. The first row also holds the batch's ``_REGRESSION_SUMS``."""
    gap, cosine, sizes, names, x, y = some
    gaps = np.repeat(gap, sizes)
    cosines = np.repeat(cosine, sizes)
    codes = names.indices.to_numpy().astype(np.intp)
    # Derivative of the cosine with respect to the feature's log weight ("pull" in the column names).
    gradient = x * y - cosines * (x * x + y * y) / 2
    gradient_sums = [
        np.bincount(codes, gradient * factor, len(names.dictionary))
        for factor in (1, gradient, gaps, cosines)
    ]
    used_codes = np.flatnonzero(np.bincount(codes))
    regression_sums = np.zeros((len(_REGRESSION_SUMS), len(used_codes)))
    regression_sums[:, 0] = len(gap), *(
        terms.sum() for terms in (cosine, gap, cosine * cosine, gap * gap, cosine * gap)
    )
    columns = [
        names.dictionary.take(used_codes),
        *(sums[used_codes] for sums in gradient_sums),
        *regression_sums,
    ]
    return pa.record_batch(columns, ["feature", *_GRADIENT_SUMS, *_REGRESSION_SUMS])


def _moves(map_batches: _PairBatchMapper) -> tuple[DataFrame, float]:
    """Return each feature's log-weight update, and the correlation before the update."""
    names = _GRADIENT_SUMS + _REGRESSION_SUMS
    partials = map_batches(
        _partial_sums,
        ", ".join(["feature string", *(f"{name} double" for name in names)]),
    )
    sums = aggregate_by(
        partials, ["feature"], **{name: f"sum({name})" for name in names}
    )
    slope_expr = "try_divide(sum(n) * sum(xy) - sum(x) * sum(y), sum(n) * sum(xx) - sum(x) * sum(x))"
    stddev_ratio = "sqrt(abs(try_divide(sum(n) * sum(xx) - sum(x) * sum(x), sum(n) * sum(yy) - sum(y) * sum(y))))"
    totals = stage(
        sums,
        slope=slope_expr,
        intercept=f"try_divide(sum(y) - {slope_expr} * sum(x), sum(n))",
        spreads=stddev_ratio,
    )
    slope = totals.figures["slope"]
    intercept = totals.figures["intercept"]
    if not slope or not totals.figures["spreads"]:
        return totals.df.selectExpr("feature", "0D AS move"), 0.0
    weighted_residual = f"({slope!r}D * pull_cosine + {intercept!r}D * pull - pull_gap)"
    update = (
        f"{DAMPING / abs(slope)!r}D * {weighted_residual} / (pull_squares + {PENALTY}D)"
    )
    correlation = -slope * totals.figures["spreads"]
    return (
        totals.df.selectExpr("feature", f"least(greatest({update}, -1), 1) AS move"),
        correlation,
    )
