"""Truncated SVD of sparse unit vectors by randomised subspace iteration.

Components are stored with one row per feature, so the number of features is not limited. Each iteration
multiplies them by the data matrix and then its transpose, as two joins with aggregations. Only small
component-by-component matrices are collected to the driver (Halko, Martinsson and Tropp, SIAM Review 2011).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.functions.draws import uniform_integer
from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import Rows, Staged, stage, stage_as_files

# Extra components speed up convergence of the requested ones.
OVERSAMPLING = 8

# Stop when an iteration reduces the mean loss by less than this fraction.
TOLERANCE = 0.002

_NEGLIGIBLE = 1e-12


def fit_directions(
    entries: Staged, n_vectors: int, n_components: int, tolerance: float = TOLERANCE
) -> Staged:
    """Fit components to unit vectors in long format, returning each ``feature`` with its ``loadings``.

    Components beyond the rank of the data are all zero.
    """
    width, loss = n_components + OVERSAMPLING, np.inf
    random_int = uniform_integer(-(10**6), 10**6, 0, "direction", "feature", "j")
    features = entries.df.select("feature").distinct()
    basis = stage_as_files(
        extend(
            features,
            loadings=f"transform(sequence(1, {width}), j -> {random_int} / 1e6D)",
        )
    )
    while True:
        with_embeddings = lookup(
            entries, project(entries, basis, width), "item_id", skewed=False
        )
        images = aggregate_by(
            with_embeddings, ["feature"], image=_weighted_sums("embedding", width)
        )
        basis_and_images = stage(lookup(images, basis, "feature", skewed=False)).df
        basis.release()
        eigvals, rotation = _best_rotation(*_inner_products(basis_and_images, width))
        previous_loss = loss
        loss = 1 - eigvals[:n_components].sum() / max(n_vectors, 1)
        if previous_loss - loss <= tolerance * loss + _NEGLIGIBLE:
            return stage_as_files(
                _apply_rotation(
                    basis_and_images, "loadings", rotation[:, :n_components]
                )
            )
        basis = stage_as_files(
            _apply_rotation(
                basis_and_images,
                "image",
                rotation / np.where(eigvals > 0, eigvals, np.inf),
            )
        )


def project(entries: Rows, components: Rows, n_components: int) -> DataFrame:
    """Project each ``item_id`` onto the components to get its ``embedding``. Unknown features contribute 0."""
    with_loadings = lookup(entries, components, "feature", "left")
    return aggregate_by(
        with_loadings, ["item_id"], embedding=_weighted_sums("loadings", n_components)
    )


def _weighted_sums(array_col: str, length: int) -> str:
    return f"array({', '.join(f'coalesce(sum(value * {array_col}[{index}]), 0)' for index in range(length))})"


def _inner_products(basis_and_images: DataFrame, width: int) -> list[np.ndarray]:
    """Return the Gram matrix of the basis, and the inner products of the basis vectors with their images."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, 2 * width))
        for batch in batches:
            rows = batch["row"].flatten().to_numpy().reshape(-1, 2 * width)
            total += rows[:, :width].T @ rows
        yield pa.record_batch({"place": np.arange(total.size), "part": total.ravel()})

    partials = basis_and_images.selectExpr("loadings || image AS row").mapInArrow(
        sum_partition, "place bigint, part double"
    )
    sums = aggregate_by(partials, ["place"], total="sum(part)").toArrow()
    return np.hsplit(
        np.bincount(
            *(column.to_numpy() for column in sums.columns), 2 * width**2
        ).reshape(width, -1),
        2,
    )


def _best_rotation(
    gram: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a Rayleigh-Ritz step, returning descending eigenvalues and the transform to orthonormal components."""
    scales = 1 / np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), np.inf))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram * np.outer(scales, scales))
    whitening = (
        scales[:, None]
        * gram_eigvecs
        / np.sqrt(np.where(gram_eigvals > _NEGLIGIBLE, gram_eigvals, np.inf))
    )
    eigvals, eigvecs = (
        array[..., ::-1]
        for array in np.linalg.eigh(whitening.T @ projected @ whitening)
    )
    is_significant = eigvals > _NEGLIGIBLE * eigvals[0]
    return eigvals * is_significant, whitening @ eigvecs * is_significant


def _apply_rotation(df: DataFrame, array_col: str, matrix: np.ndarray) -> DataFrame:
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = (
                batch[array_col].flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
            )
            yield pa.record_batch(
                {"feature": batch["feature"], "loadings": list(rotated)}
            )

    return df.select("feature", array_col).mapInArrow(
        rotate, "feature string, loadings array<double>"
    )
