"""Spatial partitioning for the cell search: assign targets to cells and select the cells each query must probe.

Vectors have any number of features, so both steps use a fixed-width sketch. The most common features
keep their values. The others are hashed into a few buckets that each store the L2 norm of their
features, so the dot product of two sketches is an upper bound on that of their vectors.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from shelfmatch.operators.search.kernel import (
    NEAR_ZERO_THRESHOLD,
    NOISE_TOLERANCE,
    Criteria,
    Entries,
    round_half_up,
)

NUM_AXES = 64
NUM_BUCKETS = 16
SKETCH_WIDTH = NUM_AXES + NUM_BUCKETS

# A target's point is its sketch followed by these coordinates.
LENGTH, SCOPE, ID, ONE = range(SKETCH_WIDTH, SKETCH_WIDTH + 4)

# Targets with a large norm score highest in any direction, so splits on the norm get extra weight.
_SPLIT_WEIGHTS = np.append(np.ones(SKETCH_WIDTH), 16.0)

# Weight of a cell's score upper bound in its probe priority. Its mean score gets the remaining weight.
OPTIMISM_FACTOR = 0.95

_DISTANCES_PER_CHUNK = 1 << 15
_ENTRIES_PER_CHUNK = 1 << 18


def most_common_features(vectors: pa.Table) -> list[str]:
    counts = pa.Table.from_struct_array(
        pc.value_counts(pc.list_flatten(vectors["names"]))
    )
    return counts.sort_by([("counts", "descending"), ("values", "ascending")])[
        "values"
    ][:NUM_AXES].to_pylist()


def compute_sketches(vectors: pa.Table, axes: list[str]) -> np.ndarray:
    vocabulary = pc.unique(pc.list_flatten(vectors["names"]))
    axis_by_name = {name: axis for axis, name in enumerate(axes)}
    axis_by_code = [
        axis_by_name.get(name, NUM_AXES + zlib.crc32(name.encode()) % NUM_BUCKETS)
        for name in vocabulary.to_pylist()
    ]
    entries = Entries.of(vectors, vocabulary)
    axis = np.array(axis_by_code, dtype=int)[entries.codes]
    terms = entries.vals * np.where(axis < NUM_AXES, 1, entries.vals)
    sketches = (
        np.bincount(
            entries.rows * SKETCH_WIDTH + axis, terms, len(vectors) * SKETCH_WIDTH
        )
        .astype(float)
        .reshape(-1, SKETCH_WIDTH)
    )
    sketches[:, NUM_AXES:] **= 0.5
    return sketches


def project_targets(targets: pa.Table, axes: list[str]) -> np.ndarray:
    points = np.ones((len(targets), ONE + 1))
    chunk_ids = (
        np.cumsum(pc.list_value_length(targets["names"]).to_numpy() + SKETCH_WIDTH)
        // _ENTRIES_PER_CHUNK
    )
    for _, start, count in zip(
        *np.unique(chunk_ids, return_index=True, return_counts=True)
    ):
        sketches = compute_sketches(targets.slice(start, count), axes)
        points[start : start + count, :SCOPE] = np.column_stack(
            [sketches, np.linalg.norm(sketches, axis=1)]
        )
    points[:, SCOPE], points[:, ID] = (
        targets["scope"].to_numpy(),
        targets["target_id"].to_numpy(),
    )
    return points


class Splits(NamedTuple):
    """A k-d tree. Node n routes a point to ``child[n]``, or to ``child[n] + 1`` if it is above ``cut[n]``."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, by_scope: bool = True) -> "Splits":
        """Split a sample by scope if requested, then by highest weighted variance. Equal vectors are split by id."""
        max_cell_rows = 1.5 * len(sample) / n_cells
        node_rows, nodes = [np.arange(len(sample))], []
        for rows in node_rows:
            nodes.append((ONE, np.inf, len(nodes)))
            if len(rows) <= max_cell_rows or len(node_rows) >= 8 * n_cells:
                continue
            points = sample[rows]
            varies = points.min(axis=0) < points.max(axis=0)
            widest_axis = np.where(
                varies[:SCOPE], points[:, :SCOPE].var(axis=0) * _SPLIT_WEIGHTS, -1
            ).argmax()
            axis = (
                SCOPE
                if by_scope and varies[SCOPE]
                else widest_axis if varies[widest_axis] else ID
            )
            threshold = points[:, axis].mean()
            is_above = points[:, axis] > threshold
            if 0 < is_above.sum() < len(rows):
                nodes[-1] = (axis, threshold, len(node_rows))
                node_rows += [rows[~is_above], rows[is_above]]
        return cls(*map(np.array, zip(*nodes)))

    def cells(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        while (self.child[node] != node).any():
            node = self.child[node] + (points[rows, self.axis[node]] > self.cut[node])
        return node


class Boxes(NamedTuple):
    """The exact bounding box and centroid of each cell's points."""

    cell: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, cells: np.ndarray) -> "Boxes":
        order = np.argsort(cells, kind="stable")
        cell_ids, starts, sizes = np.unique(
            cells[order], return_index=True, return_counts=True
        )
        groups = np.split(points[order], starts[1:])
        stats = (
            np.array([agg_fn(group, axis=0) for group in groups])
            for agg_fn in (np.min, np.max, np.mean)
        )
        return cls(cell_ids, sizes, *stats).by_first_id()

    def by_first_id(self) -> "Boxes":
        """Sort cells by minimum target id. Ties go to the smaller id, so this order is best at equal priority."""
        order = np.argsort(self.low[:, ID], kind="stable")
        return Boxes(*(values[order] for values in self))

    def ceilings(
        self, sketches: np.ndarray, scopes: np.ndarray, across_scopes: bool
    ) -> np.ndarray:
        """Return an upper bound on the target scores for each query and cell."""
        low = self.low[:, :SKETCH_WIDTH]
        high = self.high[:, :SKETCH_WIDTH]
        max_norms = self.high[:, LENGTH]
        norms = np.linalg.norm(sketches, axis=1)
        corner_bounds = (
            np.maximum(sketches, 0) @ high.T + np.minimum(sketches, 0) @ low.T
        )
        # With the query and the cell's longest target scaled to unit norm, q.x <= 1 - |q - x|^2 / 2.
        sq_distances = _squared_box_distances(
            _normalize_rows(sketches, norms),
            _normalize_rows(low, max_norms),
            _normalize_rows(high, max_norms),
        )
        scale = np.outer(norms, max_norms)
        upper_bounds = (
            np.fmin(corner_bounds, scale * (1 - sq_distances / 2))
            + 10 * NOISE_TOLERANCE * scale
        )
        min_scope = self.low[:, SCOPE]
        scope = scopes[:, None]
        max_scope = self.high[:, SCOPE]
        in_scope = (
            (min_scope != scope) | (scope != max_scope)
            if across_scopes
            else (min_scope <= scope) & (scope <= max_scope)
        )
        return np.where(
            in_scope, np.where(np.isnan(upper_bounds), np.inf, upper_bounds), -np.inf
        )


class Outlook(NamedTuple):
    """Per query and cell, a score upper bound (``best``) and a priority (``promise``) between it and the mean score."""

    boxes: Boxes
    best: np.ndarray
    promise: np.ndarray

    @classmethod
    def of(
        cls, queries: pa.Table, axes: list[str], boxes: Boxes, criteria: Criteria
    ) -> "Outlook":
        sketches = compute_sketches(queries, axes)
        upper_bounds = boxes.ceilings(
            sketches, queries["scope"].to_numpy(), criteria.across_scopes
        )
        priority = OPTIMISM_FACTOR * upper_bounds + (1 - OPTIMISM_FACTOR) * (
            sketches @ boxes.mean[:, :SKETCH_WIDTH].T
        )
        max_scores = round_half_up(
            upper_bounds - queries["slack"].to_numpy()[:, None], criteria.digits
        )
        return cls(boxes, max_scores, priority.astype(np.float32))

    def reachable(self, threshold: np.ndarray, threshold_id: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that may hold a target ranking at or above (``threshold``, ``threshold_id``)."""
        wins_tie = (self.best == threshold[:, None]) & (
            self.boxes.low[:, ID] <= threshold_id.astype(float)[:, None]
        )
        return (self.best > -np.inf) & ((self.best > threshold[:, None]) | wins_tie)

    def foremost(self, candidate_mask: np.ndarray, targets: ArrayLike) -> np.ndarray:
        """Select each query's candidate cells in priority order until they cover the given number of ``targets``."""
        order = np.argsort(
            np.where(candidate_mask, -self.promise, np.nan), axis=1, kind="stable"
        )
        sizes = self.boxes.size[order]
        selected = np.zeros_like(candidate_mask)
        np.put_along_axis(
            selected, order, np.cumsum(sizes, axis=1) - sizes < targets, axis=1
        )
        return selected & candidate_mask


def _normalize_rows(rows: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return rows / np.where(norms > 0, norms, 1)[:, None]


def _squared_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each box. On sparse axes, near-zero coordinates count as zero."""
    low, high, chunk_size = (
        low.T.copy(),
        high.T.copy(),
        max(1, _DISTANCES_PER_CHUNK // max(len(low), 1)),
    )
    is_nonzero = np.abs(points) > NEAR_ZERO_THRESHOLD
    is_dense = 3 * is_nonzero.sum(axis=0) > len(points)
    origin_sq_distances = np.clip(0, low, high) ** 2
    sq_distances = np.tile(origin_sq_distances[~is_dense].sum(axis=0), (len(points), 1))

    def squared_axis_distances(rows: slice | np.ndarray, axis: int) -> np.ndarray:
        value = points[rows, axis, None]
        delta = np.maximum(value, low[axis])
        np.minimum(delta, high[axis], out=delta)
        delta -= value
        return np.square(delta, out=delta)

    for start in range(0, len(points), chunk_size):
        for axis in np.flatnonzero(is_dense):
            sq_distances[start : start + chunk_size] += squared_axis_distances(
                slice(start, start + chunk_size), axis
            )
    for axis in np.flatnonzero(is_nonzero.any(axis=0) & ~is_dense):
        rows = np.flatnonzero(is_nonzero[:, axis])
        sq_distances[rows] += (
            squared_axis_distances(rows, axis) - origin_sq_distances[axis]
        )
    return sq_distances
