"""Search within one cell: partition its targets into small leaves and probe the highest-priority leaves first."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfmatch.operators.search.geometry import (
    Boxes,
    Outlook,
    Splits,
    most_common_features,
    project_targets,
)
from shelfmatch.operators.search.kernel import (
    BlockMatcher,
    Criteria,
    Matches,
    build_exclusion_bitmaps,
    match_block,
)

# A query probes this many leaves, then this number squared, to set the score threshold that prunes the rest.
INITIAL_PROBE_LEAVES = 3

_SAMPLE_ROWS_PER_LEAF = 32
_MATCHES_PER_CHUNK = 1 << 20
_QUERIES_PER_CHUNK = 8192


def match_by_leaf(
    queries: pa.Table,
    targets: pa.Table,
    keys: list[str],
    criteria: Criteria,
    leaf_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the queries' matches, pruning leaves that cannot contain any. No pair is scored twice."""
    if not len(targets):
        return
    axes = most_common_features(targets)
    id_order = np.argsort(targets["target_id"].to_numpy(), kind="stable")
    boxes, partitions = _split_into_leaves(
        project_targets(targets, axes)[id_order], criteria, leaf_rows
    )

    # Matches are buffered until their query finishes, so a larger depth means fewer queries per chunk.
    buffer_sizes = np.clip(
        queries["depth"].to_numpy() if criteria.k else np.zeros(len(queries)),
        0,
        len(targets),
    )
    chunk_ids = (
        np.cumsum(np.maximum(buffer_sizes, _MATCHES_PER_CHUNK // _QUERIES_PER_CHUNK))
        - 1
    ) // _MATCHES_PER_CHUNK
    for _, start, count in zip(
        *np.unique(chunk_ids, return_index=True, return_counts=True)
    ):
        chunk = queries.slice(start, count).combine_chunks()
        bounds = Outlook.of(chunk, axes, boxes, criteria)
        matcher = BlockMatcher(chunk, targets, criteria)
        leaves = list(
            zip(
                (id_order[rows] for rows in partitions),
                build_exclusion_bitmaps(chunk, matcher.ids[id_order], partitions),
            )
        )
        for matches in _search_leaves(matcher, leaves, bounds, leaf_rows):
            yield matcher.named(matches, keys)


def _split_into_leaves(
    points: np.ndarray, criteria: Criteria, leaf_rows: int
) -> tuple[Boxes, list[np.ndarray]]:
    """Partition points into leaves and return their bounding boxes and row indices."""
    sample = points[:: max(1, leaf_rows // _SAMPLE_ROWS_PER_LEAF)]
    leaf_ids = Splits.fit(
        sample, max(1, len(points) // leaf_rows), not criteria.across_scopes
    ).cells(points)
    boxes = Boxes.around(points, leaf_ids)
    return boxes, [np.flatnonzero(leaf_ids == leaf) for leaf in boxes.cell]


def _search_leaves(
    matcher: BlockMatcher, leaves: list[tuple], bounds: Outlook, leaf_rows: int
) -> Iterator[Matches]:
    """Yield matches from ``leaves``, each a tuple of target row indices and per-query exclusion bitmaps."""

    def probe_leaves(mask: np.ndarray) -> Iterator[Matches]:
        for leaf in np.flatnonzero(mask.any(axis=0)):
            target_rows, exclusions = leaves[leaf]
            yield from match_block(
                np.flatnonzero(mask[:, leaf]), target_rows, matcher, exclusions
            )

    candidate_mask = bounds.reachable(matcher.floor, matcher.floor_id)
    if not matcher.criteria.k:
        yield from probe_leaves(candidate_mask)
        return
    matches = []
    pending = np.ones_like(candidate_mask)
    for n_leaves in (INITIAL_PROBE_LEAVES, INITIAL_PROBE_LEAVES**2):
        probe_mask = bounds.foremost(
            candidate_mask,
            targets=(n_leaves - 1) * leaf_rows + 2 * matcher.depth[:, None],
        )
        matches = matcher.best([*matches, *probe_leaves(probe_mask)])
        pending = pending & ~probe_mask
        for top_matches in matches:
            matcher.raise_floors(top_matches)
        candidate_mask = bounds.reachable(matcher.floor, matcher.floor_id) & pending
    yield from matcher.best([*matches, *probe_leaves(candidate_mask)])
