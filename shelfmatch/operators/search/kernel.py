"""Per-task scoring kernel: compute dot products for a bounded block of queries and targets and keep the top matches."""

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCORES_PER_CHUNK = 1 << 17
_TERMS_PER_CHUNK = 1 << 18

# A feature uses the dense matrix product if at least one in _INVERSE_DENSITY_THRESHOLD pairs shares it,
# as long as the matrices have at most _DENSE_PLACES elements per sparse vector entry.
_INVERSE_DENSITY_THRESHOLD = 300
_DENSE_PLACES = 8

# Relative floating-point error that summation order can introduce in a dot product.
NOISE_TOLERANCE = 1e-13

# Entries below this fraction of their query's L1 norm skip the matrix product and are added to the error bound.
NEAR_ZERO_THRESHOLD = 1e-15


class Criteria(NamedTuple):
    """Match criteria and output options.

    Attributes:
        digits: Scores are rounded to this many decimals before they are compared.
        k: Keep only each query's top k matches, breaking ties by the smaller target id.
        min_score: The minimum score of a match.
        min_overlap: The minimum number of features that a match shares with its query.
        across_scopes: Match targets of any other scope instead of the query's own.
        with_overlap: Also return the number of shared features.
        one_per_family: Keep only the best target per ``family_id``, and also return that column.
    """

    digits: int
    k: int | None = None
    min_score: float = -math.inf
    min_overlap: int = 1
    across_scopes: bool = False
    with_overlap: bool = False
    one_per_family: bool = False


class Entries(NamedTuple):
    """Sparse vectors in COO format: one (row, feature code, value) triple per entry, sorted by row."""

    rows: np.ndarray
    codes: np.ndarray
    vals: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, vectors: pa.Table, vocabulary: pa.Array) -> "Entries":
        """Decode ``names`` and ``vals``, dropping out-of-vocabulary features."""
        codes = (
            pc.index_in(pc.list_flatten(vectors["names"]), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.repeat(
            np.arange(len(vectors)), pc.list_value_length(vectors["names"]).to_numpy()
        )
        return cls(
            rows, codes, pc.list_flatten(vectors["vals"]).to_numpy(), len(vectors)
        ).only(codes >= 0)

    def only(self, mask: np.ndarray) -> "Entries":
        return (
            self
            if mask.all()
            else Entries(
                self.rows[mask], self.codes[mask], self.vals[mask], self.n_rows
            )
        )

    def starts(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))

    def as_ones(self) -> "Entries":
        return self._replace(vals=np.ones_like(self.vals))


def round_half_up(values: np.ndarray, digits: int) -> np.ndarray:
    """Round to ``digits`` decimals, with halves rounded away from zero as in SQL."""
    return (
        np.trunc(values * 10.0**digits + np.copysign(0.5, values)) / 10.0**digits + 0.0
    )


def paired_dot_products(
    left: pa.Table, left_rows: np.ndarray, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dot product and overlap of each ``right[i]`` with ``left[left_rows[i]]``, summed in feature order."""
    vocabulary = pc.unique(pc.list_flatten(left["names"]))
    left_coo = Entries.of(left, vocabulary)
    right_coo = Entries.of(right, vocabulary)
    lookup_keys = (
        left_rows.astype(np.int64)[right_coo.rows] * len(vocabulary) + right_coo.codes
    )
    positions = (
        pc.index_in(
            lookup_keys, pa.array(left_coo.rows * len(vocabulary) + left_coo.codes)
        )
        .fill_null(-1)
        .to_numpy()
    )
    shared = right_coo.only(positions >= 0)
    dots = np.bincount(
        shared.rows, shared.vals * left_coo.vals[positions[positions >= 0]], len(right)
    )
    return dots, np.bincount(shared.rows, minlength=len(right))


def build_exclusion_bitmaps(
    queries: pa.Table, ids: np.ndarray, partitions: list[np.ndarray]
) -> list[np.ndarray | None]:
    """For each partition of the ascending ``ids``, build one bitmap per query marking its ``barred`` ids."""
    if "barred" not in queries.column_names:
        return [None] * len(partitions)
    offsets = np.cumsum([0, *(-(-len(partition) // 8) for partition in partitions)])
    slots = np.zeros(len(ids), int)
    for offset, partition in zip(offsets, partitions):
        slots[partition] = 8 * offset + np.arange(len(partition))
    excluded_ids = pc.list_flatten(queries["barred"]).to_numpy()
    rows = np.repeat(
        np.arange(len(queries)),
        pc.list_value_length(queries["barred"]).fill_null(0).to_numpy(),
    )
    positions = np.searchsorted(ids, excluded_ids).clip(max=len(ids) - 1)
    rows = rows[ids[positions] == excluded_ids]
    slots = slots[positions[ids[positions] == excluded_ids]]
    bitmaps = np.zeros((len(queries), offsets[-1]), np.uint8)
    np.bitwise_or.at(bitmaps, (rows, slots >> 3), (128 >> (slots & 7)).astype(np.uint8))
    return np.split(bitmaps, offsets[1:-1], axis=1)


class Matches(NamedTuple):
    """Scored pairs, identified by query and target row indices."""

    query: np.ndarray
    target: np.ndarray
    score: np.ndarray

    def take(self, selection: np.ndarray) -> "Matches":
        return Matches(*(values[selection] for values in self))


class BlockMatcher:
    """Queries and targets, decoded once and reused across blocks.

    Each query matches its top ``depth`` targets that rank at or above the threshold (``floor``, ``floor_id``).
    """

    def __init__(self, queries: pa.Table, targets: pa.Table, criteria: Criteria):
        vocabulary = pc.unique(pc.list_flatten(targets["names"]))
        self.queries, self.criteria = queries, criteria
        self.products = _Products(
            Entries.of(queries, vocabulary),
            Entries.of(targets, vocabulary),
            len(vocabulary),
        )
        self.ids = targets["target_id"].to_numpy()
        self.target_scopes = targets["scope"].to_numpy()
        limits = (
            queries[name].to_numpy().copy()
            for name in ("scope", "depth", "floor", "floor_id")
        )
        self.scope, self.depth, self.floor, self.floor_id = limits
        self.is_scoped = (
            criteria.across_scopes
            or len(np.union1d(self.scope, self.target_scopes)) > 1
        )
        self.family = (
            targets["family_id"].to_numpy() if criteria.one_per_family else None
        )

    @cached_property
    def overlaps(self) -> "_Products":
        return _Products(
            self.products.left.as_ones(),
            self.products.right.as_ones(),
            self.products.n_features,
        )

    def best(self, batches: list[Matches]) -> list[Matches]:
        """Merge batches into at most one, containing each query's top ``depth`` matches in rank order."""
        if not batches:
            return []
        matches = Matches(*map(np.concatenate, zip(*batches)))
        family = None if self.family is None else self.family[matches.target]
        return [
            matches.take(
                select_top_pairs(
                    np.argsort(self.ids[matches.target]),
                    matches.query,
                    matches.score,
                    self.depth,
                    family,
                )
            )
        ]

    def raise_floors(self, top_matches: Matches) -> None:
        """Raise the threshold of each query with ``depth`` matches to its last match, as nothing lower can qualify."""
        counts = np.bincount(top_matches.query, minlength=len(self.depth))
        cutoffs = top_matches.take((np.cumsum(counts) - 1)[counts == self.depth])
        self.floor[cutoffs.query], self.floor_id[cutoffs.query] = (
            cutoffs.score,
            self.ids[cutoffs.target],
        )

    def named(self, matches: Matches, keys: list[str]) -> pa.RecordBatch:
        """Build a record batch of query ``keys``, ``target_id``, ``score`` and any columns the criteria request."""
        columns = {
            key: self.queries[key].take(matches.query).combine_chunks() for key in keys
        }
        columns |= {"target_id": self.ids[matches.target], "score": matches.score}
        if self.criteria.one_per_family:
            columns["family_id"] = self.family[matches.target]
        if self.criteria.with_overlap:
            _, columns["overlap"] = self.products.exact(matches.query, matches.target)
        return pa.record_batch(columns)


def match_block(
    queries: np.ndarray,
    targets: np.ndarray,
    contest: BlockMatcher,
    barred: np.ndarray | None = None,
) -> Iterator[Matches]:
    """Yield the top matches for the given query and target rows of a matcher, possibly with a few extra.

    The targets, and the bits in each query's row of ``barred``, must be sorted by target id.
    """
    criteria = contest.criteria
    products = contest.products
    depth = contest.depth
    threshold = contest.floor
    multiply = products.against(targets)
    max_magnitude = products.largest[targets].max()
    # Over-fetch by the number of family duplicates so that the top families survive deduplication.
    n_duplicates = (
        0
        if contest.family is None
        else len(targets) - len(np.unique(contest.family[targets]))
    )

    chunk_size = max(1, _SCORES_PER_CHUNK // len(targets))
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        dots = multiply(chunk)
        error_bound = products.noise[chunk] * max_magnitude
        rows_to_check = np.arange(len(chunk))
        if criteria.min_overlap <= 1:
            # A nonzero dot product implies at least one shared feature.
            rows_to_check = rows_to_check[threshold[chunk] <= 0]
            rows_to_check = rows_to_check[(dots[rows_to_check] == 0).any(axis=1)]
        if len(rows_to_check):
            below_min_overlap = (
                contest.overlaps.against(targets)(chunk[rows_to_check])
                < criteria.min_overlap
            )
            dots[rows_to_check] = np.where(
                below_min_overlap, -np.inf, dots[rows_to_check]
            )
        if contest.is_scoped:
            dots[
                (contest.scope[chunk, None] == contest.target_scopes[targets])
                == criteria.across_scopes
            ] = -np.inf
        if barred is not None:
            dots[
                np.unpackbits(barred[chunk], axis=1, count=len(targets)).view(bool)
            ] = -np.inf

        rows, columns = _select_candidates(
            dots,
            depth[chunk] + n_duplicates,
            threshold[chunk],
            10.0**-criteria.digits + 2 * error_bound,
        )
        query, target = chunk[rows], targets[columns]
        score = products.settled(
            dots[rows, columns], error_bound[rows], query, target, criteria.digits
        )
        wins_tie = (score == threshold[query]) & (
            contest.ids[target] <= contest.floor_id[query]
        )
        matches = Matches(query, target, score).take(
            (score > threshold[query]) | wins_tie
        )
        if criteria.k and len(matches.query) > 2 * depth[chunk].sum():
            yield from contest.best([matches])
        elif len(matches.query):
            yield matches


def _select_candidates(
    dots: np.ndarray, depth: np.ndarray, threshold: np.ndarray, margin: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of the products that reach both their row's threshold and top ``depth``, within ``margin``."""
    cutoff = np.maximum(threshold - margin, np.finfo(float).min)
    mask = dots >= cutoff[:, None]
    candidate_rows = np.flatnonzero(mask.any(axis=1))
    overfull_rows = candidate_rows[
        np.count_nonzero(mask[candidate_rows], axis=1) > depth[candidate_rows]
    ]
    if len(overfull_rows):
        max_depth = depth[overfull_rows].max()
        scores = dots[overfull_rows]
        scores.partition(-max_depth, axis=1)
        kth_score = np.sort(scores[:, -max_depth:], axis=1)[
            np.arange(len(overfull_rows)), max_depth - depth[overfull_rows]
        ]
        mask[overfull_rows] = (
            dots[overfull_rows]
            >= np.maximum(cutoff[overfull_rows], kth_score - margin[overfull_rows])[
                :, None
            ]
        )
    return np.divmod(np.flatnonzero(mask), dots.shape[1])


def select_top_pairs(
    pairs: np.ndarray,
    query: np.ndarray,
    score: np.ndarray,
    depth: np.ndarray,
    family: np.ndarray | None = None,
) -> np.ndarray:
    """Return each query's top ``depth`` pairs, deduplicated by ``family`` if given. Ties stay in id order."""
    ranked = pairs[np.lexsort((-score[pairs], query[pairs]))]
    if family is not None:
        family_codes = np.unique(family[ranked], return_inverse=True)[1]
        ranked = ranked[
            np.sort(
                np.unique(
                    query[ranked] * len(ranked) + family_codes, return_index=True
                )[1]
            )
        ]
    query_rows = query[ranked]
    return ranked[
        np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
        < depth[query_rows]
    ]


class _Products:
    """Dot products of two vector sets, using dense matrices for common features and an inverted index for rare ones."""

    def __init__(self, left: Entries, right: Entries, n_features: int):
        self.left = left
        self.right = right
        self.n_features = n_features
        magnitudes = np.abs(left.vals)
        offsets = right.starts()
        l1_norms = np.bincount(left.rows, magnitudes, left.n_rows)
        is_near_zero = magnitudes < NEAR_ZERO_THRESHOLD * l1_norms[left.rows]
        # A dot product's error is bounded by its left row's noise times its right row's largest magnitude.
        self.noise = NOISE_TOLERANCE * l1_norms + np.bincount(
            left.rows[is_near_zero], magnitudes[is_near_zero], left.n_rows
        )
        self.largest = np.zeros(right.n_rows)
        self.right_starts = offsets
        nonempty = np.flatnonzero(np.diff(offsets))
        self.largest[nonempty] = np.maximum.reduceat(
            np.abs(right.vals), offsets[nonempty]
        )

        left = left.only(~is_near_zero)
        pair_counts = np.bincount(left.codes, minlength=n_features) * np.bincount(
            right.codes, minlength=n_features
        )
        max_dense_features = (
            _DENSE_PLACES
            * (len(left.vals) + len(right.vals))
            // max(left.n_rows + right.n_rows, 1)
        )
        self.is_dense = (
            pair_counts * _INVERSE_DENSITY_THRESHOLD >= left.n_rows * right.n_rows
        )
        self.is_dense[np.argsort(-pair_counts, kind="stable")[max_dense_features:]] = (
            False
        )
        self.left_matrix, self.right_matrix = self._dense(left), self._dense(right)
        self.left_rare, self.right_rare = (
            side.only(~self.is_dense[side.codes]) for side in (left, right)
        )
        self.left_rare_starts, self.right_rare_starts = (
            self.left_rare.starts(),
            self.right_rare.starts(),
        )

    def against(self, right_rows: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that multiplies left rows by ``right_rows``. The last bit may depend on the block shape."""
        matrix = self.right_matrix[right_rows].T
        left = self.left_rare
        right = self.right_rare
        columns, entries = expand_ranges(self.right_rare_starts, right_rows)
        order = np.argsort(right.codes[entries], kind="stable")
        columns, codes, vals = (
            columns[order],
            right.codes[entries[order]],
            right.vals[entries[order]],
        )
        offsets = np.flatnonzero(np.diff(codes, prepend=-1, append=self.n_features))
        indexed_codes = np.append(codes, self.n_features)[offsets]

        def multiply(left_rows: np.ndarray) -> np.ndarray:
            dots = self.left_matrix[left_rows] @ matrix
            rows, left_entries = expand_ranges(self.left_rare_starts, left_rows)
            positions = np.searchsorted(indexed_codes, left.codes[left_entries])
            shared = np.flatnonzero(
                indexed_codes[positions] == left.codes[left_entries]
            )
            shared_indices, postings = expand_ranges(offsets, positions[shared])
            flat_indices = (rows[shared] * len(right_rows))[shared_indices] + columns[
                postings
            ]
            np.add.at(
                dots.reshape(-1),
                flat_indices,
                left.vals[left_entries[shared]][shared_indices] * vals[postings],
            )
            return dots

        return multiply

    def settled(
        self,
        dots: np.ndarray,
        error_bound: np.ndarray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
        digits: int,
    ) -> np.ndarray:
        """Round dot products to scores, recomputing those where floating-point error could change the rounding."""
        scores = round_half_up(dots - error_bound, digits)
        ambiguous = np.flatnonzero(scores != round_half_up(dots + error_bound, digits))
        if len(ambiguous):
            scores[ambiguous] = round_half_up(
                self.exact(left_rows[ambiguous], right_rows[ambiguous])[0], digits
            )
        return scores

    def exact(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's dot product and overlap, summed in feature order to be identical across blocks."""
        (keys, vals), dots, overlaps = (
            self._left_by_key,
            np.zeros(len(left_rows)),
            np.zeros(len(left_rows), int),
        )
        chunk_ids = (
            np.cumsum(self.right_starts[right_rows + 1] - self.right_starts[right_rows])
            // _TERMS_PER_CHUNK
        )
        for chunk in np.split(
            np.arange(len(left_rows)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            pair, entry = expand_ranges(self.right_starts, right_rows[chunk])
            lookup_keys = (
                left_rows[chunk][pair] * self.n_features + self.right.codes[entry]
            )
            positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            shared = keys[positions] == lookup_keys
            dots[chunk] = np.bincount(
                pair[shared],
                vals[positions[shared]] * self.right.vals[entry[shared]],
                len(chunk),
            )
            overlaps[chunk] = np.bincount(pair[shared], minlength=len(chunk))
        return dots, overlaps

    @cached_property
    def _left_by_key(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.left.rows * self.n_features + self.left.codes
        order = np.argsort(keys, kind="stable")
        return keys[order], self.left.vals[order]

    def _dense(self, entries: Entries) -> np.ndarray:
        # Rare features are written to an extra last column, which is then dropped.
        width = np.count_nonzero(self.is_dense)
        matrix = np.zeros((entries.n_rows, width + 1))
        column = np.cumsum(self.is_dense) - 1
        matrix[entries.rows, np.where(self.is_dense, column, width)[entries.codes]] = (
            entries.vals
        )
        return matrix[:, :width]


def expand_ranges(
    offsets: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``offsets[i]:offsets[i + 1]`` for each i in ``selected`` into (index in ``selected``, position)."""
    lengths = offsets[selected + 1] - offsets[selected]
    range_ids = np.repeat(np.arange(len(selected)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (offsets[selected] - np.cumsum(lengths) + lengths)[range_ids],
    )
