"""Shuffle join of queries to the cells of the target space that may contain their matches.

Targets are range partitioned in multiple dimensions, level by level, until every cell fits in a task.
Splits are fitted on samples, and each cell's bounding box is then computed from all rows. A query
probes only cells whose bounds allow a score above its threshold (``floor``), so sampling affects
performance but never results. Splits and bounds are DataFrames, so the number of cells is unlimited.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators.joins import frequent_keys, lookup
from shelfmatch.operators.search import geometry
from shelfmatch.operators.search.geometry import Boxes, Outlook, Splits, project_targets
from shelfmatch.operators.search.kernel import Criteria
from shelfmatch.operators.search.lanes import (
    MIN_SALT_BUCKET_ROWS,
    SaltedProbes,
    CogroupFunction,
    to_list_array,
    schema_ddl,
    union_with_missing_columns,
    explode_probes,
    to_batches_with_columns,
)
from shelfmatch.operators.search.leaves import match_by_leaf
from shelfmatch.operators.staging import (
    Rows,
    Staged,
    bounded_sample,
    repartition_by_hash,
    as_dataframe,
    run_in_passes,
    repartition_by_size,
    stage,
)

CELL_ROWS_SETTING = "spark.shelfmatch.search.cellRows"
LEAF_ROWS_SETTING = "spark.shelfmatch.search.leafRows"
DEFAULT_CELL_ROWS = 16_384
DEFAULT_LEAF_ROWS = 256

# Byte budget per cell, so wide targets such as user profiles get fewer rows per cell.
CELL_BYTES = 12 << 20

# Approximate maximum number of children per cell, so three levels hold 270 billion targets.
FAN_OUT = 256
SAMPLE_ROWS_PER_CELL = 64

# Skip the initial probe if the minimum score already limits queries to at most this many cells on average.
FEW_PROBES_THRESHOLD = 3

# A term this small relative to the lowest positive score is far below that score's floating-point precision.
_NEGLIGIBLE_THRESHOLD = 1e-20


def result_schema(
    queries: DataFrame, keys: list[str], criteria: Criteria
) -> StructType:
    column_types = {key: queries.schema[key].dataType for key in keys} | {
        "target_id": LongType(),
        "score": DoubleType(),
    }
    if criteria.one_per_family:
        column_types["family_id"] = LongType()
    if criteria.with_overlap:
        column_types["overlap"] = LongType()
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def build_exclusion_sets(
    pairs: Rows, assigned_targets: Rows, buckets: int | None = None
) -> DataFrame:
    """Group (key, ``target_id``) pairs into one row per key and ``cell``, collecting the ids as ``barred``.

    Set size is bounded by cell size, however many pairs a key has. If ``buckets`` is given, the sets are
    partitioned by key with ``repartition_by_hash``, and hot keys are salted across consecutive tasks.
    """
    (key_column,), target_cells = as_dataframe(pairs).drop(
        "target_id"
    ).columns, as_dataframe(assigned_targets).select("target_id", "cell")
    pairs_with_cell = lookup(
        pairs,
        (
            assigned_targets.view(target_cells)
            if isinstance(assigned_targets, Staged)
            else target_cells
        ),
        "target_id",
    )
    if buckets:
        hot_keys = broadcast(frequent_keys(pairs, [key_column], buckets))
        with_salt_counts = extend(pairs_with_cell, _key=f"xxhash64({key_column})").join(
            hot_keys, "_key", "left"
        )
        salted = repartition_by_hash(
            with_salt_counts, key_column, buckets, "pmod(hash(cell), coalesce(_n, 1))"
        )
        return aggregate_by(
            salted, ["task", key_column, "cell"], barred="collect_set(target_id)"
        ).drop("task")
    if isinstance(pairs, Staged) and not pairs.is_small:
        pairs_with_cell = repartition_by_size(
            pairs_with_cell, pairs.nbytes, key_column, "cell"
        )
    return aggregate_by(
        pairs_with_cell, [key_column, "cell"], barred="collect_set(target_id)"
    )


def attach_exclusion_sets(
    visits: Staged, keys: list[str], exclusion_sets: Rows, cogroup_fn: CogroupFunction
) -> tuple[DataFrame, CogroupFunction]:
    """Return cogroup input rows and a wrapped function that adds each query's per-cell exclusion set as ``barred``.

    The sets are shuffled as separate rows and matched to queries within the task, so no vector goes through a join.
    """
    (key_column,) = as_dataframe(exclusion_sets).drop("cell", "barred").columns
    probe_exclusions = lookup(
        visits.view(visits.df.select(*keys, "cell")),
        exclusion_sets,
        [key_column, "cell"],
        skewed=False,
    )

    def apply_with_exclusions(
        rows: pa.Table, targets: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        exclusions = rows.select([key_column, "barred"]).filter(rows["is_set"])
        queries = rows.drop_columns(["barred", "is_set"]).filter(
            rows["is_set"].is_null()
        )
        set_indices = pc.index_in(
            queries[key_column], exclusions[key_column].combine_chunks()
        )
        return cogroup_fn(
            queries.append_column("barred", exclusions["barred"].take(set_indices)),
            targets,
        )

    return (
        union_with_missing_columns(visits.df, extend(probe_exclusions, is_set="true")),
        apply_with_exclusions,
    )


class Cells(NamedTuple):
    """A tree of cells, stored as one bounds table per level, with callbacks that load each cell's data.

    ``members`` and ``barred`` take a search's probes (query-cell rows). They return at least the probed cells' targets
    (``target_id``, ``names``, ``vals``, ``scope``, ``cell``) and the queries' sets from ``build_exclusion_sets``.
    """

    axes: list[str]
    levels: list[DataFrame]
    members: Callable[[Staged], DataFrame]
    barred: Callable[[Staged], Rows] | None = None

    @classmethod
    def build(cls, targets: Staged, by_scope: bool = True) -> tuple["Cells", Staged]:
        """Partition the targets. Return the tree and the targets with their tree path as ``cell``."""
        cell_rows = int(
            targets.df.sparkSession.conf.get(CELL_ROWS_SETTING, str(DEFAULT_CELL_ROWS))
        )
        cell_rows = max(
            1, int(min(cell_rows, CELL_BYTES / max(targets.bytes_per_row, 1)))
        )
        axes, levels, targets = [], [], targets.view(extend(targets.df, cell="''"))
        targets_with_size = extend(targets.df, size=f"{targets.rows}L")
        max_size = targets.rows
        previous_max_size = math.inf
        # Identical vectors whose ids are equal as doubles cannot be split, so a cell may stop shrinking.
        while 2 * cell_rows < max_size < previous_max_size:
            if not levels:
                axes = geometry.most_common_features(
                    bounded_sample(targets, "target_id", DEFAULT_CELL_ROWS)
                )
            assigned_targets = stage(
                _place(
                    targets,
                    _fit_split_trees(targets_with_size, axes, cell_rows, by_scope),
                    axes,
                    at_root=not levels,
                )
            )
            bounds = stage(_extents(assigned_targets.df), largest="max(n)")
            levels.append(bounds.df)
            targets = assigned_targets.view(
                assigned_targets.df.drop(
                    "cell", "axes", "coordinates"
                ).withColumnRenamed("child", "cell")
            )
            cell_sizes = bounds.df.filter(f"axis = {geometry.ONE}").selectExpr(
                "child AS cell", "n AS size"
            )
            targets_with_size = lookup(targets, bounds.part(cell_sizes), "cell")
            previous_max_size = max_size
            max_size = bounds.figures["largest"]
        return cls(axes, levels, lambda visits: targets.df), targets

    def needs_scouting(
        self, queries: Staged, keys: list[str], criteria: Criteria
    ) -> bool:
        """Return whether an initial probe to tighten the score threshold is worth its cost. Does not affect results."""
        if not (criteria.k and self.levels):
            return False
        if criteria.min_score == -math.inf:
            return True
        sample = bounded_sample(queries, keys[0], MIN_SALT_BUCKET_ROWS)
        top_level_boxes = _build_bounding_boxes(self.levels[0].toArrow())
        routed_batches = _make_routing_step(self.axes, criteria, scouting=False)(
            sample, top_level_boxes
        )
        return sum(
            len(batch["stops"].flatten()) for batch in routed_batches
        ) > FEW_PROBES_THRESHOLD * len(sample)

    def scout(self, queries: Staged, keys: list[str], criteria: Criteria) -> DataFrame:
        """Run the initial probe: match each query against its best candidate cell, returned as ``cell``."""
        return self._match(
            self._route(queries, keys, criteria, scouting=True), keys, criteria
        )

    def search(self, queries: Staged, keys: list[str], criteria: Criteria) -> DataFrame:
        """Match each query against the cells that can meet its threshold, except any already probed (``scouted``)."""
        visits = self._route(queries, keys, criteria, scouting=False)

        def match_subset(predicate: str) -> DataFrame:
            return self._match(
                visits.view(visits.df.filter(predicate)), keys, criteria
            ).drop("cell")

        return run_in_passes(queries, visits.nbytes, "cell", match_subset)

    def _route(
        self, queries: Staged, keys: list[str], criteria: Criteria, scouting: bool
    ) -> Staged:
        """Return one row per query and ``cell`` to probe."""
        if not self.levels:
            return queries.view(extend(queries.df, cell="''"))
        # The root has a bounded number of children, so the first level is routed without a shuffle.
        route_to_children = _make_routing_step(self.axes, criteria, scouting)
        top_level_boxes = _build_bounding_boxes(self.levels[0].toArrow())

        def route_from_root(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from route_to_children(
                    pa.Table.from_batches([batch]), top_level_boxes
                )

        def route_from_cell(
            cell_queries: pa.Table, bounds: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return route_to_children(
                cell_queries.drop_columns("cell"), _build_bounding_boxes(bounds)
            )

        schema = f"{schema_ddl(queries.df)}, stops array<struct<cell: string>>"
        visits = explode_probes(queries.df.mapInArrow(route_from_root, schema))
        for bounds in self.levels[1:]:
            visits = explode_probes(
                SaltedProbes(visits, keys, one_cell=False).meet(
                    visits.df, bounds, route_from_cell, schema
                )
            )
        return visits

    def _match(self, visits: Staged, keys: list[str], criteria: Criteria) -> DataFrame:
        leaf_rows = int(
            visits.df.sparkSession.conf.get(LEAF_ROWS_SETTING, str(DEFAULT_LEAF_ROWS))
        )

        def match_cell(
            queries: pa.Table, targets: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return match_by_leaf(queries, targets, [*keys, "cell"], criteria, leaf_rows)

        schema = result_schema(visits.df, [*keys, "cell"], criteria).toDDL()
        probe_rows, cogroup_fn = (
            attach_exclusion_sets(visits, keys, self.barred(visits), match_cell)
            if self.barred
            else (visits.df, match_cell)
        )
        return SaltedProbes(visits, keys, not self.levels).meet(
            probe_rows, self.members(visits), cogroup_fn, schema
        )


def _fit_split_trees(
    targets_with_size: DataFrame, axes: list[str], cell_rows: int, by_scope: bool
) -> DataFrame:
    """Fit a k-d tree to split each cell, using a bounded sample of its targets."""

    def fit_tree(sample: pa.Table) -> pa.Table:
        splits = Splits.fit(
            project_targets(sample.sort_by("target_id"), axes),
            sample["parts"][0].as_py(),
            by_scope,
        )
        return pa.table(
            {"cell": sample["cell"][:1]}
            | {name: [values] for name, values in splits._asdict().items()}
        )

    with_child_counts = extend(
        targets_with_size, parts=f"least(ceil(size / {cell_rows}), {FAN_OUT})"
    )
    sample = with_child_counts.filter(
        f"pmod(xxhash64(cell, target_id), size) < parts * {SAMPLE_ROWS_PER_CELL}"
    )
    schema = "cell string, axis array<bigint>, cut array<double>, child array<bigint>"
    return sample.groupBy("cell").applyInArrow(fit_tree, schema)


def _place(
    targets: Staged, split_trees: DataFrame, axes: list[str], at_root: bool
) -> DataFrame:
    """Add each target's ``child`` cell and the non-zero coordinates of its projection."""

    def assign_child_cells(
        cell_targets: pa.Table, split_tree: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        points = project_targets(cell_targets, axes)
        nodes = Splits(
            *(split_tree[name].to_numpy()[0] for name in Splits._fields)
        ).cells(points)
        is_nonzero = points != 0
        parent = split_tree["cell"][0].as_py()
        new_columns = {
            "child": [f"{parent}/{node}" for node in nodes.tolist()],
            "axes": to_list_array(is_nonzero.sum(axis=1), np.nonzero(is_nonzero)[1]),
            "coordinates": to_list_array(is_nonzero.sum(axis=1), points[is_nonzero]),
        }
        yield from to_batches_with_columns(cell_targets, new_columns)

    schema = (
        schema_ddl(targets.df)
        + ", child string, axes array<bigint>, coordinates array<double>"
    )
    return SaltedProbes(targets, ["target_id"], at_root).meet(
        targets.df, split_trees, assign_child_cells, schema
    )


def _make_routing_step(
    axes: list[str], criteria: Criteria, scouting: bool
) -> Callable[[pa.Table, Boxes], Iterator]:
    """Return a function that adds each query's candidate child cells as ``stops`` and drops queries with none."""

    def route_to_children(queries: pa.Table, boxes: Boxes) -> Iterator[pa.RecordBatch]:
        child_cells = pa.StructArray.from_arrays(
            [pa.array(boxes.cell, pa.string())], ["cell"]
        )
        for offset in range(0, len(queries), MIN_SALT_BUCKET_ROWS):
            chunk = _prune_negligible_entries(
                queries.slice(offset, MIN_SALT_BUCKET_ROWS), boxes, criteria
            )
            score_bounds = Outlook.of(chunk, axes, boxes, criteria)
            is_candidate = score_bounds.reachable(
                chunk["floor"].to_numpy(), chunk["floor_id"].to_numpy()
            )
            if "scouted" in chunk.column_names:
                probed_indices = (
                    pc.index_in(chunk["scouted"], child_cells.field("cell"))
                    .fill_null(-1)
                    .to_numpy()
                )
                is_candidate &= probed_indices[:, None] != np.arange(len(child_cells))
            row_indices, child_indices = np.nonzero(
                score_bounds.foremost(is_candidate, targets=1)
                if scouting
                else is_candidate
            )
            row_indices, counts = np.unique(row_indices, return_counts=True)
            yield from to_batches_with_columns(
                chunk.take(row_indices),
                {"stops": to_list_array(counts, child_cells.take(child_indices))},
            )

    return route_to_children


def _prune_negligible_entries(
    queries: pa.Table, boxes: Boxes, criteria: Criteria
) -> pa.Table:
    """Drop query vector entries too small to affect a score. These make up most of a product profile.

    Such entries still count as shared features, so they are kept whenever overlap alone can decide a match.
    """
    if criteria.min_overlap > 1 or criteria.with_overlap:
        return queries
    row_indices = np.repeat(
        np.arange(len(queries)), pc.list_value_length(queries["vals"]).to_numpy()
    )
    min_magnitude = (
        _NEGLIGIBLE_THRESHOLD
        * 10.0**-criteria.digits
        / boxes.high[:, geometry.LENGTH].max(initial=1)
    )
    is_negligible = np.abs(pc.list_flatten(queries["vals"]).to_numpy()) < min_magnitude
    keep_indices = np.flatnonzero(
        ~(is_negligible & (queries["floor"].to_numpy() > 0)[row_indices])
    )
    lengths = np.bincount(row_indices[keep_indices], minlength=len(queries))
    for name in ("names", "vals"):
        entries = pc.list_flatten(queries[name]).combine_chunks().take(keep_indices)
        queries = queries.set_column(
            queries.column_names.index(name), name, to_list_array(lengths, entries)
        )
    return queries


def _extents(assigned_targets: DataFrame) -> DataFrame:
    """Compute coordinate count, min, max and sum per ``cell``, ``child`` and axis, omitting all-zero axes."""
    coordinates = assigned_targets.selectExpr(
        "cell", "child", "inline(arrays_zip(axes, coordinates)) AS (axis, x)"
    )
    return aggregate_by(
        coordinates,
        ["cell", "child", "axis"],
        n="count(*)",
        low="min(x)",
        high="max(x)",
        total="sum(x)",
    )


def _build_bounding_boxes(bounds: pa.Table) -> Boxes:
    children, child_indices = np.unique(bounds["child"].to_numpy(), return_inverse=True)
    stats = np.zeros((4, len(children), geometry.ONE + 1))
    stats[:, child_indices, bounds["axis"].to_numpy()] = [
        bounds[name].to_numpy() for name in ("n", "low", "high", "total")
    ]
    counts, low, high, total = stats
    cell_sizes = counts[:, [geometry.ONE]]
    # Zero coordinates are not stored, so the bounds must include 0 on any axis with fewer entries than points.
    low = np.where(counts < cell_sizes, np.minimum(low, 0), low)
    high = np.where(counts < cell_sizes, np.maximum(high, 0), high)
    return Boxes(
        children, cell_sizes[:, 0], low, high, total / cell_sizes
    ).by_first_id()
