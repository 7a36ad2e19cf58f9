"""Search entry points and execution strategy selection."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators.joins import filter_by_keys, lookup
from shelfmatch.operators.ordering import top_k
from shelfmatch.operators.search.cells import Cells, build_exclusion_sets, result_schema
from shelfmatch.operators.search.kernel import (
    BlockMatcher,
    Criteria,
    build_exclusion_bitmaps,
    match_block,
)
from shelfmatch.operators.staging import Rows, Staged, as_dataframe, stage
from shelfmatch.operators.vectors import explode_features, pack_features

SCAN_QUERIES_SETTING = "spark.shelfmatch.search.maxScanQueries"
DEFAULT_SCAN_QUERIES = 400

# Above this many features in a single query, a hash join is faster than searching for them in every row.
MAX_INLINE_FEATURES = 256

RANK_ORDER = "score DESC, target_id"
_NO_LIMIT = f"{2**63 - 1}L"

Filter = Callable[[DataFrame], DataFrame]

# Maps a batch of targets sorted by id to one bitmap per query, with bits set for the excluded pairs.
_Bitmaps = Callable[[pa.Table], np.ndarray]


def dot_products(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``dot`` and ``overlap`` for each query and target that share a feature.

    Both sides are in long format, with ``feature`` and ``value``; their other columns are the keys.
    """
    terms = lookup(targets, queries.withColumnRenamed("value", "_weight"), "feature")
    keys = [
        name for name in terms.columns if name not in ("feature", "value", "_weight")
    ]
    return aggregate_by(terms, keys, dot="sum(value * _weight)", overlap="count(*)")


def products_with_one(query: Rows, targets: DataFrame) -> DataFrame:
    """Like ``dot_products``, for one long-format query and packed target vectors. Small queries avoid a shuffle."""
    entries = stage(query)
    keys = as_dataframe(query).drop("feature", "value").columns
    if entries.rows > MAX_INLINE_FEATURES:
        return dot_products(entries.df, explode_features(targets))
    pairs = targets.withColumn(
        "_query",
        pack_features(entries.df.coalesce(1), keys).selectExpr("struct(*)").scalar(),
    )
    return pairs.filter("arrays_overlap(names, _query.names)").selectExpr(
        *targets.drop("names", "vals").columns,
        *(f"_query.{key}" for key in keys),
        f"{V.dot('names', 'vals', of='_query.')} AS dot",
        "bigint(size(array_intersect(names, _query.names))) AS overlap",
    )


def find_matches(
    queries: Rows,
    targets: Rows,
    keys: Sequence[str],
    criteria: Criteria,
    post_filter: Filter = lambda pairs: pairs,
    barred: Staged | None = None,
) -> DataFrame:
    """Return ``keys``, ``target_id``, ``score`` and, if ``criteria.k`` is set, ``rank``.

    Queries are identified by ``keys`` and targets by ``target_id``; both have ``names`` and ``vals``.
    Both may have a numeric ``scope`` (see ``Criteria``). A query with a ``slack`` prunes cells whose upper bound
    exceeds its score threshold by less than that amount, so it may miss matches just above the threshold.

    ``barred`` pairs one of the keys with any number of ``target_id`` values to exclude for its queries. They
    are masked before each task selects its top matches. ``post_filter`` may remove a few more pairs afterwards,
    provided that the queries' ``n_barred`` column gives the maximum number removed.
    """
    keys = list(keys)
    queries = stage(queries)
    targets_df = select_target_columns(as_dataframe(targets))
    max_scan_queries = int(
        targets_df.sparkSession.conf.get(
            SCAN_QUERIES_SETTING, str(DEFAULT_SCAN_QUERIES)
        )
    )
    if queries.rows == 0 or (
        queries.rows <= max_scan_queries
        and queries.is_small
        and "slack" not in queries.df.columns
    ):
        if barred:
            barred = stage(
                barred.part(
                    filter_by_keys(
                        barred.df, queries, *barred.df.drop("target_id").columns
                    )
                )
            )
        candidates = _scan_targets(
            _select_query_columns(queries.df, keys, criteria),
            targets_df,
            keys,
            criteria,
            barred,
        )
        return _apply_top_k(post_filter(candidates), keys, criteria)
    targets = (
        targets.view(targets_df) if isinstance(targets, Staged) else stage(targets_df)
    )
    cells, assigned_targets = Cells.build(targets, by_scope=not criteria.across_scopes)
    if barred:
        exclusion_sets = stage(build_exclusion_sets(barred, assigned_targets))
        cells = cells._replace(barred=lambda probes: exclusion_sets)
    return match_in_cells(queries, cells, keys, criteria, post_filter)


def match_in_cells(
    queries: Staged,
    cells: Cells,
    keys: list[str],
    criteria: Criteria,
    post_filter: Filter = lambda pairs: pairs,
) -> DataFrame:
    """Like ``find_matches``, for targets that are already partitioned."""
    prepared = queries.view(_select_query_columns(queries.df, keys, criteria))
    if not cells.needs_scouting(prepared, keys, criteria):
        return _apply_top_k(
            post_filter(cells.search(prepared, keys, criteria)), keys, criteria
        )
    initial_matches = stage(
        _apply_top_k(post_filter(cells.scout(prepared, keys, criteria)), keys, criteria)
    ).df
    remaining_matches = post_filter(
        cells.search(
            prepared.view(
                _with_score_thresholds(prepared.df, initial_matches, keys, criteria.k)
            ),
            keys,
            criteria,
        )
    )
    return _apply_top_k(
        initial_matches.drop("cell", "rank").unionByName(remaining_matches),
        keys,
        criteria,
    )


def select_target_columns(targets: DataFrame) -> DataFrame:
    """Select only the target columns that ``Cells`` needs."""
    family_columns = {"family_id"}.intersection(targets.columns)
    return targets.selectExpr(
        "bigint(target_id) AS target_id",
        "names",
        "vals",
        _optional_column_expr(targets, "scope"),
        *family_columns,
    )


def _select_query_columns(
    queries: DataFrame, keys: list[str], criteria: Criteria
) -> DataFrame:
    overfetch = "n_barred" if "n_barred" in queries.columns else "0"
    depth = f"bigint({criteria.k} + {overfetch})" if criteria.k else _NO_LIMIT
    limit_exprs = [
        f"{depth} AS depth",
        f"double('{criteria.min_score}') AS floor",
        f"{_NO_LIMIT} AS floor_id",
    ]
    optional_exprs = {
        name: _optional_column_expr(queries, name) for name in ("scope", "slack")
    }
    return queries.selectExpr(
        *(key for key in keys if key not in optional_exprs),
        "names",
        "vals",
        *optional_exprs.values(),
        *limit_exprs,
    )


def _optional_column_expr(df: DataFrame, name: str) -> str:
    return f"double({name if name in df.columns else 0}) AS {name}"


def _apply_top_k(pairs: DataFrame, keys: list[str], criteria: Criteria) -> DataFrame:
    if criteria.one_per_family:
        pairs = top_k(pairs, [*keys, "family_id"], RANK_ORDER, 1).drop("rank")
    return pairs if criteria.k is None else top_k(pairs, keys, RANK_ORDER, criteria.k)


def _with_score_thresholds(
    queries: DataFrame, matches: DataFrame, keys: list[str], k: int
) -> DataFrame:
    """Raise each query's threshold to its ``k``-th valid match, if any, as nothing lower can reach the top ``k``."""
    # Wrap the keys in a struct to make the join null-safe.
    join_key = f"struct({', '.join(keys)})"
    kth_match = f"max(struct(score, target_id)) FILTER (WHERE rank = {k})"
    thresholds = aggregate_by(
        extend(matches.filter(f"rank IN (1, {k})"), _key=join_key),
        ["_key"],
        scouted="max(cell)",
        last=kth_match,
    )
    joined = extend(queries, _key=join_key).join(
        thresholds.hint("shuffle_hash"), "_key", "left"
    )
    updated = extend(
        joined,
        floor="coalesce(last.score, floor)",
        floor_id="coalesce(last.target_id, floor_id)",
    )
    return updated.select(*queries.columns, "scouted")


def _scan_targets(
    queries: DataFrame,
    targets: DataFrame,
    keys: list[str],
    criteria: Criteria,
    barred: Staged | None,
) -> DataFrame:
    """Match a small set of queries in a map-side scan of the targets. Only a large exclusion table needs a shuffle."""
    query_table, build_bitmaps = queries.toArrow(), None
    if barred and barred.is_small:
        build_bitmaps = _broadcast_exclusions(query_table, barred.df)
    elif barred:
        targets, build_bitmaps = _join_exclusions_to_targets(
            query_table, barred.df, targets
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(query_table) and len(batch):
                chunk = pa.Table.from_batches([batch]).sort_by("target_id")
                matcher, bitmaps = BlockMatcher(query_table, chunk, criteria), (
                    build_bitmaps(chunk) if build_bitmaps else None
                )
                matches = match_block(
                    np.arange(len(query_table)), np.arange(len(chunk)), matcher, bitmaps
                )
                yield from (
                    matcher.named(part, keys)
                    for part in (matcher.best(list(matches)) if criteria.k else matches)
                )

    return targets.mapInArrow(match_partition, result_schema(queries, keys, criteria))


def _broadcast_exclusions(queries: pa.Table, barred: DataFrame) -> _Bitmaps:
    """Collect a small exclusion table into a bitmap builder that is sent to the executors with the queries."""
    (key,) = barred.drop("target_id").columns
    # Many queries may share a key, so each set is stored once. The last set is empty, for keys without exclusions.
    grouped = (
        barred.toArrow()
        .group_by(key, use_threads=False)
        .aggregate([("target_id", "list")])
    )
    exclusion_sets = pa.table(
        {
            "barred": grouped["target_id_list"].take(
                pa.array([*range(len(grouped)), None], pa.int64())
            )
        }
    )
    set_indices = (
        pc.index_in(queries[key], grouped[key].combine_chunks(), skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
    )
    return lambda chunk: build_exclusion_bitmaps(
        exclusion_sets, chunk["target_id"].to_numpy(), [np.arange(len(chunk))]
    )[0][set_indices]


def _join_exclusions_to_targets(
    queries: pa.Table, barred: DataFrame, targets: DataFrame
) -> tuple[DataFrame, _Bitmaps]:
    """Join any number of the queries' exclusions to the targets. The query count bounds each target's set of keys."""
    (key,) = barred.drop("target_id").columns
    query_keys = queries[key].combine_chunks().dictionary_encode("encode")
    joined = targets.join(
        aggregate_by(barred, ["target_id"], barred_by=f"collect_set({key})"),
        "target_id",
        "left",
    )

    def build_bitmaps(chunk: pa.Table) -> np.ndarray:
        key_lists = chunk["barred_by"].combine_chunks()
        mask = np.zeros((len(query_keys.dictionary), len(chunk)), bool)
        mask[
            pc.index_in(key_lists.flatten(), query_keys.dictionary).to_numpy(),
            key_lists.value_parent_indices().to_numpy(),
        ] = 1
        return np.packbits(mask, axis=1)[query_keys.indices.to_numpy()]

    return extend(joined, barred_by="coalesce(barred_by, array())"), build_bitmaps
