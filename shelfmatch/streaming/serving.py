"""Persisted index for serving recommendations per micro-batch without rescanning the ratings or the catalog."""

import uuid
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.functions.sql import aggregate_by
from shelfmatch.operators import profiles, recommender
from shelfmatch.operators.joins import filter_by_keys, lookup
from shelfmatch.operators.profiles import USER_KEY
from shelfmatch.operators.ratings import (
    repartition_by_user_item,
    aggregate_history,
    rating_rows,
)
from shelfmatch.operators.search import Criteria
from shelfmatch.operators.search.cells import Cells, build_exclusion_sets
from shelfmatch.operators.search.matching import select_target_columns, match_in_cells
from shelfmatch.operators.similarity import as_targets
from shelfmatch.operators.staging import (
    Staged,
    stage,
    stage_as_files,
    estimate_task_count,
)
from shelfmatch.session import run_concurrently
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.tables import CORE_FEATURES
from shelfmatch.streaming.runner import ChangeTable, HashPartitionedTable

# Lookup key for each write-once table.
_KEYS = {"items": "target_id", "cells": "cell", "terms": "user_id", "rated": "user_id"}


class ServingIndex:
    """The catalog partitioned into cells, plus each user's profile terms and per-cell sets of rated items.

    Each micro-batch appends its terms and exclusion sets, then reads its users' terms, the cells they probe, and their
    exclusion sets for those cells. The index is built from ``ratings`` on first use and rebuilt when the vectors change.
    """

    def __init__(
        self, outputs: Outputs, vectors: Staged, ratings: Callable[[], DataFrame]
    ):
        metadata_table = outputs.table("serving_index")
        fingerprint = vectors.df.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(item_id, names, vals)), 0))"
        ).first()[0]
        if not metadata_table.holds(fingerprint):
            store = Outputs(outputs.spark, f"{outputs.path}/serving/{uuid.uuid4().hex}")
            history = stage_as_files(
                aggregate_history(repartition_by_user_item(ratings()))
            )
            metadata_table.replace(_build_index(store, vectors, history), fingerprint)
            history.release()
        index_path, axes, n_levels = metadata_table.read().first()
        store = Outputs(outputs.spark, index_path)
        self._stored = {
            name: HashPartitionedTable(store, name, key) for name, key in _KEYS.items()
        }
        self._later = {
            "terms": ChangeTable(
                store.table("later_terms"),
                lambda parts: profiles.merge_terms(parts.drop("batch")),
            ),
            "rated": ChangeTable(store.table("later_rated"), _merge_exclusion_sets),
        }
        levels = [store.table(f"extents_{level}").read() for level in range(n_levels)]
        self._vectors, self._cells = vectors, Cells(
            axes, levels, self._stored["cells"].rows_of, self._visited_sets
        )

    def add(self, ratings: Staged, batch_id: int) -> None:
        """Add a micro-batch's valid ratings to the index, unless an earlier attempt already committed them."""
        rated_pairs = recommender.get_rated_pairs(ratings)
        items = stage(self._stored["items"].rows_of(rated_pairs))
        vectors = items.view(
            items.df.selectExpr("target_id AS item_id", "names", "vals")
        )
        terms_df = profiles.profile_terms(
            ratings.view(rating_rows(ratings.df)), vectors
        )
        run_concurrently(
            ratings.df.sparkSession,
            lambda: self._later["rated"].update(
                build_exclusion_sets(rated_pairs, items), batch_id
            ),
            lambda: self._later["terms"].update(terms_df, batch_id),
        )

    def recommend(self, users: Staged, k: int) -> DataFrame:
        """Return the top ``k`` unrated items for each user in ``users``, as of the last ``add``."""
        weights = profiles.with_weights(
            profiles.merge_terms(self._rows_of("terms", users))
        )
        packed, wide_df = recommender.split_by_width(weights, USER_KEY)
        matches_df = match_in_cells(
            packed, self._cells, list(USER_KEY), Criteria(recommender.ROUND_DIGITS, k)
        )
        recommendations_df = matches_df.withColumnRenamed("target_id", "item_id")
        if wide_df is None:
            return recommendations_df
        exclusions_df = self._rows_of(
            "rated", stage(wide_df.select(*USER_KEY).distinct())
        )
        history = stage(
            exclusions_df.selectExpr(*USER_KEY, "explode(barred) AS item_id")
        )
        return recommendations_df.unionByName(
            recommender.recommend_by_join(
                wide_df, self._vectors.df, history, k, USER_KEY
            )
        )

    def _rows_of(self, table_name: str, users: Staged) -> DataFrame:
        delta_df = filter_by_keys(
            self._later[table_name].table.read().drop("batch"), users, "user_id"
        )
        return self._stored[table_name].rows_of(users).unionByName(delta_df)

    def _visited_sets(self, probes: Staged) -> DataFrame:
        probed_cells = probes.view(probes.df.select(*USER_KEY, "cell"))
        return _merge_exclusion_sets(
            lookup(
                self._rows_of("rated", probes),
                probed_cells,
                [*USER_KEY, "cell"],
                "left_semi",
                skewed=False,
            )
        )


def _build_index(store: Outputs, vectors: Staged, history: Staged) -> DataFrame:
    """Write the index tables and return the index's metadata row."""
    cells, assignments = Cells.build(
        vectors.view(select_target_columns(as_targets(vectors.df)))
    )
    cores = store.spark.sparkContext.defaultParallelism
    buckets = (
        None
        if history.is_small
        else estimate_task_count(history.df, history.nbytes) or cores
    )
    build_terms = partial(
        profiles.profile_terms, history, vectors, common=CORE_FEATURES, buckets=buckets
    )
    # Each table is roughly the size of its source, which is accurate enough to choose a partition count.
    table_args = {
        "items": (lambda: assignments.df, assignments.nbytes),
        "cells": (lambda: assignments.df, assignments.nbytes),
        "terms": (build_terms, history.nbytes, buckets),
        "rated": (
            lambda: build_exclusion_sets(
                recommender.get_rated_pairs(history), assignments, buckets
            ),
            history.nbytes,
            buckets,
        ),
    }
    run_concurrently(
        store.spark,
        *(
            partial(HashPartitionedTable, store, name, key, *table_args[name])
            for name, key in _KEYS.items()
        ),
    )
    for level, extents_df in enumerate(cells.levels):
        store.table(f"extents_{level}").replace(extents_df)
    axes = pa.array([cells.axes], pa.list_(pa.string()))
    return store.spark.createDataFrame(
        pa.table(
            {"folder": [store.path], "axes": axes, "n_levels": [len(cells.levels)]}
        )
    )


def _merge_exclusion_sets(parts: DataFrame) -> DataFrame:
    return aggregate_by(
        parts,
        [*USER_KEY, "cell"],
        barred="array_distinct(flatten(collect_list(barred)))",
    )
