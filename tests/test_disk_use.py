"""Tests that large jobs limit intermediate data on disk without changing their results."""

import random
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.operators import similarity, staging
from shelfmatch.operators.ratings import aggregate_history
from shelfmatch.operators.search import Criteria, cells, find_matches, geometry
from shelfmatch.operators.staging import stage, stage_as_files
from shelfmatch.session import SHUFFLE_CLEANUP_SETTING
from shelfmatch.sources.store import Outputs
from tests.support import dot, rows_of, create_vector_df


@pytest.fixture
def staged(monkeypatch):
    """Record every table staged during a test."""
    tables, with_size = [], staging._with_size

    def with_size_spy(*args):
        tables.append(table := with_size(*args))
        return table

    monkeypatch.setattr(staging, "_with_size", with_size_spy)
    return tables


def make_integer_vectors(count, seed, names="abcdefgh"):
    rng = random.Random(seed)
    return {item: {name: rng.randint(-9, 9) for name in names} for item in range(count)}


def create_target_df(spark, vectors):
    return create_vector_df(spark, vectors).withColumnRenamed("item_id", "target_id")


def brute_force_top_k(queries, targets, k, is_allowed=lambda query, target: True):
    rows = []
    for query, vector in queries.items():
        ranked = sorted(
            (-round(dot(vector, targets[target]), 6), target)
            for target in targets
            if is_allowed(query, target)
        )
        rows += [
            (query, target, -negated_score) for negated_score, target in ranked[:k]
        ]
    return sorted(rows)


def published(rows):
    return stage(Outputs(rows.sparkSession).publish("rows", rows))


@pytest.mark.parametrize("keep", [stage, stage_as_files, published])
def test_staging_cleans_up_shuffle_files(spark, keep):
    local_dirs = (
        spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    cleanup_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    table = keep(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert (
        table.df.count() == 100
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == cleanup_setting
    )


def test_staged_queries_are_not_duplicated_per_cell(
    spark, many_cells, settings, staged
):
    settings({"spark.shelfmatch.waveBytes": 1})
    queries = make_integer_vectors(40, 1)
    targets = make_integer_vectors(300, 2)
    pairs = {
        (query, target)
        for query in queries
        for target in targets
        if query % 4 and (query + target) % 3 == 0
    }
    exclusions = stage(
        spark.createDataFrame(
            pa.table(dict(zip(("item_id", "target_id"), zip(*pairs))))
        )
    )
    actual = find_matches(
        create_vector_df(spark, queries),
        create_target_df(spark, targets),
        ["item_id"],
        Criteria(6, 5),
        barred=exclusions,
    )
    assert sorted(rows_of(actual.drop("rank"))) == brute_force_top_k(
        queries, targets, 5, lambda *pair: pair not in pairs
    )
    assert max(
        table.rows for table in staged if {"item_id", "vals"} <= set(table.df.columns)
    ) == len(queries)
    assert (
        sum(table.df.columns == ["item_id", "target_id", "score"] for table in staged)
        > 1
    )


def test_negligible_weights_are_pruned_unless_they_can_affect_a_match():
    def get_retained_features(criteria, target_norm):
        target = {"target_id": 0, "scope": 0.0, "names": ["a"], "vals": [target_norm]}
        boxes = geometry.Boxes.around(
            geometry.project_targets(pa.Table.from_pylist([target]), ["a"]), np.zeros(1)
        )
        queries = pa.table(
            {
                "names": [["a", "tiny"]] * 2,
                "vals": [[1.0, 1e-40]] * 2,
                "floor": [0.5, 0.0],
            }
        )
        return cells._prune_negligible_entries(queries, boxes, criteria)[
            "names"
        ].to_pylist()

    assert get_retained_features(Criteria(6, 5), 50.0) == [["a"], ["a", "tiny"]]
    assert (
        get_retained_features(Criteria(6, 5), 1e35)
        == get_retained_features(Criteria(6, 5, min_overlap=2), 50.0)
        == [["a", "tiny"]] * 2
    )


def test_user_who_rated_all_items_is_counted_without_generating_all_pairs(
    spark, monkeypatch
):
    pair_counts = []

    def dot_products_spy(*args, dot_products=similarity.dot_products):
        pair_counts.append((pairs_df := dot_products(*args)).count())
        return pairs_df

    monkeypatch.setattr(similarity, "dot_products", dot_products_spy)
    heavy_user_df = spark.range(300).selectExpr(
        "-1L AS user_id", "id AS item_id", "5D AS rating"
    )
    ratings_df = heavy_user_df.union(
        spark.range(300).selectExpr("id DIV 2", "id", "1D")
    )
    actual = similarity.co_rated_neighbors(
        aggregate_history(ratings_df), spark.range(3).toDF("item_id"), 10
    )
    assert rows_of(actual) == [(0, 1, 1, 1.0, 2), (1, 1, 0, 1.0, 2), (2, 1, 3, 1.0, 2)]
    assert pair_counts == [6]
