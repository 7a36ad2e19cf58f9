"""Tests that every search plan returns the same results as a brute-force comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfmatch.functions.sql import extend
from shelfmatch.operators.search import (
    Criteria,
    cells,
    find_matches,
    geometry,
    kernel,
    lanes,
    leaves,
)
from shelfmatch.operators.staging import stage
from shelfmatch.operators.vectors import unit_vectors
from tests.shops import HUGE_ID
from tests.support import dot, rows_of, create_vector_df


def make_random_vectors(count, seed):
    """Generate vectors with small integer values (to force ties) and many rare features. A third are duplicates."""
    rng = random.Random(seed)
    vectors = {}
    for index in range(count):
        names = rng.sample("abcde", rng.randint(0, 4)) + [f"rare{rng.randrange(150)}"]
        values = {name: rng.randint(-3, 3) for name in names}
        vectors[HUGE_ID - index if index % 2 else index] = (
            values if index % 3 else {"a": 3, "b": -2}
        )
    return vectors | {-1: {"a": 0, "c": 0}, -2: {f"only{seed}": 1e15}}


def brute_force_search(queries, targets, criteria, is_allowed):
    rows = []
    for query, left in queries.items():
        overlaps = {
            target: len(left.keys() & right.keys())
            for target, right in targets.items()
            if is_allowed(query, target)
        }
        scored = sorted(
            (-dot(left, targets[target]), target, n)
            for target, n in overlaps.items()
            if n >= criteria.min_overlap
        )
        rows += [
            (query, target, -cost, n)
            for cost, target, n in scored
            if -cost >= criteria.min_score
        ][: criteria.k]
    return sorted(rows)


def search(spark, queries, targets, criteria, columns, predicate="true"):
    left, right = (
        extend(create_vector_df(spark, side), **columns) for side in (queries, targets)
    )
    right = right.withColumnRenamed("item_id", "target_id").repartition(3)
    criteria = criteria._replace(with_overlap=True)
    matches_df = find_matches(
        left, right, ["item_id"], criteria, lambda pairs_df: pairs_df.filter(predicate)
    )
    return sorted(
        rows_of(matches_df.select("item_id", "target_id", "score", "overlap"))
    )


@pytest.mark.parametrize("plan", ["scan", "one cell", "cells"])
@pytest.mark.parametrize(
    "criteria",
    [Criteria(6, 5), Criteria(6, 3, 1, min_overlap=2), Criteria(6, min_score=11)],
)
def test_search_matches_brute_force(spark, request, settings, plan, criteria):
    if plan != "scan":
        request.getfixturevalue("many_cells")
    if plan == "one cell":
        settings({cells.CELL_ROWS_SETTING: 1000})
    queries = make_random_vectors(80, 1)
    targets = make_random_vectors(600, 2)
    assert search(spark, queries, targets, criteria, {}) == brute_force_search(
        queries, targets, criteria, lambda *_: True
    )


def test_top_k_is_complete_with_salted_cells_and_most_targets_excluded(
    spark, many_cells, monkeypatch
):
    monkeypatch.setattr(cells, "FAN_OUT", 2)
    monkeypatch.setattr(lanes, "MAX_LANE_ROWS", 16)
    queries = make_random_vectors(40, 3)
    targets = make_random_vectors(200, 4)
    criteria = Criteria(6, 4)
    actual = search(
        spark,
        queries,
        targets,
        criteria,
        {"n_barred": "200"},
        "pmod(target_id, 10) = pmod(item_id, 10)",
    )
    assert actual == brute_force_search(
        queries, targets, criteria, lambda query, target: target % 10 == query % 10
    )


@pytest.mark.parametrize("plan", ["scan", "cells"])
def test_excluded_targets_are_masked_before_per_task_top_k(spark, request, plan):
    if plan == "cells":
        request.getfixturevalue("many_cells")
    queries = make_random_vectors(30, 7)
    targets = make_random_vectors(300, 8)
    criteria = Criteria(6, 4)
    emitted = []
    # Query 0 excludes nearly every target, plus a nonexistent one. Query 2 excludes none.
    pairs = {(0, target) for target in [*targets, 777] if target % 19}
    pairs |= {
        (query, target)
        for query in queries
        for target in targets
        if query != 2 and (query + target) % 3 == 0
    }

    def capture_candidates(candidates_df):
        emitted.append(stage(candidates_df).df)
        return emitted[-1]

    right = (
        create_vector_df(spark, targets)
        .withColumnRenamed("item_id", "target_id")
        .coalesce(1)
    )
    excluded = stage(
        spark.createDataFrame(sorted(pairs), "item_id bigint, target_id bigint")
    )
    actual = find_matches(
        create_vector_df(spark, queries),
        right,
        ["item_id"],
        criteria,
        capture_candidates,
        excluded,
    )
    expected = brute_force_search(
        queries, targets, criteria, lambda *pair: pair not in pairs
    )
    assert sorted(rows_of(actual.drop("rank"))) == [row[:3] for row in expected]
    assert emitted[0].filter("item_id = 0").count() <= criteria.k


@pytest.mark.parametrize("across", [False, True])
def test_search_within_and_across_scopes(spark, many_cells, across):
    queries = make_random_vectors(60, 5)
    targets = make_random_vectors(300, 6)
    criteria = Criteria(6, 3, across_scopes=across)
    actual = search(
        spark, queries, targets, criteria, {"scope": "least(pmod(item_id, 23), 9)"}
    )
    assert actual == brute_force_search(
        queries,
        targets,
        criteria,
        lambda *ids: len({min(i % 23, 9) for i in ids}) == 1 + across,
    )


@pytest.fixture
def pairs_scored(spark, monkeypatch):
    """Return an accumulator that counts the query-target pairs scored across all tasks."""
    pair_count = spark.sparkContext.accumulator(0)

    def count_and_match_block(
        queries, targets, *args, original_match_block=kernel.match_block
    ):
        pair_count.add(len(queries) * len(targets))
        return original_match_block(queries, targets, *args)

    monkeypatch.setattr(leaves, "match_block", count_and_match_block)
    return pair_count


def stage_random_unit_vectors(spark, count, id_col):
    rng = np.random.default_rng(count)
    vectors = {item: dict(zip("xyz", rng.normal(size=3))) for item in range(count)}
    return stage(
        unit_vectors(create_vector_df(spark, vectors), center=False).withColumnRenamed(
            "item_id", id_col
        )
    )


def test_high_min_score_prunes_most_targets(spark, many_cells, pairs_scored):
    queries = stage_random_unit_vectors(spark, 300, "item_id")
    targets = stage_random_unit_vectors(spark, 3000, "target_id")
    assert find_matches(
        queries, targets, ["item_id"], Criteria(9, min_score=0.999)
    ).count()
    assert 0 < pairs_scored.value < 0.03 * 300 * 3000


def test_pairs_scored_per_query_grow_sublinearly_with_target_count(
    spark, many_cells, pairs_scored, monkeypatch
):
    monkeypatch.setattr(cells, "FAN_OUT", 12)
    queries = stage_random_unit_vectors(spark, 200, "item_id")
    pair_counts = []
    for count in (500, 5000):
        top_k = find_matches(
            queries,
            stage_random_unit_vectors(spark, count, "target_id"),
            ["item_id"],
            Criteria(9, 3),
        )
        assert top_k.count() == 600
        pair_counts.append(pairs_scored.value - sum(pair_counts))
    assert pair_counts[1] < 1.5 * pair_counts[0] and pair_counts[1] < 0.02 * 200 * 5000


def test_no_pair_is_scored_twice(spark, many_cells, pairs_scored):
    queries = stage_random_unit_vectors(spark, 20, "item_id")
    targets = stage_random_unit_vectors(spark, 300, "target_id")
    assert (
        find_matches(queries, targets, ["item_id"], Criteria(9, 300)).count()
        == pairs_scored.value
        == 20 * 300
    )


_VECTOR_STRATEGY = st.dictionaries(
    st.sampled_from("abcdefghijklmnopqrstuvwxyz"),
    st.floats(-1e6, 1e6),
    min_size=1,
    max_size=8,
)


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(
    query=_VECTOR_STRATEGY, members=st.lists(_VECTOR_STRATEGY, min_size=1, max_size=5)
)
def test_member_scores_do_not_exceed_cell_upper_bound(query, members):
    rows = [
        {"target_id": 0, "scope": 0.0, "names": list(v), "vals": list(v.values())}
        for v in [query, *members]
    ]
    query_point, *member_points = geometry.project_targets(
        pa.Table.from_pylist(rows), ["a", "b", "c"]
    )
    extent = (
        agg_fn(member_points, axis=0, keepdims=True)
        for agg_fn in (np.min, np.max, np.mean)
    )
    bounding_box = geometry.Boxes(np.zeros(1), np.array([len(member_points)]), *extent)
    upper_bound = bounding_box.ceilings(
        query_point[None, : geometry.SKETCH_WIDTH], np.zeros(1), False
    ).item()
    assert max(dot(query, member) for member in members) <= upper_bound + 1e-100
