"""Tests that large-table plans bound per-task memory and disk usage without changing their results."""

import re

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.functions.sql import extend
from shelfmatch.models import feature_weights
from shelfmatch.operators import (
    blocks,
    joins,
    profiles,
    ratings,
    recommender,
    sampling,
    staging,
)
from shelfmatch.operators.search import Criteria, cells, find_matches, kernel, leaves
from shelfmatch.operators.search.matching import select_target_columns
from shelfmatch.operators.staging import stage
from shelfmatch.plans import recommendations
from shelfmatch.plans.shop import ShopTables
from shelfmatch.sources.store import Outputs
from shelfmatch.streaming.ratings import live_profiles
from tests import shops
from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    cosine,
    dot,
    rows_of,
    run_reference_sql,
    create_vector_df,
)
from tests.test_disk_use import (
    create_target_df,
    brute_force_top_k,
    make_integer_vectors,
)


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on a function and records its return values."""

    def spy_on(target, name):
        results, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            results.append(result := original(*args, **kwargs))
            return result

        monkeypatch.setattr(target, name, wrapper)
        return results

    return spy_on


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    settings(
        {staging.BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 300_000)
    monkeypatch.setattr(staging, "SHARE_BYTES", 50_000)


@pytest.fixture
def skewed(spark):
    """Return ratings where user 0 has half of the rows and many user-item pairs are duplicated."""
    columns = (
        "if(id % 2 = 0, 0, id % 40) AS user_id",
        "id % 499 AS item_id",
        "double(1 + id % 5) AS rating",
    )
    return spark.range(10_000).selectExpr(*columns)


def count_nonempty_partitions(df):
    return df.selectExpr("spark_partition_id()").distinct().count()


def get_shuffle_keys(df, capsys):
    df.explain()
    return re.findall(r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out)


def test_lookup_partition_count_scales_with_staged_input_size(
    spark, nothing_is_small, skewed
):
    facts = stage(skewed)
    joined_df = joins.lookup(facts, spark.range(499).toDF("item_id"), "item_id")
    assert rows_of(joined_df.select(skewed.columns)) == rows_of(skewed)
    assert (
        count_nonempty_partitions(joined_df) >= facts.nbytes / staging.SHARE_BYTES > 10
    )


def run_and_verify_single_cell_search(leaf_rows):
    """Find the 10 nearest neighbors for 200 of 4,000 random unit vectors and verify them by brute force."""
    vectors = np.random.default_rng(0).normal(size=(4000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        {"target_id": n, "names": list("abcdef"), "vals": row, "scope": 0.0}
        for n, row in enumerate(vectors)
    ]
    limits = {"slack": 0.0, "depth": 10, "floor": -np.inf, "floor_id": 2**62}
    queries = pa.Table.from_pylist(
        [row | limits | {"query": row["target_id"]} for row in rows[:200]]
    )
    targets = pa.Table.from_pylist([row | {"cell": ""} for row in reversed(rows)])
    actual = pa.Table.from_batches(
        leaves.match_by_leaf(queries, targets, ["query"], Criteria(9, 10), leaf_rows)
    )
    nearest = np.argsort(-vectors[:200] @ vectors.T)[:, :10]
    assert {row[:2] for row in rows_of(actual)} == {
        (query, target) for query in range(200) for target in nearest[query]
    }


def test_vectors_are_not_decoded_again_for_every_leaf(calls):
    decoded = calls(kernel.Entries, "of")
    run_and_verify_single_cell_search(leaf_rows=16)
    assert sum(entries.n_rows for entries in decoded) <= 2 * (4000 + 200)


@pytest.mark.parametrize("combine", profiles.TERMS)
def test_blockwise_profile_terms_match_rowwise_terms(
    spark, nothing_is_small, skewed, calls, combine
):
    vectors = {
        item: values | {f"räre{item % 70}": item % 3}
        for item, values in make_integer_vectors(450, 1, "abc").items()
    }
    history = ratings.rating_rows(skewed)
    catalog_df = create_vector_df(spark, vectors)
    built_blocks = calls(blocks.Blocks, "of")
    terms_df = profiles.profile_terms(history, catalog_df, combine, common=["a", "b"])
    assert_same_rows(
        terms_df.toArrow(),
        profiles.profile_terms(history, catalog_df, combine).toArrow(),
    )
    blocks_per_user = dict(
        rows_of(
            built_blocks[0]
            .facts.select("user_id", "_first")
            .distinct()
            .groupBy("user_id")
            .count()
        )
    )
    assert blocks_per_user.pop(0) > 1 and min(blocks_per_user.values()) == 1
    assert profiles.profile_terms(
        history.limit(0), catalog_df, combine, common=["a"]
    ).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_weighted_cosines_are_correct_with_and_without_broadcast(
    spark, nothing_is_small, settings, broadcast_bytes
):
    vectors = {
        item: values | {f"rare{item % 7}": 2}
        for item, values in make_integer_vectors(50, 2, "ab").items()
    }
    id_exprs = (
        "if(id % 2 = 0, 0, id % 53) AS item_id",
        "if(id % 3 = 0, 1, id % 51) AS other_id",
    )
    pairs_df = spark.range(3000).selectExpr(*id_exprs, "double(id) AS star_gap")
    weights = {"a": 4.0, "rare1": 0.25}
    comparisons = feature_weights.Compared.of(
        pairs_df, create_vector_df(spark, vectors)
    )
    settings({staging.BROADCAST_SETTING: broadcast_bytes})
    staged_weights = stage(
        spark.createDataFrame(weights.items(), ["feature", "weight"])
    )
    map_batches = feature_weights._with_cosines(comparisons, staged_weights)
    actual = map_batches(
        lambda batch: pa.record_batch({"a": batch.star_gap, "b": batch.cosine}),
        "a double, b double",
    )
    scaled = {
        item: {name: x * weights.get(name, 1) ** 0.5 for name, x in v.items()}
        for item, v in vectors.items()
    }
    expected = {
        gap: cosine(scaled[a], scaled[b])
        for a, b, gap in rows_of(pairs_df)
        if max(a, b) < 50
    }
    assert actual.count() == len(expected) and dict(rows_of(actual)) == pytest.approx(
        expected
    )


def test_wide_targets_reduce_rows_per_cell(spark, monkeypatch):
    targets = stage(
        select_target_columns(
            create_target_df(
                spark, make_integer_vectors(400, 3, [f"name{n}" for n in range(100)])
            )
        )
    )
    monkeypatch.setattr(cells, "CELL_BYTES", targets.nbytes // 8)
    _, assignments = cells.Cells.build(targets)
    assert (
        max(size for _, size in rows_of(assignments.df.groupBy("cell").count()))
        <= 2 * 400 // 8
    )


def test_blockwise_profiles_are_scaled_without_extra_shuffle(
    spark, toy_dir, nothing_is_small, calls, capsys
):
    profile_dfs = calls(profiles, "user_profiles")
    assert_job_matches_sql(spark, "user_profile", toy_dir)
    (shuffle_keys,) = get_shuffle_keys(profile_dfs[0], capsys)
    assert "feature" not in shuffle_keys


@pytest.mark.parametrize(("min_score", "scoutings"), [(0.9999, 0), (-0.9, 1)])
def test_high_min_score_skips_initial_probe(
    spark, many_cells, calls, min_score, scoutings
):
    vectors = {
        n: {"x": np.cos(n**1.1 / 150), "y": np.sin(n**1.1 / 150)} for n in range(400)
    }
    probe_results = calls(cells.Cells, "scout")
    criteria = Criteria(6, 2, min_score)
    actual = find_matches(
        create_vector_df(spark, vectors),
        create_target_df(spark, vectors),
        ["item_id"],
        criteria,
    )
    expected = [
        row for row in brute_force_top_k(vectors, vectors, 2) if row[2] >= min_score
    ]
    assert sorted(rows_of(actual.drop("rank"))) == expected
    assert len(probe_results) == scoutings


def test_small_query_set_uses_full_scan_regardless_of_exclusion_count(
    spark, settings, calls
):
    settings({staging.BROADCAST_SETTING: 5000})
    queries = make_integer_vectors(5, 4)
    targets = make_integer_vectors(300, 5)
    built_cells = calls(cells.Cells, "build")
    pairs = {
        (query, target)
        for query in (0, 2, 9)
        for target in range(310)
        if (query + target) % 7
    }
    exclusions = stage(
        spark.createDataFrame(sorted(pairs) * 2, ["item_id", "target_id"])
    )
    queries_df = create_vector_df(spark, queries)
    targets_df = create_target_df(spark, targets)
    actual = find_matches(
        queries_df, targets_df, ["item_id"], Criteria(6, 5), barred=exclusions
    )
    assert sorted(rows_of(actual.drop("rank"))) == brute_force_top_k(
        queries, targets, 5, lambda *pair: pair not in pairs
    )
    assert not built_cells


def test_audit_counts_pairs_in_bounded_partitions(
    spark, nothing_is_small, skewed, calls
):
    tables = calls(staging, "_with_size")
    items_df = spark.range(499).selectExpr("id AS item_id", "string(NULL) AS reason")
    counts_df = ratings.audit(skewed, spark.range(1, 40).toDF("user_id"), items_df)
    assert ("unknown_user", 5000, 1, 499) in rows_of(counts_df)
    (pairs_df,) = (table.df for table in tables if "defect" in table.df.columns)
    assert count_nonempty_partitions(pairs_df) > 10


def test_pruning_threshold_increases_during_leaf_search(monkeypatch):
    pair_counts = []

    def match_block_spy(queries, targets, *args):
        pair_counts.append(len(queries) * len(targets))
        return kernel.match_block(queries, targets, *args)

    monkeypatch.setattr(leaves, "match_block", match_block_spy)
    run_and_verify_single_cell_search(leaf_rows=8)
    assert sum(pair_counts) < 200 * 4000 / 16


def test_pair_scores_from_blockwise_profiles_match_sql(
    spark, toy_dir, nothing_is_small, calls
):
    gather_results = calls(blocks.Blocks, "gather")
    assert_job_matches_sql(spark, "score_user_item_pairs", toy_dir)
    assert len(gather_results) == 1


def test_user_totals_do_not_shuffle_by_item(spark, nothing_is_small, skewed, capsys):
    totals_df = ratings.user_totals(skewed, like=skewed)
    reference_sql = "SELECT user_id, count(*), count(DISTINCT item_id), sum(rating) FROM {rows} GROUP BY user_id"
    assert not any("item_id" in keys for keys in get_shuffle_keys(totals_df, capsys))
    assert rows_of(totals_df) == rows_of(spark.sql(reference_sql, rows=skewed))


def test_live_profiles_are_read_with_one_shuffle(
    spark, toy_dir, tmp_path, nothing_is_small, capsys
):
    assert_job_matches_sql(
        spark, "stream_user_profiles", toy_dir, out_dir=str(tmp_path)
    )
    assert (
        len(get_shuffle_keys(live_profiles(Outputs(spark, str(tmp_path))), capsys)) == 1
    )


def test_profile_sizes_from_blockwise_profiles_match_sql(
    spark, toy_dir, nothing_is_small, calls
):
    gather_results = calls(blocks.Blocks, "gather")
    assert_job_matches_sql(spark, "profile_size", toy_dir)
    assert len(gather_results) == 1


def test_sample_is_unchanged_and_partitioned_by_user_without_broadcast(spark, request):
    users_df = spark.range(60).toDF("user_id")
    items_df = spark.range(900).selectExpr("id * 7 AS item_id")
    expected = rows_of(sampling.sample_ratings(users_df, items_df, 100, 200, 42))
    request.getfixturevalue("nothing_is_small")
    sample_df = sampling.sample_ratings(users_df, items_df, 100, 200, 42)
    assert rows_of(sample_df) == expected and count_nonempty_partitions(sample_df) > 1
    assert (
        extend(sample_df, task="spark_partition_id()")
        .select("user_id", "task")
        .distinct()
        .count()
        == 60
    )


def test_history_and_rating_pair_partition_counts_scale_with_input_size(
    spark, request, skewed, tmp_path
):
    shop = ShopTables(spark, shops.write(tmp_path, {"ratings": rows_of(skewed)}))
    vectors = stage(create_vector_df(spark, make_integer_vectors(450, 1)))
    expected = rows_of(
        feature_weights.rating_pairs(stage(ratings.aggregate_history(skewed)), vectors)
    )
    request.getfixturevalue("nothing_is_small")
    pairs_df = feature_weights.rating_pairs(stage(shop.history()), vectors)
    assert rows_of(pairs_df) == expected
    assert (
        count_nonempty_partitions(shop.history()) > 10
        and count_nonempty_partitions(pairs_df) > 5
    )


def test_align_vectors_drops_unused_features_from_dictionary():
    names = pa.DictionaryArray.from_arrays(
        pa.array([0, 7], pa.int32()), [f"name{n}" for n in range(100)]
    )
    vectors = pa.table(
        {
            "star_gap": [1.0],
            "names": pa.ListArray.from_arrays([0, 2], names),
            "vals": [[0.6, 0.8]],
        }
    )
    aligned = feature_weights._align_vectors(vectors, vectors)
    assert blocks.flatten_lists(aligned["names"]).dictionary.to_pylist() == [
        "name0",
        "name7",
    ]


def test_pairs_are_joined_by_feature_only_for_wide_profiles(
    spark, nothing_is_small, settings, skewed, calls
):
    settings({recommender.PACKED_FEATURES_SETTING: 3})
    vectors = make_integer_vectors(450, 1, "abcd") | {450: {"other": 1}}
    user_profiles = {
        0: {"a": 0.5, "c": 0.0},
        1: dict.fromkeys("abcde", -0.25),
        3: {"b": 1.0, "e": 1.0},
        5: {"e": 1.0},
    }
    rows = [
        (user, name, weight, len(profile))
        for user, profile in user_profiles.items()
        for name, weight in profile.items()
    ]
    weights_df = spark.createDataFrame(
        rows, ["user_id", "feature", "weight", "n_features"]
    )
    pairs_df = skewed.distinct()
    exploded_dfs = calls(recommender, "explode_features")
    catalog_df = create_vector_df(spark, vectors)
    expected = [
        (user, item, rating, overlap, dot(user_profiles[user], vectors[item]))
        for user, item, rating in rows_of(pairs_df)
        if (
            overlap := len(
                user_profiles.get(user, {}).keys() & vectors.get(item, {}).keys()
            )
        )
    ]
    assert sorted(
        rows_of(recommender.score_pairs(pairs_df, weights_df, catalog_df))
    ) == sorted(expected)
    assert rows_of(exploded_dfs[0].select("user_id").distinct()) == [(1,)]
    assert recommender.score_pairs(
        pairs_df.filter("user_id = 5"), weights_df.filter("user_id = 5"), catalog_df
    ).isEmpty()


def test_joining_ratings_to_vectors_shuffles_few_rows(
    spark, nothing_is_small, skewed, monkeypatch
):
    shuffled_dfs = []

    def cogroup_spy(facts_df, *args, cogroup=blocks.cogroup):
        shuffled_dfs.append(facts_df)
        return cogroup(facts_df, *args)

    monkeypatch.setattr(blocks, "cogroup", cogroup_spy)
    monkeypatch.setattr(blocks, "TASKS_PER_CORE", 1, raising=False)
    history = ratings.rating_rows(skewed)
    catalog_df = create_vector_df(spark, make_integer_vectors(450, 1, "abcdefghijkl"))
    terms_df = profiles.profile_terms(history, catalog_df, common=["a"])
    assert_same_rows(
        terms_df.toArrow(), profiles.profile_terms(history, catalog_df).toArrow()
    )
    runs_df, tiles_df = shuffled_dfs
    assert (
        runs_df.count() < 100
        and tiles_df.count() <= tiles_df.select("task").distinct().count() ** 2 / 2
    )


def test_pair_scoring_uses_bounded_partitions(
    spark, toy_dir, nothing_is_small, monkeypatch
):
    pairs_df = (
        ShopTables(spark, toy_dir)
        .table("rating_events")
        .select(ratings.USER_ITEM_KEY)
        .dropna()
        .distinct()
    )
    monkeypatch.setattr(
        staging, "SHARE_BYTES", staging.measure_total_bytes(pairs_df) // 5
    )
    scores = extend(
        recommendations.score_user_item_pairs(spark, toy_dir),
        task="spark_partition_id()",
    ).toArrow()
    assert_same_rows(
        scores.drop_columns("task"), run_reference_sql("score_user_item_pairs", toy_dir)
    )
    assert len(scores["task"].unique()) >= 10


def test_profile_terms_and_exclusion_sets_are_bucketed_by_user(
    spark, nothing_is_small, skewed
):
    history = stage(ratings.aggregate_history(skewed))
    catalog_df = create_vector_df(spark, make_integer_vectors(450, 1))
    assignments_df = spark.range(450).selectExpr(
        "id AS target_id", "string(id % 20) AS cell"
    )
    for build_df in (
        lambda buckets: profiles.profile_terms(
            history, catalog_df, common=["a"], buckets=buckets
        ),
        lambda buckets: extend(
            cells.build_exclusion_sets(
                recommender.get_rated_pairs(history), assignments_df, buckets
            ),
            barred="sort_array(barred)",
        ),
    ):
        actual = extend(
            build_df(3), is_home="spark_partition_id() = pmod(xxhash64(user_id), 3)"
        ).toArrow()
        assert_same_rows(actual.drop_columns("is_home"), build_df(None).toArrow())
        assert {row["user_id"] for row in actual.to_pylist() if not row["is_home"]} <= {
            0
        }


def test_lookup_partition_count_scales_with_unstaged_input_size(
    spark, nothing_is_small, skewed
):
    joined_df = joins.lookup(
        skewed, spark.range(450).toDF("item_id"), "item_id", "left_semi"
    )
    assert rows_of(joined_df.select(skewed.columns)) == rows_of(
        skewed.filter("item_id < 450")
    )
    assert count_nonempty_partitions(joined_df) > 8
