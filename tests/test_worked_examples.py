"""Tests for similarity and recommendation scores, using examples small enough to verify by hand."""

import json

import pytest

from shelfmatch.operators import profiles, vectors
from shelfmatch.operators.ratings import append_rating, aggregate_history
from shelfmatch.operators.recommender import recommend_for_user
from shelfmatch.operators.similarity import similar_to_item
from shelfmatch.plans.recommendations import recommend_from_files
from shelfmatch.plans.similarity import similar_items_from_files
from shelfmatch.sources.store import InvalidInputError
from tests import shops
from tests.support import rows_of, create_vector_df

# Relative to item 1, item 2 is scaled, 3 is reflected about the mean and 6 is offset by a constant.
# Item 4 is constant and item 8 shares no features with the others.
ITEMS = {
    1: {"a": 1, "b": 2, "c": 6},
    2: {"a": 2, "b": 4, "c": 12},
    3: {"a": 5, "b": 4, "c": 0},
    4: {"a": 4, "b": 4, "c": 4},
    5: {"a": 0, "b": 5, "c": 1},
    6: {"a": 11, "b": 12, "c": 16},
    7: {"a": 1, "c": 3},
    8: {"x": 1, "y": 3},
}
RATINGS = [(1, 1, 5), (1, 5, 2), (2, 1, 3), (2, 7, 4), (3, 1, 1), (3, 4, 5), (4, 99, 5)]


def assert_ranking_matches(ranked_df, expected, scale=1):
    actual = rows_of(ranked_df.select("rank", "item_id", "score"))
    assert [item for _, item, _ in actual] == list(expected)
    assert [score for *_, score in actual] == pytest.approx(
        [score / scale for score in expected.values()], abs=1e-6
    )


@pytest.mark.parametrize(
    ("query", "center", "expected"),
    [
        (1, True, {2: 1, 6: 1, 7: 0.944911, 5: -0.142857, 3: -1}),
        (
            "1",
            False,
            {2: 1, 7: 0.938343, 6: 0.896315, 4: 0.811503, 5: 0.490051, 3: 0.317073},
        ),
        (4, True, {}),
        (8, True, {}),
        (99, True, {}),
    ],
)
def test_similar_items(spark, query, center, expected):
    assert_ranking_matches(
        similar_to_item(create_vector_df(spark, ITEMS), query, 10, center), expected
    )


def test_cosine_is_scale_invariant_when_squares_overflow_or_underflow(spark):
    scales = {1: 1, 2: 1e200, 3: 1e-200}
    scaled = {
        item: {name: value * scale for name, value in ITEMS[1].items()}
        for item, scale in scales.items()
    }
    assert_ranking_matches(
        similar_to_item(create_vector_df(spark, scaled), 1, 10), {2: 1, 3: 1}
    )


@pytest.mark.parametrize(
    ("user", "new", "normalize", "combine", "largest_weight", "expected"),
    [
        (
            1,
            None,
            vectors.mean_center,
            "product",
            40,
            {3: 140, 4: 0, 7: -70, 6: -140, 2: -280},
        ),
        (
            1,
            (3, 4),
            vectors.mean_center,
            "product",
            360,
            {2: 1120, 6: 560, 7: 40, 4: 0},
        ),
        (
            1,
            (1, 4),
            vectors.mean_center,
            "product",
            360,
            {3: 560, 4: 0, 7: -40, 6: -560, 2: -1120},
        ),
        (
            1,
            None,
            vectors.mean_ratio,
            "product",
            50 / 3,
            {2: 280 / 9, 6: 360 / 13, 4: 80 / 3, 3: 200 / 9, 7: 15},
        ),
        (
            2,
            (99, 4),
            vectors.mean_center,
            "product",
            36,
            {2: 126, 6: 63, 4: 0, 3: -63, 5: -93},
        ),
        (3, None, vectors.mean_center, "product", 1, {2: 0, 3: 0, 5: 0, 6: 0, 7: 0}),
        (4, None, vectors.mean_center, "product", 1, {}),
        (
            5,
            (1, 4),
            vectors.mean_center,
            "product",
            12,
            {2: 112, 6: 56, 7: 20, 4: 0, 5: -8, 3: -56},
        ),
        (1, None, vectors.mean_center, "sum", 14, {2: 132, 6: 66, 7: 27, 4: 0, 3: -66}),
    ],
)
def test_recommendations(
    spark, user, new, normalize, combine, largest_weight, expected
):
    ratings = spark.createDataFrame(shops.table("ratings", RATINGS))
    ratings = append_rating(ratings, user, *new) if new else ratings
    ranked_df = recommend_for_user(
        normalize(create_vector_df(spark, ITEMS)), ratings, user, 10, combine
    )
    assert_ranking_matches(ranked_df, expected, largest_weight)


def test_unscaled_scores_preserve_raw_magnitude(spark):
    items = create_vector_df(spark, ITEMS)
    ratings = spark.createDataFrame(shops.table("ratings", RATINGS))
    ranked_df = recommend_for_user(
        vectors.mean_center(items), ratings, 1, 3, scaled=False
    )
    assert_ranking_matches(ranked_df, {3: 140, 4: 0, 7: -70})


def test_weights_stay_finite_when_product_overflows(spark):
    history = aggregate_history(
        spark.createDataFrame(shops.table("ratings", [(1, 1, 5)] * 201))
    )
    weights = profiles.user_profiles(
        history, vectors.mean_center(create_vector_df(spark, {1: {"a": 0, "b": 100}}))
    )
    summary_df = profiles.describe_products(weights).select(
        "feature", "n_factors", "raw_weight", "weight"
    )
    assert rows_of(summary_df) == [("a", 201, None, -1.0), ("b", 201, None, 1.0)]


def test_canceling_sum_yields_zero_without_amplifying_rounding_error(spark):
    items = create_vector_df(
        spark, {1: {"a": 0, "b": 0, "c": 1}, 2: {"a": 1, "b": 1, "c": 0}}
    )
    history = aggregate_history(
        spark.createDataFrame(shops.table("ratings", [(1, 1, 5), (1, 2, 5)]))
    )
    assert {
        row.weight
        for row in profiles.user_profiles(
            history, vectors.mean_center(items), "sum"
        ).collect()
    } == {0}


@pytest.fixture
def vector_file(tmp_path):
    path = tmp_path / "vectors.json"
    items = ITEMS | {9: {"x": -1, "y": 1}}
    path.write_text(
        "\n".join(
            json.dumps({"ItemID": item} | values) for item, values in items.items()
        )
    )
    return str(path)


@pytest.fixture
def ratings_file(tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text(
        "user_id,item_id,rating\n"
        + "\n".join(",".join(map(str, row)) for row in RATINGS)
    )
    return str(path)


def test_file_jobs_return_ranked_ids_with_ids_only(spark, vector_file, ratings_file):
    similar = similar_items_from_files(spark, vector_file, "1", k=4, ids_only=True)
    assert similar.collect() == [(2,), (6,), (7,), (5,)]
    recommended = recommend_from_files(
        spark, vector_file, ratings_file, 1, 3, 4, ratings_format="csv", ids_only=True
    )
    assert recommended.collect() == [(2,), (6,), (7,), (4,)]


def test_strict_ratio_mode_rejects_zero_mean_vectors(spark, vector_file, ratings_file):
    with pytest.raises(InvalidInputError, match="zero_mean_vectors.*'item_id': 9"):
        recommend_from_files(
            spark,
            vector_file,
            ratings_file,
            1,
            normalize="ratio",
            ratings_format="csv",
            strict=True,
        )


@pytest.mark.parametrize("rating", [0, 5.5, float("nan"), None])
def test_rejects_missing_or_out_of_range_new_rating(
    spark, vector_file, ratings_file, rating
):
    with pytest.raises(ValueError, match="rating"):
        recommend_from_files(
            spark, vector_file, ratings_file, 1, 3, rating, ratings_format="csv"
        )
