"""Tests that sampled ratings are uniformly distributed, distinct and reproducible."""

import math
from collections import Counter

import pytest

from shelfmatch.operators import sampling
from shelfmatch.plans.chains import catalog_to_recommendations
from tests.support import rows_of


def assert_uniform(values, n_categories):
    counts = Counter(values)
    probability = 1 / n_categories
    stddev = math.sqrt(len(values) * probability * (1 - probability))
    assert len(counts) == n_categories
    assert all(
        abs(count - len(values) * probability) < 5 * stddev for count in counts.values()
    )


@pytest.mark.parametrize("n_items", [20, 500])
def test_samples_are_uniform_distinct_and_independent_of_partitioning(spark, n_items):
    users = spark.range(2000).toDF("user_id")
    items = spark.range(n_items).selectExpr("id * 3 AS item_id")
    sampled = rows_of(sampling.sample_ratings(users, items, 10, 20, seed=1))
    quotas = Counter(user for user, _, _ in sampled)

    assert len({(user, item) for user, item, _ in sampled}) == len(sampled)
    assert quotas == dict(rows_of(sampling.assign_user_quotas(users, 10, 20, seed=1)))
    assert_uniform(list(quotas.values()), 11)
    assert_uniform([item for _, item, _ in sampled], n_items)
    assert_uniform([rating for *_, rating in sampled], 5)
    assert sampled == rows_of(
        sampling.sample_ratings(
            users.repartition(7), items.repartition(5), 10, 20, seed=1
        )
    )
    assert sampled != rows_of(sampling.sample_ratings(users, items, 10, 20, seed=2))


def test_user_sample_is_independent_of_other_users(spark):
    def sample_pairs(quotas):
        quotas_df = spark.createDataFrame(quotas, "user_id bigint, quota int")
        return rows_of(
            sampling.sample_items_per_user(
                quotas_df, spark.range(700).toDF("item_id"), seed=42
            )
        )

    all_user_pairs = sample_pairs([(1, 100), (2, 700), (3, 0)])
    assert Counter(user for user, _ in set(all_user_pairs)) == {1: 100, 2: 700}
    assert [pair for pair in all_user_pairs if pair[0] == 1] == sample_pairs([(1, 100)])


def test_quota_exceeding_catalog_size_raises(spark):
    with pytest.raises(ValueError, match="Cannot draw 6 different items.*catalog of 5"):
        sampling.sample_ratings(
            spark.range(3).toDF("user_id"), spark.range(5).toDF("item_id"), 6, 6, seed=1
        )
