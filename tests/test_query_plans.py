"""Tests for the physical plans that are most performance-critical on large tables."""

import pytest

from shelfmatch.operators import similarity, vectors
from shelfmatch.plans.recommendations import recommend
from shelfmatch.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def units(spark, toy_dir):
    return vectors.unit_vectors(
        vectors.get_valid_vectors(read_table(spark, toy_dir, "item_vectors"))
    )


def test_batch_neighbor_search_applies_partial_top_k_before_shuffle(
    spark, units, plan_of
):
    plan = plan_of(
        similarity.find_neighbors(units, 10, of=spark.range(5).toDF("item_id"))
    ).splitlines()
    (exchange_index,) = (index for index, line in enumerate(plan) if "Exchange" in line)
    assert (
        "WindowGroupLimit" in plan[exchange_index + 1]
        and "Partial" in plan[exchange_index + 1]
    )


def test_vector_lookup_pushes_down_id_filter_and_sorts_once(spark, units, plan_of):
    plan = plan_of(similarity.lookup_vectors(spark.range(5).toDF("item_id"), units))
    assert "PushedFilters: [In(item_id" in plan
    assert plan.count("sort_array") == 1


def test_single_recommendation_runs_in_jvm_without_shuffling_by_feature(
    spark, toy_dir, plan_of
):
    plan = plan_of(recommend(spark, toy_dir))
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "NestedLoop", "hashpartitioning(feature")
    )
