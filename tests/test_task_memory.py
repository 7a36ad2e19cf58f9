"""Tests for per-task memory use: a task must not sort all its input ratings or hold sums for all users."""

import pytest
from shelfmatch.operators.joins import lookup


@pytest.fixture
def history(spark):
    """Return a skewed rating history: user 0 has half of the ratings and twenty other users share the rest."""
    agg_exprs = "1L AS n_ratings", "double(1 + id % 5) AS rating_sum"
    return spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id % 40) AS user_id", "id % 499 AS item_id", *agg_exprs
    )


def test_salted_lookup_sorts_only_for_the_join(spark, as_if_huge, history, capsys):
    lookup(history, spark.range(499).toDF("item_id"), "item_id").explain()
    assert capsys.readouterr().out.count("- Sort [") == 2
