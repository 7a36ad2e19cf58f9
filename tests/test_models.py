"""Tests that validate trained models against direct solutions and held-out data."""

import math
from statistics import fmean

import numpy as np
import pytest

from shelfmatch.models import clustering, feature_weights
from shelfmatch.operators.staging import stage
from shelfmatch.operators.vectors import unit_vectors
from shelfmatch.sources.store import Outputs
from tests.support import (
    centered_vectors,
    cosine,
    dot,
    rows_of,
    run_reference_sql,
    create_vector_df,
)


@pytest.fixture(scope="module")
def ratings(toy_dir):
    return rows_of(run_reference_sql("sound_ratings", toy_dir))


def read_report(spark, out_dir, name):
    return Outputs(spark, out_dir).table(name).read().first()


def rmse(errors):
    return math.sqrt(fmean(error**2 for error in errors))


@pytest.mark.parametrize(
    ("fits", "steps"), [([0.1, 0.2, 0.3, 0.301], 3), ([0.1, 0.2, 0.15], 1)]
)
def test_weight_fitting_stops_below_tolerance_and_reverts_worse_step(
    spark, monkeypatch, fits, steps
):
    fit_scores = iter(fits)
    updates_df = spark.createDataFrame([("a", math.log(2))], ["feature", "move"])
    monkeypatch.setattr(feature_weights, "_with_cosines", lambda pairs, weights: pairs)
    monkeypatch.setattr(
        feature_weights, "_moves", lambda pairs: (updates_df, next(fit_scores))
    )
    fitted_df = feature_weights.fit_feature_weights(
        None, create_vector_df(spark, {1: {"a": 1, "b": 2}}), tolerance=0.01
    )
    weights = dict(rows_of(fitted_df.select("feature", "weight")))
    assert weights["a"] / weights["b"] == pytest.approx(2**steps, rel=1e-4)


@pytest.mark.parametrize(("k", "expected"), [(3, 3), (6, 4)])
def test_clusters_are_nonempty_when_sample_contains_only_duplicates(
    spark, monkeypatch, k, expected
):
    monkeypatch.setattr(clustering, "SAMPLE_ROWS_PER_CLUSTER", 3)
    outliers = {
        -1: {"a": 5, "b": 1},
        -2: {"x": 1, "y": 2},
        -3: {"a": 1, "b": 9, "c": 2},
    }
    vectors_df = create_vector_df(
        spark, dict.fromkeys(range(2000), {"a": 1, "b": 2}) | outliers
    )
    members_df = clustering.cluster(stage(unit_vectors(vectors_df)), k).members
    assert members_df.select("cluster_id").distinct().count() == expected
