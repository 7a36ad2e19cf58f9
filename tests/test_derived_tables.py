"""Edge-case tests for one-hot vectors, low-dimensional embeddings, training examples and variant deduplication."""

import json
import random

import numpy as np
import pytest
from shelfmatch.operators.ratings import aggregate_history
from shelfmatch.operators.staging import stage
from shelfmatch.operators.timeline import max_over_intervals, point_in_time_examples
from shelfmatch.plans.catalog import one_hot_catalog
from tests import shops
from tests.support import (
    assert_same_rows,
    centered_vectors,
    dot,
    rows_of,
    run_reference_sql,
    create_vector_df,
)

# Product attributes as JSON. Most samples are intentionally invalid.
DETAILS_JSON_SAMPLES = [
    '{"fit": "slim", "n": 1, "on": true, "none": null, "list": ["x"], "inner": {"a": "b", "a": "c"}}',
    ' {"f\\u0069t": "Slim ", "": "", "a=1": "~", "quote\\"d": "\\u00e9\\n"} ',
    '{"fit": "a", "fit": "b", "other": "c"}',
    '{"fit": "a"} trailing',
    '{"fit": "a"},{"fit": "b"}',
    '[{"fit": "a"}]',
    "{'fit': 'a'}",
    '{"fit": "a",}',
    "{}",
    "",
]


def test_one_hot_encodes_only_strings_in_valid_json_objects_and_nonempty_categories(
    spark, tmp_path
):
    categories = ["b,,a, a,b", ","]
    products = [
        {"row_no": n}
        | shops.make_product(
            article_attributes=text, display_categories=categories[n % 2], price=9 + n
        )
        for n, text in enumerate(DETAILS_JSON_SAMPLES)
    ]
    data_dir = shops.write(tmp_path, {"products": products})
    actual = one_hot_catalog(spark, data_dir, str(tmp_path / "out")).toArrow()
    assert_same_rows(actual, run_reference_sql("one_hot_catalog", data_dir))
    attributes = {
        (item, name.split(".", 1)[1])
        for item, name, _ in rows_of(actual)
        if name.startswith("article_attr")
    }
    assert attributes == {
        (1, "fit=1"),
        (2, "fit=0"),
        (2, "=0"),
        (2, "a=1=0"),
        (2, 'quote"d=0'),
    }
    lines = [
        line
        for path in (tmp_path / "out/one_hot_vectors").glob("part-*")
        for line in path.open(encoding="utf-8")
    ]
    assert sorted(json.loads(line)["ItemID"] for line in lines) == list(
        range(1, len(DETAILS_JSON_SAMPLES) + 1)
    )


def make_random_catalog(num_features, per_item):
    rng = random.Random(num_features)
    vectors = (
        [
            (f"f{index}", rng.gauss())
            for index in rng.sample(range(num_features), per_item)
        ]
        for _ in range(200)
    )
    return {
        "item_vectors": [
            (item, shops.feature_entries(*pairs)) for item, pairs in enumerate(vectors)
        ]
    }


CATALOGS = {
    "shop": [shops.toy_rows(), shops.edge_case_rows()],
    "wide": [make_random_catalog(900, 4)],
    "narrow": [make_random_catalog(3, 3)],
}


def test_max_over_intervals_matches_brute_force(spark):
    rng = random.Random(0)
    intervals = [
        (user, *sorted(rng.choices(range(user + 1), k=2)), rng.random())
        for user in [*range(70)] * 4
    ]
    time_steps = [(user, step, user) for user in range(70) for step in range(user + 1)]
    expected = {}
    for user, first, last, value in sorted(intervals, key=lambda interval: interval[3]):
        expected |= {(user, step): value for step in range(first, last + 1)}
    actual = max_over_intervals(
        spark.createDataFrame(
            intervals, "user_id long, first long, last long, value double"
        ),
        spark.createDataFrame(time_steps, "user_id long, step long, last_step long"),
    )
    assert {
        (user, step): max_value for user, step, max_value in actual.collect()
    } == expected


def test_feature_has_no_weight_before_first_rating(spark):
    vectors_df = create_vector_df(
        spark,
        {
            0: {"a": 0.25},
            1: {"a": 2.0, "b": 5.0},
            2: {"b": -3.0, "c": 7.0},
            3: {"d": 1.0},
        },
    )
    exprs = (
        "id AS event_id",
        "1L AS user_id",
        "id AS item_id",
        "1D AS rating",
        "timestamp_seconds(id) AS received_at",
    )
    events_df = spark.range(1, 4).selectExpr(*exprs)
    history_df = aggregate_history(spark.range(1).selectExpr(*exprs))
    examples_df = point_in_time_examples(
        stage(events_df), stage(history_df), stage(vectors_df)
    )
    assert dict(examples_df.select("event_id", "score").collect()) == {
        1: 2.0,
        2: -3.0,
        3: None,
    }
