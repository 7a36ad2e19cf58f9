"""Tests that repeated requests and small incremental loads are cheap and match a full recomputation."""

import json

import pyarrow.parquet as pq
import pytest

from shelfmatch.operators.ratings import rating_rows, unseen_events
from shelfmatch.operators.vectors import upsert_vectors
from shelfmatch.plans.recommendations import recommend
from shelfmatch.plans.similarity import similar_items
from shelfmatch.sources import vector_lines
from shelfmatch.sources.store import InvalidInputError
from shelfmatch.streaming.ratings import stream_recommendations
from tests import shops
from tests.support import rows_of

TIMESTAMPS = shops.NOON, shops.NOON


def sum_plan_metric(df, metric, node_prefix):
    """Execute a query and sum a metric over the physical plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_deduplication_scans_only_stored_events_near_batch_id_range(spark, tmp_path):
    def make_events(*range_args):
        return spark.range(*range_args).selectExpr(
            "id AS event_id", "id % 50 AS user_id", "id AS item_id", "3D AS rating"
        )

    make_events(0, 200_000, 1, 20).write.parquet(str(tmp_path / "history"))
    batch_df = make_events(197_000, 200_002)
    unseen_df = unseen_events(
        batch_df.union(batch_df), spark.read.parquet(str(tmp_path / "history"))
    )
    assert sum_plan_metric(unseen_df, "numOutputRows", "Scan parquet") in range(
        3000, 10_001
    )
    assert rows_of(unseen_df) == rows_of(make_events(200_000, 200_002))


def test_small_upsert_shuffles_only_affected_vectors(spark, settings):
    def make_catalog(range_args, value_expr):
        return spark.range(*range_args).selectExpr(
            "id AS item_id", "array('price') AS names", f"array({value_expr}) AS vals"
        )

    current_df = make_catalog((5000,), "1D")
    updates_df = make_catalog((4998, 5001), "double(id % 2)")
    merged_df = upsert_vectors(current_df, updates_df)
    assert sum_plan_metric(merged_df, "shuffleRecordsWritten", "Exchange") == 5
    assert [row[1] for row in sorted(rows_of(merged_df))] == [
        *["kept"] * 4998,
        "updated",
        "unchanged",
        "inserted",
    ]
    settings({"spark.shelfmatch.maxBroadcastBytes": -1})
    assert rows_of(upsert_vectors(current_df, updates_df)) == rows_of(merged_df)


def test_requests_on_unchanged_export_skip_parsing_and_catalog_shuffle(
    spark, tmp_path, monkeypatch
):
    toy_data = shops.toy_rows()
    out_dir = str(tmp_path / "out")
    data_dir = shops.write(
        tmp_path / "shop", toy_data, {"vector_lines": [(999, "cut off")]}
    )
    initial_rows = rows_of(similar_items(spark, data_dir, 7, out_dir=out_dir))
    with monkeypatch.context() as patched:
        patched.delattr(vector_lines, "parse_lines")
        result_dfs = similar_items(spark, data_dir, 7, out_dir=out_dir), recommend(
            spark, data_dir, out_dir=out_dir
        )
    for result_df in result_dfs:
        plan = (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Subquery")[0]
            .splitlines()
        )
        assert all(
            "WindowGroupLimit" in plan[n + 1]
            for n, line in enumerate(plan)
            if "Exchange hash" in line
        )
    assert rows_of(result_dfs[0]) == initial_rows and result_dfs[1].count() == 10
    with pytest.raises(InvalidInputError):
        similar_items(spark, data_dir, 7, strict=True, out_dir=out_dir)

    duplicate_item = json.loads(toy_data["vector_lines"][6][1]) | {"ItemID": 1000}
    shops.write(
        tmp_path / "shop",
        toy_data,
        {"vector_lines": [(999, json.dumps(duplicate_item))]},
    )
    assert (7, 1, 1000, 1.0) in rows_of(
        similar_items(spark, data_dir, 7, out_dir=out_dir)
    )
