"""Tests for job outputs: quarantined rows, downstream exports and working directories."""

import pytest

from shelfmatch.cli import discover_jobs
from shelfmatch.operators import joins, profiles, recommender, staging
from shelfmatch.plans.shop import ShopTables
from shelfmatch.sources import files
from shelfmatch.sources.store import Outputs
from shelfmatch.streaming import runner
from tests.support import rows_of

INVALID_RATING_PREDICATE = "NOT coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5, false)"


def test_export_survives_interrupted_write_and_rejects_unmanaged_directory(
    spark, tmp_path, stopped_at
):
    outputs = Outputs(spark, tmp_path)
    outputs.export("numbers").replace(spark.range(2))
    with stopped_at(tmp_path / "_pending"):
        outputs.export("numbers").replace(spark.range(50))
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 2
    (tmp_path / "foreign").mkdir()
    with pytest.raises(FileExistsError):
        outputs.export("foreign").replace(spark.range(2))


def test_writer_lists_table_files_only_once(spark, tmp_path, monkeypatch):
    table = Outputs(spark, tmp_path).table("numbers")
    table.replace(spark.range(1))
    monkeypatch.delattr(files, "glob")
    runner.append_idempotent(table, spark.range(1, 2), 0)
    runner.append_idempotent(table, spark.range(1, 2), 0)
    assert rows_of(table.read()) == [(0,), (1,)]


def test_hash_partitioned_table_prunes_partitions_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BUCKET_BYTES", 5000)
    table = runner.HashPartitionedTable(
        Outputs(spark, tmp_path), "numbers", "id", lambda: spark.range(1000)
    )
    matched_df = table.rows_of(staging.stage(spark.range(7, 8)))
    assert (
        matched_df.collect() == [(7,)]
        and len(list(tmp_path.glob("numbers/*/bucket=*"))) == 8
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1


@pytest.fixture
def staged_tables(monkeypatch):
    """Record every table staged during a test."""
    tables, with_size = [], staging._with_size

    def with_size_spy(*args):
        tables.append(with_size(*args))
        return tables[-1]

    monkeypatch.setattr(staging, "_with_size", with_size_spy)
    return tables


def test_pair_scoring_does_not_stage_exploded_pairs(
    spark, toy_dir, as_if_huge, staged_tables
):
    shop = ShopTables(spark, toy_dir)
    weights_df = profiles.user_profiles(shop.rating_rows(), shop.centered_vectors())
    pairs_df = shop.table("rating_events").select("user_id", "item_id").distinct()
    assert recommender.score_pairs(
        pairs_df, weights_df, shop.centered_vectors()
    ).count()
    assert not any(
        {"item_id", "feature"} <= set(table.df.columns) for table in staged_tables
    )


def test_salted_lookup_does_not_stage_fact_table(spark, as_if_huge, staged_tables):
    facts_df = spark.range(5000).selectExpr("id AS fact", "id % 2 AS id")
    assert joins.lookup(facts_df, spark.range(2), "id").count() == 5000
    assert max(table.rows for table in staged_tables) == 2
