"""Tests that the core distributed operators match simple single-task reference implementations."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from shelfmatch.functions.sql import extend
from shelfmatch.operators.components import connected_components
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.ordering import number_rows, top_k, with_preceding_sum
from shelfmatch.operators.staging import scratch_space, stage, stage_as_files
from shelfmatch.session import ensure_shared_folder
from tests.support import cosine, rows_of


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one hot key and some keys are null."""
    return spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 101, 3)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_huge, skewed, how):
    lookup_df = spark.range(120).selectExpr("id % 60 AS key", "id AS detail")
    assert rows_of(lookup(skewed, lookup_df, "key", how)) == rows_of(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_key_with_identical_rows(
    spark, as_if_huge, settings, skewed
):
    settings({"spark.sql.shuffle.partitions": 16})
    joined_df = lookup(skewed.drop("id"), spark.range(101).toDF("key"), "key")
    partition_counts_df = (
        extend(joined_df, task="spark_partition_id()").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 1400


def test_staged_size_reflects_uncompressed_data(spark):
    assert (
        stage(
            spark.range(100).selectExpr(
                "array(struct(array(repeat('x', 10000)))) AS nested"
            )
        ).nbytes
        > 1_000_000
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, as_if_huge, skewed):
    numbered_df = number_rows(skewed, ["key", "-id"], "n", first=5).df
    assert rows_of(numbered_df) == rows_of(
        extend(skewed, n="4L + row_number() OVER (ORDER BY key, id DESC)")
    )


def test_running_totals_carry_across_range_partitions(spark, as_if_huge, skewed):
    df = extend(skewed.dropna(), amount="id % 3")
    expected = extend(
        df, before="sum(amount) OVER (PARTITION BY key ORDER BY id) - amount"
    )
    assert rows_of(
        with_preceding_sum(df, ["key"], "id", "amount", "before").select(
            *expected.columns
        )
    ) == rows_of(expected)


def test_connected_components_contracts_long_chains(spark):
    nodes = random.Random(2).sample(range(10**12), 900)
    edges = [
        pair
        for index, pair in enumerate(zip(nodes, nodes[1:]))
        if index not in (1, 500, 503)
    ]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", zip(*edges))))
    ).repartition(4)
    labels = rows_of(connected_components(edges_df, edges_per_task=150))
    assert find_connected_components(nodes, labels) == find_connected_components(
        nodes, edges
    )
    assert len({dict(labels).get(node, node) for node in nodes}) == 4


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_space_removes_only_its_own_tables(spark):
    def create_staged_file():
        return Path(
            stage_as_files(spark.range(3, numPartitions=1))
            .df.inputFiles()[0]
            .removeprefix("file:")
        )

    with scratch_space(spark):
        file_before = create_staged_file()
        with pytest.raises(OSError, match="simulated"), scratch_space(spark):
            inner_file = create_staged_file()
            raise OSError("simulated failure")
        file_after = create_staged_file()
        assert file_before.exists() and file_after.exists() and not inner_file.exists()
    assert (
        create_staged_file().exists()
        and not file_before.exists()
        and not file_after.exists()
    )


def test_top_k_merges_group_slices_for_large_k(spark):
    df = spark.range(9000).selectExpr("id % 2 AS key", "id")
    assert rows_of(top_k(df, ["key"], "id", 1500)) == rows_of(
        df.filter("id < 3000").selectExpr("*", "id DIV 2 + 1")
    )
