import hashlib
import re
from collections import Counter

import pytest
import xxhash

from shelfmatch.llm.sharding import assign_shards, fill_slots, shard_names, write_shards
from tests.llm.corpora import get_physical_plan, sorted_tuples


def reference_lookup_table(shards, n_slots):
    """Build the Maglev lookup table from fully materialized slot preference lists."""
    preferences, shard_by_slot = {}, {}
    for shard in sorted(shards):
        digest = hashlib.sha256(shard.encode()).hexdigest()
        offset, stride = (
            int(digest[:16], 16),
            int(digest[16:32], 16) % (n_slots - 1) + 1,
        )
        preferences[shard] = [
            (offset + step * stride) % n_slots for step in range(n_slots)
        ]
    for i in range(n_slots):
        shard = sorted(shards)[i % len(shards)]
        shard_by_slot[
            [slot for slot in preferences[shard] if slot not in shard_by_slot][0]
        ] = shard
    return [shard_by_slot[slot] for slot in range(n_slots)]


def test_slots_are_balanced_and_independent_of_shard_order():
    names = shard_names(37)
    slot_counts = Counter(fill_slots(names))
    assert (
        set(slot_counts) == set(names)
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )
    assert fill_slots(names[::-1], 1009) == fill_slots(names, 1009)


def test_removing_shard_reassigns_few_other_slots():
    before = fill_slots(shard_names(50))
    after = fill_slots(shard_names(49))
    extra_reassignments = sum(
        old != new for old, new in zip(before, after) if old != shard_names(50)[-1]
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots",
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (["a", "b", "c"], 2)],
)
def test_rejects_invalid_shard_config(shards, slots):
    with pytest.raises(ValueError):
        fill_slots(shards, slots)


def test_assigns_shards_by_slot_without_shuffle_or_python_workers(spark):
    names = shard_names(5)
    lookup_table = reference_lookup_table(shard_names(5), 503)
    sharded_df = assign_shards(spark.range(2000), names, "id", 503)
    for key, slot, shard in sharded_df.collect():
        signed_hash = int.from_bytes(xxhash.xxh64_digest(str(key), 42), signed=True)
        assert (slot, shard) == (signed_hash % 503, lookup_table[slot])
    assert "BroadcastHashJoin" in get_physical_plan(sharded_df)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Exchange hash", get_physical_plan(sharded_df)
    )


def test_edge_case_rows_round_trip(odd_docs, odd_rows, tmp_path):
    sharded_df = assign_shards(odd_docs, ["007", "b"], slots=101)
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted_tuples(stored_df.select("doc_id", "text")) == sorted_tuples(odd_rows)
    assert sorted_tuples(stored_df.select("doc_id", "shard", "row")) == sorted_tuples(
        sharded_df.select("doc_id", "shard", "row")
    )
    assert stored_df.select("doc_id", "shard").distinct().count() == len(dict(odd_rows))
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=007",
        "shard=b",
    }


def test_splits_skewed_shard_from_single_partition_by_target_file_size(spark, tmp_path):
    skewed_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id", "if(id % 10 = 0, string(id), 'hot') AS source"
    )
    stored_df = write_shards(
        assign_shards(skewed_df, shard_names(4), "source", 101),
        str(tmp_path / "out"),
        500_000,
    )
    rows_per_file = [
        row["count"]
        for row in stored_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert (
        sum(rows_per_file) == 40_000
        and len(rows_per_file) > 8
        and max(rows_per_file) < 6000
    )


def test_write_is_idempotent_after_interruption_or_success(spark, tmp_path, stopped_at):
    sharded_df = assign_shards(spark.range(50), ["a", "b"], "id", 11)
    path = str(tmp_path / "out")
    with stopped_at(tmp_path / "_pending"):
        write_shards(sharded_df, path)
    assert [write_shards(sharded_df, path).count() for _ in range(2)] == [50, 50]


def test_empty_input_produces_empty_shards(no_docs, tmp_path):
    assert (
        write_shards(
            assign_shards(no_docs, ["a"], slots=3), str(tmp_path / "out")
        ).collect()
        == []
    )
