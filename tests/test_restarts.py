"""Tests for output tables under interrupted writes, reruns and duplicate event delivery."""

import pyarrow.parquet as pq
from shelfmatch.sources.store import Outputs
from shelfmatch.streaming.ratings import stream_ingest_ratings
from shelfmatch.streaming.runner import ChangeTable, Feed, latest_by
from tests import shops
from tests.support import rows_of


def test_readers_see_only_committed_writes(spark, tmp_path, stopped_at):
    table = Outputs(spark, tmp_path).table("numbers")
    table.replace(spark.range(2))
    table.append(spark.range(2, 3), "late-load")
    with stopped_at(tmp_path / "numbers/000003"):
        table.replace(spark.range(50))
    assert rows_of(table.read()) == [(0,), (1,), (2,)] and table.holds("late-load")
    table.replace(spark.range(7, 8))
    assert rows_of(table.read()) == [(7,)] and not table.holds("late-load")


def test_live_stream_deduplicates_events_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    timestamps = (shops.NOON, shops.NOON)
    input_dir.mkdir()
    first = (1, 1, 1, 5.0, *timestamps)
    second = (2, 1, 1, 4.0, *timestamps)
    invalid = (3, 1, None, 4.0, *timestamps)
    for run_index, (events, expected_ids) in enumerate(
        [([], []), ([first, invalid], [1]), ([first, second], [1, 2])]
    ):
        if events:
            pq.write_table(
                shops.table("rating_events", events), input_dir / f"{run_index}.parquet"
            )
        valid_df = stream_ingest_ratings(
            spark, str(tmp_path), str(tmp_path / "out"), Feed(str(input_dir))
        )
        assert sorted(row.event_id for row in valid_df.collect()) == expected_ids
    quarantined_df = Outputs(spark, tmp_path / "out").table("quarantined_events").read()
    assert rows_of(quarantined_df.select("event_id", "reason")) == [(3, "missing_id")]


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = ChangeTable(
        Outputs(spark, tmp_path).table("values"), latest_by("id"), fold_after=2
    )
    table.start(spark.range(6).selectExpr("id", "-1 AS value"))
    for batch_id in range(4):
        table.update(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
        assert table.holds(batch_id) and len(table.table.folders()) <= 3
    assert rows_of(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (5, -1)]
