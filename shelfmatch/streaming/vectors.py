"""Streaming jobs over JSON lines that maintain each item's latest vector and alert on similar items."""

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.search import Criteria, find_matches
from shelfmatch.operators.similarity import SCORE_DECIMALS, as_targets, lookup_vectors
from shelfmatch.operators.staging import Staged, stage
from shelfmatch.operators.vectors import to_stored_format, unit_vectors
from shelfmatch.plans.shop import ShopTables
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.vector_lines import invalid_lines, parse_lines, valid_lines
from shelfmatch.streaming.runner import (
    ChangeTable,
    Feed,
    StreamingJob,
    append_idempotent,
    await_all,
    latest_by,
    ensure_initialized,
)

ALERT_SCORE = 0.95


def maintain_vectors(lines_df: DataFrame, job: StreamingJob) -> DataFrame:
    """Upsert each item's valid line with the highest ``line_no`` into ``live_vectors``, regardless of arrival order.

    Spark's keyed state holds the latest line per item and emits only the items updated in a micro-batch,
    so no lookup against the table is needed.
    """
    schema = """item_id bigint, line_no bigint, n_versions bigint,
        features array<struct<feature string, feature_value double>>,
        mean_value double, centered_norm double, batch bigint"""
    vector_table = _vector_table(job.outputs)
    quarantine_table = job.outputs.table("quarantined_lines")
    ensure_initialized(vector_table.table, schema)

    def upsert(updates: Staged, batch_id: int) -> None:
        centered_df = extend(
            extend(updates.df, vals="features.feature_value"), centered=V.centered()
        )
        stats_df = extend(
            centered_df, mean_value=V.mean(), centered_norm=V.norm("centered")
        )
        vector_table.update(stats_df.drop("vals", "centered"), batch_id)

    def quarantine(batch: Staged, batch_id: int) -> None:
        append_idempotent(quarantine_table, batch.df, batch_id)

    latest_df = aggregate_by(
        to_stored_format(valid_lines(parse_lines(lines_df))),
        ["item_id"],
        line_no="max(line_no)",
        n_versions="count(*)",
        features="max_by(features, line_no)",
    )
    await_all(
        job.start("vectors", latest_df, upsert, mode="update"),
        job.start("invalid_lines", invalid_lines(parse_lines(lines_df)), quarantine),
    )
    return live_vectors(job.outputs)


def live_vectors(outputs: Outputs) -> DataFrame:
    """Return the vectors as of the last committed micro-batch. Safe to call while the stream is running."""
    return _vector_table(outputs).read()


def _vector_table(outputs: Outputs) -> ChangeTable:
    return ChangeTable(outputs.table("live_vectors"), latest_by("item_id"))


def alert_on_similar(
    lines_df: DataFrame,
    watchlist_df: DataFrame,
    job: StreamingJob,
    min_score: float = ALERT_SCORE,
) -> DataFrame:
    """Append to ``alerts`` every valid line scoring at least ``min_score`` against a different item in ``watchlist_df``."""
    queries = stage(unit_vectors(watchlist_df).withColumnRenamed("item_id", "query_id"))
    alerts_table = ensure_initialized(
        job.outputs.table("alerts"),
        "line_no bigint, query_id bigint, item_id bigint, score double",
    )

    def write_alerts(batch: Staged, batch_id: int) -> None:
        valid_df = valid_lines(batch.df)
        targets_df = as_targets(unit_vectors(valid_df), "line_no")
        matches_df = find_matches(
            queries,
            targets_df,
            ["query_id"],
            Criteria(SCORE_DECIMALS, min_score=min_score),
        )
        id_mapping = batch.view(
            valid_df.selectExpr("line_no AS target_id", "line_no", "item_id")
        )
        alerts_df = lookup(matches_df, id_mapping, "target_id", skewed=False).filter(
            "item_id <> query_id"
        )
        append_idempotent(
            alerts_table,
            alerts_df.select("line_no", "query_id", "item_id", "score"),
            batch_id,
        )

    job.run("alerts", parse_lines(lines_df), write_alerts)
    return alerts_table.read()


def stream_vector_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Stream the exported lines into a table of current vectors with their means and norms."""
    job = StreamingJob(spark, out_dir, feed)
    return maintain_vectors(job.read(data_dir, "vector_lines"), job)


def stream_similar_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Stream the exported lines and emit an alert for each one that is similar to a requested item."""
    shop = ShopTables(spark, data_dir)
    job = StreamingJob(spark, out_dir, feed)
    watchlist_df = lookup_vectors(shop.table("similar_requests"), shop.vectors())
    return alert_on_similar(job.read(data_dir, "vector_lines"), watchlist_df, job)
