"""Streaming jobs for rating ingestion, user profiles, recommendations and daily trending items.

An event may arrive or be redelivered arbitrarily late and must still be counted exactly once. There is
therefore no watermark, and the state store retains every event ID it has seen.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions import ratings as R
from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators import profiles
from shelfmatch.operators.joins import is_small_fact_table
from shelfmatch.operators.ordering import top_k
from shelfmatch.operators.ratings import (
    USER_ITEM_KEY,
    deduplicate_events,
    rating_rows,
    valid_events,
    sound_ratings,
    invalid_ratings,
)
from shelfmatch.operators.staging import Rows, Staged, stage
from shelfmatch.plans.shop import DEFAULT_TOP_K, ShopTables
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.tables import CORE_FEATURES, RATINGS_SCHEMA
from shelfmatch.streaming.runner import (
    ChangeTable,
    Feed,
    StreamingJob,
    append_idempotent,
    batch_load_id,
    latest_by,
    ensure_initialized,
)
from shelfmatch.streaming.serving import ServingIndex


def ingest_ratings(events: DataFrame, job: StreamingJob) -> DataFrame:
    """Deduplicate events, appending valid ones to ``clean_ratings`` and the rest to ``quarantined_events``."""
    clean_table = ensure_initialized(
        job.outputs.table("clean_ratings"),
        f"event_id bigint, {RATINGS_SCHEMA}, rated_day date, late boolean",
    )
    quarantine_table = job.outputs.table("quarantined_events")

    def process_batch(batch: Staged, batch_id: int) -> None:
        time_exprs = f"{R.EVENT_DAY} AS rated_day", f"{R.IS_LATE} AS late"
        append_idempotent(quarantine_table, invalid_ratings(batch.df), batch_id)
        append_idempotent(
            clean_table,
            sound_ratings(batch.df).selectExpr(
                "event_id", *USER_ITEM_KEY, "rating", *time_exprs
            ),
            batch_id,
        )

    job.run("ingest", deduplicate_events(events), process_batch)
    return clean_table.read()


def maintain_profiles(
    events: DataFrame, ratings: DataFrame, vectors: Rows, job: StreamingJob
) -> DataFrame:
    """Initialize ``live_profiles`` from stored ratings and update it incrementally with each batch.

    The table stores additive terms, so each batch processes only its own ratings. Weights are scaled on read.
    """
    vectors, terms_table = stage(vectors), _terms_table(job.outputs)
    if not terms_table.table.exists():
        terms_table.start(
            profiles.profile_terms(rating_rows(ratings), vectors, common=CORE_FEATURES)
        )

    def process_batch(batch: Staged, batch_id: int) -> None:
        common = () if is_small_fact_table(batch) else CORE_FEATURES
        terms_table.update(
            profiles.profile_terms(
                batch.view(rating_rows(batch.df)), vectors, common=common
            ),
            batch_id,
        )

    job.run("profiles", valid_events(events), process_batch)
    return live_profiles(job.outputs)


def live_profiles(outputs: Outputs) -> DataFrame:
    """Return the profiles as of the last committed batch. Safe to call while the stream is running."""
    return profiles.with_weights(_terms_table(outputs).read()).select(
        "user_id", "feature", "n_factors", "weight"
    )


def _terms_table(outputs: Outputs) -> ChangeTable:
    def merge(terms_df: DataFrame) -> DataFrame:
        # Partition by user only, so that summing and scaling the terms share one shuffle.
        return profiles.merge_terms(
            terms_df.drop("batch").repartition(*profiles.USER_KEY)
        )

    return ChangeTable(outputs.table("live_profiles"), merge)


def serve_recommendations(
    requests: DataFrame,
    ratings: DataFrame,
    vectors: Rows,
    job: StreamingJob,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Store each request's rating and upsert recommendations for the users in each batch.

    Batches are served from a ``ServingIndex`` to avoid rereading the ratings or scanning the catalog. Restarting
    with different vectors rebuilds the index from the stored ratings and all previously processed requests.
    """
    vectors, outputs, index = stage(vectors), job.outputs, None
    request_ratings_table = outputs.table(
        "request_ratings", schema=f"{RATINGS_SCHEMA}, batch bigint"
    )
    recs_table, quarantine_table = _lists_table(outputs), outputs.table(
        "quarantined_requests"
    )
    ensure_initialized(
        recs_table.table,
        "user_id bigint, items array<struct<rank int, item_id bigint, score double>>, batch bigint",
    )

    def read_ratings_before(batch_id: int) -> DataFrame:
        processed_df = (
            request_ratings_table.read()
            .filter(f"batch IS DISTINCT FROM {batch_id}")
            .drop("batch")
        )
        return processed_df.unionByName(ratings.select(*USER_ITEM_KEY, "rating"))

    def process_batch(batch: Staged, batch_id: int) -> None:
        nonlocal index
        if recs_table.holds(batch_id):
            return
        valid_batch = batch.view(
            sound_ratings(batch.df).select(*USER_ITEM_KEY, "rating")
        )
        append_idempotent(quarantine_table, invalid_ratings(batch.df), batch_id)
        append_idempotent(
            request_ratings_table,
            extend(valid_batch.df, batch=f"{batch_id}L"),
            batch_id,
        )
        index = index or ServingIndex(
            outputs, vectors, lambda: read_ratings_before(batch_id)
        )
        index.add(valid_batch, batch_id)
        ranked_df = index.recommend(valid_batch, k)
        user_recs_df = aggregate_by(
            ranked_df,
            profiles.USER_KEY,
            items="sort_array(collect_list(struct(rank, item_id, score)))",
        )
        # Users with no remaining recommendations still need a row to overwrite their previous list.
        recs_table.update(
            valid_batch.df.select("user_id")
            .distinct()
            .join(user_recs_df, "user_id", "left"),
            batch_id,
        )

    job.run("recommendations", requests, process_batch)
    return live_recommendations(outputs)


def live_recommendations(outputs: Outputs) -> DataFrame:
    """Return the recommendations as of the last committed batch. Safe to call while the stream is running."""
    return _lists_table(outputs).read().selectExpr("user_id", "inline(items)")


def _lists_table(outputs: Outputs) -> ChangeTable:
    return ChangeTable(outputs.table("live_recommendations"), latest_by("user_id"))


def track_trending(
    events: DataFrame, job: StreamingJob, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Maintain each day's top ``k`` items by rating count in ``trending_items``; late events update past days.

    Spark keeps the running totals in state and emits those updated by each batch. Counts only increase, so
    the new top ``k`` can be computed from the previous top ``k`` and the updated totals.
    """
    schema = (
        "rated_day date, rank int, item_id bigint, n_ratings bigint, mean_rating double"
    )
    trending_table = ensure_initialized(job.outputs.table("trending_items"), schema)
    keys = ["rated_day", "item_id"]

    def process_batch(updated_totals: Staged, batch_id: int) -> None:
        candidates_df = (
            trending_table.read().drop("rank").unionByName(updated_totals.df)
        )
        totals_df = aggregate_by(
            candidates_df,
            keys,
            n_ratings="max(n_ratings)",
            mean_rating="max_by(mean_rating, n_ratings)",
        )
        top_items_df = top_k(totals_df, ["rated_day"], "n_ratings DESC, item_id", k)
        trending_table.replace(
            top_items_df.select(
                "rated_day", "rank", "item_id", "n_ratings", "mean_rating"
            ),
            batch_load_id(batch_id),
        )

    dated_events_df = extend(valid_events(events), rated_day=R.EVENT_DAY)
    running_totals_df = aggregate_by(
        dated_events_df, keys, n_ratings="count(*)", mean_rating="avg(rating)"
    )
    job.run("trending", running_totals_df, process_batch, mode="update")
    return trending_table.read()


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Stream rating events into the clean ratings table with exactly-once semantics."""
    job = StreamingJob(spark, out_dir, feed)
    return ingest_ratings(job.read(data_dir, "rating_events"), job)


def stream_user_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Update users' product profiles from the rating event stream."""
    shop = ShopTables(spark, data_dir)
    job = StreamingJob(spark, out_dir, feed)
    events = job.read(data_dir, "rating_events")
    return maintain_profiles(
        events, shop.table("ratings"), shop.centered_vectors(), job
    )


def stream_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Process the request stream, keeping each requesting user's recommendations up to date."""
    shop = ShopTables(spark, data_dir)
    job = StreamingJob(spark, out_dir, feed)
    requests = job.read(data_dir, "rec_requests")
    return serve_recommendations(
        requests, shop.table("ratings"), shop.centered_vectors(), job
    )


def stream_trending_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Compute daily trending items from the rating event stream, as a fallback for users without a profile."""
    job = StreamingJob(spark, out_dir, feed)
    return track_trending(job.read(data_dir, "rating_events"), job)
