"""Stored ratings and rating events: cleaning, histories, audits and merges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfmatch.functions import ratings as R
from shelfmatch.functions.sql import extend, aggregate_by, text
from shelfmatch.operators.joins import frequent_keys, filter_by_keys, lookup
from shelfmatch.operators.staging import (
    repartition_by_size,
    stage,
    estimate_task_count,
    measure_total_bytes,
)

USER_ITEM_KEY = ["user_id", "item_id"]

AUDIT_STATUSES = (
    "missing_id",
    "bad_rating",
    "unknown_user",
    "unknown_item",
    "unusable_vector",
    "repeated_pair",
    "ok",
)

_LATEST = "max(struct(given_at, event_id, rating))"


def sound_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows that have both ids and a rating in the valid range. Also applies to events and requests."""
    return ratings.filter(R.IS_VALID)


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    return extend(ratings, reason=R.INVALID_REASON).filter("reason IS NOT NULL")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Redelivered events are identical in all other columns."""
    return events.dropDuplicates(["event_id"])


def valid_events(events: DataFrame) -> DataFrame:
    return deduplicate_events(sound_ratings(events))


def unseen_events(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the valid, deduplicated events whose ``event_id`` is not in the history.

    The history scan reads only row groups within the incoming id range and outputs only the incoming ids.
    """
    incoming = stage(
        valid_events(events),
        low="coalesce(min(event_id), 0)",
        high="coalesce(max(event_id), 0)",
    )
    ids_in_range = history.select("event_id").filter(
        "event_id BETWEEN {low} AND {high}".format(**incoming.figures)
    )
    seen_ids = filter_by_keys(ids_in_range, incoming, "event_id", skewed=False)
    return lookup(
        incoming.df, incoming.part(seen_ids), "event_id", "left_anti", skewed=False
    )


def append_rating(
    ratings: DataFrame, user_id: int, item_id: int, rating: float
) -> DataFrame:
    """Append one rating without persisting it. Any earlier rating of the same item is kept."""
    if not R.MIN_RATING <= rating <= R.MAX_RATING:
        raise ValueError(
            f"A rating lies between {R.MIN_RATING} and {R.MAX_RATING}, which {rating} does not."
        )
    values = [
        f"{int(user_id)}L AS user_id",
        f"{int(item_id)}L AS item_id",
        f"{float(rating)}D AS rating",
    ]
    return ratings.select(*USER_ITEM_KEY, "rating").unionByName(
        ratings.sparkSession.range(0, 1, 1, 1).selectExpr(*values)
    )


def rating_rows(ratings: DataFrame) -> DataFrame:
    """Return valid ratings with the additive measures used by profiles. Needs no shuffle; pairs may repeat."""
    with_measures = extend(
        sound_ratings(ratings),
        n_ratings="1L",
        rating_sum="rating",
        log_rating_sum="ln(rating)",
    )
    return with_measures.drop("rating")


def repartition_by_user_item(ratings: DataFrame) -> DataFrame:
    """Repartition a full ratings table by user and item to bound the number of pairs each task aggregates."""
    return repartition_by_size(ratings, measure_total_bytes(ratings), *USER_ITEM_KEY)


def aggregate_history(ratings: DataFrame) -> DataFrame:
    """Aggregate the measures from ``rating_rows`` into one row per user and item."""
    return aggregate_by(
        rating_rows(ratings),
        USER_ITEM_KEY,
        n_ratings="count(*)",
        rating_sum="sum(rating_sum)",
        log_rating_sum="sum(log_rating_sum)",
    )


def item_summary(history: DataFrame) -> DataFrame:
    """Return the rating count, rater count and mean rating for each rated item."""
    return aggregate_by(
        history,
        ["item_id"],
        n_ratings="sum(n_ratings)",
        n_raters="count(*)",
        mean_rating="sum(rating_sum) / sum(n_ratings)",
    )


def user_totals(ratings: DataFrame, like: DataFrame) -> DataFrame:
    """Compute the rating count, distinct item count and rating sum, grouped by user and any extra columns.

    Size and skew are estimated from ``like``, a cheaper table with the same users. Each user's items go to one
    task, or one salt bucket per task for hot users, so the ratings are shuffled only once.
    """
    keys = ratings.drop("item_id", "rating").columns
    nbytes = measure_total_bytes(like)
    hot_keys = frequent_keys(like, ["user_id"], estimate_task_count(like, nbytes))
    with_salt_counts = extend(ratings, _key="xxhash64(user_id)").join(
        broadcast(hot_keys), "_key", "left"
    )
    salted = repartition_by_size(
        extend(with_salt_counts, _slice="pmod(xxhash64(item_id), coalesce(_n, 1))"),
        nbytes,
        *keys,
        "_slice",
    )
    pairs = aggregate_by(
        salted, [*keys, "_slice", "item_id"], n="count(*)", stars="sum(rating)"
    )
    return aggregate_by(
        pairs, keys, n_ratings="sum(n)", n_items="count(*)", rating_sum="sum(stars)"
    )


def with_already_rated(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Add an ``already_rated`` flag to user-item pairs."""
    flagged = lookup(
        pairs,
        history.selectExpr(*USER_ITEM_KEY, "true AS already_rated"),
        USER_ITEM_KEY,
        "left",
    )
    return flagged.selectExpr(
        *pairs.columns, "coalesce(already_rated, false) AS already_rated"
    )


def audit(
    ratings: DataFrame, users: DataFrame, validated_vectors: DataFrame
) -> DataFrame:
    """Count rows, users and items for each of ``AUDIT_STATUSES``. Each row gets the first status that applies."""
    rows = extend(ratings, defect=R.INVALID_REASON).select(*USER_ITEM_KEY, "defect")
    rows = lookup(
        rows, users.selectExpr("user_id", "true AS is_user"), "user_id", "left"
    )
    pairs = stage(
        aggregate_by(
            repartition_by_size(rows, measure_total_bytes(ratings), *USER_ITEM_KEY),
            [*USER_ITEM_KEY, "defect", "is_user"],
            n="count(*)",
        )
    )
    pairs = lookup(
        pairs,
        validated_vectors.selectExpr("item_id", "reason IS NULL AS is_usable"),
        "item_id",
        "left",
    )
    status_expr = """CASE WHEN defect IS NOT NULL THEN defect
                      WHEN is_user IS NULL THEN 'unknown_user'
                      WHEN is_usable IS NULL THEN 'unknown_item'
                      WHEN NOT is_usable THEN 'unusable_vector'
                      WHEN n > 1 THEN 'repeated_pair'
                      ELSE 'ok' END AS verdict"""
    all_statuses = ratings.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(text, AUDIT_STATUSES))})) AS verdict, 0L AS n"
    )
    return aggregate_by(
        pairs.selectExpr(status_expr, *USER_ITEM_KEY, "n").unionByName(
            all_statuses, allowMissingColumns=True
        ),
        ["verdict"],
        n_rows="sum(n)",
        n_users="count(DISTINCT user_id)",
        n_items="count(DISTINCT item_id)",
    )


def init_rating_versions(history: DataFrame) -> DataFrame:
    """Initialize the versions table with one row per user and item from stored ratings, which have no timestamp."""
    return history.selectExpr(
        *USER_ITEM_KEY,
        "rating_sum / n_ratings AS rating",
        "bigint(NULL) AS event_id",
        "timestamp(NULL) AS given_at",
        "'kept' AS action",
    )


def newer_ratings(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows to append to ``versions``: each pair's latest event, if newer than all its existing versions.

    The table stores each rating's event time, so merges are idempotent and order-independent.
    Only pairs that appear in the events are shuffled.
    """
    timestamped = extend(sound_ratings(events), given_at=R.EVENT_TIME)
    incoming = stage(aggregate_by(timestamped, USER_ITEM_KEY, latest=_LATEST))
    matched_versions = lookup(
        versions,
        incoming.view(incoming.df.select(USER_ITEM_KEY)),
        USER_ITEM_KEY,
        "left_semi",
        skewed=False,
    )
    existing = aggregate_by(
        matched_versions,
        USER_ITEM_KEY,
        held=_LATEST,
        was_stored="bool_or(action <> 'inserted')",
    )
    upserts = incoming.df.join(existing, USER_ITEM_KEY, "left").filter(
        "held IS NULL OR latest > held"
    )
    action_expr = "if(was_stored, 'updated', 'inserted') AS action"
    return upserts.selectExpr(
        *USER_ITEM_KEY,
        "latest.rating",
        "latest.event_id",
        "latest.given_at",
        action_expr,
    )


def latest_ratings(versions: DataFrame) -> DataFrame:
    """Return the latest rating for each user-item pair. Stored ratings with no event pass through unchanged."""
    upserted = stage(
        aggregate_by(
            versions.filter("event_id IS NOT NULL"),
            USER_ITEM_KEY,
            latest=_LATEST,
            action="max(action)",
        )
    )
    upserted_keys = upserted.view(upserted.df.select(USER_ITEM_KEY))
    unchanged = lookup(
        versions.filter("event_id IS NULL"),
        upserted_keys,
        USER_ITEM_KEY,
        "left_anti",
        skewed=False,
    )
    return unchanged.unionByName(
        upserted.df.select(*USER_ITEM_KEY, "latest.*", "action")
    )
