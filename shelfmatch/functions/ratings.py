"""Validation rules and event-time expressions for ratings."""

MIN_RATING = 1
MAX_RATING = 5

# NaN sorts above every number in Spark, so the range check rejects it.
HAS_VALID_RATING = f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}"
HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_VALID = f"{HAS_IDS} AND {HAS_VALID_RATING}"
INVALID_REASON = f"CASE WHEN NOT ({HAS_IDS}) THEN 'missing_id' WHEN {HAS_VALID_RATING} THEN NULL ELSE 'bad_rating' END"

MICROS_PER_DAY = 86_400_000_000

# Fall back to ingestion time when the device sends no timestamp.
EVENT_TIME = "coalesce(rated_at, received_at)"

# Derived from epoch seconds so the date is independent of the session time zone.
EVENT_DAY = f"date_from_unix_date(int(floor(unix_seconds({EVENT_TIME}) / 86400)))"
IS_LATE = f"coalesce(unix_micros(received_at) - unix_micros(rated_at) > {MICROS_PER_DAY}, false)"


def clamp_rating(value: str) -> str:
    """Clamp a predicted rating to the valid rating range."""
    return f"least(greatest({value}, {MIN_RATING}D), {MAX_RATING}D)"
