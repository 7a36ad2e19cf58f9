"""Generate seeded synthetic ratings for testing a catalog before real ratings exist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfmatch.functions.draws import distinct_positions, uniform_integer
from shelfmatch.functions.ratings import MAX_RATING, MIN_RATING
from shelfmatch.functions.sql import extend
from shelfmatch.operators.blocks import Blocks
from shelfmatch.operators.ordering import number_rows
from shelfmatch.operators.search.lanes import schema_ddl
from shelfmatch.operators.staging import estimate_task_count
from shelfmatch.session import parallelism


def sample_ratings(
    users: DataFrame, items: DataFrame, min_items: int, max_items: int, seed: int
) -> DataFrame:
    """Generate random integer ratings for ``min_items`` to ``max_items`` distinct items per user."""
    return assign_ratings(
        sample_items_per_user(
            assign_user_quotas(users, min_items, max_items, seed), items, seed
        ),
        seed,
    )


def assign_user_quotas(
    users: DataFrame, min_items: int, max_items: int, seed: int
) -> DataFrame:
    if not 0 <= min_items <= max_items:
        raise ValueError(
            f"Quota bounds must satisfy 0 <= low <= high, not {min_items} and {max_items}."
        )
    return users.selectExpr(
        "user_id",
        f"int({uniform_integer(min_items, max_items, seed, 'quota', 'user_id')}) AS quota",
    )


def sample_items_per_user(quotas: DataFrame, items: DataFrame, seed: int) -> DataFrame:
    """Sample each user's quota without replacement from ``items``, whose ids must be unique.

    Positions are sampled from the sorted catalog, so the sampling cost depends only on the sample size.
    All rows for a user end up in the same partition.
    """
    catalog = number_rows(items.select("item_id"), ["item_id"], "position")
    max_quota, total_quota = quotas.selectExpr(
        "coalesce(max(quota), 0)", "coalesce(sum(quota), 0)"
    ).first()
    if max_quota > catalog.rows:
        raise ValueError(
            f"Cannot draw {max_quota} different items for a user from a catalog of {catalog.rows}."
        )
    positions_expr = distinct_positions("quota", catalog.rows, seed, "user_id")
    nbytes = max(total_quota, catalog.rows) * catalog.bytes_per_row
    num_tasks = estimate_task_count(quotas, nbytes) or parallelism(quotas.sparkSession)
    partitioned_quotas = quotas.filter("quota > 0").repartition(num_tasks, "user_id")
    sampled = partitioned_quotas.selectExpr(
        "user_id", f"explode({positions_expr}) AS position"
    )
    if catalog.is_small:
        return sampled.join(broadcast(catalog.df), "position").select(
            "user_id", "item_id"
        )
    schema = (
        f"{schema_ddl(quotas.select('user_id'))}, {schema_ddl(items.select('item_id'))}"
    )
    blocks = Blocks.of(sampled, ["user_id", "position"], nbytes, skewed=False)
    return blocks.gather(
        catalog.df, "position", lambda pairs: pairs.to_batches(), schema
    )


def assign_ratings(pairs: DataFrame, seed: int) -> DataFrame:
    return extend(
        pairs,
        rating=f"double({uniform_integer(MIN_RATING, MAX_RATING, seed, 'stars', 'user_id', 'item_id')})",
    )
