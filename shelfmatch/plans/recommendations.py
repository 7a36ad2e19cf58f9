"""Jobs that build user profiles and recommend items for one user, a batch of requests, or all users."""

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import aggregate_by
from shelfmatch.operators import profiles, recommender, variants, vectors
from shelfmatch.operators.approximate.quantized import approximate_recommendations
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.ordering import ranked_ids
from shelfmatch.operators.popularity import popular_unrated
from shelfmatch.operators.ratings import (
    USER_ITEM_KEY,
    append_rating,
    item_summary,
    invalid_ratings,
)
from shelfmatch.operators.recommender import REQUEST_COLUMNS
from shelfmatch.operators.staging import repartition_by_size, stage, measure_total_bytes
from shelfmatch.plans.shop import (
    EXAMPLE_ITEM,
    EXAMPLE_STARS,
    EXAMPLE_USER,
    DEFAULT_TOP_K,
    NEAR_DUPLICATE_SCORE,
    RECALL,
    ShopTables,
    publish_quality_report,
)
from shelfmatch.session import run_concurrently
from shelfmatch.sources.files import Paths
from shelfmatch.sources.ratings import read_ratings
from shelfmatch.sources.replay import replay_vector_lines
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.tables import CORE_FEATURES, table_path
from shelfmatch.sources.vector_cells import load_or_build_cells
from shelfmatch.sources.vector_lines import (
    latest_vectors,
    read_vectors,
    vector_snapshot,
)


def recommend_from_files(
    spark: SparkSession,
    vectors_path: Paths,
    ratings_path: Paths,
    user_id: int,
    item_id: int | None = None,
    rating: float | None = None,
    k: int = DEFAULT_TOP_K,
    normalize: str = "center",
    combine: str = "product",
    scaled: bool = True,
    ratings_format: str = "parquet",
    ids_only: bool = False,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Return a user's top ``k`` unrated items from JSON Lines vectors and a ratings table.

    ``item_id`` and ``rating`` add one rating for this call only. ``normalize`` is 'center' or 'ratio',
    and ``combine`` is 'product' or 'sum'. If the rated items have the same features, ratings scale all
    weights of a product profile equally, so rating values only affect the ranking with 'sum'.
    Without ``scaled``, weights keep their raw magnitude and can overflow for long rating histories.
    Calls with the same ``out_dir`` share a parsed snapshot of the vectors. The first call also partitions
    a large catalog into index cells, most of which are pruned at query time.
    """
    if normalize not in ("center", "ratio"):
        raise ValueError(
            f"Vectors are normalized by 'center' or 'ratio', not {normalize!r}."
        )
    if (item_id is None) != (rating is None):
        raise ValueError("A new rating needs both item_id and rating.")
    outputs = Outputs(spark, out_dir)
    ratings = read_ratings(spark, ratings_path, ratings_format)
    if item_id is not None:
        ratings = append_rating(ratings, user_id, item_id, rating)
    catalog = read_vectors(spark, vectors_path, outputs, strict)
    if normalize == "ratio":
        zero_mean = catalog.filter(f"{V.mean()} = 0")
        outputs.set_aside(
            "zero_mean_vectors", zero_mean, strict, vector_snapshot(outputs).version()
        )
    normalized = (
        vectors.mean_ratio(catalog)
        if normalize == "ratio"
        else vectors.mean_center(catalog)
    )
    cells = load_or_build_cells(outputs, normalize, normalized) if out_dir else None
    recommendations = recommender.recommend_for_user(
        normalized, ratings, user_id, k, combine, scaled, cells
    )
    return ranked_ids(recommendations) if ids_only else recommendations


def recommend(
    spark: SparkSession,
    data_dir: str,
    user_id: int = EXAMPLE_USER,
    item_id: int = EXAMPLE_ITEM,
    rating: float = EXAMPLE_STARS,
    k: int = DEFAULT_TOP_K,
    ids_only: bool = False,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply a new rating without persisting it and return the user's top unrated items from the vector export."""
    input_paths = replay_vector_lines(
        spark, data_dir, Outputs(spark, out_dir)
    ), table_path(data_dir, "ratings")
    return recommend_from_files(
        spark,
        *input_paths,
        user_id,
        item_id,
        rating,
        k,
        ids_only=ids_only,
        strict=strict,
        out_dir=out_dir,
    )


def recommend_ratio(
    spark: SparkSession,
    data_dir: str,
    user_id: int = EXAMPLE_USER,
    k: int = DEFAULT_TOP_K,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend items from a user's stored ratings only, with each vector divided by its own mean."""
    input_paths = replay_vector_lines(
        spark, data_dir, Outputs(spark, out_dir)
    ), table_path(data_dir, "ratings")
    return recommend_from_files(
        spark,
        *input_paths,
        user_id,
        k=k,
        normalize="ratio",
        strict=strict,
        out_dir=out_dir,
    )


def user_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every user's product profile in a format that is overflow-safe for any history length."""
    shop = ShopTables(spark, data_dir)
    weights = profiles.user_profiles(
        shop.rating_rows(), shop.centered_vectors(), common=CORE_FEATURES
    )
    return Outputs(spark, out_dir).publish(
        "user_profiles", profiles.describe_products(weights)
    )


def profile_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, zeroed and overflowed features in each user's profile."""
    shop = ShopTables(spark, data_dir)
    ratings = shop.rating_rows()
    catalog = stage(shop.centered_vectors())
    matched_ratings = lookup(
        ratings.select(*USER_ITEM_KEY),
        catalog.part(catalog.df.select("item_id")),
        "item_id",
        "left_semi",
    )
    rating_counts = aggregate_by(matched_ratings, ["user_id"], n_ratings="count(*)")
    sizes = rating_counts.join(
        profiles.profile_sizes(
            profiles.profile_terms(ratings, catalog, common=CORE_FEATURES)
        ),
        "user_id",
    )
    return (
        shop.table("shoppers")
        .select("user_id")
        .join(sizes, "user_id", "left")
        .fillna(0)
    )


def recommend_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
    combine: str = "product",
) -> DataFrame:
    """Process all recommendation requests in one batch. Each new rating applies only to its own request."""
    shop = ShopTables(spark, data_dir)
    Outputs(spark, out_dir).set_aside(
        "invalid_requests", invalid_ratings(shop.table("rec_requests"))
    )
    (requests, history), catalog = shop.requests_and_history(), shop.centered_vectors()
    weights = recommender.build_request_profiles(requests, catalog, history, combine)
    return recommender.recommend(weights, catalog, history, k, REQUEST_COLUMNS).drop(
        "request_item"
    )


def recommend_sum_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Process requests with sum profiles, where ratings affect the ranking and a zero does not cancel a weight."""
    return recommend_batch(spark, data_dir, out_dir, k, combine="sum")


def recommend_ratio_batch(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend items to each requesting user from stored ratings only, with vectors divided by their means."""
    shop = ShopTables(spark, data_dir)
    catalog = vectors.mean_ratio(shop.vectors())
    history = recommender.stage_rating_history(
        shop.table("ratings"), stage(shop.table("rec_requests").select("user_id"))
    )
    return recommender.recommend(
        profiles.user_profiles(history, catalog), catalog, history, k
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, n_reasons: int = 3
) -> DataFrame:
    """Return the top contributing features for each item recommended for a request."""
    shop = ShopTables(spark, data_dir)
    (requests, history), catalog = shop.requests_and_history(), stage(
        shop.centered_vectors()
    )
    weights = stage(recommender.build_request_profiles(requests, catalog, history)).df
    recommendations = recommender.recommend(
        weights, catalog, history, k, REQUEST_COLUMNS
    )
    top_features = recommender.get_top_contributing_features(
        recommendations, weights, catalog, REQUEST_COLUMNS, n_reasons
    )
    return top_features.select(
        "request_id",
        "rank",
        "item_id",
        "score",
        "reason_rank",
        "feature",
        "contribution",
    )


def new_rating_impact(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare recommendation ranks before and after applying each request's new rating."""
    shop = ShopTables(spark, data_dir)
    (requests, history), catalog = shop.requests_and_history(), stage(
        shop.centered_vectors()
    )
    weights = recommender.build_request_profiles(
        requests, catalog, history, also_before=True
    )
    recommendations = stage(
        recommender.recommend(weights, catalog, history, k, REQUEST_COLUMNS)
    )
    baseline = recommendations.df.filter("request_id IS NULL").selectExpr(
        *USER_ITEM_KEY, "rank AS rank_before"
    )
    ranks_before = lookup(
        requests.view(requests.df.select("request_id", "user_id")),
        recommendations.part(baseline),
        "user_id",
    )
    ranks_after = recommendations.df.filter("request_id IS NOT NULL").selectExpr(
        "request_id", *USER_ITEM_KEY, "rank AS rank_after"
    )
    return ranks_before.join(ranks_after, ["request_id", *USER_ITEM_KEY], "full")


def similar_unseen_items(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each request, recommend the unrated items most similar to the item the user just rated."""
    shop = ShopTables(spark, data_dir)
    requests, history = shop.requests_and_history()
    return recommender.find_similar_unrated_items(
        requests, shop.unit_vectors(), history, k
    )


def predict_rating_from_neighbors(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Predict each request's rating from the user's ratings of the most similar items."""
    shop = ShopTables(spark, data_dir)
    requests, history = shop.requests_and_history()
    return recommender.predict_from_neighbors(requests, shop.unit_vectors(), history, k)


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Publish every user's exact top ``k`` unrated items, atomically replacing the previous results."""
    recommendations = recommender.recommend_for_all_users(
        *ShopTables(spark, data_dir).history_and_catalog(), k, CORE_FEATURES
    )
    return Outputs(spark, out_dir).publish("recommendations", recommendations)


def approx_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
    recall: float = RECALL,
) -> DataFrame:
    """Publish approximate recommendations with exact scores, without scoring every user-item pair.

    Candidates are selected from quantized item vectors, scanning enough codes per user to meet the
    ``recall`` target on a sample. Quality metrics are written to ``search_quality``.
    """
    outputs, (history, catalog) = (
        Outputs(spark, out_dir),
        ShopTables(spark, data_dir).history_and_catalog(),
    )
    weights = profiles.user_profiles(history, catalog, common=CORE_FEATURES)
    recommendations = publish_quality_report(
        approximate_recommendations(weights, catalog, history, k, recall), outputs
    )
    return outputs.publish("approx_recommendations", recommendations)


def diversify_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    min_score: float = NEAR_DUPLICATE_SCORE,
) -> DataFrame:
    """Return every user's exact top ``k`` unrated items, with at most one variant per product family."""
    shop = ShopTables(spark, data_dir)
    (history, catalog), families = run_concurrently(
        spark,
        shop.history_and_catalog,
        lambda: variants.families(shop.vectors(), min_score).drop("family_size"),
    )
    weights = profiles.user_profiles(history, catalog, common=CORE_FEATURES)
    catalog_with_families = stage(lookup(catalog, families, "item_id", skewed=False))
    return recommender.recommend_across_families(
        weights, catalog_with_families, history, k
    )


def recommendation_coverage(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count how often each item is recommended, including items that are never recommended."""
    history, catalog = ShopTables(spark, data_dir).history_and_catalog()
    recommendations = recommender.recommend_for_all_users(
        history, catalog, k, CORE_FEATURES
    )
    counts = aggregate_by(
        recommendations,
        ["item_id"],
        n_lists="count(*)",
        n_first="count_if(rank = 1)",
        best_rank="min(rank)",
    )
    return (
        catalog.df.select("item_id")
        .join(counts, "item_id", "left")
        .fillna(0, ["n_lists", "n_first"])
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the most frequently rated items to users with a missing or all-zero profile."""
    shop = ShopTables(spark, data_dir)
    history, catalog = shop.history_and_catalog()
    cold_start_users = stage(
        profiles.unserved_users(shop.table("shoppers"), history, catalog)
    )
    item_popularity = item_summary(history.df).join(catalog.df, "item_id", "left_semi")
    recommendations = lookup(
        popular_unrated(cold_start_users, item_popularity, history, k),
        cold_start_users,
        "user_id",
        skewed=False,
    )
    return recommendations.select("user_id", "reason", "rank", "item_id", "n_raters")


def audience_for_new_items(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find the users whose profiles best match each new item in the vector export."""
    shop = ShopTables(spark, data_dir)
    exported_vectors = latest_vectors(shop.parsed_export(), "line_no")
    new_items = exported_vectors.join(
        shop.table("item_vectors"), "item_id", "left_anti"
    )
    weights = profiles.user_profiles(
        shop.rating_rows(), shop.centered_vectors(), common=CORE_FEATURES
    )
    return recommender.find_top_users_per_item(
        vectors.mean_center(new_items), weights, shop.table("ratings"), k
    )


def score_user_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct user-item pair in ``rating_events`` using profiles built from stored ratings."""
    shop = ShopTables(spark, data_dir)
    event_pairs = shop.table("rating_events").select(*USER_ITEM_KEY).dropna()
    catalog = stage(shop.centered_vectors())
    pairs = stage(
        repartition_by_size(
            event_pairs, measure_total_bytes(event_pairs), *USER_ITEM_KEY
        ).distinct()
    )
    scores = recommender.score_pairs(
        pairs,
        profiles.user_profiles(shop.rating_rows(), catalog, common=CORE_FEATURES),
        catalog,
    )
    requested_pairs, scored_pairs = (
        repartition_by_size(df, 2 * pairs.nbytes, *USER_ITEM_KEY)
        for df in (pairs.df, scores)
    )
    return requested_pairs.join(scored_pairs, USER_ITEM_KEY, "left").fillna(
        0, ["overlap"]
    )
