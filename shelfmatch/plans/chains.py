"""End-to-end pipelines from catalog CSV files to similar items or recommendations.

Each stage reads the previous stage's output and tags its own with a fingerprint of its inputs
and settings. A restart skips stages whose output is complete and up to date.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.sql import extend
from shelfmatch.operators import sampling, vectors
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.recommender import recommend_for_user
from shelfmatch.operators.similarity import similar_to_item
from shelfmatch.operators.staging import stage
from shelfmatch.plans.catalog import prepare_catalog_files
from shelfmatch.plans.shop import (
    EXAMPLE_PRODUCT,
    EXAMPLE_USER,
    DEFAULT_TOP_K,
    MAX_QUOTA,
    MIN_QUOTA,
    SEED,
    SMALL_TOP_K,
)
from shelfmatch.sources.files import Paths, fingerprint
from shelfmatch.sources.ratings import rating_copies, save_ratings
from shelfmatch.sources.replay import replay_catalog
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.vector_lines import read_vectors

SAMPLE_USERS = 399


def similar_items_from_csv(
    spark: SparkSession,
    csv_path: Paths,
    out_dir: str,
    item_id: str,
    k: int = SMALL_TOP_K,
    line_sep: str | None = None,
) -> DataFrame:
    """Prepare item vectors from CSV files and return an item's ``k`` nearest neighbors by uncentered cosine."""
    outputs = Outputs(spark, out_dir)
    catalog = read_vectors(
        spark,
        _prepare_vectors(spark, csv_path, line_sep, outputs),
        outputs,
        strict=True,
    )
    neighbors = stage(
        similar_to_item(vectors.cast_ids_to_string(catalog), item_id, k, center=False)
    )
    product_names = vectors.cast_ids_to_string(
        outputs.table("items").read().select("item_id", "product_name")
    )
    return lookup(neighbors, product_names, "item_id").select(
        "query_id", "rank", "item_id", "product_name", "score"
    )


def catalog_to_similar_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    item_id: str = str(EXAMPLE_PRODUCT),
    k: int = SMALL_TOP_K,
) -> DataFrame:
    """Run the similar-items pipeline for one product on the archived catalog feed."""
    outputs = Outputs(spark, out_dir)
    feed = replay_catalog(spark, data_dir, outputs)
    return similar_items_from_csv(
        spark, feed.paths, outputs.path, item_id, k, feed.line_sep
    )


def recommendations_from_csv(
    spark: SparkSession,
    csv_path: Paths,
    out_dir: str,
    user_id: int,
    n_users: int = SAMPLE_USERS,
    low: int = MIN_QUOTA,
    high: int = MAX_QUOTA,
    seed: int = SEED,
    k: int = DEFAULT_TOP_K,
    line_sep: str | None = None,
) -> DataFrame:
    """Prepare item vectors from CSV files, generate sample ratings, and recommend items for one sample user.

    Returns the user's generated ratings (``role`` 'rated') and recommendations ('recommended').
    Recommendations use vectors divided by their means.
    """
    outputs = Outputs(spark, out_dir)
    vector_paths = _prepare_vectors(spark, csv_path, line_sep, outputs)
    catalog = stage(read_vectors(spark, vector_paths, outputs, strict=True)).df
    rating_tables = rating_copies(outputs)
    load_id = fingerprint(spark, vector_paths, n_users, low, high, seed)
    if not all(table.holds(load_id) for table in rating_tables.values()):
        users = spark.range(1, n_users + 1).toDF("user_id")
        save_ratings(
            sampling.sample_ratings(users, catalog, low, high, seed), outputs, load_id
        )

    ratings = rating_tables["binary"].read()
    rated = extend(ratings.filter(f"user_id = {int(user_id)}"), role="'rated'")
    recommended = extend(
        recommend_for_user(vectors.mean_ratio(catalog), ratings, user_id, k),
        role="'recommended'",
    )
    combined = rated.unionByName(recommended, allowMissingColumns=True)
    return combined.select("user_id", "item_id", "role", "rating", "rank", "score")


def catalog_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_id: int = EXAMPLE_USER,
    seed: int = SEED,
) -> DataFrame:
    """Run the recommendation pipeline for one user on the archived catalog feed, using sample ratings."""
    outputs = Outputs(spark, out_dir)
    feed = replay_catalog(spark, data_dir, outputs)
    return recommendations_from_csv(
        spark, feed.paths, outputs.path, user_id, seed=seed, line_sep=feed.line_sep
    )


def _prepare_vectors(
    spark: SparkSession, csv_path: Paths, line_sep: str | None, outputs: Outputs
) -> list[str]:
    load_id = fingerprint(spark, csv_path, line_sep)
    # Check the first and last outputs of prepare_catalog_files to confirm that the load completed.
    if not (
        outputs.table("items").holds(load_id) and outputs.export("codes").holds(load_id)
    ):
        prepare_catalog_files(
            spark, csv_path, outputs.path, line_sep=line_sep, load=load_id
        )
    return outputs.export("item_vectors").folders()
