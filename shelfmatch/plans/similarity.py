"""Jobs that find similar items for one item, a batch of requests, or the whole catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import extend, text
from shelfmatch.operators import descriptions, embeddings, similarity, variants, vectors
from shelfmatch.operators.approximate import descent, postings
from shelfmatch.operators.diversity import diversify
from shelfmatch.operators.encoding import assign_item_ids
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.ordering import ranked_ids
from shelfmatch.operators.similarity import (
    NEIGHBOR_COLUMNS,
    MIN_POSITIVE_SCORE,
    find_neighbors,
)
from shelfmatch.operators.staging import stage
from shelfmatch.plans.shop import (
    ENCODED_COLUMNS,
    EXAMPLE_ITEM,
    EXAMPLE_PRODUCT,
    DEFAULT_TOP_K,
    NEAR_DUPLICATE_SCORE,
    RECALL,
    SMALL_TOP_K,
    ShopTables,
    publish_quality_report,
)
from shelfmatch.sources.files import Paths, fingerprint
from shelfmatch.sources.replay import replay_vector_lines
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.tables import table_path
from shelfmatch.sources.vector_cells import load_or_build_cells
from shelfmatch.sources.vector_lines import latest_vectors, read_vectors

HIGH_SIMILARITY_SCORE = 0.999

DESCRIPTION_COLUMNS = ("product_name", "article_attributes", "display_categories")


def similar_items_from_files(
    spark: SparkSession,
    vectors_path: Paths,
    item_id: int | str,
    k: int = DEFAULT_TOP_K,
    center: bool = True,
    text_ids: bool = False,
    ids_only: bool = False,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Return an item's ``k`` nearest neighbors by cosine similarity from JSON Lines vectors.

    With ``center``, each vector is mean-centered first. With ``text_ids``, IDs are returned as strings and
    ties are broken lexicographically. Calls with the same ``out_dir`` share a parsed snapshot of the vectors.
    The first call also partitions a large catalog into index cells, most of which are pruned at query time.
    """
    outputs, cells = Outputs(spark, out_dir), None
    catalog = read_vectors(spark, vectors_path, outputs, strict)
    if out_dir:
        to_unit_vectors = partial(vectors.unit_vectors, center=center)
        cells = load_or_build_cells(
            outputs, "centered_cosine" if center else "cosine", catalog, to_unit_vectors
        )
    if cells is not None:
        # Filter on the numeric ID to allow predicate pushdown; filtering on the string ID would force a full scan.
        catalog = catalog.filter(f"item_id = try_cast({text(str(item_id))} AS bigint)")
    neighbors = similarity.similar_to_item(
        vectors.cast_ids_to_string(catalog) if text_ids else catalog,
        item_id,
        k,
        center,
        cells,
    )
    return ranked_ids(neighbors) if ids_only else neighbors


def similar_items(
    spark: SparkSession,
    data_dir: str,
    item_id: int | str = EXAMPLE_ITEM,
    k: int = DEFAULT_TOP_K,
    ids_only: bool = False,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Return an item's nearest neighbors in the vector export by mean-centered cosine similarity."""
    vectors_path = replay_vector_lines(spark, data_dir, Outputs(spark, out_dir))
    return similar_items_from_files(
        spark,
        vectors_path,
        item_id,
        k,
        ids_only=ids_only,
        strict=strict,
        out_dir=out_dir,
    )


def similar_items_raw(
    spark: SparkSession,
    data_dir: str,
    item_id: str = str(EXAMPLE_PRODUCT),
    k: int = SMALL_TOP_K,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Return an item's nearest neighbors in the vector export by uncentered cosine similarity, with string IDs."""
    vectors_path = replay_vector_lines(spark, data_dir, Outputs(spark, out_dir))
    return similar_items_from_files(
        spark,
        vectors_path,
        item_id,
        k,
        center=False,
        text_ids=True,
        strict=strict,
        out_dir=out_dir,
    )


def pair_stats(
    spark: SparkSession, data_dir: str, item_id: int = EXAMPLE_ITEM
) -> DataFrame:
    """Return the overlap, dot product, norms and mean-centered cosine between one item and every other item."""
    return similarity.pair_stats(
        ShopTables(spark, data_dir).vectors(), item_id
    ).selectExpr(
        "query_id",
        "item_id",
        "overlap",
        "round(dot, 6) AS dot",
        "query_norm",
        "item_norm",
        "score",
    )


def similar_by_attributes(
    spark: SparkSession,
    data_dir: str,
    item_id: int = EXAMPLE_PRODUCT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Find the products that share the most attribute values with an item, independent of label code order."""
    items = assign_item_ids(
        ShopTables(spark, data_dir)
        .complete_products()
        .select("row_no", *ENCODED_COLUMNS),
        "row_no",
    )
    matches = similarity.find_attribute_matches(items, item_id, ENCODED_COLUMNS, k)
    return matches.select(
        "query_id", "rank", "item_id", "product_name", "n_matches", "score"
    )


def similar_items_batch(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Process all similar-item requests in one batch, searching once per distinct item."""
    shop = ShopTables(spark, data_dir)
    requests = shop.table("similar_requests")
    neighbors = find_neighbors(shop.unit_vectors(), k, of=requests)
    request_neighbors = lookup(
        requests.selectExpr("request_id", "item_id AS query_id"), neighbors, "query_id"
    )
    return request_neighbors.select("request_id", *NEIGHBOR_COLUMNS)


def filter_similar(
    spark: SparkSession, data_dir: str, k: int = SMALL_TOP_K, min_overlap: int = 2
) -> DataFrame:
    """Find neighbors of requested items, requiring ``min_overlap`` shared features and a positive uncentered cosine."""
    shop = ShopTables(spark, data_dir)
    unit_vectors = shop.unit_vectors(center=False)
    requests = shop.table("similar_requests")
    neighbors = find_neighbors(
        unit_vectors,
        k,
        requests,
        min_score=MIN_POSITIVE_SCORE,
        min_overlap=min_overlap,
        with_overlap=True,
    )
    return neighbors.select(*NEIGHBOR_COLUMNS, "overlap")


def similar_items_standardized(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find neighbors of requested items using standardized features, so that large label codes do not dominate."""
    shop = ShopTables(spark, data_dir)
    unit_vectors = vectors.unit_vectors(
        vectors.standardize(stage(shop.vectors()).df), center=False
    )
    return find_neighbors(unit_vectors, k, of=shop.table("similar_requests")).select(
        *NEIGHBOR_COLUMNS
    )


def diversify_similar_items(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    pool: int = 50,
    relevance: float = 7.0,
    redundancy: float = 3.0,
) -> DataFrame:
    """Rerank each requested item's ``pool`` nearest neighbors for diversity and return the top ``k``."""
    shop = ShopTables(spark, data_dir)
    unit_vectors = shop.unit_vectors()
    return diversify(
        find_neighbors(unit_vectors, pool, of=shop.table("similar_requests")),
        unit_vectors,
        k,
        relevance,
        redundancy,
    )


def co_rated_similarity(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each requested item, find the items rated similarly by the same users."""
    shop = ShopTables(spark, data_dir)
    return similarity.co_rated_neighbors(
        shop.history(), shop.table("similar_requests"), k
    )


def refresh_item_neighbors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Refresh the stored neighbors of requested items after a vector export and return the diff.

    The diff is persisted before the neighbors are overwritten, so a restart returns the same report.
    """
    shop = ShopTables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    neighbors_table = outputs.table("requested_neighbors")
    diff_table = outputs.table("neighbor_moves")
    load_id = fingerprint(
        spark,
        [
            table_path(data_dir, name)
            for name in ("item_vectors", "vector_lines", "similar_requests")
        ],
        k,
    )

    def compute_neighbors(catalog: DataFrame) -> DataFrame:
        return find_neighbors(
            vectors.unit_vectors(catalog), k, of=shop.table("similar_requests")
        ).select(*NEIGHBOR_COLUMNS)

    if not neighbors_table.exists():
        neighbors_table.replace(compute_neighbors(shop.vectors()))
    if not diff_table.holds(load_id):
        merged = vectors.upsert_vectors(
            shop.vectors(), latest_vectors(shop.parsed_export(), "line_no")
        )
        diff_table.replace(
            similarity.diff_neighbor_lists(
                neighbors_table.read(), compute_neighbors(merged.drop("action"))
            ),
            load_id,
        )
    if not neighbors_table.holds(load_id):
        current_neighbors = diff_table.read().filter("new_rank IS NOT NULL")
        neighbors_table.replace(
            current_neighbors.selectExpr(
                "query_id", "new_rank AS rank", "item_id", "new_score AS score"
            ),
            load_id,
        )
    return diff_table.read()


def all_item_neighbors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Publish the exact ``k`` nearest neighbors of every item."""
    neighbors = find_neighbors(ShopTables(spark, data_dir).unit_vectors(), k)
    return Outputs(spark, out_dir).publish(
        "item_neighbors", neighbors.select(*NEIGHBOR_COLUMNS)
    )


def approx_item_neighbors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
    recall: float = RECALL,
) -> DataFrame:
    """Publish approximate nearest neighbors with exact scores, without comparing all pairs.

    Results are refined with NN-descent (neighbors of neighbors) until they meet the ``recall`` target
    on a sample. Quality metrics are written to ``search_quality``.
    """
    outputs = Outputs(spark, out_dir)
    unit_vectors = stage(ShopTables(spark, data_dir).unit_vectors())
    neighbors = publish_quality_report(
        descent.approximate_neighbors(unit_vectors, k, recall), outputs
    )
    return outputs.publish("approx_item_neighbors", neighbors)


def similar_within_type(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find each item's nearest neighbors within the same article type."""
    scoped_vectors = extend(
        ShopTables(spark, data_dir).vectors(),
        scope=f"{V.get_feature_value(text('article_type'))} + 0D",
    )
    neighbors = find_neighbors(
        vectors.unit_vectors(scoped_vectors.filter("scope IS NOT NULL")), k
    )
    return neighbors.selectExpr("scope AS article_type", *NEIGHBOR_COLUMNS)


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = SMALL_TOP_K
) -> DataFrame:
    """Find the exact nearest neighbors of every dense embedding by uncentered cosine. The cost is quadratic."""
    return embeddings.exact_neighbors(
        embeddings.unit_embeddings(ShopTables(spark, data_dir).table("embeddings")), k
    )


def approx_similar_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = SMALL_TOP_K,
    score_share: float = 0.9,
) -> DataFrame:
    """Find approximate nearest neighbors of every dense embedding by probing hash buckets.

    Probes enough buckets to reach ``score_share`` of the exact neighbors' scores on a sample.
    Quality metrics are written to ``search_quality``.
    """
    unit_vectors = embeddings.unit_embeddings(
        ShopTables(spark, data_dir).table("embeddings")
    )
    return publish_quality_report(
        embeddings.approximate_neighbors(unit_vectors, k, score_share),
        Outputs(spark, out_dir),
    )


def similar_by_description(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
    recall: float = RECALL,
) -> DataFrame:
    """Find each product's approximate ``k`` nearest neighbors by its name, attribute and display category text.

    Scores are exact TF-IDF cosine similarities. Each query scans enough of an inverted index to meet the
    ``recall`` target on a sample. Quality metrics are written to ``search_quality``.
    """
    term_vectors = stage(
        descriptions.term_vectors(
            ShopTables(spark, data_dir).table("products"), "row_no", DESCRIPTION_COLUMNS
        )
    )
    neighbors = publish_quality_report(
        postings.similar_sparse_vectors(term_vectors, k, recall),
        Outputs(spark, out_dir),
    )
    return neighbors.toDF("query_row_no", "rank", "row_no", "score")


def similar_item_pairs(
    spark: SparkSession, data_dir: str, min_score: float = NEAR_DUPLICATE_SCORE
) -> DataFrame:
    """Find all near-duplicate item pairs in the catalog."""
    return variants.similar_pairs(ShopTables(spark, data_dir).vectors(), min_score).rows


def approx_similar_item_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_score: float = HIGH_SIMILARITY_SCORE,
    recall: float = 0.95,
) -> DataFrame:
    """Find highly similar item pairs using approximate search. Exact duplicates are always found.

    Only borderline pairs can be missed, subject to meeting the ``recall`` target on a sample.
    Quality metrics are written to ``search_quality``.
    """
    pairs = variants.similar_pairs(
        ShopTables(spark, data_dir).vectors(), min_score, recall
    )
    return publish_quality_report(pairs, Outputs(spark, out_dir)).drop("overlap")


def item_families(
    spark: SparkSession, data_dir: str, min_score: float = NEAR_DUPLICATE_SCORE
) -> DataFrame:
    """Group items into variant families, defined as connected components of the near-duplicate graph."""
    return variants.families(ShopTables(spark, data_dir).vectors(), min_score)
