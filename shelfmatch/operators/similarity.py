"""Cosine similarity between items.

The dot product is computed over the features two items share, while each norm uses all of that item's
features. Items with no shared features are not compared, and ties are broken by ascending id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import column, extend, aggregate_by, text
from shelfmatch.operators.joins import filter_by_keys, lookup
from shelfmatch.operators.ordering import top_k
from shelfmatch.operators.search import (
    Criteria,
    dot_products,
    find_matches,
    products_with_one,
)
from shelfmatch.operators.search.skipping import StoredCells
from shelfmatch.operators.staging import Rows, Staged, as_dataframe, stage
from shelfmatch.operators.vectors import prepare_for_cosine, explode_features

SCORE_DECIMALS = 9
MIN_POSITIVE_SCORE = 10.0**-SCORE_DECIMALS
RANK_ORDER = "score DESC, item_id"
NEIGHBOR_COLUMNS = ("query_id", "rank", "item_id", "score")

# Group size above which identical vectors are worth deduplicating before the search.
LARGE_DUPLICATE_GROUP_SIZE = 128


def pair_stats(
    vectors: DataFrame, query_id: int | str, center: bool = True
) -> DataFrame:
    """Compare one item with all others, returning the overlap, dot product, both norms and cosine ``score``."""
    return _compare_to_query(
        _stage_query_features(vectors, query_id, center), vectors, query_id, center
    )


def similar_to_item(
    vectors: DataFrame,
    query_id: int | str,
    k: int,
    center: bool = True,
    cells: StoredCells | None = None,
) -> DataFrame:
    """Return the ``k`` items most similar to the query item. Ids may be numbers or strings.

    If the catalog's ``cells`` are provided, cells that cannot contain a top-k match are pruned, and ``vectors``
    only needs to contain the query item.
    """
    query = _stage_query_features(vectors, query_id, center)
    id_type = dict(vectors.dtypes)["item_id"]

    def get_top_matches(items: DataFrame) -> DataFrame:
        pairs = _compare_to_query(
            query,
            extend(items, item_id=f"cast(item_id AS {id_type})"),
            query_id,
            center,
        )
        return top_k(pairs, ["query_id"], RANK_ORDER, k).select(*NEIGHBOR_COLUMNS)

    if cells is None:
        return get_top_matches(vectors)
    return cells.search(
        query.view(extend(query.df, value="value / query_norm")),
        get_top_matches,
        k,
        SCORE_DECIMALS,
    )


def _stage_query_features(
    vectors: DataFrame, query_id: int | str, center: bool
) -> Staged:
    query = prepare_for_cosine(
        vectors.filter(f"item_id = {_id_literal(vectors, query_id)}"), center
    )
    with_norm = query.selectExpr(
        "item_id AS query_id", f"{V.norm()} AS query_norm", "names", "vals"
    )
    return stage(explode_features(with_norm))


def _compare_to_query(
    query: Staged, vectors: DataFrame, query_id: int | str, center: bool
) -> DataFrame:
    candidates = prepare_for_cosine(
        vectors.filter(f"item_id <> {_id_literal(vectors, query_id)}"), center
    )
    pairs = products_with_one(
        query,
        candidates.selectExpr("item_id", f"{V.norm()} AS item_norm", "names", "vals"),
    )
    return extend(pairs, score=f"round(dot / query_norm / item_norm, {SCORE_DECIMALS})")


def _id_literal(vectors: DataFrame, item_id: int | str) -> str:
    return f"try_cast({text(str(item_id))} AS {dict(vectors.dtypes)['item_id']})"


def find_neighbors(
    unit_vectors: Rows, k: int | None, of: DataFrame | None = None, **criteria
) -> DataFrame:
    """Return the ``k`` nearest neighbors of every unit vector, or only of the items listed in ``of``.

    The vectors may have a ``scope`` column. Extra keyword arguments are passed to ``Criteria``.
    """
    rule = Criteria(SCORE_DECIMALS, k, **criteria)
    if of is not None:
        return _search_neighbors(lookup_vectors(of, unit_vectors), unit_vectors, rule)
    unit_vectors = stage(unit_vectors)
    duplicates = _find_redundant_duplicates(unit_vectors, k) if k else None
    if duplicates is None:
        return _search_neighbors(unit_vectors, unit_vectors, rule)
    deduplicated = stage(
        lookup(unit_vectors, duplicates, "item_id", "left_anti", skewed=False)
    )
    neighbors = stage(_search_neighbors(deduplicated, deduplicated, rule))
    shared_neighbors = neighbors.df.withColumnRenamed("query_id", "stand_in").join(
        duplicates.df.select("stand_in").distinct(), "stand_in"
    )
    duplicate_neighbors = lookup(
        duplicates.df.withColumnRenamed("item_id", "query_id"),
        shared_neighbors,
        "stand_in",
    )
    return neighbors.df.unionByName(duplicate_neighbors.drop("stand_in"))


def update_neighbors(
    neighbors: DataFrame, unit_vectors: DataFrame, changed: DataFrame, k: int
) -> DataFrame:
    """Incrementally update the previous ``neighbors`` for the ``changed`` items, and return all neighbor lists.

    Lists are fully recomputed for changed items and for items with a changed neighbor, which may have dropped
    out of the top k. All other lists can only gain changed items, so their queries are compared with those only.
    """
    unit_vectors, changed, rule = (
        stage(unit_vectors),
        stage(changed),
        Criteria(SCORE_DECIMALS, k),
    )
    affected_ids = lookup(neighbors, changed, "item_id", "left_semi").selectExpr(
        "query_id AS item_id"
    )
    stale_ids = stage(affected_ids.union(changed.df).distinct())

    def filter_vectors(ids: Staged, how: str) -> Staged:
        return stage(lookup(unit_vectors, ids, "item_id", how, skewed=False))

    recomputed = _search_neighbors(
        filter_vectors(stale_ids, "left_semi"), unit_vectors, rule
    )
    candidates = _search_neighbors(
        filter_vectors(stale_ids, "left_anti"),
        filter_vectors(changed, "left_semi"),
        rule,
    )
    retained = lookup(
        neighbors,
        stale_ids.view(stale_ids.df.toDF("query_id")),
        "query_id",
        "left_anti",
        skewed=False,
    )
    reranked = top_k(
        retained.unionByName(candidates).drop("rank"), ["query_id"], RANK_ORDER, k
    )
    return recomputed.unionByName(reranked).select(*NEIGHBOR_COLUMNS)


def diff_neighbor_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``old_rank``, ``new_rank`` and ``new_score`` for each item in either list, with nulls where absent."""
    new_ranks = new.selectExpr(
        "query_id", "item_id", "rank AS new_rank", "score AS new_score"
    )
    return old.selectExpr("query_id", "item_id", "rank AS old_rank").join(
        new_ranks, ["query_id", "item_id"], "full"
    )


def _search_neighbors(
    query_vectors: Rows, unit_vectors: Rows, rule: Criteria
) -> DataFrame:
    queries = extend(
        as_dataframe(query_vectors).withColumnRenamed("item_id", "query_id"),
        n_barred="1",
    )
    return find_matches(
        query_vectors.view(queries) if isinstance(query_vectors, Staged) else queries,
        as_targets(unit_vectors),
        [name for name in ("query_id", "scope") if name in queries.columns],
        rule,
        lambda pairs: pairs.filter("query_id <> target_id"),
    ).withColumnRenamed("target_id", "item_id")


def _find_redundant_duplicates(unit_vectors: Staged, k: int) -> Staged | None:
    """Find items in large duplicate groups that can reuse the neighbors of a representative (``stand_in``).

    Ties are broken by ascending id, so duplicates after the first ``k + 1`` never appear in a neighbor list,
    and they all have the same neighbors as the duplicate ranked ``k + 1``.
    """
    vector_cols = [
        name for name in ("names", "vals", "scope") if name in unit_vectors.df.columns
    ]
    hashed = extend(unit_vectors.df, shape=f"xxhash64({', '.join(vector_cols)})")
    large_groups = stage(
        aggregate_by(hashed, ["shape"], n="count(*)").filter(
            f"n > {max(k + 1, LARGE_DUPLICATE_GROUP_SIZE)}"
        )
    )
    if not large_groups.rows:
        return None
    members = filter_by_keys(hashed, large_groups, "shape")
    representatives = top_k(members, vector_cols, "item_id", k + 1).filter(
        f"rank = {k + 1}"
    )
    matched = lookup(
        members,
        representatives.selectExpr(*vector_cols, "item_id AS stand_in"),
        vector_cols,
    )
    return stage(matched.filter("item_id > stand_in").select("item_id", "stand_in"))


def lookup_vectors(requests: DataFrame, vectors: Rows) -> DataFrame:
    """Filter ``vectors``, in packed or long format, to the item ids in ``requests``."""
    return filter_by_keys(
        as_dataframe(vectors), stage(requests.select("item_id")), "item_id"
    )


def as_targets(vectors: Rows, id_column: str = "item_id") -> Rows:
    renamed = as_dataframe(vectors).withColumnRenamed(id_column, "target_id")
    return vectors.view(renamed) if isinstance(vectors, Staged) else renamed


def co_rated_neighbors(
    history: DataFrame, of: DataFrame, k: int, min_overlap: int = 2
) -> DataFrame:
    """Return the top ``k`` items by rating correlation for each item in ``of``, keeping only positive scores.

    An item's features are the users who rated it. A popular item has too many to fit in one row, so the vectors
    stay in long format, and the join handles skew from very active users. The ``min_overlap - 1`` most active
    users cannot reach ``min_overlap`` on their own, so they only contribute to pairs generated by other users.
    """
    ratings = stage(
        history.selectExpr(
            "item_id", "user_id AS feature", "rating_sum / n_ratings AS value"
        )
    )
    item_stats = aggregate_by(
        ratings.df,
        ["item_id"],
        mean="avg(value)",
        norm="sqrt(var_pop(value) * count(*))",
        varies="min(value) < max(value)",
    )
    item_stats = stage(item_stats.filter("varies").drop("varies"))
    centered = stage(
        lookup(ratings, item_stats, "item_id").selectExpr(
            "item_id", "feature", "value - mean AS value"
        )
    )
    queries = stage(
        lookup_vectors(of, centered).withColumnRenamed("item_id", "query_id")
    )
    user_counts = aggregate_by(centered.df, ["feature"], n="count(*)")
    top_users = stage(
        user_counts.orderBy(desc("n"), "feature").limit(max(min_overlap - 1, 0))
    )

    rating_map_expr = (
        "map_from_entries(sort_array(collect_list(struct(feature, value))))"
    )
    top_user_ratings = aggregate_by(
        lookup(centered, top_users, "feature", "left_semi"),
        ["item_id"],
        busy=rating_map_expr,
    )
    items = stage(
        item_stats.df.select("item_id", "norm").join(
            top_user_ratings, "item_id", "left"
        )
    )
    query_items = lookup_vectors(of, items).selectExpr(
        "item_id AS query_id", "norm AS query_norm", "busy AS query_busy"
    )

    pairs = dot_products(
        *(
            lookup(side, top_users, "feature", "left_anti")
            for side in (queries, centered)
        )
    )
    pairs = lookup(
        lookup(pairs, items, "item_id", skewed=False), query_items, "query_id"
    )
    terms_expr = "array_compact(transform(map_entries(query_busy), own -> own.value * busy[own.key]))"
    pairs = extend(pairs, terms=f"coalesce({terms_expr}, array())")
    pairs = extend(
        pairs,
        dot="aggregate(terms, dot, (total, term) -> total + term)",
        overlap="overlap + size(terms)",
    )
    pairs = pairs.filter(f"query_id <> item_id AND overlap >= {min_overlap}")
    scored = extend(
        pairs, score=f"round(dot / query_norm / norm, {SCORE_DECIMALS})"
    ).filter("score > 0")
    return top_k(scored, ["query_id"], RANK_ORDER, k).select(
        *NEIGHBOR_COLUMNS, "overlap"
    )


def find_attribute_matches(
    items: DataFrame, query_id: int, attributes: list[str], k: int
) -> DataFrame:
    """Return the ``k`` items matching the query item on the most attributes, scored by one-hot cosine similarity."""
    query = items.filter(f"item_id = {int(query_id)}").selectExpr(
        f"struct({', '.join(map(column, attributes))})"
    )
    match_count_expr = " + ".join(
        f"if({column(name)} = _query.{column(name)}, 1, 0)" for name in attributes
    )
    candidates = items.filter(f"item_id <> {int(query_id)}").withColumn(
        "_query", query.scalar()
    )
    matched = (
        extend(candidates, query_id=f"{int(query_id)}L", n_matches=match_count_expr)
        .drop("_query")
        .filter("n_matches > 0")
    )
    return top_k(
        extend(matched, score=f"n_matches / {len(attributes)}"),
        ["query_id"],
        RANK_ORDER,
        k,
    )
