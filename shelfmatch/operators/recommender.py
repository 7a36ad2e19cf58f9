"""Score items against profiles as the sum of value times weight over their shared features.

Rated items are passed to the search as one exclusion set per user and catalog cell, and are masked before each
cell's top-k selection. A long history is therefore never collected into one row and never requires over-fetching.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators import similarity
from shelfmatch.operators.blocks import cogroup_by_key
from shelfmatch.operators.joins import (
    frequent_keys,
    filter_by_keys,
    is_small_fact_table,
    lookup,
)
from shelfmatch.operators.ordering import top_k
from shelfmatch.operators.profiles import (
    RAW_WEIGHTS,
    USER_KEY,
    merge_terms,
    profile_terms,
    user_profiles,
    with_weights,
)
from shelfmatch.operators.ratings import USER_ITEM_KEY, aggregate_history, rating_rows
from shelfmatch.operators.search import (
    Criteria,
    dot_products,
    find_matches,
    products_with_one,
)
from shelfmatch.operators.search.kernel import paired_dot_products
from shelfmatch.operators.search.lanes import to_batches_with_columns
from shelfmatch.operators.search.skipping import StoredCells
from shelfmatch.operators.similarity import RANK_ORDER, as_targets
from shelfmatch.operators.staging import (
    Rows,
    Staged,
    as_dataframe,
    stage,
    estimate_task_count,
)
from shelfmatch.operators.vectors import explode_features, pack_features

ROUND_DIGITS = 6
LIST_COLUMNS = ("rank", "item_id", "score")
REQUEST_COLUMNS = ("request_id", "user_id", "request_item")

# Profiles with more features than this are never packed into one row; they are scored by joining on feature.
PACKED_FEATURES_SETTING = "spark.shelfmatch.search.maxPackedFeatures"
DEFAULT_PACKED_FEATURES = 4096


def stage_rating_history(
    ratings: DataFrame, selected_ids: Staged, key: str = "user_id"
) -> Staged:
    """Aggregate and stage the rating history of the users or items in ``selected_ids``."""
    return stage(aggregate_history(filter_by_keys(ratings, selected_ids, key)))


def recommend_for_user(
    vectors: DataFrame,
    ratings: DataFrame,
    user_id: int,
    k: int,
    combine: str = "product",
    scaled: bool = True,
    cells: StoredCells | None = None,
) -> DataFrame:
    """Return one user's top ``k`` unrated items from normalized vectors. Runs without Python workers.

    If ``cells`` built from the same vectors are given, cells that cannot contain a top-k item are skipped.
    """
    history = stage(aggregate_history(ratings.filter(f"user_id = {int(user_id)}")))
    terms = profile_terms(history, vectors, combine)
    profile = (
        with_weights(terms, combine)
        if scaled
        else extend(terms, weight=RAW_WEIGHTS[combine])
    )
    weights = stage(profile.selectExpr(*USER_KEY, "feature", "weight AS value"))

    def get_top_unrated(items: DataFrame) -> DataFrame:
        scores = products_with_one(weights, items).selectExpr(
            *USER_ITEM_KEY, f"round(dot, {ROUND_DIGITS}) AS score"
        )
        unrated = lookup(
            scores,
            history.view(history.df.select("item_id")),
            "item_id",
            "left_anti",
            skewed=False,
        )
        return top_k(unrated, USER_KEY, RANK_ORDER, k).select(*USER_KEY, *LIST_COLUMNS)

    return (
        get_top_unrated(vectors)
        if cells is None
        else cells.search(weights, get_top_unrated, k, ROUND_DIGITS)
    )


def recommend(
    profiles: DataFrame,
    vectors: Rows,
    history: Staged,
    k: int,
    keys: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Return the top ``k`` items for each profile, excluding items that its ``user_id`` has rated.

    If ``request_item`` is among the keys, that item is also excluded.
    """
    packed, wide = split_by_width(profiles, keys)
    recommendations = recommend_from_profile_vectors(packed, vectors, history, k, keys)
    return (
        recommendations
        if wide is None
        else recommendations.unionByName(
            recommend_by_join(wide, as_dataframe(vectors), history, k, keys)
        )
    )


def recommend_for_all_users(
    history: Staged, vectors: Staged, k: int, common: Sequence[str] = ()
) -> DataFrame:
    """Recommend items for every user in ``history``, using their product profiles."""
    return recommend(
        user_profiles(history, vectors, common=common), vectors, history, k
    )


def recommend_from_profile_vectors(
    profile_vectors: Rows,
    vectors: Rows,
    history: Staged,
    k: int,
    keys: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Like ``recommend``, for profiles that are given as vectors."""
    matches = _find_unrated_matches(
        profile_vectors, vectors, history, keys, Criteria(ROUND_DIGITS, k)
    )
    return matches.withColumnRenamed("target_id", "item_id").select(
        *keys, *LIST_COLUMNS
    )


def recommend_across_families(
    profiles: DataFrame, vectors: Staged, history: Staged, k: int
) -> DataFrame:
    """Like ``recommend``, but keep only the highest-scoring unrated item per ``family_id`` in the vectors.

    Each task keeps one item per family, so the results are exact regardless of family size.
    """
    (packed, wide), criteria = split_by_width(profiles, USER_KEY), Criteria(
        ROUND_DIGITS, k, one_per_family=True
    )
    matches = find_matches(
        packed, as_targets(vectors), USER_KEY, criteria, barred=get_rated_pairs(history)
    )
    recommendations = matches.withColumnRenamed("target_id", "item_id")
    if wide is not None:
        unrated = lookup(
            _score_by_join(wide, vectors.df, USER_KEY),
            history,
            USER_ITEM_KEY,
            "left_anti",
            skewed=False,
        )
        recommendations = recommendations.unionByName(
            top_k(
                top_k(unrated, [*USER_KEY, "family_id"], RANK_ORDER, 1),
                USER_KEY,
                RANK_ORDER,
                k,
            )
        )
    return recommendations.select(*USER_KEY, "rank", "item_id", "family_id", "score")


def recommend_by_join(
    profiles: DataFrame,
    vectors: DataFrame,
    history: Staged,
    k: int,
    keys: Sequence[str],
) -> DataFrame:
    """Like ``recommend``, but join on feature to support profiles of any width."""
    scores = _score_by_join(profiles, vectors, keys)
    if "request_item" in keys:
        scores = scores.filter("item_id IS DISTINCT FROM request_item")
    unrated = lookup(
        scores,
        history.view(history.df.select(*USER_ITEM_KEY)),
        USER_ITEM_KEY,
        "left_anti",
        skewed=False,
    )
    return top_k(unrated, keys, RANK_ORDER, k).select(*keys, *LIST_COLUMNS)


def build_request_profiles(
    requests: Staged,
    vectors: Rows,
    history: Staged,
    combine: str = "product",
    also_before: bool = False,
) -> DataFrame:
    """Build one profile per request from the user's stored history plus the rating in that request.

    History terms are computed once per user, regardless of the number of requests. With ``also_before``,
    each user also gets a baseline profile built from the history alone, with null request columns.
    """
    request_ratings = requests.view(
        rating_rows(extend(requests.df, request_item="item_id"))
    )
    history_terms = profile_terms(history, vectors, combine)
    request_history_terms = lookup(
        request_ratings.view(request_ratings.df.select(*REQUEST_COLUMNS)),
        history_terms,
        "user_id",
    )
    terms = request_history_terms.unionByName(
        profile_terms(request_ratings, vectors, combine, REQUEST_COLUMNS)
    )
    if also_before:
        terms = terms.unionByName(history_terms, allowMissingColumns=True)
    return with_weights(merge_terms(terms, REQUEST_COLUMNS), combine, REQUEST_COLUMNS)


def find_top_users_per_item(
    items: DataFrame, profiles: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """For each item vector, return the ``k`` highest-scoring users who have not rated it."""
    items = stage(items)
    raters = get_rated_pairs(stage_rating_history(ratings, items, "item_id"), "user_id")
    packed, wide = split_by_width(profiles, USER_KEY)
    top_users = find_matches(
        items,
        as_targets(packed, "user_id"),
        ["item_id"],
        Criteria(ROUND_DIGITS, k),
        barred=raters,
    )
    if wide is not None:
        scores = _score_by_join(wide, items.df, USER_KEY).withColumnRenamed(
            "user_id", "target_id"
        )
        scores = lookup(
            scores, raters, ["item_id", "target_id"], "left_anti", skewed=False
        )
        top_users = top_k(
            top_users.drop("rank").unionByName(scores),
            ["item_id"],
            "score DESC, target_id",
            k,
        )
    return top_users.selectExpr("item_id", "rank", "target_id AS user_id", "score")


def add_feature_contributions(
    pairs: Rows, profiles: DataFrame, vectors: Rows, keys: Sequence[str] = USER_KEY
) -> DataFrame:
    """Expand each pair to one row per feature shared by its item and profile, with ``contribution`` = value * weight."""
    features = explode_features(lookup(pairs, vectors, "item_id"))
    shared_features = lookup(
        features, profiles.select(*keys, "feature", "weight"), [*keys, "feature"]
    )
    return extend(shared_features, contribution="value * weight").drop(
        "value", "weight"
    )


def score_pairs(pairs: Rows, profiles: DataFrame, vectors: Rows) -> DataFrame:
    """Add ``overlap`` and ``score`` to distinct user-item rows, dropping those with no shared feature."""
    (packed, wide), pairs = split_by_width(profiles, USER_KEY), stage(pairs)
    if not isinstance(vectors, Staged):
        vectors = stage(
            filter_by_keys(vectors, pairs, "item_id")
            if is_small_fact_table(pairs)
            else vectors
        )
    scores = extend(
        _packed_dot_products(pairs, packed, vectors),
        score=f"round(score, {ROUND_DIGITS})",
    )
    if wide is not None:
        wide_pairs = stage(
            lookup(pairs, wide.select(*USER_KEY).distinct(), "user_id", "left_semi")
        )
        measures = {
            "overlap": "count(*)",
            "score": f"round(sum(contribution), {ROUND_DIGITS})",
        }
        scores = scores.unionByName(
            aggregate_by(
                add_feature_contributions(wide_pairs, wide, vectors),
                pairs.df.columns,
                **measures,
            )
        )
    return scores.filter("overlap > 0")


def _packed_dot_products(pairs: Staged, packed: Staged, vectors: Staged) -> DataFrame:
    """Compute unrounded scores. Profiles are decoded once per task, so per-pair cost depends only on item features."""
    columns = pairs.df.columns
    items = vectors.view(vectors.df.select("item_id", "names", "vals"))

    def score_group(
        pair_table: pa.Table, profile_table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        profile_indices = pc.index_in(
            pair_table["user_id"],
            profile_table["user_id"].combine_chunks(),
            skip_nulls=True,
        )
        pair_table = pair_table.filter(profile_indices.is_valid())
        if len(pair_table):
            scores, overlaps = paired_dot_products(
                profile_table, profile_indices.drop_null().to_numpy(), pair_table
            )
            yield from to_batches_with_columns(
                pair_table.select(columns), {"overlap": overlaps, "score": scores}
            )

    nbytes = pairs.nbytes + pairs.rows * items.bytes_per_row + packed.nbytes
    num_tasks = (
        estimate_task_count(pairs.df, nbytes)
        or pairs.df.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = frequent_keys(pairs, ["user_id"], num_tasks)
    schema = f"{pairs.df.schema.toDDL()}, overlap bigint, score double"
    return cogroup_by_key(
        lookup(pairs, items, "item_id"),
        packed.df,
        "user_id",
        hot_keys,
        num_tasks,
        score_group,
        schema,
    )


def get_top_contributing_features(
    recommendations: DataFrame,
    profiles: DataFrame,
    vectors: Rows,
    keys: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` features by absolute score contribution for each recommended item."""
    contributions = extend(
        add_feature_contributions(stage(recommendations), profiles, vectors, keys),
        contribution=f"round(contribution, {ROUND_DIGITS})",
    )
    return top_k(
        contributions,
        [*keys, "item_id"],
        "abs(contribution) DESC, feature",
        n,
        "reason_rank",
    )


def find_similar_unrated_items(
    requests: Staged, unit_vectors: Rows, history: Staged, k: int
) -> DataFrame:
    """For each request, return the ``k`` items most similar to its item that its user has not rated."""
    queries = lookup(requests, unit_vectors, "item_id").withColumnRenamed(
        "item_id", "request_item"
    )
    matches = _find_unrated_matches(
        queries,
        unit_vectors,
        history,
        REQUEST_COLUMNS,
        Criteria(similarity.SCORE_DECIMALS, k),
    )
    return matches.selectExpr(
        "request_id",
        "user_id",
        "request_item AS query_id",
        "rank",
        "target_id AS item_id",
        "score",
    )


def predict_from_neighbors(
    requests: Staged, unit_vectors: Rows, history: Staged, k: int
) -> DataFrame:
    """Predict each request's rating as the weighted mean rating of the user's ``k`` most similar rated items."""
    queries = lookup(requests, unit_vectors, "item_id").selectExpr(
        "request_id",
        "user_id",
        "item_id AS query_id",
        "names AS query_names",
        "vals AS query_vals",
    )
    pairs = lookup(lookup(history, unit_vectors, "item_id"), queries, "user_id").filter(
        "item_id <> query_id"
    )
    scored = pairs.selectExpr(
        "request_id",
        "item_id",
        "rating_sum / n_ratings AS stars",
        f"round({V.dot('query_names', 'query_vals')}, {similarity.SCORE_DECIMALS}) AS score",
    )
    neighbors = top_k(scored, ["request_id"], RANK_ORDER, k).filter("score > 0")
    predictions = aggregate_by(
        neighbors,
        ["request_id"],
        n_neighbors="int(count(*))",
        predicted="sum(score * stars) / sum(score)",
    )
    return requests.df.join(predictions, "request_id", "left").fillna(
        {"n_neighbors": 0}
    )


def _score_by_join(
    profiles: DataFrame, vectors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    pairs = dot_products(
        profiles.selectExpr(*keys, "feature", "weight AS value"),
        explode_features(vectors),
    )
    return extend(pairs, score=f"round(dot, {ROUND_DIGITS})").drop("dot", "overlap")


def split_by_width(
    profiles: DataFrame, keys: Sequence[str]
) -> tuple[Staged, DataFrame | None]:
    """Split profiles into packed vectors and unpacked profiles over the feature limit (None if there are none)."""
    max_features = int(
        profiles.sparkSession.conf.get(
            PACKED_FEATURES_SETTING, str(DEFAULT_PACKED_FEATURES)
        )
    )
    # Group wide profiles by feature as well, so they keep one row per feature.
    entries = profiles.selectExpr(
        *keys,
        "feature",
        "weight AS value",
        f"if(n_features > {max_features}, feature, NULL) AS apart",
    )
    packed = stage(pack_features(entries, [*keys, "apart"]), n_apart="count(apart)")
    wide = packed.df.filter("apart IS NOT NULL").selectExpr(
        *keys, "apart AS feature", "vals[0] AS weight"
    )
    return packed.view(packed.df.filter("apart IS NULL").drop("apart")), (
        wide if packed.figures["n_apart"] else None
    )


def get_rated_pairs(history: Staged, target_column: str = "item_id") -> Staged:
    """Return the rated pairs to exclude from a search, with ``target_column`` renamed to ``target_id``."""
    return history.view(
        history.df.select(*USER_ITEM_KEY).withColumnRenamed(target_column, "target_id")
    )


def _find_unrated_matches(
    queries: Rows, vectors: Rows, history: Staged, keys: Sequence[str], rule: Criteria
) -> DataFrame:
    queries = stage(queries)
    has_request_item = "request_item" in keys
    return find_matches(
        queries.view(extend(queries.df, n_barred=str(int(has_request_item)))),
        as_targets(vectors),
        keys,
        rule,
        lambda pairs: (
            pairs.filter("target_id IS DISTINCT FROM request_item")
            if has_request_item
            else pairs
        ),
        get_rated_pairs(history),
    )
