"""User profiles: one weight per feature of the items that a user has rated.

Every rating contributes the factor ``value * rating`` to each feature of its item. A product
profile multiplies the factors and a sum profile adds them. A product over a long history overflows a
double, so it is stored as *terms*: counts of negative and zero factors and a sum of logarithms. Terms
are additive, which allows partial aggregation before the shuffle and incremental updates from new ratings.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import array_of_structs, extend, aggregate_by, text
from shelfmatch.operators.blocks import Blocks, flatten_lists
from shelfmatch.operators.joins import is_small_fact_table, lookup
from shelfmatch.operators.staging import (
    Rows,
    Staged,
    repartition_by_hash,
    as_dataframe,
    min_row_bytes,
    stage,
)
from shelfmatch.operators.vectors import explode_features, drop_features

USER_KEY = ("user_id",)

# SQL templates for the contribution of one item's ratings to each term, for a feature with value x.
TERMS = {
    "product": {
        "n_factors": "if({x} IS NULL, 0, n_ratings)",
        "n_negative": "if({x} < 0, n_ratings, 0)",
        "n_zero": "if({x} = 0, n_ratings, 0)",
        "log_sum": "if({x} = 0, 0, n_ratings * {log_x} + log_rating_sum)",
    },
    "sum": {
        "n_factors": "if({x} IS NULL, 0, n_ratings)",
        "total": "{x} * rating_sum",
        "magnitude": "abs({x}) * rating_sum",
    },
}

SIGN = "CASE WHEN n_zero > 0 THEN 0 WHEN n_negative % 2 = 1 THEN -1 ELSE 1 END"
LOG_ABS = "if(n_zero > 0, NULL, log_sum)"

SMALLEST_WEIGHT = 1e-300
LARGEST_PRODUCT = 1e308
MAX_RAW_LOG = 700

# The unscaled product, or null if it does not fit in a double.
_PRODUCT = f"CASE WHEN n_zero > 0 THEN 0D WHEN abs(log_sum) <= {MAX_RAW_LOG} THEN ({SIGN}) * exp(log_sum) END"
RAW_WEIGHTS = {
    "product": f"coalesce({_PRODUCT}, raise_error('A weight is beyond the range of a double. Use scaled weights.'))",
    "sum": "total",
}

# A sum this small relative to its terms is treated as floating-point error from an exact cancellation.
_CANCELLATION_TOLERANCE = 1e-13

_FACTORS_PER_STEP = 1 << 17


def profile_terms(
    history: Rows,
    vectors: Rows,
    combine: str = "product",
    keys: Sequence[str] = USER_KEY,
    common: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Compute profile terms grouped by ``keys`` and feature. Ratings of items without a vector are ignored.

    ``common`` optionally lists features that most items have. These are aggregated in wide format, one row
    per rating, instead of being exploded, which affects performance but not the result. In that case,
    vectors that are too large to broadcast are joined to the users block by block.

    If ``buckets`` is set, ``repartition_by_hash`` partitions the terms on the first key, ready for a bucketed write.
    """
    if combine not in TERMS:
        raise ValueError(f"A profile is one of {list(TERMS)}, not {combine!r}.")

    def build_sum_exprs(x: str, log_x: str) -> dict[str, str]:
        return {
            name: f"sum({sql.format(x=x, log_x=log_x)})"
            for name, sql in TERMS[combine].items()
        }

    def explode_and_aggregate(rated: DataFrame) -> DataFrame:
        return aggregate_by(
            explode_features(rated),
            [*keys, "feature"],
            **build_sum_exprs("value", "ln(abs(value))"),
        )

    def apply_bucketing(terms: DataFrame) -> DataFrame:
        return (
            repartition_by_hash(terms, keys[0], buckets).drop("task")
            if buckets
            else terms
        )

    if not common:
        return apply_bucketing(
            explode_and_aggregate(lookup(history, vectors, "item_id"))
        )
    vectors = stage(vectors)
    if (
        not vectors.is_small
        and tuple(keys) == USER_KEY
        and not is_small_fact_table(history)
    ):
        return _terms_by_block(history, vectors, combine, buckets)
    items = extend(
        vectors.df,
        xs=f"array({', '.join(V.get_feature_value(text(name)) for name in common)})",
    )
    items = stage(
        drop_features(extend(items, logs="transform(xs, x -> ln(abs(x)))"), common)
    )
    rated_common = lookup(
        history, items.view(items.df.drop("names", "vals")), "item_id"
    )
    rated_rare = lookup(
        history,
        items.view(items.df.filter("size(names) > 0").drop("xs", "logs")),
        "item_id",
    )
    records = (
        {"feature": text(name), **build_sum_exprs(f"xs[{i}]", f"logs[{i}]")}
        for i, name in enumerate(common)
    )
    common_terms = aggregate_by(
        rated_common, keys, terms=array_of_structs(records)
    ).selectExpr(*keys, "inline_outer(terms)")
    return apply_bucketing(
        common_terms.filter("n_factors > 0").unionByName(
            explode_and_aggregate(rated_rare)
        )
    )


def _terms_by_block(
    history: Rows, vectors: Staged, combine: str, buckets: int | None
) -> DataFrame:
    """Compute ``profile_terms`` by block, aggregating each user's ratings in one task unless the user is a hot key."""
    amount_col = "log_rating_sum" if combine == "product" else "rating_sum"
    facts = as_dataframe(history).selectExpr(
        "user_id", "bigint(item_id) AS item_id", "n_ratings", f"{amount_col} AS amount"
    )
    facts, n_facts = (
        (history.view(facts), history.rows)
        if isinstance(history, Staged)
        else (facts, facts.count())
    )

    def aggregate_block(rated: pa.Table) -> Iterator[pa.RecordBatch]:
        order = pc.sort_indices(rated["user_id"]).to_numpy()
        chunk_ids = (
            np.cumsum(pc.list_value_length(rated["vals"]).to_numpy()[order])
            // _FACTORS_PER_STEP
        )
        for row_indices in np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1):
            yield _compute_batch_terms(rated.take(row_indices), combine)

    terms_ddl = ", ".join(
        f"{name} {'bigint' if name.startswith('n_') else 'double'}"
        for name in TERMS[combine]
    )
    blocks = Blocks.of(
        facts,
        ["user_id", "item_id"],
        max(n_facts, vectors.rows) * vectors.bytes_per_row,
    )
    items = vectors.df.selectExpr("bigint(item_id) AS item_id", "names", "vals")
    input_bytes = n_facts * min_row_bytes(as_dataframe(facts)) + vectors.nbytes
    partials = blocks.gather(
        items,
        "item_id",
        aggregate_block,
        f"user_id bigint, feature string, {terms_ddl}",
        apart_bytes=input_bytes,
    )
    if buckets:
        return merge_terms(
            repartition_by_hash(partials, "user_id", buckets), ["task", *USER_KEY]
        ).drop("task")
    # Partition by user only, so the terms can be scaled, counted or packed without another shuffle.
    return merge_terms(partials.repartition(blocks.count, *USER_KEY))


def _compute_batch_terms(rated: pa.Table, combine: str) -> pa.RecordBatch:
    """Compute the ``TERMS`` for a batch of ratings joined with their item vectors."""
    users = rated["user_id"].combine_chunks().dictionary_encode("encode")
    names = flatten_lists(rated["names"])
    sizes = pc.list_value_length(rated["vals"]).to_numpy()
    n_features = max(len(names.dictionary), 1)
    user_codes = np.repeat(users.indices.to_numpy().astype(np.int64), sizes)
    group_keys = pc.dictionary_encode(
        user_codes * n_features + names.indices.to_numpy()
    )
    x = flatten_lists(rated["vals"]).to_numpy()
    group_ids = group_keys.indices.to_numpy().astype(np.intp)
    n, amount = (
        np.repeat(rated[name].to_numpy().astype(float), sizes)
        for name in ("n_ratings", "amount")
    )
    if combine == "product":
        logs = np.where(x == 0, 0, n * np.log(np.abs(np.where(x == 0, 1, x))) + amount)
        terms = n, n * (x < 0), n * (x == 0), logs
    else:
        terms = n, x * amount, np.abs(x) * amount
    user, feature = np.divmod(group_keys.dictionary.to_numpy(), n_features)
    columns = (
        users.dictionary.take(user),
        names.dictionary.take(feature),
        *(np.bincount(group_ids, term) for term in terms),
    )
    return pa.record_batch(list(columns), [*USER_KEY, "feature", *TERMS[combine]])


def merge_terms(terms: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Sum partial terms by ``keys`` and feature."""
    group_cols = [*keys, "feature"]
    return aggregate_by(
        terms,
        group_cols,
        **{name: f"sum({name})" for name in terms.columns if name not in group_cols},
    )


def with_weights(
    terms: DataFrame, combine: str = "product", keys: Sequence[str] = USER_KEY
) -> DataFrame:
    """Add ``weight``, scaled so that each profile's largest magnitude is 1, and ``n_features``.

    Scaling divides all of a user's scores by the same positive number, so it preserves their order.
    The window holds one row per feature, regardless of how many ratings the user has.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    if combine == "sum":
        total = f"if(abs(total) <= {_CANCELLATION_TOLERANCE}D * magnitude, 0, total)"
        weight = f"try_divide({total}, max(abs({total})) {window})"
    else:
        weight = f"({SIGN}) * exp({LOG_ABS} - max({LOG_ABS}) {window})"
    scaled = extend(terms, weight=weight, n_features=f"count(*) {window}")
    return extend(scaled, weight=f"if(abs(weight) >= {SMALLEST_WEIGHT}D, weight, 0)")


def user_profiles(
    history: Rows, vectors: Rows, combine: str = "product", common: Sequence[str] = ()
) -> DataFrame:
    return with_weights(
        profile_terms(history, vectors, combine, common=common), combine
    )


def describe_products(profiles: DataFrame) -> DataFrame:
    """Return the sign, log magnitude, raw product (if it fits in a double) and weight of product profiles."""
    return extend(profiles, sign=SIGN, log_abs=LOG_ABS).selectExpr(
        "user_id",
        "feature",
        "n_factors",
        "sign",
        "round(log_abs, 6) AS log_abs",
        f"{_PRODUCT} AS raw_weight",
        "weight",
    )


def profile_sizes(terms: DataFrame) -> DataFrame:
    """Count each product profile's features, those with a zero factor and those that overflow a double."""
    return aggregate_by(
        terms,
        USER_KEY,
        n_features="count(*)",
        n_erased="count_if(n_zero > 0)",
        n_overflowing=f"count_if({LOG_ABS} > ln({LARGEST_PRODUCT}D))",
    )


def unserved_users(users: DataFrame, history: Staged, vectors: Staged) -> DataFrame:
    """Return the ``users`` whose product profile is missing or all zeros, with a ``reason`` column.

    A profile can be all zeros only if its items contain at least as many zeros in total as the widest item
    has features, so profiles are built only for those few candidates.
    """
    item_stats = vectors.df.selectExpr(
        "item_id", "size(vals) AS width", "size(filter(vals, x -> x = 0)) AS zeros"
    )
    rated = lookup(history, vectors.part(item_stats), "item_id")
    raters = stage(aggregate_by(rated, USER_KEY, doubtful="sum(zeros) >= max(width)"))
    candidate_history = lookup(
        history, raters.part(raters.df.filter("doubtful")), "user_id", "left_semi"
    )
    all_zero = profile_sizes(profile_terms(candidate_history, vectors)).filter(
        "n_erased = n_features"
    )
    without_profile = users.join(raters.df, "user_id", "left_anti").selectExpr(
        "user_id", "'no_profile' AS reason"
    )
    return without_profile.unionByName(
        users.join(all_zero, "user_id").selectExpr(
            "user_id", "'zero_profile' AS reason"
        )
    )
