"""Validation, normalization and summaries for item vector tables (``item_id``, ``names``, ``vals``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import (
    column,
    extend,
    with_columns_once,
    aggregate_by,
    text,
)
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.joins import filter_by_keys, lookup
from shelfmatch.operators.staging import stage


def validate_vectors(stored: DataFrame) -> DataFrame:
    """Convert stored ``features`` arrays to vectors, setting a rejection ``reason`` on invalid rows."""
    sorted_features = stored.selectExpr("item_id", "sort_array(features) AS features")
    validated = with_columns_once(
        sorted_features,
        names="features.feature",
        vals="features.feature_value",
        reason=V.invalid_reason("features"),
    )
    return validated.drop("features")


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL")


def add_rejection_reason(
    validated: DataFrame, condition: str, reason: str
) -> DataFrame:
    return extend(
        validated, reason=f"coalesce(reason, if({condition}, {text(reason)}, NULL))"
    )


def get_valid_vectors(stored: DataFrame) -> DataFrame:
    return filter_valid(validate_vectors(stored))


def from_columns(items: DataFrame, features: Sequence[str]) -> DataFrame:
    """Combine numeric feature columns into a ``features`` array in the stored format, skipping nulls."""
    struct_exprs = ", ".join(
        f"named_struct('feature', {text(name)}, 'feature_value', double({column(name)}))"
        for name in sorted(features)
    )
    other_cols = [column(name) for name in items.columns if name not in features]
    return items.selectExpr(
        *other_cols,
        f"filter(array({struct_exprs}), e -> e.feature_value IS NOT NULL) AS features",
    )


def to_columns(vectors: DataFrame, features: Sequence[str]) -> DataFrame:
    """Extract each of ``features`` into a column (null if missing), and count the remaining features in ``n_other``."""
    return vectors.selectExpr(
        "item_id",
        *(f"{V.get_feature_value(text(name))} AS {column(name)}" for name in features),
        f"size(array_except(names, array({', '.join(map(text, features))}))) AS n_other",
    )


def explode_features(vectors: DataFrame) -> DataFrame:
    """Explode vectors to long format: one row per ``feature`` and ``value``, with all other columns repeated."""
    other_cols = [
        column(name) for name in vectors.columns if name not in ("names", "vals")
    ]
    # posexplode_outer stops Spark from recomputing ``names`` for an inferred non-empty filter.
    entries = vectors.selectExpr(
        *other_cols, "vals", "posexplode_outer(names) AS (_place, feature)"
    )
    return entries.filter("_place IS NOT NULL").selectExpr(
        *other_cols, "feature", "vals[_place] AS value"
    )


def pack_features(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect long-format rows into vectors, reversing ``explode_features``. Each group must fit in one row."""
    packed = aggregate_by(
        entries, keys, features="sort_array(collect_list(struct(feature, value)))"
    )
    return packed.selectExpr(
        *keys, "features.feature AS names", "features.value AS vals"
    )


def drop_features(vectors: DataFrame, features: Sequence[str]) -> DataFrame:
    """Remove the given features from each vector, which may leave it empty."""
    remaining = extend(
        vectors, _others=f"array_except(names, array({', '.join(map(text, features))}))"
    )
    return extend(
        remaining,
        names="_others",
        vals=f"transform(_others, n -> {V.get_feature_value('n')})",
    ).drop("_others")


def mean_center(vectors: DataFrame) -> DataFrame:
    """Subtract each vector's own mean from its values."""
    return extend(vectors, vals=V.centered())


def mean_ratio(vectors: DataFrame) -> DataFrame:
    """Divide each vector by its own mean, dropping those whose mean is 0."""
    return extend(vectors.filter(f"{V.mean()} <> 0"), vals=V.divide_by_mean())


def prepare_for_cosine(vectors: DataFrame, center: bool) -> DataFrame:
    """Optionally mean-center the vectors, and drop those with zero norm, for which the cosine is undefined."""
    return (
        mean_center(vectors.filter(f"NOT {V.is_constant()}"))
        if center
        else vectors.filter(f"NOT {V.is_zero()}")
    )


def unit_vectors(vectors: DataFrame, center: bool = True) -> DataFrame:
    """Return L2-normalized vectors, whose dot products are cosine similarities."""
    return extend(prepare_for_cosine(vectors, center), vals=V.l2_normalize())


def cast_ids_to_string(vectors: DataFrame) -> DataFrame:
    return extend(vectors, item_id="string(item_id)")


def vector_norms(vectors: DataFrame) -> DataFrame:
    """Compute each vector's feature count, mean, and L2 norm before and after centering."""
    return extend(vectors, centered=V.centered()).selectExpr(
        "item_id",
        "size(names) AS n_features",
        f"{V.mean()} AS mean_value",
        f"{V.norm()} AS raw_norm",
        f"least({V.norm('centered')}, {V.norm()}) AS centered_norm",
        f"{V.is_zero()} AS zero_raw",
        f"{V.is_constant()} AS zero_centered",
    )


def feature_summary(vectors: DataFrame) -> DataFrame:
    """Compute each feature's coverage, range, mean and population standard deviation over the items that have it."""
    return aggregate_by(
        explode_features(extend(vectors, own_mean=V.mean())),
        ["feature"],
        n_items="count(*)",
        n_zero="count_if(value = 0)",
        n_at_mean="count_if(value = own_mean)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        stddev_value="if(min(value) = max(value), 0D, stddev_pop(value))",
    )


def standardize(vectors: DataFrame) -> DataFrame:
    """Convert each value to a z-score using its feature's mean and standard deviation."""
    feature_stats = feature_summary(vectors).select(
        "feature", "mean_value", "stddev_value"
    )
    entries = lookup(explode_features(vectors), feature_stats, "feature")
    return pack_features(
        extend(
            entries, value="coalesce(try_divide(value - mean_value, stddev_value), 0)"
        ),
        ["item_id"],
    )


def upsert_vectors(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert whole vectors by ``item_id``, recording the outcome for each item in ``action``.

    If the incoming ids are few enough to broadcast, the vectors of all other items are not shuffled.
    """
    updates = stage(incoming)
    ids = stage(updates.part(updates.df.select("item_id")))
    if not ids.is_small:
        return _merge_by_full_join(current, updates.df)
    retained = lookup(current, ids, "item_id", "left_anti").selectExpr(
        "item_id", "'kept' AS action", "names", "vals"
    )
    return _merge_by_full_join(
        filter_by_keys(current, ids, "item_id"), updates.df
    ).unionByName(retained)


def _merge_by_full_join(current: DataFrame, incoming: DataFrame) -> DataFrame:
    old = current.selectExpr("item_id", "names AS old_names", "vals AS old_vals")
    return old.join(incoming, "item_id", "full").selectExpr(
        "item_id",
        """CASE WHEN old_names IS NULL THEN 'inserted'
                WHEN names IS NULL THEN 'kept'
                WHEN names = old_names AND vals = old_vals THEN 'unchanged'
                ELSE 'updated' END AS action""",
        "coalesce(names, old_names) AS names",
        "coalesce(vals, old_vals) AS vals",
    )


def to_stored_format(vectors: DataFrame) -> DataFrame:
    """Zip ``names`` and ``vals`` back into a single ``features`` array."""
    return (
        extend(vectors, names=V.to_entries())
        .withColumnRenamed("names", "features")
        .drop("vals")
    )
