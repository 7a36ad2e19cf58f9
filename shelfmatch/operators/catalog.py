"""Cleaning and profiling of a typed product catalog."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from shelfmatch.functions.sql import (
    array_of_structs,
    column,
    extend,
    aggregate_by,
    text,
)
from shelfmatch.operators.staging import stage

# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%.
SKETCH_BITS = 15


def remaining_columns(columns: Iterable[str], drop: Iterable[str]) -> list[str]:
    """Return the columns not listed in ``drop``. Raise ``ValueError`` if ``drop`` names an unknown column."""
    columns, drop = list(columns), set(drop)
    if unknown := sorted(drop.difference(columns)):
        raise ValueError(f"Cannot drop {unknown}: the catalog has only {columns}.")
    return [name for name in columns if name not in drop]


def nan_to_null(products: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [
        name for name, dtype in products.dtypes if dtype in ("double", "float")
    ]
    return extend(
        products, **{name: f"nanvl({column(name)}, NULL)" for name in float_cols}
    )


def drop_incomplete(products: DataFrame, attributes: Iterable[str]) -> DataFrame:
    """Drop products with a null or NaN attribute. Blank strings do not count as missing."""
    return products.dropna(subset=[column(name) for name in attributes])


def value_counts(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the count and share of products for each label of each attribute."""
    labels = _rows_of(
        products,
        (
            {"attribute": text(name), "label": f"string({column(name)})"}
            for name in attributes
        ),
    )
    counts = stage(
        aggregate_by(labels, ["attribute", "label"], n_products="count(*)"),
        total="sum(n_products)",
    )
    return extend(
        counts.df,
        share=f"try_divide(n_products, {(counts.figures['total'] or 0) // len(attributes)}L)",
    )


def attribute_agreement(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """For each ordered pair of attributes, measure how often the first one's label predicts the second's."""
    attribute_pairs = list(combinations(attributes, 2))
    label_pairs = _rows_of(
        products,
        (
            {
                "pair": str(index),
                "a": f"string({column(a)})",
                "b": f"string({column(b)})",
            }
            for index, (a, b) in enumerate(attribute_pairs)
        ),
    )
    pair_counts = aggregate_by(label_pairs, ["pair", "a", "b"], n="count(*)")
    name_a, name_b = (
        f"array({', '.join(map(text, side))})[pair]" for side in zip(*attribute_pairs)
    )
    pair_cols = ["given_attribute", "other_attribute"]
    directed_counts = pair_counts.selectExpr(
        "n",
        f"stack(2, {name_a}, {name_b}, a, {name_b}, {name_a}, b) AS ({', '.join(pair_cols)}, given)",
    )
    label_stats = aggregate_by(
        directed_counts,
        [*pair_cols, "given"],
        kinds="count(*)",
        commonest="max(n)",
        n="sum(n)",
    )
    return aggregate_by(
        label_stats,
        pair_cols,
        n_combinations="sum(kinds)",
        agreement="sum(commonest) / sum(n)",
    )


def missing_values(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count the products missing each attribute, and those missing only that attribute, in a single pass."""
    null_checks = [f"{column(name)} IS NULL" for name in attributes]
    with_null_count = extend(
        nan_to_null(products), _gaps=" + ".join(f"int({cond})" for cond in null_checks)
    )
    return _rows_of(
        with_null_count,
        (
            {
                "attribute": text(name),
                "n_missing": f"count_if({cond})",
                "n_only_gap": f"count_if({cond} AND _gaps = 1)",
            }
            for name, cond in zip(attributes, null_checks)
        ),
    )


def estimate_cardinality(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Estimate each attribute's distinct count with a fixed-size sketch, which avoids shuffling labels."""
    return _rows_of(
        products,
        (
            {
                "attribute": text(name),
                "n_products": "count(*)",
                "n_labels": f"hll_sketch_estimate(hll_sketch_agg(xxhash64({column(name)}), {SKETCH_BITS}))",
            }
            for name in attributes
        ),
    )


def _rows_of(df: DataFrame, records: Iterable[dict[str, str]]) -> DataFrame:
    """Explode each row, or the table's aggregates, into one row per record of SQL expressions."""
    return df.selectExpr(f"{array_of_structs(records)} AS records").selectExpr(
        "inline_outer(records)"
    )
