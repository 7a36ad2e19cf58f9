"""Normalize catalog labels to a canonical spelling."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.operators.catalog import value_counts
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import split_by, stage


def normalize_labels(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace each label with its most frequent spelling, and count the changes per row in ``n_changed``.

    Values of an attribute are the same label if they match after NFKC normalization, lowercasing and trimming
    whitespace. Ties are broken by code point order, and nulls are preserved. Only distinct values are
    normalized, and only those that change are joined back.
    """

    @arrow_udf("string")
    def normalize_text(labels: pa.Array) -> pa.Array:
        return pa.array(
            [
                unicodedata.normalize("NFKC", label).lower().strip()
                for label in labels.to_pylist()
            ]
        )

    counts = value_counts(products, attributes).filter("label IS NOT NULL")
    spellings = stage(counts.withColumn("form", normalize_text("label")))
    canonical = aggregate_by(
        spellings.df,
        ["attribute", "form"],
        usual="min(struct(-n_products, label)).label",
    )
    changes = stage(
        lookup(spellings, canonical, ["attribute", "form"]).filter("label <> usual")
    )
    joined = products
    canonical_cols = {name: f"_usual_{index}" for index, name in enumerate(attributes)}
    for name, subset in split_by(changes, "attribute", attributes).items():
        replacements = subset.view(
            subset.df.selectExpr(
                f"label AS {column(name)}", f"usual AS {canonical_cols[name]}"
            )
        )
        joined = lookup(joined, replacements, name, "left")
    label_exprs = {
        name: f"coalesce({canonical_cols[name]}, {column(name)})" for name in attributes
    }
    n_changed = " + ".join(
        f"int({col_name} IS NOT NULL)" for col_name in canonical_cols.values()
    )
    return extend(joined, **label_exprs, n_changed=n_changed).select(
        *map(column, products.columns), "n_changed"
    )
