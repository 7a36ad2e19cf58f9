"""Label encoding: map each value to its index among the attribute's sorted distinct values.

Numbers sort numerically and strings by code point. Dictionaries stay distributed, because a high-cardinality
attribute such as the product name has about as many labels as the catalog has rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    ShortType,
)

from shelfmatch.functions.sql import column, extend, aggregate_by, text
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.ordering import number_rows
from shelfmatch.operators.staging import Rows, split_by, stage

_LABEL_COLUMNS = ["attribute", "number_label", "text_label"]


def label_dictionary(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per attribute and label: ``attribute``, ``code``, ``text_label``, ``number_label``."""
    return _with_codes(_distinct_labels(products, attributes))


def new_labels(
    dictionary: DataFrame, products: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return dictionary rows for unseen labels in ``products``, with codes continuing from those in ``dictionary``."""
    unseen = _with_codes(
        _distinct_labels(products, attributes).subtract(
            dictionary.select(*_LABEL_COLUMNS)
        )
    )
    offsets = aggregate_by(dictionary, ["attribute"], taken="max(code) + 1")
    return extend(
        unseen.join(broadcast(offsets), "attribute", "left"),
        code="code + coalesce(taken, 0)",
    ).drop("taken")


def label_encode(
    products: DataFrame, attributes: Sequence[str], dictionary: Rows | None = None
) -> DataFrame:
    """Replace each attribute value with its code. Missing values and labels not in the dictionary become null.

    Each attribute is joined separately, so only high-cardinality attributes require a shuffle.
    """
    dictionary = stage(
        label_dictionary(products, attributes) if dictionary is None else dictionary
    )
    dtypes, encoded = dict(products.dtypes), products
    for index, (name, entries) in enumerate(
        split_by(dictionary, "attribute", attributes).items()
    ):
        cast_expr = f"cast({_label_key_column(products, name)} AS {dtypes[name]})"
        codes = entries.df.selectExpr(
            f"try_{cast_expr} AS {column(name)}", f"code AS _code_{index}"
        )
        encoded = lookup(encoded, entries.view(codes), name, "left")
    code_cols = {name: f"_code_{index}" for index, name in enumerate(attributes)}
    return encoded.selectExpr(
        *(
            f"{code_cols.get(name, column(name))} AS {column(name)}"
            for name in products.columns
        )
    )


def assign_item_ids(products: DataFrame, order_by: str, first: int = 1) -> DataFrame:
    """Assign consecutive item ids, ordered by the unique column ``order_by``."""
    return number_rows(products, [order_by], "item_id", first).df.selectExpr(
        "item_id", *map(column, products.columns)
    )


def assign_label_codes(labels: DataFrame) -> DataFrame:
    """Add ``code`` to rows with the ``unpivot_labels`` schema. The attributes need not be known in advance."""
    labels = stage(labels)
    fill_exprs = {
        "number_label": "coalesce(number_label, 0)",
        "text_label": "coalesce(text_label, '')",
    }
    dictionary = _with_codes(labels.df.select(_LABEL_COLUMNS).distinct())
    return lookup(
        labels.view(extend(labels.df, **fill_exprs)),
        extend(dictionary, **fill_exprs),
        _LABEL_COLUMNS,
    )


def unpivot_labels(
    products: DataFrame, attributes: Sequence[str], *keys: str
) -> DataFrame:
    """Unpivot to one row per non-missing value, with ``keys``, ``attribute``, ``number_label`` and ``text_label``."""

    def build_stack_args(name: str) -> str:
        is_numeric = isinstance(products.schema[name].dataType, NumericType)
        number_expr = (
            f"nanvl(double({column(name)}), NULL)" if is_numeric else "double(NULL)"
        )
        text_expr = (
            f"string({column(name)})"
            if _label_key_column(products, name) == "text_label"
            else "string(NULL)"
        )
        return f"{text(name)}, {number_expr}, {text_expr}"

    labels = products.selectExpr(
        *keys,
        f"stack({len(attributes)}, {', '.join(map(build_stack_args, attributes))}) AS ({', '.join(_LABEL_COLUMNS)})",
    )
    return labels.filter("number_label IS NOT NULL OR text_label IS NOT NULL")


def _distinct_labels(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return unpivot_labels(products, attributes).distinct()


def _label_key_column(products: DataFrame, name: str) -> str:
    """Return an attribute's dictionary join key. Numeric types that can lose precision as doubles use the text."""
    fits_double = ByteType | ShortType | IntegerType | FloatType | DoubleType
    return (
        "number_label"
        if isinstance(products.schema[name].dataType, fits_double)
        else "text_label"
    )


def _with_codes(labels: DataFrame) -> DataFrame:
    numbered = number_rows(labels, _LABEL_COLUMNS, "position")
    offsets = numbered.part(
        aggregate_by(numbered.df, ["attribute"], start="min(position)")
    )
    return lookup(numbered.df, offsets, "attribute").selectExpr(
        "attribute", "int(position - start) AS code", "text_label", "number_label"
    )
