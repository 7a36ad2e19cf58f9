"""One-hot encoding: each attribute value becomes a separate feature, so the order of codes does not matter."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from shelfmatch.functions import json_objects
from shelfmatch.functions.sql import column, extend, with_columns_once, text
from shelfmatch.operators.encoding import assign_label_codes, unpivot_labels
from shelfmatch.operators.vectors import pack_features


def one_hot(
    items: DataFrame,
    attributes: Sequence[str],
    list_cols: Sequence[str] = (),
    json_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a one-hot vector for each ``item_id``, with features named ``<attribute>=<code>``.

    Columns in ``list_cols`` are split on commas, ignoring empty elements. Columns in ``json_cols`` hold JSON,
    and each top-level key with a string value becomes the attribute ``<column>.<key>``. Input that is not exactly
    one JSON object with distinct keys is ignored. Keys and values are never collected to the driver.
    """
    nested_labels = [
        *(_pieces(items, name) for name in list_cols),
        *(_string_members(items, name) for name in json_cols),
    ]
    text_labels = (extend(df, number_label="double(NULL)") for df in nested_labels)
    labels = reduce(
        DataFrame.unionByName, text_labels, unpivot_labels(items, attributes, "item_id")
    )
    features = assign_label_codes(labels).selectExpr(
        "item_id", "concat(attribute, '=', code) AS feature", "1D AS value"
    )
    return pack_features(features, ["item_id"])


def _pieces(items: DataFrame, name: str) -> DataFrame:
    elements = f"array_except(split({column(name)}, ','), array(''))"
    return items.selectExpr(
        "item_id", f"{text(name)} AS attribute", f"explode({elements}) AS text_label"
    )


def _string_members(items: DataFrame, name: str) -> DataFrame:
    parsed = with_columns_once(
        items.select("item_id", column(name)),
        _parsed=json_objects.wrap_json(column(name)),
    )
    objects = extend(parsed, _members=json_objects.members("_parsed"))
    entries = objects.filter(
        f"NOT {json_objects.has_duplicate_keys('_members')}"
    ).selectExpr("item_id", "explode(_members)")
    return entries.filter(
        f"startswith(value, {text(json_objects.STRING_MARKER)})"
    ).selectExpr(
        "item_id",
        f"concat({text(name + '.')}, substr(key, 2)) AS attribute",
        "substr(value, 2) AS text_label",
    )
