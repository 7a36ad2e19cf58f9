"""Item vectors as JSON lines: one flat object per item, with ``ItemID`` and arbitrary feature keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions import json_objects
from shelfmatch.functions import vectors as V
from shelfmatch.functions.sql import (
    column,
    extend,
    with_columns_once,
    aggregate_by,
    text,
)
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.ordering import top_k
from shelfmatch.operators.staging import stage
from shelfmatch.sources import files
from shelfmatch.sources.store import Outputs, Table, data_paths

ID_KEY = "ItemID"

_MARKED_ID = text(json_objects.STRING_MARKER + ID_KEY)
_ITEM_ID = (
    rf"try_cast(regexp_extract(_members[{_MARKED_ID}], r'\A~?(-?[0-9]+)\z') AS bigint)"
)
_FEATURES = f"""sort_array(transform(
    filter(map_entries(_members), e -> e.key <> {_MARKED_ID}),
    e -> named_struct('feature', substr(e.key, 2), 'feature_value', try_cast(e.value AS double))))"""
_REASON = f"""CASE
    WHEN _members IS NULL THEN 'malformed'
    WHEN {json_objects.has_duplicate_keys("_members")} THEN 'repeated_key'
    WHEN item_id IS NULL THEN 'bad_id'
    WHEN size(_features) = 0 THEN 'no_features'
    WHEN NOT {V.all_finite("_features.feature_value")} THEN 'bad_value'
END"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``json_text`` column into ``item_id``, ``names``, ``vals`` and ``reason``.

    ``reason`` is null for a valid line: one standard JSON object with unique keys, a 64-bit
    integer ID (quoted or not) and at least one feature, all finite numbers. Only invalid lines
    keep their raw text. Other columns pass through.
    """
    parsed_df = with_columns_once(lines, _wrapped=json_objects.wrap_json("json_text"))
    parsed_df = extend(parsed_df, _members=json_objects.members("_wrapped"))
    parsed_df = extend(
        with_columns_once(parsed_df, item_id=_ITEM_ID, _features=_FEATURES),
        reason=_REASON,
    )
    return extend(
        parsed_df,
        item_id="if(reason <=> 'repeated_key', NULL, item_id)",
        names="_features.feature",
        vals="_features.feature_value",
        json_text="if(reason IS NULL, NULL, json_text)",
    ).drop("_wrapped", "_members", "_features")


def invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").drop("item_id", "names", "vals")


def valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "json_text")


def latest_vectors(parsed_df: DataFrame, order_col: str) -> DataFrame:
    """Return the latest valid vector for each item, as determined by ``order_col``."""
    return top_k(valid_lines(parsed_df), ["item_id"], f"{order_col} DESC", 1).select(
        "item_id", "names", "vals"
    )


def classify_lines(parsed_df: DataFrame) -> DataFrame:
    """Assign each numbered line a status: its rejection reason, 'superseded' or 'ok'."""
    duplicates_df = aggregate_by(
        valid_lines(parsed_df), ["item_id"], last_line="max(line_no)", n="count(*)"
    ).filter("n > 1")
    lines = parsed_df.selectExpr(
        "line_no",
        "reason",
        "item_id",
        "if(reason IS NULL, size(names), NULL) AS n_features",
    )
    return lookup(lines, duplicates_df, "item_id", "left").selectExpr(
        "line_no",
        "coalesce(reason, if(line_no < last_line, 'superseded', 'ok')) AS status",
        "item_id",
        "n_features",
    )


def vector_snapshot(outputs: Outputs) -> Table:
    schema = "item_id bigint, names array<string>, vals array<double>"
    return outputs.table(
        "vector_snapshot", schema=schema, **files.point_lookup_options("item_id")
    )


def read_vectors(
    spark: SparkSession, paths: files.Paths, outputs: Outputs, strict: bool = False
) -> DataFrame:
    """Read JSON-lines files as vectors. Invalid lines are quarantined, and fail the job if ``strict``.

    Vectors are stored in ``vector_snapshot``, clustered by ID. Until the files change, later calls with the
    same outputs avoid parsing and shuffling, and a filter on the ID skips nearly all of the snapshot.
    """
    paths = data_paths(spark, paths)
    snapshot = vector_snapshot(outputs)
    load_id = files.fingerprint(spark, paths, strict)
    if not snapshot.holds(load_id):
        parsed_df = stage(parse_lines(files.read_lines(spark, paths, "json_text"))).df
        outputs.set_aside("invalid_lines", invalid_lines(parsed_df), strict)
        snapshot.replace(
            latest_vectors(parsed_df, "position").sortWithinPartitions("item_id"),
            load_id,
        )
    return snapshot.read()


def vectors_to_json_lines(vectors: DataFrame) -> DataFrame:
    """Serialize vectors to JSON lines. The ID is concatenated as text, because a double would lose precision."""
    members = "substr(to_json(map_from_arrays(names, vals)), 2)"
    return vectors.selectExpr(
        f"""concat('{{"{ID_KEY}":', item_id, ',', {members}) AS value"""
    )


def columns_to_json_lines(
    items: DataFrame, features: Sequence[str], with_id: bool = True
) -> DataFrame:
    """Serialize a table with one column per feature to JSON lines, omitting null features."""
    members = [*map(column, features), *([f"item_id AS {ID_KEY}"] if with_id else [])]
    return items.selectExpr(
        f"to_json(struct({', '.join(members)}), map('ignoreNullFields', 'true')) AS value"
    )
