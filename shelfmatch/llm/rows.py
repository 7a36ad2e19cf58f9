"""Helpers for selecting document text and joining results from a narrow projection back to the source rows."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from shelfmatch.functions.sql import column, aggregate_by
from shelfmatch.llm import bloom
from shelfmatch.operators.staging import Rows, Staged, stage

# The Bloom filter of result keys is broadcast as a table of at most two million blocks.
KEY_FILTER_BYTES = 16 << 20


def text_of(text_col: str) -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings.

    Spark accepts malformed UTF-8, which Python cannot decode.
    """
    return make_valid_utf8(coalesce(col(column(text_col)).cast("string"), lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key named ``row`` that distinguishes different texts with the same id.

    Keys sort by id, with null ids last.
    """
    doc_id = col(column(id_col))
    fields = (
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        xxhash64(text_of(text_col)).alias("content"),
    )
    return struct(*fields).alias("row")


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    docs: DataFrame, results: Rows, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Left-join the ``verdict`` column of ``results`` to ``docs`` on the ``row`` key.

    Return the joined DataFrame and the generated name of the added column, which is null for unmatched rows.
    The results are broadcast if their measured size allows. Otherwise only the candidate matches from
    ``split_by_bloom_filter`` are shuffled, and the remaining rows bypass the join.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    results = stage(results)
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    renamed = results.df.selectExpr(f"row AS {key_col}", f"verdict AS {result_col}")
    if results.is_small:
        return keyed.join(broadcast(renamed), key_col, "left").drop(key_col), result_col
    candidates, unmatched = split_by_bloom_filter(keyed, key_col, results)
    joined = candidates.join(renamed.hint("merge"), key_col, "left").drop(key_col)
    return (
        joined.union(unmatched.drop(key_col).withColumn(result_col, lit(None))),
        result_col,
    )


def keep_selected_rows(
    docs: DataFrame, candidates: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop from ``docs`` each ``row`` listed in ``candidates`` unless it is selected by the ``wins`` flag.

    Selected rows are deduplicated by row key, and unlisted rows pass through unchanged.
    """
    decisions = aggregate_by(
        candidates, ["row"], wins="any(wins)", copies="count(*)"
    ).filter("NOT wins OR copies > 1")
    results = stage(
        decisions.selectExpr("row", "struct(row, wins) AS verdict"),
        repeated="count_if(verdict.wins)",
    )
    joined, result_col = join_results(docs, results, id_col, text_col)
    retained = joined.filter(col(result_col).isNull())
    if results.figures["repeated"]:
        retained = retained.union(
            joined.filter(col(result_col)["wins"]).dropDuplicates([result_col])
        )
    return retained.drop(result_col)


def split_by_bloom_filter(
    df: DataFrame, key_col: str, results: Staged
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``results`` and rows whose key definitely is not.

    Keys are checked against a broadcast Bloom filter, so ``df`` is not shuffled.
    """
    n_blocks = bloom.required_blocks(results.rows, KEY_FILTER_BYTES)
    block_col = temp_column_name()
    bits_col = temp_column_name()
    block_expr, mask_expr = bloom.probe_sql("xxhash64(row)", n_blocks)
    bloom_filter = results.df.groupBy(expr(block_expr).alias(block_col)).agg(
        bit_or(expr(mask_expr)).alias(bits_col)
    )
    block_expr, mask_expr = bloom.probe_sql(f"xxhash64({key_col})", n_blocks)
    probed = df.withColumn(block_col, expr(block_expr)).join(
        broadcast(bloom_filter), block_col, "left"
    )
    is_candidate = expr(f"{bits_col} & {mask_expr} <=> {mask_expr}")
    return probed.filter(is_candidate).drop(block_col, bits_col), probed.filter(
        ~is_candidate
    ).drop(block_col, bits_col)
