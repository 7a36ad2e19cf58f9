"""Remove long repeated substrings from a corpus (Lee et al., ACL 2022) using a depth-limited radix sort.

Suffixes are sorted in most-significant-digit passes over their first ``window`` bytes only.
Singleton groups are dropped after each pass, so the groups that remain at full depth are exactly
the repeated windows.

The first digit is a window's *anchor* (its minimizer): the smallest hash among its short substrings. Equal
windows share an anchor, and adjacent ones usually do. The first pass therefore handles a whole *run* of
suffixes as one value, and only runs with a shared anchor are extracted and shuffled. All later digits are
raw bytes, so hashes determine only partitioning, never equality.

Boilerplate causes skew: a few hot anchors have too many runs for one task. Their runs are deduplicated,
then repartitioned by the hash of each full window.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shelfmatch.functions.sql import column, extend, with_columns_once, aggregate_by
from shelfmatch.llm import bloom
from shelfmatch.llm.batches import (
    sliding_64bit_view,
    map_batches,
    sizes_to_offsets,
    to_byte_buffers,
    concat_ranges,
)
from shelfmatch.llm.rows import (
    join_results,
    row_key,
    temp_column_name,
    split_by_bloom_filter,
    text_of,
)
from shelfmatch.operators.joins import lookup, salted_join
from shelfmatch.operators.staging import stage_as_files
from shelfmatch.session import parallelism

# Target number of suffixes per sort partition, and the maximum number of runs one anchor may contribute.
SUFFIXES_PER_SORT = 1 << 20
MAX_ANCHOR_RUNS = 1 << 13

_ANCHORS_PER_WINDOW = 4
_WINDOWS_PER_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_WINDOW = 1 << 16


def remove_repeats(
    docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same text. Matches never span texts.
    Adds or replaces ``n_bytes`` (original length), ``repeats`` (maximal removed byte ranges, as ``start``
    and ``end``) and ``kept_bytes``. The text column keeps only the characters that lost no bytes.

    Null texts, empty texts and texts shorter than the window are unchanged. Each row counts as a separate
    occurrence, so duplicate rows all lose their text, with or without ids. Long texts are scanned in
    chunks, and their runs are sorted across many tasks. Empty input returns no rows.
    """
    df, repeats_col = join_results(
        docs,
        find_repeats(docs, window, id_col, text_col).toDF("row", "verdict"),
        id_col,
        text_col,
    )
    data_col = temp_column_name()
    gaps_col = temp_column_name()
    df = df.select(
        "*", explode(array(text_of(text_col).cast("binary"))).alias(data_col)
    )
    df = extend(
        df,
        n_bytes=f"bigint(length({data_col}))",
        repeats=f"coalesce({repeats_col}, array())",
    )
    gaps_sql = f"zip_with(array(0) || repeats.end, repeats.start || array(length({data_col})), (x, y) -> array(x, y))"

    def concat_gaps(start: str, end: str) -> str:
        parts_sql = f"transform({gaps_col}, gap -> string(substring(whole, {start} + 1, {end} - {start})))"
        return f"array_join(transform(array({data_col}), whole -> {parts_sql})[0], '')"

    def align_to_char(offset: str, direction: int) -> str:
        is_char_start = "substring(whole, at + 1, 1) NOT BETWEEN X'80' AND X'BF'"
        return f"filter(sequence({offset}, {offset} + 3 * {direction}), at -> {is_char_start})[0]"

    text_sql = concat_gaps(align_to_char("gap[0]", 1), align_to_char("gap[1]", -1))
    output_exprs = {
        "kept_bytes": f"binary({concat_gaps('gap[0]', 'gap[1]')})",
        text_col: f"if({column(text_col)} IS NULL, NULL, {text_sql})",
    }
    return extend(with_columns_once(df, **{gaps_col: gaps_sql}), **output_exprs).drop(
        data_col, gaps_col, repeats_col
    )


def find_repeats(
    docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the ``row`` key and ascending ``repeats`` ranges of every text that ``remove_repeats`` would modify."""
    if not 1 <= window <= _MAX_WINDOW:
        raise ValueError(
            f"A window has between 1 and {_MAX_WINDOW} bytes, not {window}."
        )
    texts = docs.select(
        row_key(id_col, text_col), text_of(text_col).cast("binary").alias("data")
    )
    ranges = _repeated_ranges(
        extend(texts, copies="1L"), window, math.ceil(window / _ANCHORS_PER_WINDOW)
    )
    ranges_by_row = aggregate_by(
        ranges, ["row"], ranges="collect_set(struct(start, end))"
    )
    endpoints = with_columns_once(
        ranges_by_row, starts="sort_array(ranges.start)", ends="sort_array(ranges.end)"
    )
    starts_sql = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    ends_sql = "filter(ends, (end, i) -> i = size(ends) - 1 OR end < starts[i + 1])"
    merged_sql = f"zip_with({starts_sql}, {ends_sql}, (start, end) -> named_struct('start', start, 'end', end))"
    return endpoints.selectExpr("row", f"{merged_sql} AS repeats")


def find_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Radix-sort the suffixes of ``data`` within their groups by their first ``depth`` bytes.

    Return the suffixes that share that prefix with another suffix, in sorted order, and their new group ids.
    Each digit uses as many bytes as fit in one integer alongside the group id.
    """
    uint64_view = sliding_64bit_view(data, ">u8")
    sorted_bytes = 0
    while len(suffixes) and sorted_bytes < depth:
        digit_bytes = min(
            (63 - int(groups.max()).bit_length()) // 8, depth - sorted_bytes
        )
        keys = (
            groups.view(np.uint64) << 8 * digit_bytes
            | uint64_view[sorted_bytes:][suffixes] >> 64 - 8 * digit_bytes
        )
        order = np.argsort(keys, kind="stable")
        is_group_start = np.concatenate([[True], np.diff(keys[order]) != 0, [True]])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        suffixes = suffixes[order[is_tied]]
        groups = np.cumsum(is_group_start[:-1][is_tied])
        sorted_bytes += digit_bytes
    return [suffixes, groups]


def _repeated_ranges(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return byte ranges (``row``, ``start``, ``end``) of repeated windows. Each ``data`` occurs ``copies`` times."""
    runs = stage_as_files(_runs(texts, window, anchor_bytes))
    anchors = aggregate_by(
        runs.df, ["anchor"], n_runs="count(*)", is_shared="count(*) > 1 OR any(recurs)"
    )
    shared_anchors = anchors.where("is_shared").selectExpr(
        "anchor", f"n_runs > {MAX_ANCHOR_RUNS} AS is_crowded"
    )
    shared_runs = salted_join(runs, shared_anchors, ["anchor"]).drop("recurs")
    candidates = stage_as_files(
        shared_runs, suffixes="coalesce(sum(size), 0)", crowded="any(is_crowded)"
    )
    runs.release()
    n_partitions = max(
        parallelism(texts.sparkSession),
        math.ceil(candidates.figures["suffixes"] / SUFFIXES_PER_SORT),
    )
    ranges = _sort_runs(
        _with_run_data(texts, candidates.df.where("NOT is_crowded"), window),
        window,
        n_partitions,
    )
    if not candidates.figures["crowded"]:
        return ranges

    skewed_runs = _with_run_data(texts, candidates.df.where("is_crowded"), window)
    skewed_runs = stage_as_files(extend(skewed_runs, digest="unhex(sha2(data, 256))"))
    distinct_runs = aggregate_by(
        skewed_runs.df, ["digest", "anchor", "data"], copies="sum(copies)"
    )
    distinct_runs = stage_as_files(distinct_runs.withColumnRenamed("digest", "row")).df
    if anchor_bytes < window:
        relative_ranges = _repeated_ranges(distinct_runs.drop("anchor"), window, window)
    else:
        relative_ranges = _sort_runs(
            extend(distinct_runs, offset="0"), window, n_partitions
        )
    occurrences = skewed_runs.view(skewed_runs.df.select("digest", "row", "offset"))
    skewed_ranges = lookup(
        occurrences,
        stage_as_files(relative_ranges.withColumnRenamed("row", "digest")),
        "digest",
    )
    return ranges.union(
        skewed_ranges.selectExpr("row", "offset + start", "offset + end")
    )


def _runs(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return runs of ``size`` windows at ``offset`` sharing an ``anchor``. ``recurs`` means it repeats in the run."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, text_offsets = to_byte_buffers(batch["data"])
            for pos in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
                chunk = data[pos : pos + _WINDOWS_PER_STEP + window - 1]
                text_idx, anchor, offset, size, recurs = _anchored_runs(
                    chunk, text_offsets - pos, window, anchor_bytes
                )
                columns = {
                    "anchor": anchor,
                    "offset": offset.astype(np.int32),
                    "size": size.astype(np.int32),
                }
                recurs |= batch["copies"].to_numpy()[text_idx] > 1
                yield pa.record_batch(
                    {"row": batch["row"].take(text_idx), **columns, "recurs": recurs}
                )

    return map_batches(
        texts,
        find_runs,
        f"{_row_field(texts)}, anchor bigint, offset int, size int, recurs boolean",
    )


def _anchored_runs(
    data: np.ndarray, text_offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor, offset, size and recurrence flag of each run. Texts start at ``text_offsets``."""
    base_width = min(anchor_bytes, 8)
    hashes = bloom.mix(
        sliding_64bit_view(data)[: len(data) - base_width + 1] << 64 - 8 * base_width
    )
    hashes = _widen_windows(
        hashes,
        base_width,
        anchor_bytes,
        lambda x, y: (x ^ x >> 29) * np.uint64(0x9E3779B97F4A7C15) + y,
    )
    # Pack the position into the low bits so that the minimum also locates the leftmost anchor.
    packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _widen_windows(packed, 1, window - anchor_bytes + 1, np.minimum)

    text_bounds = np.clip(
        np.append(text_offsets, text_offsets - window + 1), 0, len(minimizers)
    )
    run_bounds = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, text_bounds
    )
    text_idx = np.searchsorted(text_offsets, run_bounds[:-1], side="right") - 1
    in_text = run_bounds[:-1] + window <= text_offsets[text_idx + 1]
    text_idx = text_idx[in_text]
    starts = run_bounds[:-1][in_text]
    sizes = np.diff(run_bounds)[in_text]
    anchor = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
    offset = starts - text_offsets[text_idx]
    # Periodic text repeats the same anchor. Merge its consecutive runs, up to the length of a window.
    heads = np.flatnonzero(
        np.diff([text_idx, anchor, offset // window], prepend=-1).any(axis=0)
    )
    bounds = np.append(heads, len(text_idx))
    return (
        text_idx[heads],
        anchor[heads],
        offset[heads],
        np.diff(sizes_to_offsets(sizes)[bounds]),
        np.diff(bounds) > 1,
    )


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _with_run_data(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Join runs to their texts and extract the bytes that each run's windows cover as ``data``."""
    runs_by_row = stage_as_files(
        aggregate_by(runs, ["row"], runs="collect_set(struct(anchor, offset, size))")
    )
    joined = split_by_bloom_filter(texts, "row", runs_by_row)[0].join(
        runs_by_row.df.hint("merge"), "row"
    )
    slice_sql = f"struct(run.anchor, run.offset, substring(whole, run.offset + 1, run.size + {window - 1}))"
    # Each read of a binary column copies it. Wrapping it in a one-element array reads it once for all runs.
    slices_sql = (
        f"transform(array(data), whole -> transform(runs, run -> {slice_sql}))[0]"
    )
    return joined.selectExpr(
        "row", "copies", f"inline({slices_sql}) AS (anchor, offset, data)"
    )


def _sort_runs(runs: DataFrame, window: int, n_partitions: int) -> DataFrame:
    """Sort the suffixes of the runs' ``data`` and return the byte ranges covered by repeated windows."""
    schema = DataType.fromDDL(f"{_row_field(runs)}, start int, end int")
    arrow_schema = to_arrow_schema(schema)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = pa.concat_batches(list(batches))
        # Dictionary-encode the data so that identical runs are sorted only once.
        encoded = batch["data"].dictionary_encode()
        (data, offsets), codes = (
            to_byte_buffers(encoded.dictionary),
            encoded.indices.to_numpy(),
        )
        sizes = np.diff(offsets) - window + 1
        first_digit = np.zeros(len(offsets) - 1, np.int64)
        first_digit[codes] = batch["anchor"].dictionary_encode().indices.to_numpy()
        suffixes = concat_ranges(offsets[:-1], sizes)
        repeated = np.zeros(len(data), bool)
        repeated[suffixes] = np.repeat(
            np.bincount(codes, batch["copies"].to_numpy()) > 1, sizes
        )
        repeated[
            find_equal_suffixes(data, suffixes, np.repeat(first_digit, sizes), window)[
                0
            ]
        ] = True

        continues = np.concatenate([[False], repeated[1:] & repeated[:-1], [False]])
        continues[offsets] = False
        starts = np.flatnonzero(repeated & ~continues[:-1])
        ends = np.flatnonzero(repeated & ~continues[1:]) + window
        range_offsets = np.searchsorted(starts, offsets)
        counts = np.diff(range_offsets)[codes]
        row_idx = np.repeat(np.arange(len(batch)), counts)
        idx = concat_ranges(range_offsets[codes], counts)
        shift = (batch["offset"].to_numpy() - offsets[codes])[row_idx]
        yield pa.record_batch(
            [batch["row"].take(row_idx), starts[idx] + shift, ends[idx] + shift],
            schema=arrow_schema,
        )

    shuffled = extend(
        runs, sort=f"int(pmod(xxhash64(anchor), {n_partitions}))"
    ).repartitionById(n_partitions, "sort")
    return shuffled.groupBy("sort").applyInArrow(sort_partition, schema)


def _row_field(rows: DataFrame) -> str:
    return f"row {dict(rows.dtypes)['row']}"
