"""Find benchmark items in documents with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, WWW 2008).

Items are split into sliding *windows* of consecutive words. Each window is compared with document *spans*
of the same length, with both represented as bags of word shingles:

1. A span cannot match if too few of its shingles appear in the benchmark. A Bloom filter applies this bound
   during the scan, which emits only candidate *passages*. These are then deduplicated.
2. Shingles are sorted by ascending frequency. Two bags with enough overlap must share a shingle in their
   prefixes, so only the prefixes are joined.
3. Length and positional filters prune the candidate pairs, and containment is verified exactly for the rest.

The benchmark remains a distributed table throughout, so there is no limit on its size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from shelfmatch.functions.sql import (
    column,
    extend,
    with_columns_once,
    literal_at,
    aggregate_by,
)
from shelfmatch.llm import bloom
from shelfmatch.llm.batches import (
    with_arrow_columns,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    concat_ranges,
)
from shelfmatch.llm.rows import join_results, row_key, text_of
from shelfmatch.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    shingle_hashes,
    split_words,
)
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import Staged, stage, stage_as_files


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Text is tokenized on non-alphanumeric ASCII characters, with A-Z lower-cased. Items are split into sliding
    windows of ``window_words`` words; a shorter item is a single window. A span matches a window if it
    has at least the fraction ``containment`` of the window's shingles, in any order. With ``verbatim``,
    it must also equal the window word for word. ``filter_bytes`` caps the size of the broadcast Bloom
    filter; an undersized filter lets more passages into the join but gives the same result.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    verbatim: bool = True
    filter_bytes: int = 32 << 20

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need at least one word, and containment must lie in (0, 1]."
            )
        if self.verbatim and self.containment < 1:
            raise ValueError("A containment below 1 needs verbatim=False.")

    def width(self, window_size: int) -> int:
        """Return the number of words per shingle for a window of ``window_size`` words."""
        return min(self.shingle_words, window_size)

    def needed(self, window_size: int) -> int:
        """Return the minimum number of shingles a span must share with a window of ``window_size`` words."""
        return max(
            1,
            math.ceil(
                round(self.containment * (window_size - self.width(window_size) + 1), 9)
            ),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Check each document for overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Return the id, ``n_words``, ``hit_words`` (positions of the words covered by a matching window), the
    sorted ``item_ids`` of those windows, and a ``contaminated`` flag. Null and empty texts have no words,
    in both documents and items. Items with the same id are treated as one. An item with a null id still
    flags a document but is not listed. Long texts are not truncated, and no other column is read. Empty
    ``docs`` returns no rows, and an empty ``benchmark`` flags nothing.
    """
    scanned, hits = _scan_and_match(docs, benchmark, config, id_col, text_col)
    return lookup(
        scanned.df.select("row", "n_words"), hits, "row", "left", skewed=False
    ).selectExpr(
        f"row.id AS {column(id_col)}",
        "n_words",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
        "hit_words IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    _, hits = _scan_and_match(docs, benchmark, config, id_col, text_col)
    joined, flag_col = join_results(
        docs, hits.selectExpr("row", "true AS verdict"), id_col, text_col
    )
    return joined.filter(col(flag_col).isNull()).drop(flag_col)


def containment_join(
    spans: DataFrame, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each distinct ``phrase`` in ``spans`` to every ``phrase`` in ``windows`` that it contains.

    Phrases are space-separated words. The result has the columns ``span`` and ``window``.
    """
    last_rank_expr = "max(greatest(span_rank, window_rank))"
    candidates = prefix_candidates(spans, windows, config)
    pairs = aggregate_by(
        candidates, ["span", "window", "needed"], shared="count(*)", last=last_rank_expr
    )
    # Positional filter: only shingles after the last shared one can add to the overlap.
    filtered_pairs = pairs.filter("shared + size(window.bag) - 1 - last >= needed")
    matches = filtered_pairs.filter(
        "size(array_intersect(span.bag, window.bag)) >= needed"
    )
    return matches.selectExpr("span.phrase AS span", "window.phrase AS window")


def prefix_candidates(
    spans: DataFrame, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return candidate (``span``, ``window``) pairs, with one row per signature shared by their prefixes.

    A signature is normally one prefix shingle. With full containment, matching bags are equal, and so are
    their prefixes of any length. The signature is then extended with more shingles until it is expected to
    be unique. This limits join fan-out even for text with no rare shingles, such as tables of digits.
    """
    tagged_phrases = spans.selectExpr("phrase", "true AS is_span").union(
        windows.selectExpr("phrase", "false")
    )
    phrases = aggregate_by(
        tagged_phrases, ["phrase"], is_span="any(is_span)", is_window="any(NOT is_span)"
    )
    shingles = stage(_shingles(phrases, config), phrases="count_if(offset = 0)")
    frequencies = aggregate_by(shingles.df, ["shingle"], frequency="count(*)")
    sorted_bags = aggregate_by(
        lookup(shingles, frequencies, "shingle"),
        ["phrase", "size", "is_span", "is_window"],
        bag="sort_array(collect_list(struct(frequency, shingle, offset)))",
    )
    min_overlap = literal_at(map(config.needed, range(config.window_words + 1)), "size")
    selectivity = f"token.frequency / {max(shingles.figures['phrases'], 1)}"
    expected_matches = f"aggregate(slice(bag, 2, i), double(bag[0].frequency), (n, token) -> n * {selectivity})"
    signature_size = (
        f"1 + size(filter(bag, (_, i) -> {expected_matches} > 1))"
        if config.containment == 1
        else "1"
    )
    # When word order matters, include each shingle's offset in the signature.
    hashes = f"transform(bag, token -> xxhash64(token.shingle{', token.offset' * config.verbatim}))"
    ranked = extend(
        extend(sorted_bags, needed=f"int({min_overlap})"),
        rank="explode(sequence(0, size(bag) - needed))",
    )
    prefixes = stage(
        extend(
            ranked,
            signature=f"xxhash64(slice({hashes}, rank + 1, {signature_size}))",
            bag="bag.shingle",
        )
    )

    def select_side(name: str) -> DataFrame:
        side_cols = f"struct(phrase, bag) AS {name}", f"rank AS {name}_rank"
        return prefixes.df.filter(f"is_{name}").selectExpr(
            "signature", "size", "needed", *side_cols
        )

    # The length filter is part of the join key.
    candidates = lookup(
        prefixes.view(select_side("span")),
        prefixes.part(select_side("window")),
        ["signature", "size", "needed"],
    )
    return (
        candidates.filter("span.phrase = window.phrase")
        if config.verbatim
        else candidates
    )


def _scan_and_match(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    id_col: str,
    text_col: str,
) -> tuple[Staged, DataFrame]:
    """Return each scanned ``row`` with its ``n_words``, and the ``hit_words`` and ``item_ids`` of contaminated rows."""
    windows = stage(_item_windows(benchmark, config), sizes="collect_set(size)")
    window_sizes = sorted(windows.figures["sizes"])
    texts = docs.select(row_key(id_col, text_col), text_of(text_col).alias("text"))
    scanned = stage_as_files(
        _with_passages(
            texts, _build_shingle_filter(windows, config), window_sizes, config
        ).drop("text")
    )

    occurrences = extend(
        scanned.df.selectExpr("row", "inline(passages)"),
        passage="unhex(sha2(phrase, 256))",
    )
    passages = occurrences.select("passage", "phrase").distinct()
    spans = stage(
        _explode_windows(
            passages.withColumn("size", explode(lit(window_sizes).cast("array<int>"))),
            "passage",
        )
    )
    matches = containment_join(spans.df, windows.df, config)
    items = windows.view(windows.df.selectExpr("phrase AS window", "item_ids"))
    item_matches = lookup(matches, items, "window", skewed=not config.verbatim)
    span_hits = lookup(
        spans, item_matches.selectExpr("span AS phrase", "item_ids"), "phrase"
    )
    passage_hits = _merge_hits(
        span_hits, "passage", "sequence(offset, offset + size - 1)"
    )
    occurrence_hits = lookup(stage(occurrences.drop("phrase")), passage_hits, "passage")
    return scanned, _merge_hits(
        occurrence_hits, "row", "transform(hit_words, word -> word + start)"
    )


def _merge_hits(hits: DataFrame, key_col: str, positions_expr: str) -> DataFrame:
    def union_arrays(array_expr: str) -> str:
        return f"sort_array(array_distinct(flatten(collect_set({array_expr}))))"

    return aggregate_by(
        hits,
        [key_col],
        hit_words=union_arrays(positions_expr),
        item_ids=union_arrays("item_ids"),
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct window as a ``phrase`` of ``size`` words, with the ``item_ids`` that contain it."""

    def normalize(texts: pa.Array) -> list:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        offsets = words.starts[words.firsts].tolist()
        phrases = [
            words.joined[start:end].removesuffix(b" ")
            for start, end in zip(offsets, offsets[1:])
        ]
        return [phrases, np.minimum(np.diff(words.firsts), config.window_words)]

    items = with_arrow_columns(
        benchmark.select("item_id", "text"),
        normalize,
        "phrase string, size int",
        text_of("text"),
    )
    return aggregate_by(
        _explode_windows(items.filter("size > 0"), "item_id"),
        ["phrase", "size"],
        item_ids="collect_set(item_id)",
    )


def _explode_windows(phrases: DataFrame, key_col: str) -> DataFrame:
    """Explode each ``phrase`` into sliding windows of ``size`` words, each with its ``offset``."""
    tokenized = with_columns_once(phrases, words="split(phrase, ' ')").filter(
        "size <= size(words)"
    )
    windows_expr = "transform(sequence(1, size(words) - size + 1), first -> concat_ws(' ', slice(words, first, size)))"
    return tokenized.selectExpr(
        key_col, "size", f"posexplode({windows_expr}) AS (offset, phrase)"
    )


def _shingles(phrases: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per ``shingle`` of each phrase. Duplicates are numbered so the bag can be treated as a set."""
    tokenized = with_columns_once(phrases, words="split(phrase, ' ')")
    width = f"least({config.shingle_words}, size(words))"
    shingles_expr = f"transform(sequence(1, size(words) - {width} + 1), first -> concat_ws(' ', slice(words, first, {width})))"
    numbered_expr = "transform(plain, (one, i) -> concat(one, '#', size(filter(slice(plain, 1, i), other -> other = one))))"
    columns = (
        *phrases.columns,
        "size(words) AS size",
        f"posexplode({numbered_expr}) AS (offset, shingle)",
    )
    return with_columns_once(tokenized, plain=shingles_expr).selectExpr(*columns)


def _build_shingle_filter(windows: Staged, config: MatchConfig) -> np.ndarray:
    """Build a Bloom filter of all shingles in the benchmark windows."""
    n_blocks = bloom.required_blocks(
        windows.rows * config.window_words, config.filter_bytes
    )

    def compute_filter_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["phrase"], b" ")
            sizes = np.diff(words.firsts)
            word_hashes = words.hashes()
            widths = np.minimum(sizes, config.shingle_words)
            for width in np.unique(widths):
                starts = concat_ranges(
                    words.firsts[:-1][widths == width],
                    sizes[widths == width] - width + 1,
                )
                block, bits = bloom.compute_probes(
                    np.unique(shingle_hashes(word_hashes, width)[starts]), n_blocks
                )
                yield pa.record_batch({"block": block, "bits": bits.view(np.int64)})

    partial_blocks = map_batches(
        windows.df.select("phrase"), compute_filter_bits, "block bigint, bits bigint"
    )
    merged_blocks = aggregate_by(
        partial_blocks, ["block"], bits="bit_or(bits)"
    ).toArrow()
    bloom_filter = np.zeros(n_blocks, np.uint64)
    bloom_filter[merged_blocks["block"].to_numpy()] = (
        merged_blocks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _with_passages(
    texts: DataFrame,
    bloom_filter: np.ndarray,
    window_sizes: Sequence[int],
    config: MatchConfig,
) -> DataFrame:
    """Add ``n_words`` and ``passages``, the word ranges covered by spans with enough Bloom filter hits."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_passages(batch: pa.Array) -> list:
        words = split_words(batch, ASCII_NON_ALPHANUMERIC)
        starts, ends = _find_candidate_passages(
            words, broadcast_filter.value, window_sizes, config
        )
        row_indices = np.searchsorted(words.firsts, starts, side="right") - 1
        relative_starts = pa.array(starts - words.firsts[row_indices], pa.int32())
        phrases = pa.array(words.phrases(starts, ends), pa.string())
        passages = pa.StructArray.from_arrays(
            [relative_starts, phrases], ["start", "phrase"]
        )
        return [
            np.diff(words.firsts),
            to_list_array(passages, np.searchsorted(starts, words.firsts)),
        ]

    return with_arrow_columns(
        texts,
        extract_passages,
        "n_words bigint, passages array<struct<start: int, phrase: string>>",
        "text",
    )


def _find_candidate_passages(
    words: Words,
    bloom_filter: np.ndarray,
    window_sizes: Sequence[int],
    config: MatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = words.hashes()
    cumulative_hits_by_width = {
        width: sizes_to_offsets(
            bloom.holds(bloom_filter, shingle_hashes(word_hashes, width))
        )
        for width in set(map(config.width, window_sizes))
    }
    # Length of the longest candidate span starting at each word.
    max_span_sizes = np.zeros(len(word_hashes), np.int32)
    for size in window_sizes:
        cumulative_hits = cumulative_hits_by_width[config.width(size)]
        n_shingles = size - config.width(size) + 1
        starts = np.flatnonzero(
            cumulative_hits[n_shingles:] - cumulative_hits[:-n_shingles]
            >= config.needed(size)
        )
        text_ends = words.firsts[np.searchsorted(words.firsts, starts, side="right")]
        max_span_sizes[starts[starts + size <= text_ends]] = size
    starts = np.flatnonzero(max_span_sizes)
    max_ends = np.maximum.accumulate(starts + max_span_sizes[starts])
    is_passage_start = starts >= np.concatenate([[0], max_ends])[:-1]
    return starts[is_passage_start], max_ends[np.roll(is_passage_start, -1)]
