"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Only the longest n-grams are counted directly. ``lead`` pairs each word with the following words, padded
with nulls, so each word starts exactly one window. A shorter phrase's count is the sum over the windows
it is a prefix of, so one ROLLUP over the window counts yields every n-gram size and the total word count.

Nearly all long windows in a corpus are unique, so a prefilter pass counts hashed bigrams and trigrams
(Park, Chen and Yu, SIGMOD 1995). Each counter is an upper bound on a phrase's frequency, so a window is
null-padded from the first word that makes it provably infrequent, and duplicates are pre-aggregated in the scan.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    grouping_id,
    lead,
    lit,
    make_valid_utf8,
    posexplode,
    split,
    xxhash64,
)

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.llm.batches import (
    from_byte_buffers,
    map_batches,
    coalesce_batches,
    sizes_to_offsets,
    to_byte_buffers,
    concat_ranges,
)
from shelfmatch.llm.rows import text_of
from shelfmatch.llm.words import Words, shingle_hashes, split_words
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.ordering import top_k
from shelfmatch.operators.staging import Staged, stage_as_files
from shelfmatch.session import parallelism

UNKNOWN_LANGUAGE = "und"

# Phrases never cross a clause boundary. Within a clause, spaces and tabs separate words.
CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"

PREFILTER_NGRAM_SIZES = (2, 3)
PREFILTER_BYTES = 128 << 20

# Each word's row carries the whole span as its window partition key, so cap the windows per span.
WINDOWS_PER_SPAN = 16

# Counter updates are packed into 32 bits for the shuffle: the offset within the segment, then the increment.
_COUNT_BITS = 12
_MAX_COUNT = (1 << _COUNT_BITS) - 1
_MAX_SEGMENT_SLOTS = 1 << (32 - _COUNT_BITS)
_STEP_BYTES = 3 << 20


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    subsumption_percent: int = 100,
    top: int | None = None,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Score each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Each two-way split of a phrase scores floor(1000 * ``occurrences`` * ``n_words`` / (``left_occurrences`` *
    ``right_occurrences``)), in exact arithmetic. ``score`` is the minimum and ``cut`` is the first split that
    reaches it. A phrase is dropped if a longer one covers at least ``subsumption_percent`` of its occurrences.
    If ``top`` is set, keep that many phrases per language, with a ``rank`` by score, occurrences and then phrase.

    See ``count_phrases`` for tokenization rules and edge cases.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words.")
    counts = stage_as_files(
        count_phrases(docs, max_words, min_count, lang_col, text_col)
    )
    scored = _min_cohesion_splits(
        _drop_subsumed_phrases(counts, subsumption_percent), counts
    )
    return (
        scored
        if top is None
        else top_k(scored, ["lang"], "score DESC, occurrences DESC, phrase", top)
    )


def count_phrases(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    lang_col: str = "lang",
    text_col: str = "text",
    screen_bytes: int = PREFILTER_BYTES,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``size`` and exact ``occurrences`` for phrases seen at least ``min_count`` times.

    A-Z are lower-cased and a phrase's words are joined by spaces. Overlapping occurrences are counted. Each
    language also gets a row for the empty phrase, which holds its total word count.

    A null language becomes ``und``. Null, empty and blank texts are ignored, and empty input returns no rows.
    Duplicate rows each count, long texts are not truncated, and no other column is read. ``screen_bytes``
    caps the size of the broadcast prefilter; an undersized prefilter is slower but gives the same counts.
    """
    if min(max_words, min_count) < 1:
        raise ValueError("Both max_words and min_count must be at least 1.")
    lang = make_valid_utf8(
        coalesce(F.col(column(lang_col)).cast("string"), lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(
        lang.alias("lang"),
        xxhash64(lang).alias("salt"),
        text_of(text_col).alias("text"),
    )
    spans = _count_spans(
        texts, _frequent_slots(texts, min_count, screen_bytes), max_words
    )
    return _prefix_counts(_longest_windows(spans, max_words)).filter(
        f"occurrences >= {min_count} OR size = 0"
    )


def _longest_windows(spans: DataFrame, max_words: int) -> DataFrame:
    """Return each distinct window as null-padded columns ``w0``, ``w1``, ..., with its count ``n``."""
    words = spans.select("*", posexplode(split("stretch", " ")).alias("place", "word"))
    # The spans are already partitioned by these columns, so the window function needs no shuffle.
    window_spec = Window.partitionBy("lang", "stretch", "starts").orderBy("place")
    lead_cols = {
        f"w{offset}": lead("word", offset).over(window_spec)
        for offset in range(max_words)
    }
    return aggregate_by(
        words.withColumns(lead_cols).filter("place < starts"),
        ["lang", *lead_cols],
        n="sum(n)",
    )


def _prefix_counts(windows: DataFrame) -> DataFrame:
    word_cols = windows.drop("lang", "n").columns
    totals = windows.rollup("lang", *word_cols).agg(
        grouping_id().alias("summed"), F.sum("n").alias("occurrences")
    )
    # Exclude prefixes that include null padding, and the grand total across languages.
    size = f"{len(word_cols)} - bit_count(summed)"
    non_null_count = " + ".join(f"int({col} IS NOT NULL)" for col in word_cols)
    phrase = f"concat_ws(' ', {', '.join(word_cols)})"
    return totals.filter(f"{non_null_count} = {size}").selectExpr(
        "lang", f"{phrase} AS phrase", f"{size} AS size", "occurrences"
    )


def _drop_subsumed_phrases(counts: Staged, subsumption_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. One-word extensions suffice, as longer ones are never more frequent."""
    subphrases_expr = "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))"
    extensions = counts.df.filter("size > 2").selectExpr(
        "lang", f"{subphrases_expr} AS phrase", "occurrences"
    )
    max_extension_counts = aggregate_by(
        extensions, ["lang", "phrase"], extended="max(occurrences)"
    )
    joined = counts.df.filter("size > 1").join(
        max_extension_counts, ["lang", "phrase"], "left"
    )
    return joined.filter(
        f"extended IS NULL OR 100 * extended < {subsumption_percent} * occurrences"
    ).drop("extended")


def _min_cohesion_splits(phrases: DataFrame, counts: Staged) -> DataFrame:
    splits = extend(phrases, cut="explode(sequence(1, size - 1))")
    for side, index_expr in (("left", "cut"), ("right", "cut - size")):
        part_counts = counts.view(
            counts.df.selectExpr(
                "lang", "phrase AS part", f"occurrences AS {side}_occurrences"
            )
        )
        splits = lookup(
            extend(splits, part=f"substring_index(phrase, ' ', {index_expr})"),
            part_counts,
            ["lang", "part"],
        )
    splits = lookup(
        splits,
        counts.df.filter("size = 0").selectExpr("lang", "occurrences AS n_words"),
        "lang",
    )
    min_splits = aggregate_by(
        extend(
            splits,
            score=cohesion(
                "occurrences", "n_words", "left_occurrences", "right_occurrences"
            ),
        ),
        ["lang", "phrase", "occurrences", "n_words"],
        weakest="min(struct(score, cut, left_occurrences, right_occurrences))",
    )
    return min_splits.select("*", "weakest.*").drop("weakest")


def cohesion(
    joint_count: str, total_count: str, left_count: str, right_count: str
) -> str:
    """Build SQL for floor(1000 * joint_count * total_count / (left_count * right_count)), with 38-digit precision."""
    return f"(CAST({joint_count} AS decimal(38)) * {total_count} * 1000) DIV (CAST({left_count} AS decimal(38)) * {right_count})"


class _Tokens(NamedTuple):
    """A tokenized batch, with a period token marking the end of each clause and text."""

    words: Words
    owners: np.ndarray
    is_word: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Tokens":
        delimiter_table = bytes.maketrans(
            CLAUSE_DELIMITERS, b"." * len(CLAUSE_DELIMITERS)
        )
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        delimited_texts = [
            text.translate(delimiter_table).replace(b".", b" . ") + b" ."
            for text in texts
        ]
        words = split_words(
            pa.array(delimited_texts, pa.large_binary()), WORD_SEPARATORS
        )
        row_indices = np.repeat(np.arange(len(batch)), np.diff(words.firsts))
        is_word = np.frombuffer(words.joined, np.uint8)[words.starts[:-1]] != ord(".")
        return cls(
            words,
            row_indices,
            is_word,
            words.hashes() + batch["salt"].to_numpy().view(np.uint64)[row_indices],
        )

    def slots(self, size: int, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash slot (out of ``n_slots``) of each n-gram of ``size`` words."""
        hashes = shingle_hashes(self.hashes, size)
        starts = np.flatnonzero(
            np.all(
                [self.is_word[offset:][: len(hashes)] for offset in range(size)], axis=0
            )
        )
        return starts, ((hashes[starts] >> 32) * np.uint64(n_slots) >> 32).astype(
            np.uint32
        )


def _frequent_slots(texts: DataFrame, min_count: int, screen_bytes: int) -> np.ndarray:
    """Return a bitmap of the hash slots whose count reaches ``min_count``. The counters stay on the executors."""
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    # Sized to keep the mean count per slot at a quarter of the threshold, even with single-letter words.
    target_slots = min(4 * text_bytes // min_count + 1, 8 * screen_bytes, 1 << 31)
    n_segments = max(
        parallelism(texts.sparkSession), math.ceil(target_slots / _MAX_SEGMENT_SLOTS)
    )
    segment_size = 8 * math.ceil(target_slots / n_segments / 8)
    threshold = min(min_count, _MAX_COUNT)

    def pack_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(_Tokens.of, coalesce_batches(batches, _STEP_BYTES)):
            ngram_slots = np.concatenate(
                [
                    tokens.slots(size, n_segments * segment_size)[1]
                    for size in PREFILTER_NGRAM_SIZES
                ]
            )
            slots, counts = np.unique(ngram_slots, return_counts=True)
            packed = slots % segment_size << _COUNT_BITS | np.minimum(
                counts, threshold
            ).astype(np.uint32)
            offsets = (
                np.searchsorted(slots, np.arange(n_segments + 1) * segment_size)
                * packed.itemsize
            )
            columns = {
                "segment": np.arange(n_segments),
                "pack": from_byte_buffers(packed, offsets).cast(pa.binary()),
            }
            yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    def build_segment_bitmap(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(segment_size)
        for batch in batches:
            packed = to_byte_buffers(batch["pack"])[0].view(np.uint32)
            counters += np.bincount(
                packed >> _COUNT_BITS, packed & _MAX_COUNT, segment_size
            )
        bits = np.packbits(counters >= threshold, bitorder="little").tobytes()
        yield pa.record_batch({"segment": [key[0].as_py()], "bits": [bits]})

    updates = map_batches(
        texts, pack_updates, "segment bigint, pack binary"
    ).repartition(n_segments, "segment")
    bitmap = np.zeros((n_segments, segment_size // 8), np.uint8)
    for segment, bits in (
        updates.groupBy("segment")
        .applyInArrow(build_segment_bitmap, "segment bigint, bits binary")
        .collect()
    ):
        bitmap[segment] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _count_spans(
    texts: DataFrame, frequent_bitmap: np.ndarray, max_words: int
) -> DataFrame:
    """Count each distinct span (``stretch``) that passes the prefilter. Its first ``starts`` words each start a window."""
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(frequent_bitmap)

    def count_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _STEP_BYTES):
            tokens = _Tokens.of(batch)
            span_starts, n_windows, span_ends = _split_long_spans(
                *_find_spans(tokens, broadcast_bitmap.value), max_words
            )
            byte_offsets = tokens.words.starts[span_starts]
            lengths = tokens.words.starts[span_ends] - 1 - byte_offsets
            span_bytes = np.frombuffer(tokens.words.joined, np.uint8)[
                concat_ranges(byte_offsets, lengths)
            ]
            columns = {
                "lang": batch["lang"].take(tokens.owners[span_starts]),
                "stretch": from_byte_buffers(
                    span_bytes, sizes_to_offsets(lengths)
                ).cast(pa.string()),
                "starts": n_windows,
            }
            counts = (
                pa.table(columns)
                .group_by(list(columns), use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "n"}).to_batches()

    partial_counts = map_batches(
        texts, count_batch_spans, "lang string, stretch string, starts bigint, n bigint"
    )
    return aggregate_by(partial_counts, ["lang", "stretch", "starts"], n="sum(n)")


def _find_spans(
    tokens: _Tokens, frequent_bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group words by the position where their windows must end. Return each group's start, window count and end."""
    positions = np.arange(len(tokens.is_word))
    limits = np.where(tokens.is_word, len(positions), positions)
    for size in PREFILTER_NGRAM_SIZES:
        starts, slots = tokens.slots(size, 8 * len(frequent_bitmap))
        rare_starts = starts[frequent_bitmap[slots >> 3] >> (slots & 7) & 1 == 0]
        limits[rare_starts] = np.minimum(limits[rare_starts], rare_starts + size - 1)
    ends = np.minimum.accumulate(limits[::-1])[::-1][tokens.is_word]
    group_starts = np.flatnonzero(np.diff(ends, prepend=-1))
    return (
        positions[tokens.is_word][group_starts],
        np.diff(group_starts, append=len(ends)),
        ends[group_starts],
    )


def _split_long_spans(
    starts: np.ndarray, n_windows: np.ndarray, ends: np.ndarray, max_words: int
) -> tuple[np.ndarray, ...]:
    """Split long spans into overlapping chunks, each extending to the end of its last window."""
    n_chunks = -(-n_windows // WINDOWS_PER_SPAN)
    offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * WINDOWS_PER_SPAN
    starts = np.repeat(starts, n_chunks) + offsets
    n_windows = np.minimum(np.repeat(n_windows, n_chunks) - offsets, WINDOWS_PER_SPAN)
    return (
        starts,
        n_windows,
        np.minimum(np.repeat(ends, n_chunks), starts + n_windows + max_words - 1),
    )
