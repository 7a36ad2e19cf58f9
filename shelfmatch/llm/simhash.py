"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, STOC 2002).

Two fingerprints are within a given radius if and only if their Hamming balls of half that radius intersect.
Each distinct fingerprint therefore emits every variant in its ball, and those that share a variant are linked.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.llm.batches import with_arrow_columns, map_batches, concat_ranges
from shelfmatch.llm.rows import keep_selected_rows, row_key, text_of
from shelfmatch.llm.words import ASCII_SPACE, Words, split_words
from shelfmatch.operators.components import connected_components
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import Rows, stage, stage_as_files
from shelfmatch.session import parallelism

BITS = 64

# A Hamming ball of half this radius has 43,745 variants. The next larger ball has over 15 times as many.
MAX_RADIUS = 6

VARIANTS_PER_BUCKET = 1 << 18
VARIANTS_PER_TASK = 1 << 27
MIN_BUCKET_BITS = 12

_SHINGLES_PER_STEP = 1 << 15


class HammingBall:
    """Bit-flip masks that generate a fingerprint's variants, grouped by target bucket.

    A variant's bucket is the XOR of its ``bucket_bits``-wide slices. This hash is linear: a given mask
    changes the bucket by the same ``shift`` for every fingerprint. All variants of a fingerprint in one
    bucket can therefore be shuffled as a single row and expanded afterwards. Because every bit contributes
    to the hash, a large cluster of near-duplicates spreads over many buckets, which limits skew.
    """

    def __init__(self, radius: int, bucket_bits: int):
        self.radius = radius
        self.reach = (radius + 1) // 2
        self.bucket_bits = bucket_bits
        bit_sets = (
            bits
            for count in range(self.reach + 1)
            for bits in itertools.combinations(range(BITS), count)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        )
        self._flips = masks[np.argsort(self.bucket(masks))]
        self.shifts, self._starts, self._sizes = np.unique(
            self.bucket(self._flips), True, return_counts=True
        )

    def __len__(self) -> int:
        return len(self._flips)

    def bucket(self, values: np.ndarray) -> np.ndarray:
        folded = np.bitwise_xor.reduce(
            [values >> start for start in range(0, BITS, self.bucket_bits)]
        )
        return folded & ((1 << self.bucket_bits) - 1)

    def bucket_sql(self, value: str) -> str:
        folded = " ^ ".join(
            f"shiftrightunsigned({value}, {start})"
            for start in range(0, BITS, self.bucket_bits)
        )
        return f"({folded}) & {(1 << self.bucket_bits) - 1}L"

    def variants(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's variants in the given bucket, and the source fingerprint of each variant."""
        shift_idx = np.searchsorted(self.shifts, buckets ^ self.bucket(fingerprints))
        sources = np.repeat(fingerprints, self._sizes[shift_idx])
        return (
            sources
            ^ self._flips[
                concat_ranges(self._starts[shift_idx], self._sizes[shift_idx])
            ],
            sources,
        )

    def meeting_point(self, sources: np.ndarray, hubs: np.ndarray) -> np.ndarray:
        """Return the canonical variant at which a pair is emitted: the source with its lowest differing bits flipped."""
        diff_bits = sources ^ hubs
        for _ in range(self.reach):
            diff_bits &= diff_bits - 1
        return hubs ^ diff_bits


def fingerprint(
    docs: DataFrame, shingle_words: int = 4, seed: int = 42, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words forms one shingle. Null, empty and blank texts get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def compute_fingerprints(texts: pa.Array) -> list:
        words = split_words(texts, ASCII_SPACE)
        word_ranges = itertools.pairwise(words.firsts.tolist())
        return [
            [
                _compute_simhash(words, start, end, shingle_words, seed)
                for start, end in word_ranges
            ]
        ]

    return with_arrow_columns(
        docs, compute_fingerprints, "fingerprint bigint", text_of(text_col)
    )


def link_fingerprints(fingerprints: Rows, radius: int = 4) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    Any two values within the radius are connected directly or transitively. Fingerprints that share a
    variant link to a single hub, which avoids emitting all pairs of a large cluster. Edges are unique.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The radius must be between 0 and {MAX_RADIUS}, not {radius}."
        )
    fingerprints = stage(fingerprints)
    n_variants = fingerprints.rows * len(HammingBall(radius, MIN_BUCKET_BITS))
    ball = HammingBall(
        radius, max(MIN_BUCKET_BITS, (n_variants // VARIANTS_PER_BUCKET).bit_length())
    )
    rows_per_batch = max(1, VARIANTS_PER_BUCKET * len(ball.shifts) // len(ball))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, sources in _rebatch_by_bucket(batches, rows_per_batch):
            a, b = _links(ball, *ball.variants(buckets, sources))
            if len(a):
                yield pa.record_batch([a.view(np.int64), b.view(np.int64)], ["a", "b"])

    shifts = f"explode(array({', '.join(f'{shift}L' for shift in ball.shifts)}))"
    exploded = extend(
        extend(
            fingerprints.df.select("fingerprint"), home=ball.bucket_sql("fingerprint")
        ),
        shift=shifts,
    )
    n_partitions = max(
        parallelism(exploded.sparkSession), n_variants // VARIANTS_PER_TASK
    )
    shuffled = exploded.selectExpr("home ^ shift AS bucket", "fingerprint").repartition(
        n_partitions, "bucket"
    )
    return map_batches(
        shuffled.sortWithinPartitions("bucket"), find_edges, "a bigint, b bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row.

    The component id is the smallest id reachable through edges of Hamming distance at most ``radius``.
    It is null only if every id in the component is null. Texts without words are linked like any other.
    Long texts are not truncated, no other columns are read, and empty input returns no rows.
    """
    grouped = _with_representatives(docs, shingle_words, radius, id_col, text_col)
    return grouped.selectExpr(
        f"row.id AS {column(id_col)}",
        "fingerprint",
        "coalesce(leader, row).id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all columns. If that row is duplicated, keep one copy."""
    duplicates = _with_representatives(
        docs, shingle_words, radius, id_col, text_col
    ).filter("leader IS NOT NULL")
    return keep_selected_rows(
        docs, duplicates.selectExpr("row", "row = leader AS wins"), id_col, text_col
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each ``row`` with its ``fingerprint`` and ``leader``: the group's smallest key, or null for singletons."""
    texts = docs.select(row_key(id_col, text_col), text_of(text_col).alias("text"))
    fingerprints = stage_as_files(fingerprint(texts, shingle_words).drop("text"))
    # Deduplicate fingerprints so that each is searched once, however many documents share it.
    distinct = stage_as_files(
        aggregate_by(
            fingerprints.df, ["fingerprint"], first="min(row)", size="count(*)"
        )
    )
    # Materialize the edges: linking and contraction both run Python, so one stage would need two workers per core.
    edges = stage_as_files(link_fingerprints(distinct, radius))
    components = connected_components(edges.df).withColumnRenamed("node", "fingerprint")
    edges.release()
    labelled = extend(
        distinct.df.join(components, "fingerprint", "left"),
        component="coalesce(component, fingerprint)",
    )
    members = stage_as_files(labelled)
    groups = aggregate_by(
        members.df, ["component"], leader="min(first)", total="sum(size)"
    ).filter("total > 1")
    representatives = lookup(members, groups, "component").select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints, stage(representatives), "fingerprint", "left")


def _compute_simhash(
    words: Words, start: int, end: int, shingle_words: int, seed: int
) -> int:
    width = min(shingle_words, end - start)
    stop = end - width + 1 if width else start
    bit_counts = np.zeros(BITS, np.int64)
    hash_fn = xxhash.xxh64_intdigest
    for chunk_start in range(start, stop, _SHINGLES_PER_STEP):
        starts = np.arange(chunk_start, min(chunk_start + _SHINGLES_PER_STEP, stop))
        hashes = np.fromiter(
            map(hash_fn, words.phrases(starts, starts + width), itertools.repeat(seed)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > stop - start, bitorder="little"),
        "little",
        signed=True,
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Rebatch bucket-sorted (bucket, fingerprint) rows to about ``batch_size`` rows without splitting a bucket."""
    buffer = np.empty((2, 0), np.uint64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                np.stack([values.to_numpy() for values in batch.columns]).view(
                    np.uint64
                ),
            ]
        )
        while (
            buffer.shape[1] > batch_size and buffer[0, batch_size - 1] != buffer[0, -1]
        ):
            chunk, buffer = np.hsplit(
                buffer,
                [np.searchsorted(buffer[0], buffer[0, batch_size - 1], side="right")],
            )
            yield chunk
    yield buffer


def _links(
    ball: HammingBall, variants: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each variant's source fingerprints to its hub: the smallest source guaranteed to be in range of them all.

    If a pair is skipped at its canonical variant, that variant has a smaller hub within the radius of
    both endpoints. By induction on the hub, connectivity is preserved.
    """
    sorted_variants = np.sort(variants)
    shared_variants = np.unique(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    is_shared = pc.is_in(variants, pa.array(shared_variants)).to_numpy(
        zero_copy_only=False
    )
    variants = variants[is_shared]
    sources = sources[is_shared]
    variant_idx = np.searchsorted(shared_variants, variants)
    is_hub_candidate = np.bitwise_count(variants ^ sources) <= ball.radius - ball.reach
    hubs = np.full(len(shared_variants), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(hubs, variant_idx[is_hub_candidate], sources[is_hub_candidate])
    hubs = hubs[variant_idx]
    is_canonical = (hubs < sources) & (variants == ball.meeting_point(sources, hubs))
    is_edge = is_canonical & (np.bitwise_count(sources ^ hubs) <= ball.radius)
    return sources[is_edge], hubs[is_edge]
