"""Remove lines that many documents share, such as menus, footers and licence notices.

Most lines occur once, and grouping them all would dominate the cost. Two Bloom filters therefore first record
which line hashes were seen once and which twice. Only the candidate duplicates that match the second filter
are shuffled and counted exactly by their SHA-256 digest.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from shelfmatch.functions.sql import column, extend, with_columns_once, aggregate_by
from shelfmatch.llm import bloom
from shelfmatch.llm.batches import (
    with_arrow_columns,
    to_list_array,
    map_batches,
    coalesce_batches,
    sizes_to_offsets,
    to_byte_buffers,
)
from shelfmatch.llm.rows import join_results, row_key, temp_column_name, text_of
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import Staged, stage_as_files
from shelfmatch.session import parallelism

LINES_PER_SEGMENT = 1 << 24
SEGMENT_BYTES = 32 << 20
FILTER_BYTES = 128 << 20

_DIGEST_BYTES_PER_STEP = 4 << 20
_KEEP_AGGREGATES = {"first": "min", "last": "max"}


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keep: str = "first",
    id_col: str = "doc_id",
    text_col: str = "text",
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Deduplicate lines across documents, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lower-casing A-Z.
    A normalized line of at least ``min_chars`` code points that appears in at least ``min_docs`` documents
    is kept only in the document with the smallest id, or the largest with ``keep="last"``.

    Rows that share an id count as one document. So do all rows with a null id, which never keep a duplicate
    line. A null or empty text counts as one empty line and is returned unchanged. A text whose lines are all
    dropped becomes empty. At most ``filter_bytes`` are broadcast; an undersized filter produces more false
    positives but the same result. Long texts are not truncated, existing ``n_lines`` and ``n_dropped`` columns
    are overwritten, and empty input gives empty output.
    """
    if keep not in _KEEP_AGGREGATES or min_docs < 2:
        raise ValueError("keep must be 'first' or 'last', and min_docs at least 2.")
    lines = stage_as_files(line_digests(docs, min_chars, id_col, text_col))
    candidates = stage_as_files(find_candidate_duplicates(lines, filter_bytes))
    doc_counts = aggregate_by(
        candidates.df.select("digest", "row.id").distinct(),
        ["digest"],
        n="count(*)",
        keeper=f"{_KEEP_AGGREGATES[keep]}(id)",
    )
    duplicates = lookup(
        candidates, doc_counts.filter(f"n >= {min_docs}").drop("n"), "digest"
    ).filter("NOT row.id <=> keeper")
    joined, dropped_col = join_results(
        docs,
        aggregate_by(duplicates, ["row"], verdict="collect_set(line_no)"),
        id_col,
        text_col,
    )

    text = f"make_valid_utf8({column(text_col)})"
    lines_col = temp_column_name()
    with_lines = with_columns_once(
        joined, **{lines_col: f"split(coalesce({text}, ''), '\\n')"}
    )
    retained_lines = f"transform(array_except(sequence(0, size({lines_col}) - 1), {dropped_col}), i -> {lines_col}[i])"
    deduplicated_text = f"IF({dropped_col} IS NULL OR {text} IS NULL, {text}, array_join({retained_lines}, '\\n'))"
    counts = {
        "n_lines": f"bigint(size({lines_col}))",
        "n_dropped": f"bigint(coalesce(array_size({dropped_col}), 0))",
    }
    return extend(with_lines, **{text_col: deduplicated_text}, **counts).drop(
        lines_col, dropped_col
    )


def line_digests(
    docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``row``, ``line_no`` and ``digest`` for each normalized line of at least ``min_chars`` code points."""

    def hash_lines(texts: pa.Array) -> list:
        line_numbers, digests, offsets = [], [], [0]
        for text in texts.cast(pa.large_binary()).to_pylist():
            for line_no, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                if len(line) >= 4 * min_chars or len(line.decode()) >= min_chars:
                    line_numbers.append(line_no)
                    digests.append(sha256(line).digest())
            offsets.append(len(line_numbers))
        columns = [pa.array(line_numbers, pa.int32()), pa.array(digests, pa.binary())]
        return [
            to_list_array(
                pa.StructArray.from_arrays(columns, ["line_no", "digest"]),
                np.array(offsets),
            )
        ]

    texts = docs.select(row_key(id_col, text_col), text_of(text_col).alias("text"))
    hashed = with_arrow_columns(
        texts, hash_lines, "lines array<struct<line_no: int, digest: binary>>", "text"
    )
    return hashed.select("row", inline("lines"))


def find_candidate_duplicates(
    lines: Staged, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return the lines whose ``digest`` occurs more than once, plus a few false positives.

    The Bloom filters are hash-partitioned into segments, so they scale with the corpus while each task holds
    one segment. The seen-once filter stays local to those tasks. The seen-twice filter is sparse, and is
    shrunk to fit its contents before it is broadcast.
    """
    spark = lines.df.sparkSession
    n_segments = max(parallelism(spark), -(-lines.rows // LINES_PER_SEGMENT))
    n_blocks = bloom.required_blocks(lines.rows // n_segments, SEGMENT_BYTES)

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _DIGEST_BYTES_PER_STEP):
            hashes, counts = np.unique(
                _digest_prefixes(batch["digest"]), return_counts=True
            )
            # Two copies are enough to detect a duplicate; the cap stops a very common line from skewing its segment.
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            segment_ids = _assign_segments(hashes, n_segments)
            unique_segments, sizes = np.unique(segment_ids, return_counts=True)
            hash_lists = to_list_array(
                hashes[np.argsort(segment_ids)].view(np.int64), sizes_to_offsets(sizes)
            )
            yield pa.record_batch([unique_segments, hash_lists], ["segment", "hashes"])

    def build_filter(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, n_blocks), np.uint64)
        for batch in batches:
            hashes, counts = np.unique(
                batch["hashes"].flatten().to_numpy().view(np.uint64), return_counts=True
            )
            bloom.add(seen_twice, hashes[(counts > 1) | bloom.holds(seen_once, hashes)])
            bloom.add(seen_once, hashes)
        compacted = bloom.shrink(seen_twice, filter_bytes // n_segments)
        yield pa.record_batch(
            {"segment": [key[0].as_py()], "twice": [compacted.tobytes()]}
        )

    segmented = map_batches(
        lines.df.select("digest"),
        partition_hashes,
        "segment bigint, hashes array<bigint>",
    )
    filters = dict(
        segmented.groupBy("segment")
        .applyInArrow(build_filter, "segment bigint, twice binary")
        .collect()
    )
    bitsets = [
        np.frombuffer(filters.get(segment, bytes(8)), np.uint64)
        for segment in range(n_segments)
    ]
    broadcast_filter = spark.sparkContext.broadcast(
        (np.concatenate(bitsets), sizes_to_offsets(list(map(len, bitsets))))
    )

    def probe_filter(digests: pa.Array) -> list:
        (seen_twice, offsets), hashes = broadcast_filter.value, _digest_prefixes(
            digests
        )
        segment_ids = _assign_segments(hashes, n_segments)
        block_ids, masks = bloom.compute_probes(hashes, np.diff(offsets)[segment_ids])
        return [seen_twice[offsets[segment_ids] + block_ids] & masks == masks]

    return (
        with_arrow_columns(lines.df, probe_filter, "suspected boolean", "digest")
        .filter("suspected")
        .drop("suspected")
    )


def _digest_prefixes(digests: pa.Array) -> np.ndarray:
    """Return the first eight bytes of each digest as a uint64."""
    return to_byte_buffers(digests)[0].view(np.uint64)[::4]


def _assign_segments(hashes: np.ndarray, n_segments: int) -> np.ndarray:
    return (bloom.mix(hashes) % n_segments).view(np.int64)
