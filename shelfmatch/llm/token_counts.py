"""Count tokens per section or field of a document, based on the tokenization of the whole document.

Encoding each part separately gives different counts because tokens can span part boundaries. Instead,
each document is encoded once, token character spans are joined to part spans, and a token that
overlaps several parts is allocated by one of these rules:

``first``, ``last``
    to the first or last part it overlaps.
``largest``
    to the part with the largest character overlap. Ties go to the earliest part.
``split``
    to all overlapping parts in proportion to the overlap, which gives fractional counts.

Every operator adds ``n_tokens`` for the document, ``n_unassigned`` for tokens that overlap no part,
and ``parts``, a list of (``name``, ``start``, ``end``, ``n_tokens``, ``n_crossing``) in text order.
Offsets are in code points and ``end`` is exclusive. ``n_crossing`` counts the tokens that a part shares
with another. Per-part and unassigned counts sum to the document total. The join runs within each row,
so there is no shuffle, and empty input returns no rows. Long texts are not truncated, and the three
output columns replace any existing columns with the same names.
"""

import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shelfmatch.functions.sql import column
from shelfmatch.llm.batches import with_arrow_columns, sizes_to_offsets, concat_ranges
from shelfmatch.llm.byte_bpe import Codec, broadcast_codec
from shelfmatch.llm.rows import text_of

ALLOCATION_RULES = ("first", "last", "largest", "split")

Part = tuple[str | None, int, int]


def count_by_section(
    docs: DataFrame,
    ranks_path: str,
    boundary: str = r"\n",
    rule: str = "largest",
    text_col: str = "text",
) -> DataFrame:
    """Count tokens per section, splitting after each match of the ``boundary`` regex.

    Sections are named "0", "1", and so on. A null or empty text has no sections and no tokens.
    """
    pattern = re.compile(boundary)

    def split_sections(text: str) -> tuple[str, list[Part]]:
        offsets = sorted(
            {0, len(text), *(match.end() for match in pattern.finditer(text))}
        )
        return text, [
            (str(index), *span) for index, span in enumerate(zip(offsets, offsets[1:]))
        ]

    return _count(docs, ranks_path, rule, split_sections, [text_of(text_col)])


def count_by_field(
    docs: DataFrame,
    ranks_path: str,
    fields: Sequence[str],
    joiner: str = "\n\n",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens per column in ``fields``, encoded as one text separated by ``joiner``. Nulls count as empty."""
    if not fields:
        raise ValueError("Name at least one field.")

    def concat_fields(*values: str) -> tuple[str, list[Part]]:
        starts = sizes_to_offsets(
            [len(value) + len(joiner) for value in values]
        ).tolist()
        return joiner.join(values), [
            (name, pos, pos + len(value))
            for name, pos, value in zip(fields, starts, values)
        ]

    return _count(docs, ranks_path, rule, concat_fields, map(text_of, fields))


def count_by_span(
    docs: DataFrame,
    ranks_path: str,
    spans_col: str,
    rule: str = "largest",
    text_col: str = "text",
) -> DataFrame:
    """Count tokens per span in ``spans_col``, an array of (``name``, ``start``, ``end``) structs in any order.

    Spans are clipped to the text. Where spans overlap, the shared characters go to the one that starts first.
    Null spans and spans with a null offset are skipped.
    """

    def normalize_spans(text: str, spans: list[dict] | None) -> tuple[str, list[Part]]:
        valid_spans = (
            span
            for span in spans or []
            if span and None not in (span["start"], span["end"])
        )
        parts, end = [], 0
        for span in sorted(valid_spans, key=lambda span: (span["start"], span["end"])):
            start = min(max(span["start"], end), len(text))
            end = min(max(span["end"], start), len(text))
            parts.append((span["name"], start, end))
        return text, parts

    return _count(
        docs, ranks_path, rule, normalize_spans, [text_of(text_col), column(spans_col)]
    )


def token_spans(codec: Codec, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and exclusive end character offsets. Tokens that share a character overlap."""
    byte_offsets = sizes_to_offsets(codec.token_bytes[codec.encode(text)])
    if text.isascii():
        return byte_offsets[:-1], byte_offsets[1:]
    char_counts = np.cumsum(
        np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
    )
    return char_counts[byte_offsets[:-1]] - 1, char_counts[byte_offsets[1:] - 1]


def _count(
    docs: DataFrame,
    ranks_path: str,
    rule: str,
    parts_fn: Callable[..., tuple[str, list[Part]]],
    inputs: Iterable[Column],
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {ALLOCATION_RULES}, not {rule!r}.")
    get_codec = broadcast_codec(docs.sparkSession, ranks_path)

    def count_row_tokens(*values) -> tuple:
        text, parts = parts_fn(*values)
        starts, ends = token_spans(get_codec(), text)
        n_tokens, n_crossing, n_unassigned = _allocate(starts, ends, parts, rule)
        return (
            len(starts),
            n_unassigned,
            [(*part, *counts) for part, *counts in zip(parts, n_tokens, n_crossing)],
        )

    def count_batch_tokens(*arrays: pa.Array) -> list:
        return list(
            zip(*map(count_row_tokens, *(array.to_pylist() for array in arrays)))
        )

    count_type = "double" if rule == "split" else "bigint"
    part_type = f"struct<name: string, start: int, end: int, n_tokens: {count_type}, n_crossing: bigint>"
    return with_arrow_columns(
        docs,
        count_batch_tokens,
        f"n_tokens bigint, n_unassigned bigint, parts array<{part_type}>",
        *inputs,
    )


def _allocate(
    starts: np.ndarray, ends: np.ndarray, parts: list[Part], rule: str
) -> tuple[list, list, int]:
    """Allocate tokens to sorted, disjoint parts. Return per-part token and crossing counts and the unassigned count."""
    part_starts, part_ends = (
        np.array([part[1:] for part in parts], np.int64).reshape(-1, 2).T
    )
    first_part = np.searchsorted(part_ends, starts, side="right")
    n_candidates = np.searchsorted(part_starts, ends) - first_part
    token_idx = np.repeat(np.arange(len(starts)), n_candidates)
    part_idx = concat_ranges(first_part, n_candidates)
    overlap = np.minimum(ends[token_idx], part_ends[part_idx]) - np.maximum(
        starts[token_idx], part_starts[part_idx]
    )
    token_idx = token_idx[overlap > 0]
    part_idx = part_idx[overlap > 0]
    overlap = overlap[overlap > 0]

    parts_per_token = np.bincount(token_idx, minlength=len(starts))
    is_crossing = parts_per_token[token_idx] > 1
    n_tokens = np.bincount(part_idx[~is_crossing], minlength=len(parts))
    token_idx = token_idx[is_crossing]
    part_idx = part_idx[is_crossing]
    overlap = overlap[is_crossing]
    if rule == "split":
        n_tokens = n_tokens + np.bincount(
            part_idx, overlap / np.bincount(token_idx, overlap)[token_idx], len(parts)
        )
    else:
        order = np.lexsort(
            (
                {"first": part_idx, "last": -part_idx, "largest": -overlap}[rule],
                token_idx,
            )
        )
        selected = order[np.diff(token_idx[order], prepend=-1) != 0]
        n_tokens += np.bincount(part_idx[selected], minlength=len(parts))
    return (
        n_tokens.tolist(),
        np.bincount(part_idx, minlength=len(parts)).tolist(),
        int((parts_per_token == 0).sum()),
    )
