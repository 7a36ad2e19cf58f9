"""Align two tokenizations of the same text for cross-tokenizer distillation.

Tokenizer A is a byte-level ``tokenizers`` vocabulary and B is a SentencePiece model. Both encode the text
with one leading space. For each batch of texts:

1. ``A`` and ``B`` are sparse token-by-byte incidence matrices. ``A @ B.T`` gives the
   *overlaps*: the number of bytes shared by each pair of tokens.
2. Overlapping tokens form *groups*, which end at token boundaries common to both tokenizers.
3. Every A token is *linked* to every B token in its group. Multiplying the two group-incidence
   matrices counts the links per id pair without enumerating them, even for very large groups.
"""

import json
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id
from sentencepiece import SentencePieceProcessor

from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.llm.batches import (
    with_arrow_columns,
    from_byte_buffers,
    to_list_array,
    sizes_to_offsets,
    cache_per_worker,
    to_byte_buffers,
)
from shelfmatch.llm.csr import Csr
from shelfmatch.llm.rows import temp_column_name, text_of
from shelfmatch.llm.token_files import PieceEncoder
from shelfmatch.llm.vocabularies import byte_alphabet, read_vocabulary
from shelfmatch.operators.staging import stage_as_files

# Broadcast at most this many of the most frequent id pairs. The rest are too rare to be hot keys.
MAX_BROADCAST_PAIRS = 1 << 20

# Bytes of text per step, sized so the matrices fit in the CPU cache.
_STEP_BYTES = 1 << 16

_SUMMARY_SCHEMA = """n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    links struct<a_id: array<int>, b_id: array<int>, n: array<bigint>>"""
_DETAILS_SCHEMA = "a_ids array<int>, b_ids array<int>, overlaps struct<a: array<int>, b: array<int>, n_bytes: array<int>>"

# Delimiters in the serialized groups: between ids, between the A and B sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    model_path: str,
    details: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's token counts (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``groups`` and ``links``.

    ``groups`` serializes the ids by group, e.g. ``a1,a2|b1;a3|b2,b3``. ``links`` contains three parallel
    arrays: the linked ``a_id`` and ``b_id`` in ascending order, and their link count ``n``. ``details``
    also adds ``a_ids``, ``b_ids`` and ``overlaps``, the token positions ``a`` and ``b`` that share ``n_bytes``.

    Special tokens are encoded as plain text. A text has no tokens if it is null or empty, or if either
    tokenizer fails to round-trip its bytes. Rows are independent, so duplicates get identical results and
    empty input gives empty output. Long texts are encoded in full, then aligned in segments split at group
    boundaries. Output columns overwrite existing columns of the same name.
    """
    vocabularies = read_vocabulary(tokenizer_path), read_vocabulary(model_path)
    get_aligner = cache_per_worker(
        docs.sparkSession, vocabularies, lambda vocabs: Aligner(*vocabs)
    )
    schema = f"{_SUMMARY_SCHEMA}, {_DETAILS_SCHEMA}" if details else _SUMMARY_SCHEMA
    return with_arrow_columns(
        docs,
        lambda texts: get_aligner().columns(texts, details),
        schema,
        text_of(text_col),
    )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: each linked (``a_id``, ``b_id``) pair with its row count as ``n_docs``.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties.
    """
    counts_df = aggregate_by(
        _explode_links(aligned_df), ["a_id", "b_id"], n_docs="count(*)"
    )
    return extend(counts_df, is_best="n_docs = max(n_docs) OVER (PARTITION BY a_id)")


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace ``links`` with corpus frequency scores. Drop large columns first, as the input is staged to files.

    ``count_sum`` sums the ``n_docs`` of every link's pair, and ``n_best`` counts the links whose pair
    ``is_best``. Both are 0 for rows with no tokens and overwrite existing columns of the same name.
    """
    row_id_col = temp_column_name()
    staged_df = stage_as_files(
        aligned_df.drop("n_best", "count_sum").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    ).df
    pair_counts = stage_as_files(
        count_pairs(staged_df), total="coalesce(sum(n_docs), 0)"
    )
    frequent_pairs_df = pair_counts.df.filter(
        f"n_docs >= {math.ceil(pair_counts.figures['total'] / MAX_BROADCAST_PAIRS)}"
    )
    score_exprs = {"n_best": "sum(n * int(is_best))", "count_sum": "sum(n * n_docs)"}

    # Broadcast-join frequent pairs and aggregate them map-side to one row per document. Only rare links are shuffled.
    joined_df = _explode_links(staged_df, row_id_col).join(
        broadcast(frequent_pairs_df), ["a_id", "b_id"], "left"
    )
    rekeyed_df = extend(
        joined_df,
        **{id_col: f"if(n_docs IS NULL, {id_col}, -1)" for id_col in ("a_id", "b_id")},
    )
    partial_df = stage_as_files(
        aggregate_by(
            rekeyed_df, [row_id_col, "a_id", "b_id"], n="sum(n)", **score_exprs
        )
    ).df
    rare_links_df = (
        partial_df.filter("a_id >= 0")
        .drop(*score_exprs)
        .join(pair_counts.df.hint("merge"), ["a_id", "b_id"])
    )
    subtotals_df = aggregate_by(rare_links_df, [row_id_col], **score_exprs).unionByName(
        partial_df.filter("a_id < 0").select(row_id_col, *score_exprs)
    )
    totals_df = aggregate_by(
        subtotals_df, [row_id_col], **{name: f"sum({name})" for name in score_exprs}
    )
    scored_df = (
        staged_df.drop("links")
        .join(totals_df.hint("merge"), row_id_col, "left")
        .drop(row_id_col)
    )
    return extend(scored_df, **{name: f"coalesce({name}, 0)" for name in score_exprs})


def _explode_links(aligned_df: DataFrame, *keys: str) -> DataFrame:
    return aligned_df.selectExpr(
        *keys, "inline(arrays_zip(links.a_id, links.b_id, links.n)) AS (a_id, b_id, n)"
    )


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts. The ids of text ``t`` are ``ids[firsts[t]:firsts[t + 1]]``."""

    ids: np.ndarray
    firsts: np.ndarray

    def spell(self, texts: pa.Array, vocab_bytes: pa.Array) -> np.ndarray:
        """Return a mask of the texts whose tokens decode back to the original bytes."""
        data, offsets = to_byte_buffers(vocab_bytes.take(self.ids))
        return pc.equal(
            from_byte_buffers(data, offsets[self.firsts]), texts.cast(pa.large_binary())
        ).to_numpy(False)

    def of_texts(self, first: int, keep_mask: np.ndarray) -> "Tokens":
        """Slice ``len(keep_mask)`` texts starting at index ``first``, emptying those where the mask is false."""
        offsets = self.firsts[first : first + len(keep_mask) + 1]
        sizes = np.diff(offsets)
        return Tokens(
            self.ids[offsets[0] : offsets[-1]][np.repeat(keep_mask, sizes)],
            sizes_to_offsets(sizes * keep_mask),
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def byte_offsets(self, vocab_bytes: pa.Array) -> np.ndarray:
        return sizes_to_offsets(pc.binary_length(vocab_bytes).to_numpy()[self.ids])

    def segments(self, offsets: np.ndarray) -> Iterator["Tokens"]:
        """Split the ids at ``offsets`` and yield each segment as a single-text batch."""
        return (
            Tokens(self.ids[start:end], np.array([0, end - start]))
            for start, end in pairwise(offsets)
        )


class Alignment:
    """A batch of aligned texts. Group ``g`` starts at token offsets ``a_cuts[g]`` and ``b_cuts[g]``."""

    def __init__(self, a: Tokens, b: Tokens, overlaps: Csr):
        self.a, self.b, self.overlaps = a, b, overlaps
        # An A token starts a new group unless it overlaps the same B token as the previous A token.
        first_b = overlaps.columns[overlaps.starts[:-1]]
        last_b = overlaps.columns[overlaps.starts[1:] - 1]
        group_starts = np.flatnonzero(first_b != np.append(-1, last_b)[:-1])
        self.a_cuts = np.append(group_starts, len(a.ids))
        self.b_cuts = np.append(first_b[group_starts], len(b.ids))

    def summary(self, id_strings: pa.Array) -> list:
        n_groups, (links, n_links) = (
            np.diff(np.searchsorted(self.a_cuts, self.a.firsts)),
            self._links(),
        )
        return [
            np.diff(self.a.firsts),
            np.diff(self.b.firsts),
            n_groups,
            n_links,
            self._spelled(id_strings),
            links,
        ]

    def details(self) -> list:
        a = self.a
        b = self.b
        row_indices = self.overlaps.rows()
        text_indices = a.owners()[row_indices]
        positions = {
            "a": row_indices - a.firsts[text_indices],
            "b": self.overlaps.columns - b.firsts[text_indices],
        }
        fields = {
            name: values.astype(np.int32)
            for name, values in (positions | {"n_bytes": self.overlaps.values}).items()
        }
        return [
            to_list_array(*a),
            to_list_array(*b),
            _to_struct_of_lists(fields, self.overlaps.starts[a.firsts]),
        ]

    def _links(self) -> tuple[pa.Array, np.ndarray]:
        """Count links by multiplying the (text, A id) x group matrix by the group x B id matrix."""
        a_width, b_width = (
            int(tokens.ids.max(initial=0)) + 1 for tokens in (self.a, self.b)
        )
        a_groups = Csr.of_ranges(self.a_cuts)
        b_groups = Csr.of_ranges(self.b_cuts)
        row_keys, row_indices = np.unique(
            self.a.owners() * a_width + self.a.ids, return_inverse=True
        )
        left = Csr.of_entries(
            row_indices,
            a_groups.rows(),
            a_groups.values,
            len(row_keys),
            a_groups.height,
        )
        right = Csr.of_entries(
            b_groups.rows(), self.b.ids, b_groups.values, b_groups.height, b_width
        )
        links = left @ right
        text_offsets = links.starts[
            np.searchsorted(row_keys, np.arange(len(self.a.firsts)) * a_width)
        ]
        fields = {
            "a_id": (row_keys % a_width).astype(np.int32)[links.rows()],
            "b_id": links.columns,
            "n": links.values,
        }
        return _to_struct_of_lists(fields, text_offsets), np.diff(
            sizes_to_offsets(links.values)[text_offsets]
        )

    def _spelled(self, id_strings: pa.Array) -> pa.Array:
        side_sizes = np.column_stack(
            [np.diff(self.a_cuts), np.diff(self.b_cuts)]
        ).ravel()
        is_a = np.repeat(np.arange(len(side_sizes)) % 2 == 0, side_sizes)
        ids = np.empty(len(is_a), np.int32)
        separator_indices = np.zeros(len(is_a), np.int32)
        ids[is_a], ids[~is_a] = self.a.ids, self.b.ids
        side_ends = np.cumsum(side_sizes) - 1
        text_offsets = self.a.firsts + self.b.firsts
        for separator_index, end_positions in enumerate(
            [side_ends[::2], side_ends[1::2], text_offsets[text_offsets > 0] - 1],
            start=1,
        ):
            separator_indices[end_positions] = separator_index
        data, byte_offsets = to_byte_buffers(
            id_strings.take(ids * len(_SEPARATORS) + separator_indices)
        )
        return from_byte_buffers(data, byte_offsets[text_offsets]).cast(pa.string())


class Aligner:
    """Aligns texts using both tokenizers and their id-to-bytes lookup tables."""

    def __init__(self, tokenizer_json: bytes, model_proto: bytes):
        self._a = PieceEncoder(tokenizer_json, special_tokens_as_text=True)
        self._b = SentencePieceProcessor(model_proto=model_proto)
        self._a_bytes, self._b_bytes = _tokenizer_vocab_bytes(
            json.loads(tokenizer_json)
        ), _sentencepiece_vocab_bytes(self._b)
        self._is_wordwise = not any(
            b" " in piece.lstrip(b" ") for piece in self._b_bytes.to_pylist()
        )
        ids = range(max(len(self._a_bytes), len(self._b_bytes)))
        self._numerals = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS],
            pa.large_binary(),
        )

    def columns(self, texts: pa.Array, details: bool) -> list[pa.Array]:
        """Compute the ``align_tokens`` output columns for a batch of texts."""
        step_results = [
            (
                _concat_segments(
                    [self._align(*segment, details) for segment in self._segments(a, b)]
                )
                if is_long
                else self._align(a, b, details)
            )
            for a, b, is_long in self._steps(texts)
        ]
        return list(map(pa.concat_arrays, zip(*step_results)))

    def _steps(self, texts: pa.Array) -> Iterator[tuple[Tokens, Tokens, bool]]:
        """Yield the A and B tokens of each sub-batch, and whether it consists of a single long text."""
        prefixed_texts = pa.array(
            [f" {text}" if text else "" for text in texts.to_pylist()],
            pa.large_string(),
        )
        encodings = Tokens(*self._a.encode(prefixed_texts)), self._pieces(
            prefixed_texts
        )
        is_lossless = encodings[0].spell(prefixed_texts, self._a_bytes) & encodings[
            1
        ].spell(prefixed_texts, self._b_bytes)
        offsets = to_byte_buffers(prefixed_texts)[1]
        is_long = np.diff(offsets) > _STEP_BYTES
        step_starts = np.flatnonzero(
            is_long | (np.diff(offsets[:-1] // _STEP_BYTES, prepend=-1) > 0)
        )
        for start, keep_mask in zip(
            step_starts, np.split(is_lossless, step_starts[1:])
        ):
            yield *(tokens.of_texts(start, keep_mask) for tokens in encodings), is_long[
                start
            ] and keep_mask[0]

    def _segments(self, a: Tokens, b: Tokens) -> Iterator[tuple[Tokens, Tokens]]:
        """Split a text about every ``_STEP_BYTES`` at shared token boundaries, so ``A @ B.T`` is block-diagonal."""
        a_offsets = a.byte_offsets(self._a_bytes)
        b_offsets = b.byte_offsets(self._b_bytes)
        shared_offsets = a_offsets[np.isin(a_offsets, b_offsets, kind="table")]
        split_offsets = np.unique(
            shared_offsets[
                np.searchsorted(
                    shared_offsets,
                    [*range(0, shared_offsets[-1], _STEP_BYTES), shared_offsets[-1]],
                )
            ]
        )
        return zip(
            a.segments(np.searchsorted(a_offsets, split_offsets)),
            b.segments(np.searchsorted(b_offsets, split_offsets)),
        )

    def _align(self, a: Tokens, b: Tokens, details: bool) -> list[pa.Array]:
        left = Csr.of_ranges(a.byte_offsets(self._a_bytes))
        right = Csr.of_ranges(b.byte_offsets(self._b_bytes))
        alignment = Alignment(a, b, left @ right.transposed())
        return list(
            map(
                pa.array,
                alignment.summary(self._numerals)
                + (alignment.details() if details else []),
            )
        )

    def _pieces(self, texts: pa.Array) -> Tokens:
        """Encode texts with tokenizer B. If no piece spans a word boundary, each distinct word is encoded once."""
        data, text_offsets = to_byte_buffers(texts)
        is_space = (data == ord(" ")) & self._is_wordwise
        is_boundary = np.concatenate([[False], is_space[1:] & ~is_space[:-1], [False]])
        # SentencePiece restores each word's leading space, but a trailing space split off alone would yield no tokens.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, word_offsets).dictionary_encode()
        encoded_words = self._b.encode(
            [word[1:] for word in words.dictionary.to_numpy(False)], num_threads=1
        )
        piece_ids = pa.array(encoded_words, pa.large_list(pa.int32())).take(
            words.indices
        )
        return Tokens(
            piece_ids.values.to_numpy(),
            piece_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )


def _concat_segments(segments: list[list[pa.Array]]) -> list[pa.Array]:
    """Merge the output columns of a text's consecutive segments into a single row."""
    columns = list(map(pa.concat_arrays, zip(*segments)))
    count_columns, (groups, links, *details) = [
        counts.to_numpy() for counts in columns[:4]
    ], columns[4:]
    a_id, b_id, n = (list_array.flatten().to_numpy() for list_array in links.flatten())
    link_counts = Csr.of_entries(
        a_id.astype(np.int64), b_id, n, int(a_id.max()) + 1, int(b_id.max()) + 1
    )
    fields = {
        "a_id": link_counts.rows().astype(np.int32),
        "b_id": link_counts.columns,
        "n": link_counts.values,
    }
    row = [
        *(pa.array([counts.sum()]) for counts in count_columns),
        pc.binary_join(to_list_array(groups, [0, len(groups)]), ";"),
    ]
    row.append(_to_struct_of_lists(fields, [0, len(link_counts.values)]))
    if not details:
        return row
    *id_columns, overlaps = details
    fields = {
        field.name: list_array.flatten().to_numpy()
        for field, list_array in zip(overlaps.type, overlaps.flatten())
    }
    segment_indices = overlaps.field("a").value_parent_indices().to_numpy()
    fields |= {
        side: fields[side] + sizes_to_offsets(counts).astype(np.int32)[segment_indices]
        for side, counts in zip("ab", count_columns)
    }
    row += [
        to_list_array(ids.flatten(), [0, counts.sum()])
        for ids, counts in zip(id_columns, count_columns)
    ]
    return [*row, _to_struct_of_lists(fields, [0, len(segment_indices)])]


def _tokenizer_vocab_bytes(tokenizer_config: dict) -> pa.Array:
    if (tokenizer_config.get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError("The first tokenizer must be a byte-level one.")
    char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
    added_tokens = {
        token["id"]: token["content"].encode()
        for token in tokenizer_config.get("added_tokens") or []
    }
    vocab_entries = tokenizer_config["model"]["vocab"].items()
    id_to_bytes = added_tokens | {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab_entries
        if token_id not in added_tokens
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )


def _sentencepiece_vocab_bytes(model: SentencePieceProcessor) -> pa.Array:
    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return pa.array(map(decode_token, range(model.vocab_size())), pa.large_binary())


def _to_struct_of_lists(
    fields: dict[str, np.ndarray], offsets: Sequence[int]
) -> pa.Array:
    return pa.StructArray.from_arrays(
        [to_list_array(values, offsets) for values in fields.values()], list(fields)
    )
