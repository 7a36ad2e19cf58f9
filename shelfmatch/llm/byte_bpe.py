"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.sql import column
from shelfmatch.llm.batches import with_arrow_columns, cache_per_worker
from shelfmatch.llm.rows import text_of
from shelfmatch.llm.vocabularies import read_vocabulary

# GPT-2 style pre-tokenization pattern. BPE merges apply only within each matched piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 1 << 16

# Piece boundaries that do not depend on later text: before whitespace, and after a run of letters or of digits.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=[\p{N}\p{P}])|(?<=\p{N})(?=[\p{L}\p{P}])"
)
_LAST_SAFE_BOUNDARY = regex.compile(_SAFE_BOUNDARY.pattern, regex.REVERSE)

# A whitespace run that forms a single piece. The lookahead in SPLIT_PATTERN overflows the regex stack on long runs.
_LEADING_SPACE = regex.compile(r"\s{2,}(?!\S)")

_ID_DTYPE = "<u4"


class Codec:
    """BPE codec that encodes texts of any length in chunks, producing the same ids as unchunked encoding."""

    def __init__(self, rank_file: bytes, chunk_chars: int = CHUNK_CHARS):
        if chunk_chars < 1:
            raise ValueError("chunk_chars must be at least 1.")
        entries = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._split = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ranks = ranks
        self._unsplit = None
        self._chunk_chars = chunk_chars
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, text: str) -> np.ndarray:
        encoded_chunks = [np.empty(0, np.uint32)]
        for chunk in split_into_chunks(text, self._chunk_chars):
            if whitespace_match := _LEADING_SPACE.match(chunk):
                encoded_chunks.append(self._encode_piece(whitespace_match[0]))
                chunk = chunk[whitespace_match.end() :]
            encoded_chunks.append(
                self._split.encode_to_numpy(chunk, disallowed_special=())
            )
        return np.concatenate(encoded_chunks).view(np.int32)

    def decode(self, ids: list[int]) -> bytes | None:
        """Decode ids to raw bytes, which may not be valid UTF-8. Return None if any id is out of vocabulary."""
        try:
            return self._split.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _encode_piece(self, piece: str) -> np.ndarray:
        if self._unsplit is None:
            self._unsplit = tiktoken.Encoding(
                "whole",
                pat_str="(?s).+",
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._unsplit.encode_to_numpy(piece, disallowed_special=())


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at boundaries no token can span. A chunk exceeds ``chunk_chars`` only if it has no such boundary."""
    start = 0
    while len(text) - start > chunk_chars:
        limit = start + chunk_chars
        # The lookbehind cannot see before the search's start position, so it never matches there.
        boundary = _LAST_SAFE_BOUNDARY.search(
            text, start, limit + 1
        ) or _SAFE_BOUNDARY.search(text, limit)
        if not boundary:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def broadcast_codec(
    spark: SparkSession, ranks_path: str, chunk_chars: int = CHUNK_CHARS
) -> Callable[[], Codec]:
    """Broadcast a rank file and return a getter for its codec, cached per Python worker."""
    return cache_per_worker(
        spark,
        read_vocabulary(ranks_path),
        lambda rank_file: Codec(rank_file, chunk_chars),
    )


def encode(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    packed: bool = False,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``: an array, or if ``packed``, little-endian unsigned 32-bit integers.

    Special tokens are encoded as plain text. A null or empty text has no ids.
    Long texts are encoded in chunks of about ``chunk_chars``, which does not affect the ids. Rows are
    processed independently, so there is no shuffle and empty input gives empty output. Both columns
    overwrite existing columns of the same name.
    """
    get_codec = broadcast_codec(docs.sparkSession, ranks_path, chunk_chars)

    def encode_batch(texts: pa.Array) -> list:
        return _id_columns(list(map(get_codec().encode, texts.to_pylist())), packed)

    return with_arrow_columns(docs, encode_batch, _id_schema(packed), text_of(text_col))


def decode(df: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode token ids, in array or packed format, into a binary ``decoded`` column.

    Any slice of a document's ids can be decoded, even one that splits a multi-byte character. The result
    is null for a null array, a null or out-of-vocabulary id, or truncated packed ids.
    """
    get_codec = broadcast_codec(df.sparkSession, ranks_path)

    def decode_ids(ids: pa.Scalar) -> bytes | None:
        if not ids.is_valid:
            return None
        if isinstance(ids, pa.ListScalar):
            return get_codec().decode(ids.values.fill_null(-1).to_numpy().tolist())
        packed_ids = ids.as_py()
        return (
            None
            if len(packed_ids) % 4
            else get_codec().decode(np.frombuffer(packed_ids, _ID_DTYPE).tolist())
        )

    return with_arrow_columns(
        df,
        lambda batch: [list(map(decode_ids, batch))],
        "decoded binary",
        column(ids_col),
    )


def round_trip(
    docs: DataFrame, ranks_path: str, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single UDF, avoiding a second transfer to Python."""
    get_codec = broadcast_codec(docs.sparkSession, ranks_path)

    def round_trip_batch(texts: pa.Array) -> list:
        encoded_texts = list(map(get_codec().encode, texts.to_pylist()))
        return [
            *_id_columns(encoded_texts, packed),
            [get_codec().decode(ids.tolist()) for ids in encoded_texts],
        ]

    return with_arrow_columns(
        docs,
        round_trip_batch,
        f"{_id_schema(packed)}, decoded binary",
        text_of(text_col),
    )


def _id_schema(packed: bool) -> str:
    return f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"


def _id_columns(encoded_texts: list[np.ndarray], packed: bool) -> list:
    return [
        list(map(len, encoded_texts)),
        (
            [ids.astype(_ID_DTYPE).tobytes() for ids in encoded_texts]
            if packed
            else encoded_texts
        ),
    ]
