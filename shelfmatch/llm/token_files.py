"""Write and read token ids as ORC files sorted by ascending document id.

``<path>/tokens`` contains one file per id range, with one row per document. ORC stores the token ids
as a run-length encoded integer stream and splits each file into stripes that tasks read independently.
Row indexes and Bloom filters on ``doc_id`` let readers skip stripes and row groups with no matching
documents. ``<path>/manifest`` has one row per file and is written last, so a store is complete only
when the manifest and the tokens have the same load id.
"""

import codecs
import itertools
import json
import string
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.llm.batches import (
    to_list_array,
    map_batches,
    coalesce_batches,
    cache_per_worker,
    to_byte_buffers,
)
from shelfmatch.llm.rows import text_of
from shelfmatch.llm.vocabularies import byte_alphabet, read_vocabulary
from shelfmatch.llm.words import ASCII_SPACE
from shelfmatch.operators.joins import lookup
from shelfmatch.sources.store import Outputs

CACHED_PIECES = 1 << 20
_CACHED_PIECE_BYTES = 64
_STEP_BYTES = 6 << 20

# Byte class flags. _PLAIN bytes cannot start whitespace or an added token. _BREAK is whitespace other than a space.
_SPACE = 1
_BREAK = 2
_PLAIN = 4
_ALPHANUMERIC = 8
_PUNCTUATION = 16

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


class PieceEncoder:
    """Encodes batches of texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

    A byte-level tokenizer always splits at the last character of a whitespace run, and at punctuation
    after a letter or digit, so the pieces between these boundaries can be encoded independently. For other
    tokenizers, each text is a single piece. Texts are never truncated or padded.
    """

    def __init__(self, tokenizer_json: bytes, special_tokens_as_text: bool = False):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._classes = _byte_classes(json.loads(tokenizer_json))
        self._merge = self._tokenizer.model.tokenize if any(self._classes) else None
        self._alphabet = byte_alphabet()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        classes = np.frombuffer(data.tobytes().translate(self._classes), np.uint8)
        left, right = classes[:-1], classes[1:]
        is_split[:-2] = (left & _SPACE > 0) & (right & _PLAIN > 0)
        # Don't split trailing whitespace based on the first byte of the next text.
        is_split[text_offsets - 1] = False
        is_split[1:-1] |= is_split[:-2] & (left & _BREAK > 0) | (
            left & _ALPHANUMERIC > 0
        ) & (right & _PUNCTUATION > 0)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, *map(pa.py_buffer, (splits, data))],
        )
        pieces = pieces.dictionary_encode()
        encoded_pieces = self._packed_ids(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, piece_offsets = to_byte_buffers(
            pa.array(encoded_pieces, pa.large_binary()).take(pieces.indices)
        )
        ids = packed.view(np.int32)
        return ids, piece_offsets[np.searchsorted(splits, text_offsets)] // ids.itemsize

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > CACHED_PIECES:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._known = dict(
                itertools.islice(self._known.items(), CACHED_PIECES // 2)
            )
        return [
            cached or self._ask(piece)
            for piece, cached in zip(pieces, map(self._known.get, pieces))
        ]

    def _ask(self, piece: bytes) -> bytes:
        text = piece.decode()
        if self._merge and text.removeprefix(" ").isalpha():
            # A single word needs no pre-tokenization, so pass it directly to the tokenizer's model.
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(piece, "strict", self._alphabet)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("i", ids).tobytes()
        if len(piece) <= _CACHED_PIECE_BYTES:
            self._known[piece] = packed
        return packed


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_tokens_as_text: bool = False,
    files: int | None = None,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
    load: str | None = None,
) -> None:
    """Tokenize every text, append ``end_id`` if given, and write the token ids to the store at ``path``.

    A null or empty text yields only the end id. Rows with null ids sort first, and rows with duplicate ids
    are all written, ordered by text. A special token's literal string in a text is encoded as that token
    unless ``special_tokens_as_text`` is set. The output has about ``files`` files, by default one
    per shuffle partition, with an index entry every ``index_stride`` documents.

    Long texts are not truncated, no other columns are read, and empty input produces an empty store. Each
    write overwrites the previous one. Retrying with the same ``load`` id runs only the unfinished steps.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer_path)
    get_encoder = cache_per_worker(
        spark, vocabulary, lambda config: PieceEncoder(config, special_tokens_as_text)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_offset = 0
        for batch in coalesce_batches(batches, _STEP_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            columns = [
                batch["doc_id"],
                base_offset + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "offset", "n_tokens", "token_ids"]
            )
            base_offset += len(ids)

    texts = docs.select(
        col(column(id_col)).alias("doc_id"), text_of(text_col).alias("text")
    )
    # Include a text prefix in the range key so that a heavily duplicated id still spreads over several files.
    range_key = col("doc_id"), F.left("text", lit(32))
    partitioned = (
        texts.repartitionByRange(files, *range_key)
        if files
        else texts.repartitionByRange(*range_key)
    )
    schema = f"doc_id {texts.dtypes[0][1]}, offset bigint, n_tokens bigint, token_ids array<int>"
    tokens = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"), tokenize, schema
    )
    orc_options = {
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(index_stride, 5000),
        "orc.bloom.filter.columns": "doc_id",
    }
    outputs = Outputs(spark, path)
    load = load or uuid.uuid4().hex
    token_table = outputs.export("tokens", "orc", **orc_options)
    manifest_table = outputs.export("manifest", "orc")
    if not token_table.holds(load):
        token_table.replace(extend(tokens, file_no="spark_partition_id()"), load)
    elif manifest_table.holds(load):
        return

    manifest = aggregate_by(
        token_table.read(),
        ["file_no"],
        first_id="min(doc_id)",
        last_id="max(doc_id)",
        n_docs="count(*)",
        n_tokens="sum(n_tokens)",
    )
    # The unpartitioned window is cheap: it runs over one row per file, not per document.
    manifest_table.replace(
        extend(manifest, start="sum(n_tokens) OVER (ORDER BY file_no) - n_tokens"), load
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the token count of all earlier documents), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    token_table, manifest_table = (
        Outputs(spark, path).export(name, "orc") for name in ("tokens", "manifest")
    )
    if token_table.loads() != manifest_table.loads():
        raise FileNotFoundError(
            f"The token store at {path} is incomplete. Repeat its last write."
        )
    df = lookup(
        token_table.read(),
        manifest_table.read().selectExpr("file_no", "start AS base"),
        "file_no",
        skewed=False,
    )
    return df.selectExpr("doc_id", "base + offset AS start", "n_tokens", "token_ids")


def _byte_classes(config: dict) -> bytes:
    """Return the class flags of each byte value, or all zeros if texts cannot be safely split for this tokenizer."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    rewrites_text = pre_tokenizer.get("add_prefix_space") or config.get("normalizer")
    needs_context = (
        token["lstrip"] or token["rstrip"] or token["single_word"] for token in added
    )
    if (
        not byte_level
        or rewrites_text
        or any(needs_context)
        or any(token["content"].strip().isalpha() for token in added)
    ):
        return bytes(256)
    literals = [token["content"].encode() for token in added]
    leading = {literal[0] for literal in literals}
    inner = {byte for literal in literals for byte in literal[1:]}
    bytes_by_class = {
        _SPACE: set(ASCII_SPACE) - inner,
        _BREAK: set(ASCII_SPACE) - set(b" ") - leading,
        _PLAIN: set(range(ord("!"), 256)) - set(_WIDE_SPACE_LEADS) - leading,
        _ALPHANUMERIC: set((string.ascii_letters + string.digits).encode()),
        _PUNCTUATION: set(string.punctuation.encode()) - inner,
    }
    return bytes(
        sum(flag for flag, members in bytes_by_class.items() if byte in members)
        for byte in range(256)
    )
