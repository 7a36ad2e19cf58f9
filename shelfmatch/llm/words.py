"""Split a batch of texts into words without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmatch.llm.batches import sliding_64bit_view, sizes_to_offsets
from shelfmatch.llm.bloom import mix

ASCII_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")


class Words(NamedTuple):
    """The words of a batch of texts in a single UTF-8 buffer, each followed by one space.

    Word ``i`` starts at byte ``starts[i]``. Text ``t`` spans words ``firsts[t]`` to ``firsts[t + 1]`` (exclusive).
    """

    joined: bytes
    starts: np.ndarray
    firsts: np.ndarray

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words in each range of word indices. Ranges must be non-empty."""
        joined = self.joined
        return [
            joined[a:b]
            for a, b in zip(
                self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
            )
        ]

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes, which is sufficient for prefiltering."""
        uint64_view = sliding_64bit_view(self.joined)
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)[
            np.minimum(lengths, 8)
        ]
        prefixes = uint64_view[starts] & masks
        suffixes = uint64_view[starts + np.maximum(lengths - 8, 0)] & masks
        return mix(prefixes + lengths.view(np.uint64)) + suffixes


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase A-Z and split on runs of the given ASCII separators."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(b" ".join([*encoded, b""]).translate(table), np.uint8)
    in_word = data != _SPACE
    is_word_end = ~in_word & np.roll(in_word, 1)
    compacted = data[in_word | is_word_end]
    starts = np.concatenate([[0], np.flatnonzero(compacted == _SPACE) + 1])
    first_word_idx = np.searchsorted(
        np.flatnonzero(is_word_end),
        sizes_to_offsets([len(text) + 1 for text in encoded]),
    )
    return Words(compacted.tobytes(), starts, first_word_idx)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each shingle of ``width`` consecutive words."""
    n_shingles = max(0, len(word_hashes) - width + 1)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + n_shingles]
        )
    return mix(hashes)
