"""Blocked Bloom filters over 64-bit hashes (Putze, Sanders and Singler, WEA 2007).

A filter is an array of 64-bit blocks whose length is a power of two. Each hash sets a few bits in one
block, so a probe costs one memory access, and a filter can be halved by OR-ing its two halves.
"""

import numpy as np

BITS_PER_HASH = 4
HASHES_PER_BLOCK = 4

_BLOCK_BYTES = 8
_BIT_INDEX_WIDTH = 6


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def required_blocks(n_hashes: int, max_bytes: int) -> int:
    """Return the block count for ``n_hashes``, capped by ``max_bytes``. Capping raises the false positive rate."""
    target_blocks = 1 << (n_hashes // HASHES_PER_BLOCK).bit_length()
    max_blocks = 1 << (max(max_bytes // _BLOCK_BYTES, 1).bit_length() - 1)
    return min(target_blocks, max_blocks)


def compute_probes(
    hashes: np.ndarray, n_blocks: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bitmask of each hash for a filter with ``n_blocks`` blocks."""
    masks = np.zeros(len(hashes), np.uint64)
    for _ in range(BITS_PER_HASH):
        masks |= np.uint64(1) << (hashes & 63)
        hashes = hashes >> _BIT_INDEX_WIDTH
    return hashes.view(np.int64) & (n_blocks - 1), masks


def probe_sql(hash_expr: str, n_blocks: int) -> tuple[str, str]:
    """Return SQL expressions for the block index and bitmask, equivalent to ``compute_probes``."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {i * _BIT_INDEX_WIDTH}) & 63))"
        for i in range(BITS_PER_HASH)
    )
    return (
        f"(shiftright({hash_expr}, {BITS_PER_HASH * _BIT_INDEX_WIDTH}) & {n_blocks - 1})",
        f"({' | '.join(bit_exprs)})",
    )


def add(bloom: np.ndarray, hashes: np.ndarray) -> None:
    np.bitwise_or.at(bloom, *compute_probes(hashes, len(bloom)))


def holds(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    block_indices, masks = compute_probes(hashes, len(bloom))
    return bloom[block_indices] & masks == masks


def shrink(bloom: np.ndarray, max_bytes: int) -> np.ndarray:
    """Shrink a sparse filter to fit its estimated cardinality, capped at ``max_bytes``."""
    n_blocks = min(
        len(bloom),
        required_blocks(int(np.bitwise_count(bloom).sum()) // BITS_PER_HASH, max_bytes),
    )
    return np.bitwise_or.reduce(bloom.reshape(-1, n_blocks))
