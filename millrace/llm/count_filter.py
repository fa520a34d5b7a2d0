"""A log-frequency Bloom filter (Talbot and Osborne, 2007) whose shards can be built and queried independently.

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up to that one. A
lookup probes successive levels until one misses. It can therefore overestimate, with decreasing probability for each
extra level, but never underestimates. An entry's bits are spread across its whole shard: a blocked layout would
overload some blocks and nearly triple the false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import chained

# Gives a false positive rate of about 1 in 400 probes.
BITS_PER_ENTRY, BITS_SET = 14, 5
# Process keys in chunks so their arrays stay in the CPU cache.
KEYS_PER_CHUNK = 1 << 15
# The minimum count of each level (starting at level 1) and the estimated count of each level (starting at level 0).
LEVEL_LOWER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1.0))]
)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard index of each unsigned key, using range partitioning."""
    return (((keys >> 32) * num_shards) >> 32).astype(np.int64)


def build_shard_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's filter as a packed bit array, sized to fit `counts`."""
    levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, side="right")
    bits = np.zeros((int(levels.sum()) * BITS_PER_ENTRY // 64 + 1) * 64, bool)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        for chunk in _iter_chunks(len(keys)):
            for positions in _iter_bit_positions(keys[chunk], level, len(bits)):
                bits[positions] = True
    return np.packbits(bits, bitorder="little")


def _iter_chunks(num_keys: int) -> Iterator[slice]:
    return (
        slice(start, start + KEYS_PER_CHUNK)
        for start in range(0, num_keys, KEYS_PER_CHUNK)
    )


def _iter_bit_positions(
    keys: np.ndarray, level: int, num_bits: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Yield the bit positions of `keys` at `level` in a filter of `num_bits` bits, one array per hash function."""
    hashes = chained(keys, level)
    for _ in range(BITS_SET):
        yield (((hashes >> 32) * num_bits) >> 32).view(np.int64)
        hashes *= 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class CountFilter:
    """The concatenated filters of consecutive shards. Shard `s` occupies the bytes `bits[bounds[s]:bounds[s + 1]]`."""

    bits: np.ndarray
    bounds: np.ndarray

    def counts(self, keys: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        """Return the estimated count of each key in its given shard, or 0 if the key is absent."""
        return LEVEL_COUNTS[self.levels(keys, shard_ids)]

    def levels(self, keys: np.ndarray, shard_ids: np.ndarray) -> np.ndarray:
        """Like `counts`, but return uint8 indices into `LEVEL_COUNTS`."""
        shard_sizes = np.diff(self.bounds).astype(np.uint64) * 8
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        for level in range(len(LEVEL_COUNTS) - 1):
            found = np.ones(len(active_idx), np.uint8)
            for chunk in _iter_chunks(len(active_idx)):
                chunk_shards = (
                    shard_ids[active_idx[chunk]] if len(shard_sizes) > 1 else 0
                )
                offsets = self.bounds[chunk_shards]
                for positions in _iter_bit_positions(
                    keys[active_idx[chunk]], level, shard_sizes[chunk_shards]
                ):
                    found[chunk] &= self.bits.take(offsets + (positions >> 3)) >> (
                        positions.astype(np.uint8) & 7
                    )
            active_idx = active_idx[found.view(bool)]
            if not len(active_idx):
                break
            levels[active_idx] = level + 1
        return levels
