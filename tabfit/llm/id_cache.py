"""Per-worker cache mapping pre-tokens to token ids, backed by fixed-size flat arrays."""

import numpy as np
import pyarrow as pa

from tabfit.llm.workers import unflatten_binary_array, flatten_binary_array

ID_BYTES = 4

# Only pre-tokens shorter than this are cached.
KEY_BYTES = 32

_IDS_PER_SLOT = 4
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5],
    np.uint64,
)


class TokenIdCache:
    """A direct-mapped cache with a fixed size of ``2**bits`` slots, 58 bytes each.

    Each pre-token maps to one slot and is evicted on collision. Ids are stored in a ring buffer
    that overwrites the oldest entries. Full keys are compared, so there are no false hits.
    """

    def __init__(self, bits: int):
        self._bits = bits
        self._keys = np.zeros((2**bits, KEY_BYTES // 8), np.uint64)
        self._starts = np.zeros(2**bits, np.int64)
        self._lengths = np.zeros(2**bits, np.uint16)
        self._ring = np.zeros(_IDS_PER_SLOT * 2**bits, np.uint32)
        self._written = 0

    def find(
        self, pre_tokens: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Return a cache hit mask for ``pre_tokens`` and the packed ids of the hits."""
        keys = build_padded_keys(pre_tokens, KEY_BYTES)
        slots = hash_to_slots(keys, self._bits)
        starts = self._starts[slots]
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        is_hit &= starts >= self._written - len(self._ring)

        lengths = self._lengths[slots[is_hit]]
        id_offsets = np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
        positions = np.repeat(starts[is_hit] - id_offsets[:-1], lengths) + np.arange(
            id_offsets[-1]
        )
        return is_hit, unflatten_binary_array(
            self._ring[self._wrapped(positions)], ID_BYTES * id_offsets
        )

    def add(
        self, pre_tokens: pa.LargeBinaryArray, packed_ids: pa.LargeBinaryArray
    ) -> None:
        """Cache the ids of pre-tokens shorter than ``KEY_BYTES``."""
        is_cacheable = np.diff(flatten_binary_array(pre_tokens)[1]) < KEY_BYTES
        keys = build_padded_keys(pre_tokens.filter(is_cacheable), KEY_BYTES)
        data, byte_offsets = flatten_binary_array(packed_ids.filter(is_cacheable))
        ids = data.view(np.uint32)
        id_offsets = byte_offsets // ID_BYTES

        slots, first_indices = np.unique(
            hash_to_slots(keys, self._bits), return_index=True
        )
        self._keys[slots] = keys[first_indices]
        self._starts[slots] = self._written + id_offsets[first_indices]
        self._lengths[slots] = np.diff(id_offsets)[first_indices]
        self._ring[self._wrapped(self._written + np.arange(len(ids)))] = ids
        self._written += len(ids)

    def _wrapped(self, positions: np.ndarray) -> np.ndarray:
        return positions & (len(self._ring) - 1)


def build_padded_keys(pre_tokens: pa.LargeBinaryArray, width: int) -> np.ndarray:
    """Encode each pre-token as a zero-padded ``width``-byte key, viewed as 64-bit words.

    The last byte holds the length, so pre-tokens shorter than ``width`` have unique keys.
    """
    data, offsets = flatten_binary_array(pre_tokens)
    sizes = np.minimum(np.diff(offsets), width).astype(np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    keys = windows[offsets[:-1]] * (np.arange(width, dtype=np.uint8) < sizes[:, None])
    keys[:, -1] = sizes
    return keys.view("<u8")


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash keys from :func:`build_padded_keys` to indices in a table of ``2**bits`` slots."""
    return ((keys @ _HASH_MULTIPLIERS[: keys.shape[1]]) >> np.uint64(64 - bits)).astype(
        np.int64
    )
