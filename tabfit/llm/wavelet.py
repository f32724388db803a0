"""A wavelet matrix over token ids.

A sequence is stored as one bit plane per bit of its codes, most significant bit first. After each
plane the sequence is stably sorted by that bit, so rank and select queries can access any token,
or locate every occurrence of an id, without decoding the whole sequence.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import product

import numpy as np

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_ALL_ONES = np.uint64(2**64 - 1)

# NumPy index arrays take eight bytes per position, so batch the positions to bound memory use.
_POSITION_BATCH_SIZE = 2**16


class BitPlane:
    """A packed bit vector with a cumulative popcount per 512-bit block for rank and select."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._bytes = np.frombuffer(packed, np.uint8)
        self._blocks = self._bytes.view("<u8").reshape(-1, _WORDS_PER_BLOCK)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack ``bits``, zero-padded so that position ``len(bits)`` also falls within a block."""
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"))

    @property
    def ones(self) -> int:
        """The number of set bits."""
        return int(self._ones_before[-1])

    def unpack(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as a boolean array."""
        return np.unpackbits(self._bytes, count=length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self._bytes[positions // 8] >> (positions % 8)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        )
        words = self._blocks[blocks] & ~(_ALL_ONES << mask_widths.astype(np.uint64))
        return self._ones_before[blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = _BLOCK_BITS * np.arange(len(prefix_counts)) - prefix_counts
        blocks = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self._blocks[blocks] if bit else ~self._blocks[blocks]
        word_indexes, ranks_in_word = _locate_ranks(
            np.bitwise_count(words), ranks - prefix_counts[blocks]
        )
        word_bytes = np.take_along_axis(words, word_indexes[:, None], axis=1).view(
            np.uint8
        )
        bit_offsets, _ = _locate_ranks(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), ranks_in_word
        )
        return _BLOCK_BITS * blocks + 64 * word_indexes + bit_offsets

    @cached_property
    def _ones_before(self) -> np.ndarray:
        counts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumulative_sum(counts, include_initial=True)


class WaveletMatrix:
    """A sequence of ``length`` token ids, each encoded as its index in ``alphabet``."""

    def __init__(self, alphabet: np.ndarray, planes: Sequence[BitPlane], length: int):
        self.alphabet = alphabet
        self.planes = planes
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build the matrix. Frequent ids get small codes, so the upper planes compress well."""
        batches = _get_batch_slices(len(ids))
        n_bins = int(ids.max(initial=0)) + 1
        counts = sum(
            (np.bincount(ids[batch], minlength=n_bins) for batch in batches),
            np.zeros(n_bins, int),
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))

        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            chunks = (
                codes[batch].compress(mask[batch])
                for mask in (~bits, bits)
                for batch in batches
            )
            codes = np.concatenate(list(chunks))
        return cls(alphabet, planes, len(ids))

    def decode(self) -> np.ndarray:
        """Decode all token ids as little-endian unsigned 32-bit integers."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack(self.length)
            restored_codes = np.empty_like(codes)
            offset = 0
            codes[self.length - plane.ones :] |= 1 << shift
            for mask, batch in product((~bits, bits), _get_batch_slices(self.length)):
                positions = np.flatnonzero(mask[batch])
                restored_codes[batch][positions] = codes[
                    offset : offset + len(positions)
                ]
                offset += len(positions)
            codes = restored_codes
        return self.alphabet.astype("<u4")[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = self._follow(plane, positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in the half-open range ``[start, stop)``."""
        return len(
            self._final_places(token, start, self.length if stop is None else stop)
        )

    def locate(self, token: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``token`` in ascending order, in batches of bounded size."""
        final_range = self._final_places(token, 0, self.length)
        for batch_start in final_range[::_POSITION_BATCH_SIZE]:
            positions = np.arange(
                batch_start, min(batch_start + _POSITION_BATCH_SIZE, final_range.stop)
            )
            for plane, bit in reversed(self._path(token)):
                positions = plane.select(
                    bit, positions - bit * (self.length - plane.ones)
                )
            yield positions

    def _final_places(self, token: int, start: int, stop: int) -> range:
        """Return the contiguous range of the token's occurrences after the last plane's sort."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.clip([start, stop], 0, self.length)
        for plane, bit in self._path(token):
            bounds = self._follow(plane, bounds, bit)
        return range(*bounds)

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.argmax(self.alphabet == token))
        max_shift = len(self.planes) - 1
        return [
            (plane, (code >> (max_shift - level)) & 1)
            for level, plane in enumerate(self.planes)
        ]

    def _follow(self, plane: BitPlane, positions: np.ndarray, bits) -> np.ndarray:
        ranks = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ranks, positions - ranks)


def _get_batch_slices(length: int) -> list[slice]:
    starts = range(0, length, _POSITION_BATCH_SIZE)
    return [slice(start, start + _POSITION_BATCH_SIZE) for start in starts]


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of bucket counts, return the bucket holding its rank and the offset in it."""
    is_before_rank = counts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before_rank.sum(axis=1), ranks - (counts * is_before_rank).sum(
        axis=1, dtype=np.int64
    )
