"""Bitwise majority voting for SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

import numpy as np

from tarnhouse.llm.text import concat_ranges

_LOW_BIT_MASK = np.uint64(0x5555555555555555)
_LOW_PAIR_MASK = np.uint64(0x3333333333333333)
_LOW_NIBBLE_MASK = np.uint64(0x0F0F0F0F0F0F0F0F)
# Overflow limits: a nibble holds up to 15 votes, and a byte holds the sum of up to 17 nibbles.
_VOTES_PER_NIBBLE, _NIBBLES_PER_BYTE = 15, 17


class BitCounter:
    """Positional popcount over segments of `counts[i]` hashes, using 16 nibble counters per word, widened to bytes."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        self._groups = np.maximum(-(-counts // _VOTES_PER_NIBBLE), 1)
        self._pieces = -(-self._groups // _NIBBLES_PER_BYTE)
        self._first_groups = np.cumsum(self._groups) - self._groups
        piece_indices = concat_ranges(np.zeros_like(counts), self._pieces)
        self._piece_starts = (
            np.repeat(self._first_groups, self._pieces)
            + _NIBBLES_PER_BYTE * piece_indices
        )
        self._is_further_piece = piece_indices > 0

    def laid_out(self, hashes: np.ndarray) -> np.ndarray:
        """Reshape the hashes into columns of 15, zero-padded so that no column spans two segments."""
        run_lengths = np.column_stack(
            [self._counts, self._groups * _VOTES_PER_NIBBLE - self._counts]
        ).ravel()
        is_hash = np.repeat(np.tile([True, False], len(self._counts)), run_lengths)
        padded = np.zeros(len(is_hash), hashes.dtype)
        padded[is_hash] = hashes
        return padded.reshape(-1, _VOTES_PER_NIBBLE).T.astype(np.uint64, order="C")

    def majority(self, columns: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit word per segment, containing the bits set in more than half of its hashes."""
        nibbles = _count_bits_in_nibbles(columns)
        lanes = np.concatenate([nibbles, nibbles >> 4]) & _LOW_NIBBLE_MASK
        piece_sums = (
            np.add.reduceat(lanes, self._piece_starts, axis=1)
            .T.astype("<u8", order="C")
            .view(np.uint8)
        )

        # Most segments fit in one piece (255 hashes), so only the extra pieces of longer segments need summing.
        totals = piece_sums[~self._is_further_piece].astype(np.int32)
        is_long = self._pieces > 1
        cumulative = np.cumsum(
            piece_sums[self._is_further_piece], axis=0, dtype=np.int32
        )
        totals[is_long] += np.diff(
            cumulative[np.cumsum(self._pieces[is_long] - 1) - 1],
            axis=0,
            prepend=np.int32(0),
        )

        bit_planes = (totals > (self._counts[:, None] // 2).astype(np.int32)).view(
            "<i8"
        )
        return np.bitwise_or.reduce(bit_planes << np.arange(8), axis=1)


def _count_bits_in_nibbles(columns: np.ndarray) -> np.ndarray:
    """Return four words per column of 15 hashes. Nibble n of word w counts the hashes with bit 4 * n + w set."""
    digits = np.empty((4, columns.shape[1]), np.uint64)
    addends = list(columns)
    # A chain of full adders computes one binary digit of all 64 counts; its carries are the next digit's inputs.
    for digit in digits:
        total, carries = addends[0], []
        for left, right in zip(addends[1::2], addends[2::2], strict=True):
            half_sum = left ^ right
            carries.append(left & right | half_sum & total)
            total = total ^ half_sum
        digit[:], addends = total, carries
    # Transpose each 4x4 bit block to pack the four digits of a count into one nibble.
    swaps = (digits[::2], digits[1::2], 1, _LOW_BIT_MASK), (
        digits[:2],
        digits[2:],
        2,
        _LOW_PAIR_MASK,
    )
    for low, high, shift, mask in swaps:
        delta = (low >> shift ^ high) & mask
        high ^= delta
        low ^= delta << shift
    return digits


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each segment of `counts[i]` hashes as a signed 64-bit word."""
    counter = BitCounter(counts)
    return counter.majority(counter.laid_out(hashes))


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between two arrays of signed 64-bit words."""
    return np.bitwise_count((left ^ right).view(np.uint64))
