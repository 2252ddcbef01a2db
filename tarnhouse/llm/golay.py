"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect (23, 12, 7) Golay code.

Every 23-bit word is within three bits of exactly one codeword, whose 12 information bits are the word's index. Also
decoding all single-bit flips of the word gives at most six indices. Two words up to two bits apart share the index of
the word between them (Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing",
2000). Each fingerprint is split into three segments, so a few differing bits can't cause a mismatch in all of them.
"""

from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa

WORD_BITS, INDEX_BITS = 23, 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101

# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# A key plan gives the number of differing bits tolerated in each segment; None excludes the segment. By the pigeonhole
# principle, at least one plan listed for a distance matches, however the differing bits are spread across segments.
KeyPlan = tuple[int | None, ...]
PLANS_BY_DISTANCE: dict[int, tuple[KeyPlan, ...]] = {
    2: ((0, 2, None), (None, 0, 2), (2, None, 0)),
    3: ((0, 2, None), (None, 0, 2), (2, None, 0), (1, 1, 1)),
    5: ((2, 2, None), (None, 2, 2), (2, None, 2)),
    8: ((2, None, None), (None, 2, None), (None, None, 2)),
}
_KEY_BITS = 40
_MISSING_KEY = -1


def get_key_plans(max_distance: int) -> tuple[KeyPlan, ...]:
    """Return the most selective plans that guarantee a shared key for fingerprints within `max_distance` bits."""
    if not 0 <= max_distance <= max(PLANS_BY_DISTANCE):
        raise ValueError(f"the bit distance must be from 0 to {max(PLANS_BY_DISTANCE)}")
    return next(
        plans
        for distance, plans in PLANS_BY_DISTANCE.items()
        if distance >= max_distance
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    single_bits = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(single_bits, weight)]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def segment_keys(segments: np.ndarray, width: int, tolerance: int) -> list[np.ndarray]:
    """Return up to six keys per segment, with unused slots negative. Segments within `tolerance` bits share a key."""
    if tolerance == 0:
        return [segments]
    flip_masks = np.array([0, *(1 << bit for bit in range(width))])
    indices = codeword_indices(segments[:, None] ^ flip_masks)
    if tolerance == 1:
        # Segments one bit apart each generate the other's index, so matching on the smaller of the two is sufficient.
        indices[indices > indices[:, :1]] = _MISSING_KEY
    indices.sort()
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _MISSING_KEY
    indices.sort()
    return list(indices[:, -6:].T)


def fuzzy_keys(fingerprints: np.ndarray, plans: tuple[KeyPlan, ...]) -> pa.ListArray:
    """Build each fingerprint's keys: for each plan, all combinations of one key per segment, prefixed by plan index."""
    keys = []
    for plan_index, plan in enumerate(plans):
        keys_by_segment, used_bits = [], 0
        for (shift, width), tolerance in zip(SEGMENTS, plan, strict=True):
            if tolerance is not None:
                segments = (fingerprints >> shift) & (2**width - 1)
                keys_by_segment.append(
                    [
                        key << used_bits
                        for key in segment_keys(segments, width, tolerance)
                    ]
                )
                used_bits += INDEX_BITS if tolerance else width
        keys += [
            reduce(np.bitwise_or, parts, plan_index << _KEY_BITS)
            for parts in product(*keys_by_segment)
        ]
    key_matrix = np.stack(keys, axis=1)
    is_valid = key_matrix >= 0
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(is_valid.sum(axis=1))].astype(np.int32), key_matrix[is_valid]
    )
