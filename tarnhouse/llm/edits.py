"""Levenshtein distance and edit similarity for single or batched string pairs."""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ANCHOR_CHARS = 16
_MAX_ANCHOR_ATTEMPTS = 4
_CHUNK_CHARS = 256
# Above this length, anchor-based alignment of one pair at a time is faster than batching.
_MAX_BATCHED_CHARS = 2048
_BITS_PER_BATCH = 2**15
_CELLS_PER_BATCH = 2**17


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance one DP column at a time (Myers, "A Fast Bit-Vector Algorithm", 1999)."""
    for _ in range(2):
        prefix_len = _common_prefix_length(left, right)
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    char_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(left)) - 1
    # Vertical deltas: bit vectors of the rows where the current column differs from the row above by +1 and by -1.
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        matches = char_masks.get(char, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | full_mask ^ (diag_zero | vert_pos)) << 1 | 1
        vert_pos = (
            (diag_zero & vert_pos) << 1 | full_mask ^ (diag_zero | horiz_pos)
        ) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether 1 - distance / max length is at least `min_similarity`. Cheap bounds short-circuit most cases."""
    max_edits = int((1 - min_similarity) * max(len(left), len(right)) + 1e-9)
    if abs(len(left) - len(right)) > max_edits:
        return False
    if len(left) > _CHUNK_CHARS and _distance_upper_bound(left, right) <= max_edits:
        return True
    return bool(_are_within_distance([(left, right)], np.array([max_edits]))[0])


def are_similar_batch(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Evaluate `are_similar` for the text pairs indexed by `left` and `right`, batching pairs of similar length."""
    lengths = np.array(list(map(len, texts)), np.int64)
    max_lengths = np.maximum(lengths[left], lengths[right])
    max_edits = ((1 - min_similarity) * max_lengths + 1e-9).astype(np.int64)
    is_similar = np.abs(lengths[left] - lengths[right]) <= max_edits
    for pair in np.flatnonzero(is_similar & (max_lengths > _MAX_BATCHED_CHARS)):
        is_similar[pair] = are_similar(
            texts[left[pair]], texts[right[pair]], min_similarity
        )
    pending = np.flatnonzero(is_similar & (max_lengths <= _MAX_BATCHED_CHARS))
    pending = pending[np.argsort(max_lengths[pending])]
    while len(pending):
        batch = pending[: max(_BITS_PER_BATCH // (max_edits[pending[0]] + 16), 1)]
        batch = batch[max_lengths[batch] <= 1.5 * max_lengths[batch[0]]]
        pairs = [
            (texts[i], texts[j]) for i, j in zip(left[batch], right[batch], strict=True)
        ]
        is_similar[batch], pending = (
            _are_within_distance(pairs, max_edits[batch]),
            pending[len(batch) :],
        )
    return is_similar


def _are_within_distance(
    pairs: Sequence[tuple[str, str]], max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's edit distance is at most `max_edits` (Hyyrö, "A Bit-Vector Algorithm for Computing
    Levenshtein and Damerau Edit Distances", 2003).

    An alignment within that limit stays in a band of `max_edits` + 1 diagonals of the DP matrix. Each pair's band is
    packed into a bit lane of one large integer, so every step advances all matrices by one column.
    """
    shorter, longer = zip(*(sorted(pair, key=len) for pair in pairs), strict=True)
    len_diff = np.array(list(map(len, longer))) - list(map(len, shorter))
    upper_diags = (max_edits - len_diff) // 2
    num_cols = max(1, *map(len, shorter))
    # Each lane reserves room for a column count after its last diagonal, plus a high guard bit that absorbs carries.
    width = int(max_edits.max()) + num_cols.bit_length() + 1
    # Both texts in a pair are padded with the same character, which does not change their distance.
    padded = [
        "\0" * count + text
        for count, text in zip(upper_diags.tolist(), longer, strict=True)
    ]
    windows = sliding_window_view(
        _as_matrix(padded, num_cols + width), width, axis=1
    ).swapaxes(0, 1)
    column_chars = _as_matrix(shorter, num_cols).T[..., None]

    lane_mask = _as_integer(np.tile(np.arange(width) < width - 1, len(pairs)))
    last_diag_mask = _as_integer(np.arange(width) == (upper_diags + len_diff)[:, None])
    vert_neg = _as_integer(np.arange(width) < upper_diags[:, None])
    vert_pos = lane_mask ^ vert_neg
    zero_cost_steps = 0
    batch_size = max(_CELLS_PER_BATCH // (len(pairs) * width), 1)
    for start in range(0, num_cols, batch_size):
        batch = slice(start, min(start + batch_size, num_cols))
        is_equal = np.equal(windows[batch], column_chars[batch], order="C")
        for packed in np.packbits(
            is_equal.reshape(len(is_equal), -1), axis=1, bitorder="little"
        ):
            matches = int.from_bytes(packed.tobytes(), "little")
            diag_zero = (
                (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
            ) & lane_mask
            horiz_pos = vert_neg | lane_mask ^ (diag_zero | vert_pos)
            diag_shifted = diag_zero >> 1 & lane_mask
            vert_pos = diag_zero & vert_pos | lane_mask ^ (diag_shifted | horiz_pos)
            vert_neg = diag_shifted & horiz_pos
            zero_cost_steps += diag_zero & last_diag_mask

    count_bytes = np.frombuffer(
        zero_cost_steps.to_bytes(len(pairs) * width // 8 + 1, "little"), np.uint8
    )
    shifts = np.arange(num_cols.bit_length())
    positions = (np.arange(len(pairs)) * width + upper_diags + len_diff)[
        :, None
    ] + shifts
    return (
        len_diff
        + num_cols
        - (np.unpackbits(count_bytes, bitorder="little")[positions] << shifts).sum(
            axis=1
        )
        <= max_edits
    )


def _as_matrix(texts: Sequence[str], width: int) -> np.ndarray:
    return np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)


def _as_integer(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _distance_upper_bound(left: str, right: str) -> int:
    """Compute an upper bound on the edit distance by recursively splitting at a common substring near the midpoint.

    Runs in roughly linear time for near-duplicates.
    """
    if len(left) > _CHUNK_CHARS:
        max_offset = abs(len(left) - len(right)) + _CHUNK_CHARS // 2
        for split in range(
            len(left) // 2,
            len(left) // 2 + _MAX_ANCHOR_ATTEMPTS * _ANCHOR_CHARS,
            _ANCHOR_CHARS,
        ):
            match_pos = right.find(
                left[split : split + _ANCHOR_CHARS],
                max(split - max_offset, 0),
                split + max_offset,
            )
            if match_pos >= 0:
                return _distance_upper_bound(
                    left[:split], right[:match_pos]
                ) + _distance_upper_bound(left[split:], right[match_pos:])
    return edit_distance(left, right)
