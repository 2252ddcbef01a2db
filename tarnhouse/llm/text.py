"""What tasks need to work on many texts at once: slices of bounded size, their words, and hashes of their parts."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The arrays made from this much text stay in a core's cache.
SLICE_BYTES = 2**17
_BYTES_PER_ROW = 16

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts as UTF-8, null as empty, in consecutive runs of about `slice_bytes`. No text is cut."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1))
    for first, end in pairwise([*firsts, len(texts)]):
        yield pa.concat_arrays([texts[first:end]]).cast(pa.large_binary()).fill_null(
            b""
        )


def decode_utf8(texts: pa.Array) -> list[str]:
    """A slice as Python strings. Bytes that aren't UTF-8 become the replacement character."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def map_texts(
    compute: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """The column that `compute` makes from `text`, one value per row and one slice at a time."""

    def by_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_text_slices(batch, slice_bytes))

    source = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(by_slices, result_type)(source.cast("string"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits mixed one to one, by the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


class SpanHasher:
    """Hashes of any spans of a sequence of code points, each in constant time. Equal spans hash alike."""

    def __init__(self, points: np.ndarray):
        self._sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(
            points * np.full(len(points), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(
            len(points) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span from a start up to its end."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    """The hash that each string has as a span of any text."""
    bounds = np.cumsum([0, *map(len, strings)])
    return SpanHasher(to_code_points("".join(strings))).between(bounds[:-1], bounds[1:])


class TokenizedTexts:
    """The lower-cased words of some texts: runs of characters whose Unicode category starts with one of `kinds`.

    Word i belongs to text `owners[i]` and lies from `starts[i]` to `ends[i]` in `spans`, where every other character
    reads as a space.
    """

    def __init__(self, texts: Sequence[str], kinds: str = "LMN"):
        lowered = [text.lower() for text in texts]
        points = to_code_points(" ".join(["", *lowered, ""])).astype(np.intp)
        in_words = np.zeros(points.max() + 1, bool)
        in_words[points] = True
        present = np.flatnonzero(in_words)
        in_words[present] = [
            unicodedata.category(chr(point))[0] in kinds for point in present.tolist()
        ]
        inside = in_words[points]

        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.counts = np.diff(
            np.searchsorted(
                self.starts, np.cumsum([0, *(len(text) + 1 for text in lowered)])
            )
        )
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.spans = SpanHasher(np.where(inside, points, _SPACE).view(np.uint64))
        self.hashes = self.spans.between(self.starts, self.ends)

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Owner and hash of each group of words at these rising offsets: (0, 1) gives pairs, (0, 2) skips a word."""
        count = max(len(self.hashes) - offsets[-1], 0)
        hashes = self.hashes[:count]
        for offset in offsets[1:]:
            hashes = mix64(
                hashes * np.uint64(_HASH_BASE + 2 * offset)
                + self.hashes[offset : offset + count]
            )
        within_text = self.owners[:count] == self.owners[offsets[-1] :]
        return self.owners[:count][within_text], hashes[within_text]
