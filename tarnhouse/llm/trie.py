"""Batch BPE encoding using a single depth-first traversal of a trie of the words.

Removing the last token from a word's encoding gives the encoding of the remaining prefix. Storing the last token at
each trie node is therefore enough to recover all encodings, and shared prefixes are encoded only once.
"""

from collections.abc import Sequence

from tarnhouse.llm.vocabulary import CHAR_TO_BYTE, Vocabulary

# Words rarely share a prefix longer than this many bytes, so the remaining suffix is stored as a single edge.
_MAX_DEPTH = 24


class TrieEncoder:
    """BPE word encoder. It caches every token pair it sees, so use each instance for a bounded amount of text."""

    def __init__(self, vocabulary: Vocabulary):
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        byte_chars = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_tokens = [token_to_id[char] for char in byte_chars]
        self._final_tokens = [
            token_to_id[char + vocabulary.word_end] for char in byte_chars
        ]
        self._lengths = [1] * len(vocabulary.tokens)
        for left, right, merged in vocabulary.merges:
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
        self._crossings = _BoundaryMergeCache(vocabulary.merges)

    def encode(self, words: Sequence[bytes]) -> list[list[int]]:
        """Return the token ids for each word. Words must be distinct and non-empty."""
        inner_tokens = self._inner_tokens
        lengths = self._lengths
        merge_cache = self._crossings
        encodings: list[list[int]] = [[] for _ in words]
        # The last token of each prefix on the current path, indexed by prefix length.
        last_tokens = [0] * (max(map(len, words), default=0) + 1)

        def extend_prefix(end: int, token: int) -> None:
            """Append a byte token and merge it leftwards while a merge crosses its left boundary."""
            start = end - 1
            while (
                start and (merged := merge_cache[last_tokens[start], token]) is not None
            ):
                token, start = merged, end - lengths[merged]
            last_tokens[end] = token

        stack = [iter(_build_trie(words).items())]
        while stack:
            for edge, child in stack[-1]:
                end = len(stack)
                if isinstance(edge, int):
                    extend_prefix(end, inner_tokens[edge])
                    stack.append(iter(child.items()))
                    break
                for byte in edge[:-1]:
                    extend_prefix(end, inner_tokens[byte])
                    end += 1
                extend_prefix(end, self._final_tokens[edge[-1]])
                encoding = encodings[child]
                while end:
                    encoding.append(last_tokens[end])
                    end -= lengths[last_tokens[end]]
                encoding.reverse()
            else:
                stack.pop()
        return encodings


class _BoundaryMergeCache(dict):
    """Maps (last token of a prefix, next token) to the token produced by a merge across their boundary, or None.

    As merges are applied in rank order, the prefix ends first in a byte, then in increasingly long suffixes of its last
    token. The merge uses the earliest suffix that can merge with the next token before being merged leftwards itself.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._by_parts = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        }
        self._origins = {
            merged: (rank, right) for rank, (_, right, merged) in enumerate(merges)
        }

    def __missing__(self, pair: tuple[int, int]) -> int | None:
        (suffix, next_token), rank_limit, merged = pair, len(self._origins), None
        while suffix is not None:
            if (merge := self._by_parts.get((suffix, next_token))) and merge[
                0
            ] < rank_limit:
                merged = merge[1]
            rank_limit, suffix = self._origins.get(suffix, (0, None))
        self[pair] = merged
        return merged


def _build_trie(words: Sequence[bytes]) -> dict:
    """Build a trie of nested dicts. A byte value maps to a child node, and a word's suffix maps to the word's index."""
    root: dict = {}
    for word_idx, word in enumerate(words):
        node, depth = root, min(len(word) - 1, _MAX_DEPTH)
        for byte in word[:depth]:
            node = node.get(byte) or node.setdefault(byte, {})
        node[word[depth:]] = word_idx
    return root
