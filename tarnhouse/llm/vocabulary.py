"""Loading and pre-tokenization for byte-level BPE vocabularies in the `tokenizers` library's JSON format."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import regex
from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"

# Pre-tokenizer patterns for the two vocabulary types: one drops whitespace, the other keeps a word's leading space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# In token strings, printable bytes map to themselves and the rest map to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Characters below this are unchanged by NFC, and have the same category and lowercase form in all Unicode versions.
_FIRST_COMBINING_MARK = chr(0x300)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: `tokens` by id, `merges` as (left, right, merged) ids by rank, and `specials` from text to id.

    `word_end` is the end-of-word token suffix, or empty. If `folds` is set, text is lowercased and whitespace is
    dropped. If `restores_bytes` is set, decoding produces text rather than raw token strings.
    """

    tokens: list[str]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]
    word_end: str
    folds: bool
    restores_bytes: bool
    splitter_json: str

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a vocabulary file on the submitting machine. Defaults to DEFAULT_FILE in the TOKENIZER_DIR directory.

        Raises ValueError if the file uses unsupported settings that would lead to incorrect encodings.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
        config = json.loads(path.read_text(encoding="utf-8"))
        model = config["model"]
        if reason := _find_unsupported_setting(config):
            raise ValueError(f"{path.name} has {reason}")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | special_tokens).items()
        }
        splitter_config = {
            key: config[key] for key in ("version", "normalizer", "pre_tokenizer")
        }
        return cls(
            tokens=[
                id_to_token.get(token_id, "")
                for token_id in range(max(id_to_token) + 1)
            ],
            merges=[
                tuple(map(model["vocab"].get, (left, right, left + right)))
                for left, right in _pairs(model)
            ],
            specials=special_tokens,
            word_end=model.get("end_of_word_suffix") or "",
            folds=config["normalizer"] is not None,
            restores_bytes=config["decoder"] is not None,
            splitter_json=json.dumps(
                {**splitter_config, "model": {"type": "BPE", "vocab": {}, "merges": []}}
            ),
        )

    def words(self, text: str) -> list[bytes | int]:
        """Pre-tokenize text into UTF-8 encoded words, interleaved with the ids of any special tokens."""
        if not self._special_pattern.search(text):
            return self._plain_words(text)
        pieces: list[bytes | int] = []
        for i, part in enumerate(self._special_pattern.split(text)):
            pieces += [self.specials[part]] if i % 2 else self._plain_words(part)
        return pieces

    def bytes_of(self, token: str) -> bytes:
        """Decode a token to bytes, with a trailing space if it ends a word."""
        if token in self.specials:
            return token.encode() + b" " * bool(self.word_end)
        stem = token.removesuffix(self.word_end)
        return bytes(map(CHAR_TO_BYTE.get, stem)) + b" " * (stem != token)

    def _plain_words(self, text: str) -> list[bytes]:
        if text.isascii() or max(text) < _FIRST_COMBINING_MARK:
            return list(
                map(
                    str.encode,
                    self._word_pattern.findall(text.lower() if self.folds else text),
                )
            )
        # Fall back to `tokenizers` for other text so that splitting follows its Unicode tables. This is much slower.
        normalized = (
            self._splitter.normalizer.normalize_str(text) if self.folds else text
        )
        return [
            bytes(map(CHAR_TO_BYTE.get, piece))
            for piece, _ in self._splitter.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    @cached_property
    def _word_pattern(self) -> "regex.Pattern":
        return regex.compile(WORD_PATTERN if self.folds else SPACED_WORD_PATTERN)

    @cached_property
    def _special_pattern(self) -> "regex.Pattern":
        longest_first = sorted(self.specials, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self.splitter_json)


def _pairs(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _find_unsupported_setting(config: dict) -> str | None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        return "another model than plain BPE"

    *split_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    pipeline = (config["normalizer"], split_steps, byte_level.get("use_regex", True))
    supported = [
        ({"type": "Sequence", "normalizers": _NORMALIZER_STEPS}, [_WORD_SPLIT], False),
        (None, [], True),
    ]
    if (
        byte_level.get("type") != "ByteLevel"
        or byte_level["add_prefix_space"]
        or pipeline not in supported
    ):
        return "an unknown way of cutting words"
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        return "an unknown decoder"
    for token in config["added_tokens"]:
        if " " in token["content"] or any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        ):
            return "an added token that depends on the text around it"

    defined_tokens = {
        char + suffix
        for char in CHAR_TO_BYTE
        for suffix in ("", model.get("end_of_word_suffix") or "")
    }
    if not defined_tokens <= model["vocab"].keys():
        return "no token for some byte"
    for left, right in _pairs(model):
        if (
            left not in defined_tokens
            or right not in defined_tokens
            or left + right in defined_tokens
        ):
            return "a merge that comes before those of its parts, or that makes a token again"
        defined_tokens.add(left + right)
    return None
