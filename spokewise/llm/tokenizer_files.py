"""Locate published tokenizer files and pre-tokenize text for BPE."""

import json
import os
import re
import unicodedata

import regex
from tokenizers import Tokenizer

# Split patterns for byte-level BPE and for lowercased BPE with end-of-word markers.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer steps of the two variants, as serialized in their tokenizer files.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def _build_byte_symbols() -> str:
    """Build the byte alphabet: visible Latin-1 bytes map to themselves, others to U+0100 and up."""
    fallback_code_points = iter(range(256, 512))
    visible_mask = (chr(byte).isprintable() and chr(byte) != " " for byte in range(256))
    return "".join(
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible_mask)
    )


BYTE_SYMBOLS = _build_byte_symbols()
_SYMBOL_BYTES = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


def to_symbols(text: str) -> str:
    """Encode a text's UTF-8 bytes as byte-level vocabulary symbols."""
    return text.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def from_symbols(token: str) -> bytes:
    """Decode a vocabulary entry to bytes. Entries with non-symbol characters are plain text."""
    byte_values = [_SYMBOL_BYTES.get(symbol) for symbol in token]
    return token.encode() if None in byte_values else bytes(byte_values)


def _build_stable_char_class() -> str:
    """Build a character class that is stable across Unicode versions in use: 3.2 plus emoji."""
    category = unicodedata.ucd_3_2_0.category
    assigned_mask = bytes(
        category(chr(code_point)) not in ("Cn", "Cs") for code_point in range(0x10000)
    )
    spans = (
        rf"\u{run.start():04x}-\u{run.end() - 1:04x}"
        for run in re.finditer(b"\1+", assigned_mask)
    )
    return "".join(spans) + r"\U0001f300-\U0001faff"


class PreTokenizer:
    """Splits text into pre-tokens exactly as a byte-level or end-of-word BPE tokenizer does.

    Texts with newer Unicode characters fall back to the tokenizer's native pipeline, since its
    Unicode tables may differ from Python's. The fallback is several times slower.
    """

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        steps = [
            *_flatten_steps(config["normalizer"]),
            *_flatten_steps(config["pre_tokenizer"]),
        ]
        unsupported_flags = "single_word", "lstrip", "rstrip", "normalized"
        if (
            config["model"]["type"] != "BPE"
            or steps not in (_BYTE_LEVEL_STEPS, _WORD_STEPS)
            or any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            )
        ):
            raise ValueError(
                "only plain byte-level and word-end BPE tokenizers are supported"
            )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._unsettled = re.compile(f"[^{_build_stable_char_class()}]")
        self._normalizer = tokenizer.normalizer
        self._own_steps = tokenizer.pre_tokenizer
        self._pattern = regex.compile(
            _WORD_PATTERN if self._normalizer else _BYTE_LEVEL_PATTERN
        )

    def split(self, text: str) -> list[str]:
        """Split a text into normalized pre-tokens.

        A special token is a single pre-token and never equals an ordinary one.
        """
        pieces = []
        for index, segment in enumerate(self._special.split(text)):
            pieces += [segment] if index % 2 else self._ordinary(segment)
        return pieces

    def _ordinary(self, text: str) -> list[str]:
        if not text.isascii() and self._unsettled.search(text):
            text = self._normalizer.normalize_str(text) if self._normalizer else text
            pieces = self._own_steps.pre_tokenize_str(text)
            return [from_symbols(piece).decode() for piece, _ in pieces]
        if self._normalizer:
            # The tokenizer lowercases one character at a time, so it never produces a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._pattern.findall(text, concurrent=False)


def _flatten_steps(step: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer config into a list, dropping offset-only settings."""
    if step is None:
        return []
    if step["type"] == "Sequence":
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [leaf for child in children for leaf in _flatten_steps(child)]
    return [{name: value for name, value in step.items() if name != "trim_offsets"}]
