"""Load a byte-level BPE tokenizer and expose its pre-tokenization regex and token bytes."""

import json
import os
import string
from functools import cache
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Bytes that byte-level vocabularies map to the same code point. The rest map to U+0100 onward.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# English contraction suffixes that the pre-tokenizer splits into separate words.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_SPACE = r"\p{IsWhite_Space}"
# Non-ASCII code point ranges in which Unicode assigns letters and digits.
_SCRIPT_RANGES = (range(0x80, 0xD800), range(0xF900, 0x40000))


class Vocabulary:
    """A `tokenizers` JSON file, read once on the driver and shipped to the tasks that need it."""

    def __init__(self, file_name: str, folder: str | None = None):
        """Load the file from `folder`, defaulting to the `TOKENIZER_DIR` environment variable."""
        path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves its texts unchanged"
            )
        self.definition = json.dumps(config | {"truncation": None, "padding": None})
        self._ids = config["model"]["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def word_pattern(self) -> str:
        """Return a Java regex for the words that bound BPE merges. Each added token is one word."""
        longest_first = sorted(self._added, key=len, reverse=True)
        added_pattern = (
            "|".join("".join(map(_escape_code_point, token)) for token in longest_first)
            or "(?!)"
        )
        letter = _character_class("L", "a")
        digit = _character_class("N", "0")
        symbol = f"[^{letter}{_SPACE}{digit}]"
        return "|".join(
            [
                f" ?[{letter}]+",
                added_pattern,
                _CONTRACTIONS,
                f" ?[{digit}]+",
                f" ?(?!{added_pattern}){symbol}+?(?={added_pattern}|(?!{symbol}))",
                f"{_SPACE}+(?={_SPACE}|\\z|{added_pattern})",
                _SPACE,
            ]
        )

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from token ID to raw bytes."""
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {
            chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
        }

        def token_to_bytes(token: str) -> bytes:
            byte_values = [char_to_byte.get(character) for character in token]
            return token.encode() if None in byte_values else bytes(byte_values)

        return {
            token_id: token_to_bytes(token)
            for token, token_id in (self._ids | self._added).items()
        }


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer splits text like `word_pattern` and encodes deterministically."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (config["model"]["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not config["model"].get("dropout")
        and all(
            token["content"][0] in string.punctuation
            and not (token["single_word"] or token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _escape_code_point(character: str) -> str:
    return f"\\x{{{ord(character):x}}}"


@cache
def _find_character_ranges() -> list[tuple[str, str]]:
    """Pre-tokenize all of `_SCRIPT_RANGES` and return each word's first and last character."""
    characters = "".join(
        chr(code_point) for code_points in _SCRIPT_RANGES for code_point in code_points
    )
    words = ByteLevel(add_prefix_space=False).pre_tokenize_str(characters)
    return [(characters[start], characters[end - 1]) for _, (start, end) in words]


def _character_class(category: str, sample_char: str) -> str:
    """Build a character class body for a Unicode category, including members too new for Java."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matching = (
        bounds
        for bounds in _find_character_ranges()
        if len(pre_tokenize(sample_char + bounds[0])) == 1
    )
    ranges = "".join(
        f"{_escape_code_point(first)}-{_escape_code_point(last)}"
        for first, last in matching
    )
    return rf"\p{{{category}}}[\p{{Cn}}&&[{ranges}]]"
