r"""Vectorized pre-tokenization for byte-level BPE tokenizers.

These tokenizers split text on their special tokens and then by the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

This module implements the regex as rules on adjacent characters, applied to a whole block of texts
at once. Character classes (letter, number, whitespace) depend on the Unicode version, so they are
determined by probing the ``tokenizers`` library.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.arrays import (
    character_offsets,
    strings_from_buffers,
    flat_bytes,
    flat_code_points,
)

_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def special_tokens(tokenizer_json: str) -> list[str]:
    """Return the added tokens in a tokenizer's JSON. Raises if its configuration is unsupported."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_match_flags = any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_match_flags
    ):
        raise ValueError(
            "Only byte-level tokenizers that leave the text as it is are supported."
        )
    return [token["content"] for token in added_tokens]


class PreTokenizer:
    """Splits texts into pre-tokens, caching the character class of each code point seen."""

    def __init__(self, added_tokens: Sequence[str]):
        self._special = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._classes = np.zeros(0x110000, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens in order, and each text's offset into it."""
        code_points, offsets = flat_code_points(texts)
        special_spans = self._special_spans(texts, offsets)
        # The regex applies independently to each segment between text or special-token boundaries.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

        classes = self._classify(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run. If it is a space, it joins the next token.
        last_whitespace = np.flatnonzero(
            (classes == _WHITE) & is_start[1:] & ~is_boundary[1:]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        for start, end in special_spans:
            is_start[start + 1 : end] = False
        bounds, (data, _) = np.flatnonzero(is_start), flat_bytes(texts)
        return strings_from_buffers(
            data, character_offsets(data)[bounds]
        ), np.searchsorted(bounds, offsets)

    def _special_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special:
            has_special = pc.match_substring_regex(texts, self._special)
            for row in pc.indices_nonzero(has_special).to_pylist():
                matches = re.finditer(self._special, texts[row].as_py())
                spans += [offsets[row] + match.span() for match in matches]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes[code_points]
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
            matching_classes = (
                kind
                for kind, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _WHITE)
        return self._classes[code_points]
