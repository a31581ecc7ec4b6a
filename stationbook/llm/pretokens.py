"""Pre-tokenization for byte-level BPE. Merges never cross a pre-token boundary.

A pre-token is a run of letters, digits or other symbols with at most one leading space, an English
contraction, a run of whitespace, or a special token. Boundaries depend only on adjacent characters,
so they can be computed for a whole batch of texts at once.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from stationbook.llm.text import Characters, Words

_LETTER, _DIGIT, _SIGN, _WHITE = range(4)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Splits texts into pre-tokens, exactly matching the tokenizer defined in a ``.json`` file."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        if not _is_plain_byte_level(config):
            raise ValueError(
                "expected a plain byte-level tokenizer without a normalizer"
            )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._kinds: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> Words:
        characters = Characters(texts.to_pylist())
        special_spans = [
            match.span() for match in _find_matches(self._special, characters)
        ]
        # Splitting rules never apply across the boundary of a text or a special token.
        hard_boundaries = characters.text_borders()
        hard_boundaries[np.array(special_spans, np.int64)] = True
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= self._run_borders(characters, hard_boundaries)
        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        for match in _find_matches(_CONTRACTION, characters):
            start, end = match.span()
            if boundaries[start] and not hard_boundaries[start + 1 : end].any():
                boundaries[start + 1 : end], boundaries[end] = False, True
        return characters.cut(boundaries)

    def _run_borders(
        self, characters: Characters, hard_boundaries: np.ndarray
    ) -> np.ndarray:
        """Return whether each character after the first starts a new pre-token."""
        char_classes = characters.classified(self._kind_of)
        is_whitespace = char_classes == _WHITE
        # The last character of a whitespace run is split off if more text follows. If it is a
        # space, it becomes the prefix of the next pre-token.
        is_last_whitespace = (
            is_whitespace & ~np.roll(is_whitespace, -1) & ~hard_boundaries[1:]
        )
        is_prefix_space = is_last_whitespace & (characters.points == ord(" "))
        return (
            (char_classes[1:] != char_classes[:-1]) & ~is_prefix_space[:-1]
        ) | is_last_whitespace[1:]

    def _kind_of(self, character: str) -> int:
        """Classify a character with the tokenizer, whose Unicode version may differ from Python's."""
        if character not in self._kinds:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            examples = {_LETTER: "a", _DIGIT: "0", _SIGN: "!"}
            matches = (
                char_class
                for char_class, example in examples.items()
                if len(split(example + character)) == 1
            )
            self._kinds[character] = next(matches, _WHITE)
        return self._kinds[character]


def _is_plain_byte_level(config: dict) -> bool:
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    options = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and expected.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )


def _find_matches(pattern: re.Pattern, characters: Characters) -> list[re.Match]:
    spans = pairwise(characters.offsets.tolist())
    return [
        match for span in spans for match in pattern.finditer(characters.joined, *span)
    ]
