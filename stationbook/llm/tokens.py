"""Encode documents as token ids with any tokenizer from the ``tokenizers`` library.

A *word tokenizer* lowercases text, drops whitespace and encodes runs of letters and punctuation
separately. Words are independent of each other, so each distinct word is encoded once per task,
which is several times faster than encoding full texts. Other tokenizers encode the full texts.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stationbook.llm.arrays import to_list_array, lengths_to_offsets
from stationbook.llm.text import WordEncoder, Words
from stationbook.llm.tokenizer_files import load_tokenizer

# Returns the concatenated token ids of all texts and the offset of each text.
TextEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# The normalizer and pre-tokenizer steps that identify a word tokenizer.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_TOKENIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The steps above only lowercase these Latin and Cyrillic letters and leave ASCII punctuation
# (excluding the apostrophe) unchanged, so such runs can be passed directly to the model.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+"
_SIGNS = r"[!-&(-/:-@\[-`{-~]+"
_SINGLE_PRETOKEN_PATTERN = re.compile(f"{_LETTERS}|{_SIGNS}")
# The model represents each byte as a character; non-printable bytes map to code points 256 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def build_text_encoder(tokenizer_json: bytes) -> TextEncoder:
    """Build an encoder that adds no special tokens. Reuse it for the lifetime of a task."""
    tokenizer = load_tokenizer(tokenizer_json)
    if not _is_word_tokenizer(tokenizer):
        return partial(_encode_texts, tokenizer)
    return partial(_encode_by_words, WordEncoder(partial(_encode_parts, tokenizer)))


def _is_word_tokenizer(tokenizer: Tokenizer) -> bool:
    def get_steps(stage, key: str) -> list[dict]:
        return [] if stage is None else json.loads(stage.__getstate__()).get(key, [])

    steps = get_steps(tokenizer.normalizer, "normalizers")
    steps += get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return steps == _WORD_TOKENIZER_STEPS and all(
        re.fullmatch(r"<\|[a-z]+\|>", t.content) for t in added_tokens
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    return ids, lengths_to_offsets([len(encoding) for encoding in encodings])


def _encode_by_words(
    encode_parts: WordEncoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_spaces(texts)
    # Lowercase alphabetic words and split off trailing punctuation so variants share a cache entry.
    letters, punctuation = pc.extract_regex(
        words.vocabulary, f"^(?P<letters>{_LETTERS})(?P<signs>{_SIGNS})?$"
    ).flatten()
    normalized = pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " ")
    ids_by_word = to_list_array(
        *encode_parts(Words.between_spaces(pc.coalesce(normalized, words.vocabulary)))
    )
    ordered_ids = ids_by_word.take(words.codes)
    return ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()[
        words.offsets
    ].astype(np.int64)


def _encode_parts(tokenizer: Tokenizer, parts: list[str]) -> Iterator[bytes]:
    tokenize = tokenizer.model.tokenize
    for part in parts:
        if _SINGLE_PRETOKEN_PATTERN.fullmatch(part):
            byte_level_text = part if part.isascii() else _to_byte_level_chars(part)
            yield array(
                "i", [token.id for token in tokenize(byte_level_text)]
            ).tobytes()
        else:
            yield array(
                "i", tokenizer.encode(part, add_special_tokens=False).ids
            ).tobytes()


def _to_byte_level_chars(part: str) -> str:
    return part.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
