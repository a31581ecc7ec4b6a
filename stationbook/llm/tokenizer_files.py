"""Load tokenizer files. Their contents are serialized with tasks, so executors need no local copy."""

import os
from pathlib import Path

from tokenizers import Tokenizer

TOKENIZER_DIR = "TOKENIZER_DIR"


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set {TOKENIZER_DIR}")
    return Path(directory, name).read_bytes()


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled.

    Parallelism is off by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
