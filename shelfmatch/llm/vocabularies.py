"""Load tokenizer vocabulary files."""

import itertools
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, which must be small enough to broadcast. Only the driver needs the file."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes.")
    return Path(path).read_bytes()


def byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    substitutes = map(chr, itertools.count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )
