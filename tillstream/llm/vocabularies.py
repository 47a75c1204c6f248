"""Locate and read tokenizer files."""

import os
from pathlib import Path


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file on the submitting machine. A bare file name is resolved against `TOKENIZER_DIR`."""
    if os.path.dirname(path):
        return Path(path).read_bytes()
    return Path(os.environ["TOKENIZER_DIR"], path).read_bytes()
