"""Readers for public tokenizer files. Files are read on the driver and sent to the executors from there."""

from __future__ import annotations

import base64
import os
from pathlib import Path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizers`` library JSON file as a string."""
    return Path(path).read_text(encoding="utf-8")


def read_pieces(path: str) -> list[bytes]:
    """Read the non-empty pieces from a rank file, where each line holds a base64-encoded piece and its rank."""
    pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    )
    return [piece for piece in pieces if piece]
