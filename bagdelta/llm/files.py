"""Vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names.

    It is read once where the job is declared and travels with the tasks, so
    executors need no copy of the folder. Its size is that of a vocabulary,
    about a megabyte.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
