"""Files that operators need beside their tables, such as tokenizer vocabularies."""

from __future__ import annotations

import os
from pathlib import Path


def read_resource(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file, read where the job is planned and shipped to the executors with it.

    folder defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
