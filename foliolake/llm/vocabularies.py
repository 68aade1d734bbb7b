"""Locate and read vocabulary files for public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` under ``TOKENIZER_DIR`` if ``path`` is None.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass the path of {default_name}, or set TOKENIZER_DIR to its folder"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return Path(path).read_bytes()
