"""Locate and read tokenizer files."""

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, or `default_name` under TOKENIZER_DIR if `path` is None.

    Only the driver needs access to the file; its contents are broadcast to the executors.
    """
    if path is not None:
        return Path(path).read_bytes()
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name).read_bytes()
