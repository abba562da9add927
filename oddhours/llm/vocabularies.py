"""Path resolution for public tokenizer files, which are read on the driver and shipped with the tasks."""

import os
from pathlib import Path


def vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(folder, filename)
