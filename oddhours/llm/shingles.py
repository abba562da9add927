"""Vectorised word shingling, with shingles represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddhours.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    hash_strings,
)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word, and the offsets delimiting each text's words."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    return (
        hash_strings(split.flatten())[is_word],
        lengths_to_offsets(is_word)[split.offsets.to_numpy()],
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of `width`-word shingles, and the offsets delimiting each set.

    Words are split on ASCII whitespace. A text shorter than `width` words has one shingle, or none if it has no words.
    """
    word_hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad after every text so that a short text still fills one shingle.
    text_starts = word_offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
    padded = np.zeros(
        len(word_hashes) + (len(word_counts) + 1) * (width - 1), np.uint64
    )
    padded[concat_ranges(text_starts, word_counts)] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = (
            splitmix64(window_hashes) ^ padded[shift : shift + len(window_hashes)]
        )

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes[concat_ranges(text_starts, sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[offsets[:-1][sizes > 0]] = True
    return shingles[is_new], lengths_to_offsets(is_new)[offsets]
