"""Fixed-width word encoding, which lets a byte-level search measure lengths in words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, size, when

from oddhours.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    chunk_by_bytes,
    hash_strings,
)

CODE_BYTES = 8

_CHUNK_BYTES = 1 << 19


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in a buffer of concatenated texts."""
    in_word = _is_word_byte(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def encode_words(batch: pa.Array) -> pa.Array:
    """Encode each text as the concatenated 64-bit hashes of its words, splitting on ASCII whitespace."""
    encoded_chunks = []
    for texts in chunk_by_bytes(batch, _CHUNK_BYTES):
        data, offsets = to_byte_buffer(texts)
        starts, ends = _word_bounds(data, offsets)
        words = to_binary_array(
            data[_is_word_byte(data)], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        codes = hash_strings(words.dictionary)[words.indices.to_numpy()]
        encoded_chunks.append(to_binary_array(codes, np.searchsorted(starts, offsets)))
    return pa.concat_arrays(encoded_chunks)


def _locate_spans(batch: pa.Array, batch_spans: pa.Array) -> pa.Array:
    span_chunks, row_offset = [], 0
    for texts in chunk_by_bytes(batch, _CHUNK_BYTES):
        code_spans = batch_spans[row_offset : row_offset + len(texts)]
        row_offset += len(texts)
        data, offsets = to_byte_buffer(texts)
        starts, ends = _word_bounds(data, offsets)
        span_counts = pc.list_value_length(code_spans).to_numpy()
        text_offsets = np.repeat(offsets[:-1], span_counts)
        word_offsets = np.searchsorted(starts, text_offsets)
        first, end = (field.to_numpy() for field in code_spans.flatten().flatten())
        first, last = (
            word_offsets + (first + CODE_BYTES - 1) // CODE_BYTES,
            word_offsets + end // CODE_BYTES - 1,
        )
        bounds = [
            pa.array(positions - text_offsets, pa.int32())
            for positions in (starts[first], ends[last])
        ]
        text_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        span_chunks.append(
            pa.ListArray.from_arrays(lengths_to_offsets(span_counts), text_spans)
        )
    return pa.concat_arrays(span_chunks)


def word_codes(text: Column) -> Column:
    """Apply `encode_words` to a text column as an Arrow UDF."""
    return arrow_udf(encode_words, "binary")(text.cast("binary"))


def to_text_spans(text: Column, code_spans: Column) -> Column:
    """Map byte ranges in the encoded text to byte ranges in the original, keeping only fully covered words."""
    text_bytes = when(size(code_spans) > 0, text.cast("binary"))
    return arrow_udf(_locate_spans, "array<struct<start: int, end: int>>")(
        text_bytes, code_spans
    )
