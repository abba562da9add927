"""NumPy helpers for processing a Spark task's Arrow batches in bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. Empty segments sum to 0."""
    is_non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_non_empty), values.dtype)
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes` bytes, never splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // chunk_bytes)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = to_byte_buffer(values)
    return segment_sums(
        splitmix64((concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)),
        offsets,
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the numbers between each pair of consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_code_points(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map every code point through `func`, calling it only once per distinct character."""
    is_present = np.zeros(int(codes.max(initial=0)) + 1, bool)
    is_present[codes] = True
    lookup = np.zeros(len(is_present), dtype)
    lookup[is_present] = [func(chr(code)) for code in np.flatnonzero(is_present)]
    return lookup[codes]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the inverse indices, using hash-based dictionary encoding."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def find_group_boundaries(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the indices of rows whose keys differ from the previous row's. Key columns must be numeric."""
    return (
        np.flatnonzero(
            np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
        )
        + 1
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by `keys`."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_group_start = find_group_boundaries(batch, keys).max(initial=0)
        if last_group_start:
            yield batch[:last_group_start]
        remainder = batch[last_group_start:]
    if remainder:
        yield remainder


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by `keys`."""
    for batch in rebatch_by_group(batches, keys):
        boundaries = [0, *find_group_boundaries(batch, keys).tolist(), len(batch)]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))
