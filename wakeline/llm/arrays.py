"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping spans. Adjacent spans also merge unless they meet at one of the ``boundaries``."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = mark_run_starts(np.searchsorted(boundaries, starts, side="right"))
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given 64-bit ``values`` that each represent ``covered`` items."""
    return mix_bits(
        _rolling_reduce(
            values, width, covered, lambda left, right: mix_bits(left) + right
        )
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _rolling_reduce(values, width, 1, np.minimum)


def _rolling_reduce(
    values: np.ndarray, width: int, covered: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset in ``data``, zero-padding past the end."""
    return np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def as_binary(texts: pa.Array) -> pa.Array:
    """Cast strings to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = as_binary(values)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the slices ``data[start:end]`` as a binary array. Slices may overlap."""
    slices = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return split_binary(slices.flatten().to_numpy(), lengths_to_offsets(ends - starts))


def hash_binary(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split all rows into consecutive slices, each totalling less than ``target_size`` without its last row."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_batch_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` to keep working arrays small regardless of Spark's batch size."""
    return slices_by_size(
        pc.binary_length(as_binary(texts)).to_numpy() + 1, target_bytes
    )
