"""Pack many small records into one binary payload per partition key for shuffling.

As the corpus grows, there are more keys and fewer records per key. Small payloads are therefore encoded and
decoded in bulk without compression. Only payloads large enough to benefit are compressed individually.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wakeline.llm.arrays import (
    as_binary,
    flatten_binary,
    lengths_to_offsets,
    mark_run_starts,
    split_binary,
)

_MIN_COMPRESS_BYTES = 128


class RecordPartitioner:
    """Groups records by partition key. ``addresses`` lists the distinct keys in payload order."""

    def __init__(self, partition_keys: np.ndarray) -> None:
        self._order = np.argsort(partition_keys, kind="stable")
        group_starts = np.flatnonzero(mark_run_starts(partition_keys[self._order]))
        self._bounds = np.append(group_starts, len(partition_keys))
        self.addresses = pa.array(
            partition_keys[self._order[group_starts]].astype(np.int64)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by partition key."""
        return np.diff(lengths_to_offsets(values[self._order])[self._bounds])

    def of_records(self, records: np.ndarray) -> pa.Array:
        """Serialize structured records into one payload per partition key."""
        matrix = (
            records.view(np.uint8)
            .reshape(-1, records.itemsize)
            .take(self._order, axis=0)
        )
        return _encode_payloads(matrix, self._bounds)

    def of_binaries(self, values: pa.Array) -> pa.Array:
        """Serialize byte strings into one payload per partition key. Lengths must be sent separately in records."""
        data, offsets = flatten_binary(values.take(self._order))
        return _encode_payloads(data[:, None], offsets[self._bounds])


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from its fields, broadcasting any scalar values."""
    records = np.empty(np.broadcast(*fields.values()).shape, dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def deserialize_records(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from all payloads and the record count of each payload."""
    data, offsets = _decode_payloads(payloads, dtype.itemsize)
    return data.view(dtype), np.diff(offsets) // dtype.itemsize


def deserialize_binaries(payloads: pa.ChunkedArray, lengths: np.ndarray) -> pa.Array:
    """Decode all payloads into byte strings of the given ``lengths``."""
    return split_binary(_decode_payloads(payloads, 1)[0], lengths_to_offsets(lengths))


def _encode_payloads(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each row range of a byte matrix as a payload prefixed with a one-byte compression flag.

    Data is compressed in column-major order so that bytes of the same significance are adjacent.
    """
    offsets = bounds * rows.shape[1]
    should_compress = np.diff(offsets) >= _MIN_COMPRESS_BYTES
    compress = zstandard.ZstdCompressor(level=3).compress
    compressed = [
        compress(_to_column_major_bytes(rows[low:high]))
        for low, high in zip(bounds[:-1][should_compress], bounds[1:][should_compress])
    ]
    contents = pc.replace_with_mask(
        split_binary(rows.ravel(), offsets),
        should_compress,
        pa.array(compressed, pa.large_binary()),
    )
    flags = split_binary(should_compress.view(np.uint8), np.arange(len(bounds)))
    return pc.binary_join_element_wise(
        flags, contents, pa.scalar(b"", pa.large_binary())
    ).cast(pa.binary())


def _decode_payloads(
    payloads: pa.ChunkedArray, row_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded payloads as one row-major byte buffer, along with their offsets in it."""
    is_compressed = pc.starts_with(payloads, "\x01").combine_chunks()
    contents = as_binary(pc.binary_replace_slice(payloads, 0, 1, "")).combine_chunks()
    decompressed = map(
        zstandard.ZstdDecompressor().decompress,
        contents.filter(is_compressed).to_pylist(),
    )
    row_major = (
        _to_column_major_bytes(np.frombuffer(columns, np.uint8).reshape(row_bytes, -1))
        for columns in decompressed
    )
    return flatten_binary(
        pc.replace_with_mask(
            contents, is_compressed, pa.array(row_major, pa.large_binary())
        )
    )


def _to_column_major_bytes(matrix: np.ndarray) -> bytes:
    # Flatten first: calling tobytes() directly on the transposed view would copy one byte at a time.
    return matrix.T.ravel().tobytes()
