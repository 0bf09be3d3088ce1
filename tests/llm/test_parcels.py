"""Serialization round-trip tests for record batches, from a single record to thousands."""

import numpy as np
import pyarrow as pa
import pytest

from wakeline.llm.parcels import (
    RecordPartitioner,
    make_records,
    deserialize_binaries,
    deserialize_records,
)

RECORD_DTYPE = np.dtype([("number", "<i8"), ("size", "<u2")])


def to_chunked_array(batches):
    return pa.chunked_array([batches[:1], batches[1:]])


@pytest.mark.parametrize(
    ("n_records", "n_addresses"),
    [(0, 1), (1, 1), (3000, 2), (3000, 230), (3000, 10**7)],
)
def test_round_trip(n_records, n_addresses):
    rng = np.random.default_rng(n_addresses)
    addresses = rng.integers(n_addresses, size=n_records)
    sizes = rng.integers(20, size=n_records)
    records = make_records(RECORD_DTYPE, number=np.arange(n_records), size=sizes)
    values = [b"\1" * size for size in sizes]
    partitioner = RecordPartitioner(addresses)

    deserialized, counts = deserialize_records(
        to_chunked_array(partitioner.of_records(records)), RECORD_DTYPE
    )
    assert np.array_equal(np.sort(deserialized), records)
    assert np.array_equal(
        partitioner.addresses.to_numpy().repeat(counts),
        addresses[deserialized["number"]],
    )
    payloads = deserialize_binaries(
        to_chunked_array(partitioner.of_binaries(pa.array(values, pa.binary()))),
        deserialized["size"],
    )
    assert payloads.to_pylist() == [values[index] for index in deserialized["number"]]


def test_empty_input_deserializes_to_no_records():
    records, counts = deserialize_records(
        pa.chunked_array([], pa.binary()), RECORD_DTYPE
    )
    assert len(records) == len(counts) == 0


def test_single_record_has_one_byte_overhead_and_large_batch_is_compressed():
    records = make_records(RECORD_DTYPE, number=np.arange(1001), size=0)
    single_record_batch, large_batch = (
        RecordPartitioner(np.minimum(records["number"], 1))
        .of_records(records)
        .to_pylist()
    )
    assert (
        len(single_record_batch) == RECORD_DTYPE.itemsize + 1
        and len(large_batch) < 1000
    )
