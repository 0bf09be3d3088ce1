"""Find every window that also occurs earlier in a corpus, using exact content comparison.

Both exact deduplication strategies share these steps. They differ in how windows are defined and compared.

1. A count-min sketch filters out windows that cannot be duplicates.
2. The remaining windows are shuffled as passages: runs of windows with the same anchor (minimizer), which is the
   minimum hash over a window's short substrings. Equal windows have equal anchors and so go to the same shard, and
   overlapping windows share their text in the shuffle. Each block sends only its first occurrence of a passage.
3. When the sketch identifies an anchor as a hot key, its passages are split into single windows, each keyed by
   its full content. This avoids skew by spreading a common phrase and its many contexts across all shards.
4. Each shard deduplicates passages as they stream in, keeping the first occurrence. It then compares their
   windows and reports the duplicates back to the source blocks.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import (
    slice_binary,
    hash_binary,
    merge_spans,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    mark_run_starts,
    mix_bits,
)
from wakeline.llm.blocks import Block, group_by_shard, cogroup_blocks, store_blocks
from wakeline.llm.count_min import CountEstimates, estimate_counts
from wakeline.llm.parcels import (
    RecordPartitioner,
    make_records,
    deserialize_binaries,
    deserialize_records,
)
from wakeline.llm.rows import MAX_ID

# A run of ``count`` consecutive windows, beginning at offset ``start`` in the text of a block's ``row``.
RUN_DTYPE = np.dtype([("row", "<i4"), ("start", "<i4"), ("count", "<i2")])
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

# Shuffle record for a candidate passage. ``size`` is its text length in bytes, or 0 for a known duplicate.
_CANDIDATE_DTYPE = np.dtype(
    [
        *RUN_DTYPE.descr,
        ("block", "<i8"),
        ("doc", "<i8"),
        ("bucket", "<u2"),
        ("size", "<i4"),
    ]
)
_SHUFFLE_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("size", pa.int64()),
        ("claims", pa.binary()),
        ("contents", pa.binary()),
    ]
)
_DUPLICATES_SCHEMA = pa.schema([("block", pa.int64()), ("runs", pa.binary())])
_TASKS_PER_CORE = 32
_MAX_RUN_LENGTH = 64
_WINDOW_BATCH_SIZE = 1 << 17


class SizeLimits(NamedTuple):
    """Partitioning limits. They bound per-task memory and never affect the result."""

    block_bytes: int = 6 << 20
    shard_bytes: int = 10 << 20
    passages_per_anchor: int = 1024


class Passages(NamedTuple):
    """Runs of consecutive windows, each with its shared anchor and the text it covers."""

    runs: np.ndarray
    anchors: np.ndarray
    contents: pa.Array


class Windows(NamedTuple):
    """Windows stored as start and end offsets into a byte buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class DedupStrategy(ABC):
    """Interface for the strategy-specific steps of exact deduplication."""

    # Whether to also deduplicate within a ``doc_id``, ordering occurrences by start offset.
    within_document: bool
    # Schema of the columns returned by ``remove``.
    result: pa.Schema

    @abstractmethod
    def sketch_keys(self, texts: pa.Array) -> np.ndarray:
        """Return the keys to count in the sketch, including the anchor of every run."""

    @abstractmethod
    def candidates(self, texts: pa.Array, estimates: CountEstimates) -> Passages:
        """Return passages that cover every potentially duplicated window."""

    @abstractmethod
    def windows(self, contents: pa.Array) -> Windows:
        """Return all windows of the given passages, in order."""

    @abstractmethod
    def classify(self, windows: Windows, buckets: np.ndarray) -> np.ndarray:
        """Assign each window a small integer id that identifies its content. Equal windows always share a bucket."""

    @abstractmethod
    def remove(self, texts: pa.Array, runs: np.ndarray) -> list[pa.Array | np.ndarray]:
        """Remove the given runs of windows and return the result columns, with one row per text."""


def remove_repeats(
    docs: DataFrame, method: DedupStrategy, limits: SizeLimits
) -> DataFrame:
    """Remove duplicate windows and return ``doc_id`` and the strategy's result columns for every input row."""
    blocks = store_blocks(docs, limits.block_bytes)
    n_blocks, corpus_bytes = blocks.agg(count("*"), zeroifnull(F.sum("size"))).first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(corpus_bytes / limits.shard_bytes), cores)
    max_tasks = max(
        _TASKS_PER_CORE * cores,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shard_tasks, block_tasks = (
        min(max(n_groups, cores), max_tasks) for n_groups in (n_shards, n_blocks)
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_shard_duplicates(
            method, _rebatch_payloads(batches, 2 * limits.shard_bytes)
        )

    estimates = estimate_counts(blocks, method.sketch_keys, n_shards, shard_tasks)
    payloads = cogroup_blocks(
        blocks,
        estimates,
        block_tasks,
        partial(_shard_passages, method, n_shards, limits.passages_per_anchor),
        _SHUFFLE_SCHEMA,
    )
    duplicates = group_by_shard(payloads, shard_tasks).applyInArrow(
        find_duplicates, from_arrow_schema(_DUPLICATES_SCHEMA)
    )
    output_schema = pa.schema([("doc_id", pa.int64()), *method.result])
    return cogroup_blocks(
        blocks,
        duplicates,
        block_tasks,
        partial(_remove_block_duplicates, method),
        output_schema,
    )


def anchor_runs(
    positions: np.ndarray, anchors: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return runs of adjacent windows that share an anchor, and their anchors. Text ``t`` starts at ``bounds[t]``."""
    is_run_start = mark_run_starts(anchors, positions - np.arange(len(positions)))
    text_starts = np.searchsorted(positions, bounds)
    is_run_start[text_starts[text_starts < len(positions)]] = True
    run_starts = np.flatnonzero(is_run_start)
    n_splits = -(-np.diff(run_starts, append=len(positions)) // _MAX_RUN_LENGTH)
    run_starts = (
        run_starts.repeat(n_splits)
        + concat_ranges(np.zeros_like(run_starts), n_splits) * _MAX_RUN_LENGTH
    )
    row = np.searchsorted(bounds, positions[run_starts], side="right") - 1
    runs = make_records(
        RUN_DTYPE,
        row=row,
        start=positions[run_starts] - bounds[row],
        count=np.diff(run_starts, append=len(positions)),
    )
    return runs, anchors[run_starts]


def window_start_offsets(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of all windows that do not cross a text boundary."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def run_extents(
    runs: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run's first window and the exclusive end offset of its last."""
    starts = bounds[runs["row"]] + runs["start"]
    return starts, starts + runs["count"] + (width - 1)


class RemovalSpans:
    """The merged spans ``[starts, ends)`` covered by runs of windows, with ``counts`` of covered items per text."""

    def __init__(self, runs: np.ndarray, bounds: np.ndarray, width: int) -> None:
        self.starts, self.ends = merge_spans(*run_extents(runs, bounds, width), bounds)
        self._bounds, self._by_text = bounds, np.searchsorted(self.starts, bounds)
        self.counts = np.diff(
            lengths_to_offsets(self.ends - self.starts)[self._by_text]
        )

    def spans(self) -> pa.Array:
        """Return each text's spans, with offsets relative to the start of that text."""
        text_starts = self._bounds[:-1].repeat(np.diff(self._by_text))
        spans = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.ends - text_starts],
            type=SPANS_TYPE.value_type,
        )
        return pa.ListArray.from_arrays(self._by_text, spans)

    def rest(
        self, data: np.ndarray, item_starts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes outside the spans and each text's offset into them.

        Items are single bytes unless ``item_starts`` gives their byte offsets.
        """
        positions = (self.starts, self.ends, self._bounds)
        starts, ends, bounds = (
            positions
            if item_starts is None
            else (item_starts[indices] for indices in positions)
        )
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
        return (
            data[keep_mask],
            bounds - lengths_to_offsets(ends - starts)[self._by_text],
        )


def _shard_passages(
    method: DedupStrategy, n_shards: int, crowd: int, block: Block, messages: pa.Table
) -> pa.Table:
    """Partition a block's passages by shard, splitting those whose estimated anchor count exceeds ``crowd``."""
    estimates = CountEstimates(messages, n_shards)
    runs, anchors, contents = method.candidates(block.texts, estimates)
    doc_ids = block.doc_ids.fill_null(MAX_ID).to_numpy()[runs["row"]]
    fields = {name: runs[name] for name in RUN_DTYPE.names}
    candidates = make_records(
        _CANDIDATE_DTYPE, **fields, block=block.number, doc=doc_ids, bucket=0, size=0
    )

    is_duplicate = _is_later_occurrence(
        _occurrence_order(method, candidates), _dictionary_encode(contents)
    )
    needs_split = ~is_duplicate & (estimates(anchors) > crowd)
    unsplit = np.flatnonzero(~needs_split)
    payloads = [
        _serialize_candidates(
            candidates[unsplit],
            anchors[unsplit],
            contents.take(unsplit),
            is_duplicate[unsplit],
            n_shards,
        )
    ]
    candidates = candidates[needs_split]
    contents = contents.filter(needs_split)
    for rows in slices_by_size(candidates["count"], _WINDOW_BATCH_SIZE):
        exploded = _explode_runs(candidates[rows])
        windows = slice_binary(*method.windows(contents[rows]))
        is_duplicate = _is_later_occurrence(
            _occurrence_order(method, exploded), _dictionary_encode(windows)
        )
        payloads.append(
            _serialize_candidates(
                exploded, hash_binary(windows), windows, is_duplicate, n_shards
            )
        )
    return pa.concat_tables(payloads)


def _explode_runs(candidates: np.ndarray) -> np.ndarray:
    exploded = candidates.repeat(candidates["count"])
    exploded["start"], exploded["count"] = (
        concat_ranges(candidates["start"], candidates["count"]),
        1,
    )
    return exploded


def _serialize_candidates(
    candidates: np.ndarray,
    anchors: np.ndarray,
    contents: pa.Array,
    is_duplicate: np.ndarray,
    n_shards: int,
) -> pa.Table:
    """Serialize candidates into per-shard shuffle payloads.

    Known duplicates are sent without their text, since the shard only needs to return them with the other duplicates.
    """
    contents = pc.if_else(is_duplicate, pa.scalar(b"", contents.type), contents)
    shuffle_keys = mix_bits(
        np.where(is_duplicate, candidates["block"].astype(np.uint64), anchors)
    )
    candidates["bucket"], candidates["size"] = (
        shuffle_keys,
        pc.binary_length(contents).to_numpy(),
    )
    partitioner = RecordPartitioner(mix_bits(shuffle_keys) % np.uint64(n_shards))
    sizes = partitioner.sums(candidates["size"] + candidates.itemsize)
    return pa.table(
        [
            partitioner.addresses,
            sizes,
            partitioner.of_records(candidates),
            partitioner.of_binaries(contents),
        ],
        schema=_SHUFFLE_SCHEMA,
    )


def _find_shard_duplicates(
    method: DedupStrategy, batches: Iterable[pa.Table]
) -> Iterator[pa.RecordBatch]:
    candidates, codes, dictionary = (
        np.empty(0, _CANDIDATE_DTYPE),
        np.empty(0, np.int32),
        pa.array([], pa.large_binary()),
    )
    for batch in batches:
        incoming, _ = deserialize_records(batch["claims"], _CANDIDATE_DTYPE)
        encoded = pa.concat_arrays(
            [dictionary, deserialize_binaries(batch["contents"], incoming["size"])]
        ).dictionary_encode()
        candidates, codes = np.append(candidates, incoming), np.append(
            codes, encoded.indices[len(dictionary) :]
        )
        is_duplicate = (candidates["size"] == 0) | _is_later_occurrence(
            _occurrence_order(method, candidates), codes
        )
        yield _partition_by_block(candidates[is_duplicate])
        candidates, codes, dictionary = (
            candidates[~is_duplicate],
            codes[~is_duplicate],
            encoded.dictionary,
        )

    duplicates = [
        _find_duplicate_windows(method, candidates[rows], dictionary.take(codes[rows]))
        for rows in _batch_by_bucket(candidates)
    ]
    yield _partition_by_block(np.concatenate([candidates[:0], *duplicates]))


def _rebatch_payloads(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup a shard's payloads into tables with a deserialized size of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for rows in slices_by_size(batch["size"].to_numpy(), target_bytes):
            buffer.append(batch[rows])
            buffered_bytes += pc.sum(batch["size"][rows]).as_py()
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _batch_by_bucket(candidates: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of candidate indices without splitting a bucket across batches."""
    order = np.argsort(candidates["bucket"], kind="stable")
    bounds = np.append(
        np.flatnonzero(mark_run_starts(candidates["bucket"][order])), len(order)
    )
    for buckets in slices_by_size(
        np.diff(lengths_to_offsets(candidates["count"][order])[bounds]),
        _WINDOW_BATCH_SIZE,
    ):
        yield order[bounds[buckets.start] : bounds[buckets.stop]]


def _find_duplicate_windows(
    method: DedupStrategy, candidates: np.ndarray, contents: pa.Array
) -> np.ndarray:
    """Return the sub-runs of the candidates whose windows duplicate earlier ones."""
    counts = candidates["count"]
    candidate_idx = np.arange(len(candidates)).repeat(counts)
    offset = concat_ranges(np.zeros(len(candidates), np.int64), counts)
    codes = method.classify(
        method.windows(contents), candidates["bucket"].repeat(counts)
    )
    is_duplicate = _is_later_occurrence(
        _occurrence_order(method, candidates).repeat(counts)
        + offset * method.within_document,
        codes,
    )

    run_starts = np.flatnonzero(mark_run_starts(candidate_idx, is_duplicate))
    runs = candidates[candidate_idx[run_starts]]
    runs["start"], runs["count"] = runs["start"] + offset[run_starts], np.diff(
        run_starts, append=len(candidate_idx)
    )
    return runs[is_duplicate[run_starts]]


def _dictionary_encode(contents: pa.Array) -> np.ndarray:
    return contents.dictionary_encode().indices.to_numpy()


def _occurrence_order(method: DedupStrategy, candidates: np.ndarray) -> np.ndarray:
    """Return an integer sort key per candidate that orders earlier occurrences first."""
    return (np.unique(candidates["doc"], return_inverse=True)[1] << 32) + candidates[
        "start"
    ] * method.within_document


def _is_later_occurrence(sort_keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    min_keys = np.full(codes.max(initial=0) + 1, MAX_ID)
    np.minimum.at(min_keys, codes, sort_keys)
    return sort_keys > min_keys[codes]


def _partition_by_block(lost: np.ndarray) -> pa.RecordBatch:
    partitioner = RecordPartitioner(lost["block"])
    runs = make_records(RUN_DTYPE, **{name: lost[name] for name in RUN_DTYPE.names})
    return pa.record_batch(
        [partitioner.addresses, partitioner.of_records(runs)], _DUPLICATES_SCHEMA
    )


def _remove_block_duplicates(
    method: DedupStrategy, block: Block, lost: pa.Table
) -> pa.Table:
    results = method.remove(
        block.texts, deserialize_records(lost["runs"], RUN_DTYPE)[0]
    )
    rows = np.arange(len(block.texts)).repeat(block.copies.to_numpy())
    return pa.table([block.doc_ids, *results], ["doc_id", *method.result.names]).take(
        rows
    )
