"""SimHash near-deduplication.

However their bits are split into bands, fingerprints within Hamming distance ``d`` differ in at most ``d`` bands.
Spark shuffles the distinct fingerprints into buckets by band, a Gray-order index links them within each bucket, and
connected components merge the edges across buckets. This finds every match without enumerating all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from wakeline.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts
from wakeline.llm.gray_index import find_spanning_edges
from wakeline.llm.rows import id_sort_key, batched_text_udf
from wakeline.llm.words import LOWER_CASE, Words
from wakeline.operators.graph import with_component
from wakeline.operators.joins import lookup_join
from wakeline.runtime.scratch import materialize

_SEED = 42
_TARGET_BUCKET_SIZE = 256
_MAX_TABLES = 128
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the XXH64 of
    over half the shingles. A text shorter than a shingle is treated as one shingle, and a text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return batched_text_udf(partial(_compute_fingerprints, shingle_words), pa.int64())(
        text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 100_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's
    smallest id) and ``is_first`` (whether it sorts first in its group by id, then text hash). Other input columns
    are ignored.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows that share an id are grouped by
    their own texts, and duplicate rows get identical results. Null ids sort last, so ``component_id`` is null only
    if every id in the group is null. Empty input returns no rows.
    """
    hashed = docs.select(
        "doc_id", _text_hash(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed)
    sort_key = struct(id_sort_key("doc_id").alias("id"), "text_hash", "doc_id")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_hamming_edges(
        distinct.select("fingerprint"), max_distance, bucket_rows
    )
    members = with_component(distinct, "fingerprint", edges)
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    groups = materialize(
        lookup_join(members.drop("first"), representatives, ["component"]).drop(
            "component"
        )
    )
    return lookup_join(hashed, groups, ["fingerprint"]).select(
        *hashed.columns,
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, the first, from each group in ``near_duplicate_groups``, preserving all columns.

    Ties on id and text are broken by the remaining columns.
    """
    key_cols = [id_sort_key("doc_id").alias("id"), "text_hash"]
    first_keys = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select(*key_cols)
        .distinct()
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    keyed_docs = docs.select(
        key_cols[0], _text_hash(), struct("*").alias("row"), tiebreaker.alias("others")
    )
    deduped = keyed_docs.groupBy("id", "text_hash").agg(
        min_by("row", "others").alias("row")
    )
    return deduped.join(first_keys, ["id", "text_hash"]).select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 100_000
) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as all pairs of distinct fingerprints within ``max_distance``.

    Buckets with more than ``bucket_rows`` rows are repeatedly split on their varying bits until they fit.
    """
    if not 0 <= max_distance < 64 or bucket_rows < 2**max_distance:
        raise ValueError(
            "the distance must be 0 to 63, and a bucket must hold 2 to the power of it"
        )
    masks = lit(table_masks(fingerprints.count(), max_distance)).cast("array<long>")
    entries = _assign_buckets(fingerprints, masks)
    finalized = []
    while not (
        oversized := _find_oversized_buckets(entries, max_distance, bucket_rows)
    ).isEmpty():
        joined = lookup_join(entries, oversized, ["mask", "bits"])
        finalized.append(joined.filter(col("finer_masks").isNull()).drop("finer_masks"))
        entries = materialize(_assign_buckets(joined, col("finer_masks")).distinct())
    buckets = reduce(DataFrame.unionByName, finalized, entries).repartition(
        "mask", "bits"
    )
    return buckets.sortWithinPartitions("mask", "bits").mapInArrow(
        partial(_find_bucket_edges, max_distance), "a long, b long"
    )


def table_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    A larger corpus gets more and wider masks.
    """
    n_bands = max_distance + 1
    while (
        n_fingerprints
        > _TARGET_BUCKET_SIZE * 2 ** (64 * (n_bands - max_distance) / n_bands)
        and math.comb(n_bands + 1, max_distance) <= _MAX_TABLES
    ):
        n_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = [sum(subset) for subset in combinations(band_masks, n_bands - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    entries = df.select("fingerprint", explode(masks).alias("mask"))
    return entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return oversized buckets with ``finer_masks``, each covering the constant bits and one band of varying bits."""
    varying = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets = entries.groupBy("mask", "bits").agg(
        count("*").alias("size"), varying.alias("varying")
    )
    varying_bits = "filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> (bit & varying) != 0)"
    band = f"filter({varying_bits}, (bit, i) -> i % {max_distance + 1} = part)"
    masks = expr(
        f"transform(sequence(0, {max_distance}), part -> aggregate({band}, ~varying, (a, b) -> a | b))"
    )
    return materialize(
        buckets.filter(col("size") > bucket_rows).select(
            "mask", "bits", masks.alias("finer_masks")
        )
    )


def _find_bucket_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for mask, bits, fingerprints in _rebatch_by_bucket(batches):
        edges = find_spanning_edges(
            np.cumsum(mark_run_starts(mask, bits)),
            fingerprints.view(np.uint64),
            max_distance,
        )
        yield pa.record_batch(
            [endpoints.view(np.int64) for endpoints in edges], names=["a", "b"]
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted entries into batches that end on bucket boundaries."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [batch[name].to_numpy() for name in ("mask", "bits", "fingerprint")],
            ]
        )
        last_bucket_start = np.flatnonzero(mark_run_starts(buffer[0], buffer[1])).max(
            initial=0
        )
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    widths = np.minimum(words.counts, shingle_words)
    counts = words.counts - widths + (widths > 0)
    positions = concat_ranges(words.bounds[:-1], counts)
    starts = words.starts[positions]
    ends = words.starts[positions + widths.repeat(counts)] - 1
    data = words.normal.tobytes()
    bounds = lengths_to_offsets(counts)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for low in range(0, len(positions), _SHINGLE_BATCH_SIZE):
        high = min(low + _SHINGLE_BATCH_SIZE, len(positions))
        shingles = [
            data[start:end]
            for start, end in zip(starts[low:high].tolist(), ends[low:high].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", high - low
        )
        # Pack four 16-bit counters into each 64-bit sum.
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .astype(np.uint16)
            .view(np.uint64)
        )
        batch_bounds = np.clip(bounds, low, high) - low
        batch_rows = np.flatnonzero(np.diff(batch_bounds))
        bit_counts[batch_rows] += np.add.reduceat(
            bits.reshape(-1, 16), batch_bounds[batch_rows]
        ).view(np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
