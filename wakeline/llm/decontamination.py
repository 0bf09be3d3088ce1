"""Benchmark decontamination: build an Aho-Corasick automaton from the test items and scan each text once."""

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.llm.arrays import merge_spans
from wakeline.llm.item_matcher import ItemMatcher, build_matcher
from wakeline.llm.rows import unique_column_name, batched_text_udf, with_fields
from wakeline.llm.words import ALPHANUMERIC, Words
from wakeline.operators.joins import lookup_join
from wakeline.runtime.scratch import materialize

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "n_words")]
)
_MATCHES_TYPE = pa.struct(
    [("item_ids", pa.list_(pa.string())), ("spans", pa.list_(_SPAN_TYPE))]
)
_OVERLAP_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), *_MATCHES_TYPE]
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 6_000_000,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items.

    ``benchmark_df`` has an ``item_id`` and the columns in ``item_texts``, such as a question and an answer. Matching
    ignores case and ASCII punctuation. It searches for every n-gram of ``window`` words in an item text, or the
    whole text if shorter. The added columns, which overwrite any with the same names, are ``n_words``, ``n_hit``
    (matched word count), ``item_ids`` (distinct, as sorted strings) and ``spans`` (maximal runs of matched
    words, with ``start`` and exclusive ``end`` in code points of the original text).

    The automaton and its n-grams are broadcast and use about 30 bytes per byte of item text. A benchmark larger
    than ``automaton_bytes`` is split into partitions of about that size. Each extra partition costs one more scan
    of the documents, which materializes only its matches. Partitioning does not affect the result.

    Null and empty texts have no words in either input. Document rows are evaluated independently, regardless of id.
    Item rows with the same id form one item; items with a null id still match but are omitted from ``item_ids``.
    An empty benchmark matches nothing, and an empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.select(
        col("item_id").cast("string"), explode(array(*item_texts)).alias("text")
    )
    items_df = items_df.where(col("text") != "").distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_partitions = math.ceil(total_bytes / automaton_bytes)
    if n_partitions == 1:
        return with_fields(
            docs_df, _overlap_column(_broadcast_matcher(items_df, window))
        )

    items_df = materialize(
        items_df.withColumn(
            "part", pmod(xxhash64("item_id", "text"), lit(n_partitions))
        )
    )
    *prior_dfs, last_df = (
        items_df.where(col("part") == partition_id)
        for partition_id in range(n_partitions)
    )
    digest_col = unique_column_name(docs_df, "digest")
    known_col = unique_column_name(docs_df, "known")
    docs_df = lookup_join(
        docs_df.withColumn(digest_col, _text_digest()),
        _find_matching_texts(docs_df, prior_dfs, window).toDF(digest_col, known_col),
        [digest_col],
    )
    return with_fields(
        docs_df, _overlap_column(_broadcast_matcher(last_df, window), col(known_col))
    ).drop(digest_col, known_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    item_texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with their original columns unchanged."""
    overlap_df = find_contamination(
        docs_df.select("text", struct("*").alias("row")),
        benchmark_df,
        window,
        item_texts,
    )
    return overlap_df.where(col("n_hit") == 0).select("row.*")


def _broadcast_matcher(items_df: DataFrame, window: int) -> Broadcast:
    """Broadcast a bounded item partition's matcher as a plain tuple that executors can load without this library."""
    item_ids, texts = (
        column.combine_chunks()
        for column in items_df.select("item_id", "text").toArrow().columns
    )
    return items_df.sparkSession.sparkContext.broadcast(
        tuple(build_matcher(item_ids, texts, window))
    )


def _overlap_column(matcher: Broadcast, known: Column | None = None) -> Column:
    return batched_text_udf(partial(_scan_texts, matcher), _OVERLAP_TYPE)(
        "text", lit(known).cast(from_arrow_type(_MATCHES_TYPE))
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _find_matching_texts(
    docs_df: DataFrame, item_partitions: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return each distinct matching text's digest, with its item ids and spans from all ``item_partitions``."""

    def find_matches(items_df: DataFrame) -> DataFrame:
        matcher = _broadcast_matcher(items_df, window)
        matched_df = docs_df.select(
            "text", _overlap_column(matcher).alias("found")
        ).where("found.n_hit > 0")
        materialized_df = materialize(
            matched_df.select(
                _text_digest().alias("digest"), "found.item_ids", "found.spans"
            ).distinct()
        )
        matcher.destroy()
        return materialized_df

    merged_matches = struct(
        *(flatten(collect_list(name)).alias(name) for name in _MATCHES_TYPE.names)
    )
    return (
        reduce(DataFrame.unionByName, map(find_matches, item_partitions))
        .groupBy("digest")
        .agg(merged_matches.alias("known"))
    )


def _scan_texts(shared: Broadcast, texts: pa.Array, known: pa.StructArray) -> pa.Array:
    """Compute each text's overlap and merge in the ``known`` matches from other item partitions."""
    matcher = ItemMatcher(*shared.value)
    words = Words(texts, ALPHANUMERIC)
    starts, ends, ngram_ids = matcher.find(words)

    known_items, known_spans = known.flatten()
    item_ids = [set(ids or ()) for ids in known_items.to_pylist()]
    for text_idx, ngram_id in set(
        zip(words.text_of(starts).tolist(), ngram_ids.tolist())
    ):
        item_ids[text_idx].update(matcher.owners[ngram_id].as_py())

    _, _, known_starts, known_lengths = (
        field.to_numpy() for field in known_spans.flatten().flatten()
    )
    known_starts = (
        known_starts + words.bounds[known_spans.value_parent_indices().to_numpy()]
    )
    starts, ends = merge_spans(
        np.append(starts, known_starts),
        np.append(ends, known_starts + known_lengths),
        words.bounds,
    )
    return _build_overlaps(words, starts, ends, item_ids)


def _build_overlaps(
    words: Words, starts: np.ndarray, ends: np.ndarray, item_ids: list[set[str]]
) -> pa.Array:
    text_idx = words.text_of(starts)
    spans = [
        *words.source_spans(starts, ends),
        starts - words.bounds[text_idx],
        ends - starts,
    ]
    fields = [
        words.counts,
        np.bincount(text_idx, ends - starts, len(item_ids)).astype(np.int64),
        pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds),
            pa.StructArray.from_arrays(spans, type=_SPAN_TYPE),
        ),
    ]
    return pa.StructArray.from_arrays(fields, type=_OVERLAP_TYPE)
