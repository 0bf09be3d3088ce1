"""Tests for word- and byte-level exact deduplication against brute force, plus the count-min sketch and suffix sort."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    id_order,
    generate_random_words,
    tokenize_whitespace,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from wakeline.llm.count_min import CountEstimates, merge_shard, build_block_sketch
from wakeline.llm.deep_shallow import suffix_ranks
from wakeline.llm.repeats import SizeLimits
from wakeline.llm.substring_dedup import remove_repeated_words
from wakeline.llm.suffix_dedup import remove_repeated_bytes

# Simulate a very large corpus: many blocks and shards, with most anchors salted.
TINY_SIZES = SizeLimits(block_bytes=3000, shard_bytes=5000, passages_per_anchor=3)


def brute_force_dedup(rows, width, within_document):
    """Yield (id, length, removed count, removed spans, kept tokens) for each (id, token sequence) row."""

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - width + 1):
            yield tokens[start : start + width], (
                id_order(doc_id),
                start * within_document,
            )

    first_occurrence = {}
    for row in rows:
        for window, position in iter_windows(*row):
            first_occurrence[window] = min(
                first_occurrence.get(window, position), position
            )
    for doc_id, tokens in rows:
        removed = [False] * len(tokens)
        for start, (window, position) in enumerate(iter_windows(doc_id, tokens)):
            if first_occurrence[window] < position:
                removed[start : start + width] = [True] * width
        boundaries = [
            i
            for i, (a, b) in enumerate(zip([False, *removed], [*removed, False]))
            if a != b
        ]
        kept_tokens = [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removed), list(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_tokens


def assert_word_dedup_matches(docs, rows, window, sizes):
    expected = brute_force_dedup(
        [(doc_id, tuple(tokenize_whitespace(text))) for doc_id, text in rows],
        window,
        True,
    )
    actual = collect_as_tuples(remove_repeated_words(docs, window, sizes))
    assert_same_rows(
        actual, [(*row, " ".join(kept_tokens)) for *row, kept_tokens in expected]
    )


def assert_byte_dedup_matches(docs, rows, length, sizes):
    expected = brute_force_dedup(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], length, False
    )
    actual = collect_as_tuples(remove_repeated_bytes(docs, length, sizes))
    assert_same_rows(
        actual, [(*row, bytes(kept_tokens)) for *row, kept_tokens in expected]
    )


def collect_as_tuples(df):
    return [
        (*fields, list(map(tuple, spans)), deduped_text)
        for *fields, spans, deduped_text in df.collect()
    ]


@pytest.mark.parametrize(
    ("session", "window", "sizes"),
    [
        ("spark", 20, SizeLimits()),
        ("cramped", 20, TINY_SIZES),
        ("spark", 1, TINY_SIZES),
    ],
)
def test_word_dedup_matches_brute_force(request, session, window, sizes):
    rows = generate_corpus_with_duplicates(window + len(session))
    assert_word_dedup_matches(
        create_documents_df(request.getfixturevalue(session), rows), rows, window, sizes
    )


@pytest.mark.parametrize(
    ("session", "length", "sizes"),
    [
        ("spark", 50, SizeLimits()),
        ("cramped", 50, TINY_SIZES),
        ("spark", 9, TINY_SIZES),
    ],
)
def test_byte_dedup_matches_brute_force(request, session, length, sizes):
    rows = generate_corpus_with_duplicates(length + len(session))
    assert_byte_dedup_matches(
        create_documents_df(request.getfixturevalue(session), rows), rows, length, sizes
    )


def test_handles_texts_exceeding_block_size_and_conflicting_columns(spark):
    words = generate_random_words(random.Random(10), 60_000)
    rows = [
        (2, " ".join(words)),
        (1, " ".join(words[9_000:41_000])),
        (3, "x " * 30_000),
        (4, "x " * 20_000),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert_word_dedup_matches(docs, rows, 20, SizeLimits(block_bytes=100_000))
    assert_byte_dedup_matches(docs, rows, 50, SizeLimits(block_bytes=100_000))


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_or_null_input(spark, rows):
    assert_word_dedup_matches(create_documents_df(spark, rows), rows, 20, SizeLimits())
    assert_byte_dedup_matches(create_documents_df(spark, rows), rows, 50, SizeLimits())


def test_merged_sketches_never_undercount_and_rarely_overcount_unique_keys():
    rng = np.random.default_rng(11)
    blocks = [
        np.append(rng.integers(0, 2**63, 20_000), rng.zipf(1.3, 5_000)).astype(
            np.uint64
        )
        for _ in range(4)
    ]
    sketches = pa.concat_tables(
        build_block_sketch(block_id, keys, 3) for block_id, keys in enumerate(blocks)
    )
    merged = pa.concat_tables(
        merge_shard(sketches.filter(pc.field("shard") == shard)) for shard in range(3)
    )
    estimates = np.concatenate(
        [
            CountEstimates(merged.filter(pc.field("block") == block_id), 3)(keys)
            for block_id, keys in enumerate(blocks)
        ]
    )
    _, inverse, counts = np.unique(
        np.concatenate(blocks), return_inverse=True, return_counts=True
    )
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] > 1).mean() < 0.08


@pytest.mark.parametrize(("depth", "shallow"), [(50, 16), (50, 0), (21, 8), (12, 16)])
def test_suffix_ranks_match_naive_sort(depth, shallow):
    rng = random.Random(depth)
    chunks = [
        bytes(rng.choices(b"\x00a\x80\xff", k=length)) for length in (1, 2, 7, 30, 45)
    ]
    text = b"".join(rng.choices(chunks, k=300)) + b"a" * 200 + b"\x00" * 70
    positions = np.arange(len(text) - depth + 1)
    keys = [(position % 3, text[position : position + depth]) for position in positions]
    min_rank_by_key = {
        key: rank for rank, key in reversed(list(enumerate(sorted(keys))))
    }
    ranks = suffix_ranks(
        np.frombuffer(text, np.uint8), positions, positions % 3, depth, shallow
    )
    assert ranks.tolist() == [min_rank_by_key[key] for key in keys]


def test_plan_shuffles_texts_once_without_broadcast(spark, capsys):
    result = remove_repeated_words(
        create_documents_df(spark, [(1, "la " * 30), (2, "la " * 30)])
    )
    result.collect()
    result.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        plan.count("- Exchange"),
        plan.count("ReusedExchange"),
        plan.count("Broadcast"),
    ) == (5, 1, 0)
