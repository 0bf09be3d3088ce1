"""Tests for benchmark decontamination, using a brute-force sliding window search as the reference."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    tokenize_alphanumeric,
    create_documents_df,
    generate_random_words,
    generate_text,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from wakeline.llm import item_matcher
from wakeline.llm.decontamination import drop_contaminated, find_contamination
from wakeline.llm.words import ALPHANUMERIC, Words

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, window):
    words = tokenize_alphanumeric(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = tokenize_alphanumeric(item)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.mark.parametrize("automaton_bytes", [500_000, 700])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(1)
    rows = generate_corpus_with_duplicates(1)
    items = [
        (item_id, (text or "")[20:150].upper())
        for item_id, (_, text) in enumerate(rows[:12], start=5)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "keel, mast"),
        (3, "La la"),
        (None, "one"),
        (4, generate_text(rng, 30)),
        items[0],
    ]
    actual = find_contamination(
        create_documents_df(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        automaton_bytes=automaton_bytes,
    ).collect()
    expected = [
        (doc_id, *brute_force_contamination(text, items, 10)) for doc_id, text in rows
    ]
    assert sum(0 < n_hit < n_words for _, n_words, n_hit, _ in expected) > 20
    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in actual], expected
    )
    for row in actual:
        for span in row.spans:
            matched_words = tokenize_alphanumeric(row.text)[
                span.first_word : span.first_word + span.n_words
            ]
            assert (
                tokenize_alphanumeric(row.text[span.start : span.end]) == matched_words
            )


def test_question_and_answer_spans_map_to_original_text(spark):
    items = spark.createDataFrame(
        [("q1", "Which port is this", "Le Havre")], "item_id string, q string, a string"
    )
    text = "🚢é WHICH port -- is this?! It is le\nhavre."
    docs = create_documents_df(
        spark,
        [(1, text), (2, "which port"), (3, "is this le"), (4, "havre")],
        partitions=1,
    )
    contaminated_row, *clean_rows = find_contamination(
        docs, items, item_texts=("q", "a")
    ).collect()
    assert [text[span.start : span.end] for span in contaminated_row.spans] == [
        "WHICH port -- is this",
        "le\nhavre",
    ]
    assert [row.n_hit for row in clean_rows] == [0, 0, 0]
    assert [
        row.doc_id
        for row in drop_contaminated(docs, items, item_texts=("q", "a")).collect()
    ] == [2, 3, 4]


def test_handles_long_text_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "ahoy " * 600_000 + "the end")])
    )
    items = with_conflicting_columns(
        spark.createDataFrame([(7, "The End."), (8, "ahoy " * 12)], ITEMS_SCHEMA)
    )
    row = find_contamination(docs, items).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.overlap) == (
        600_002,
        600_002,
        ["7", "8"],
        {"kept": "overlap"},
    )


def test_empty_tables(spark):
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert find_contamination(
        create_documents_df(spark, [(1, "a b")]), empty_items
    ).collect() == [(1, "a b", 2, 0, [], [])]
    assert (
        find_contamination(
            create_documents_df(spark, []),
            spark.createDataFrame([(1, "a")], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_sharded_benchmark_matches_unsharded_without_broadcast_joins(cramped):
    rows = (
        generate_corpus_with_duplicates(2, n_docs=40)
        + [(7, "hull ice keel mast")] * 30
        + [(8, None)] * 30
    )
    docs = with_conflicting_columns(create_documents_df(cramped, rows)).selectExpr(
        "*", "1 AS digest", "2 AS known"
    )
    items = cramped.createDataFrame(
        list(enumerate(["hull ice", "ice keel", "keel mast", "bay of", "la la"])),
        ITEMS_SCHEMA,
    )
    unsharded, sharded = (
        find_contamination(docs, items, automaton_bytes=size).collect()
        for size in (1000, 20)
    )
    assert sorted(map(repr, sharded)) == sorted(map(repr, unsharded))


@pytest.mark.parametrize("width", [1, 2, 3, 4, 10, 13])
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_matcher_finds_all_windows_without_false_positives(
    monkeypatch, width, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            item_matcher, "hash_binary", lambda values: np.zeros(len(values), np.uint64)
        )
    rng = random.Random(width)
    items, texts = (
        [rng.choices(["a", "aa"], k=n_words) for n_words in range(40)] for _ in range(2)
    )
    rng.shuffle(texts)
    item_ids_by_window = {}
    for item_id, item in enumerate(items):
        for start in range(max(len(item) - width + 1, bool(item))):
            item_ids_by_window.setdefault(
                tuple(item[start : start + width]), set()
            ).add(str(item_id))
    words = Words(pa.array(map(" ".join, texts)), ALPHANUMERIC)
    expected = {
        (offset + start, offset + stop): sorted(
            item_ids_by_window[tuple(text[start:stop])]
        )
        for offset, text in zip(words.bounds, texts)
        for stop in range(len(text) + 1)
        for start in range(stop)
        if tuple(text[start:stop]) in item_ids_by_window
    }
    matcher = item_matcher.build_matcher(
        pa.array(map(str, range(40))), pa.array(map(" ".join, items)), width
    )
    actual = {
        (start, stop): sorted(matcher.owners[index].as_py())
        for start, stop, index in matcher.find(words).T
    }
    assert actual == expected and any(stop - start == width for start, stop in actual)


def test_matcher_size_is_bounded_relative_to_input_size():
    rng = random.Random(3)
    texts = pa.array(" ".join(generate_random_words(rng, 60)) for _ in range(500))
    matcher = item_matcher.build_matcher(pa.array(map(str, range(500))), texts, 10)
    assert len(pickle.dumps(tuple(matcher))) < 40 * texts.nbytes
