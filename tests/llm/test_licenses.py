"""Tests for license scanning against a brute-force edit distance search. The misspelled notices are synthetic."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm.licenses import KEY_PHRASES, SHORT_NOTICES, Notice, scan_licenses


def min_substring_edit_distance(phrase, text):
    """Return the minimum edit distance between the phrase and any substring of the text, using dynamic programming."""
    pattern, normalized_text = (
        f" {' '.join(tokenize_alphanumeric(value))} ".encode()
        for value in (phrase, text)
    )
    row = [0] * (len(normalized_text) + 1)
    for i, pattern_byte in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_byte in enumerate(normalized_text):
            row.append(
                min(
                    prev_row[j] + (text_byte != pattern_byte),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(rng, phrase, n_edits):
    for _ in range(n_edits):
        position = rng.randrange(len(phrase))
        phrase = (
            phrase[:position]
            + rng.choice(["", "x", " ", "q" + phrase[position]])
            + phrase[position + 1 :]
        )
    return phrase


def test_finds_exactly_the_notices_within_max_edit_distance(spark):
    rng = random.Random(2)
    notices = KEY_PHRASES + SHORT_NOTICES
    texts = [
        generate_text(rng, rng.randint(0, 2))
        + add_typos(rng, notice.phrase, n_edits).title()
        + " "
        + generate_text(rng, n_edits % 2)
        for notice in notices * 2
        for n_edits in range(notice.max_edits + 2)
    ]
    for row in scan_licenses(
        create_documents_df(spark, list(enumerate(texts + EDGE_CASE_TEXTS)))
    ).collect():
        distances = {
            notice: min_substring_edit_distance(notice.phrase, row.text)
            for notice in notices
        }
        actual = {Notice(*match[:3]): match.edits for match in row.notices}
        assert actual == {
            notice: edits
            for notice, edits in distances.items()
            if edits <= notice.max_edits
        }, row.text


def test_spans_map_to_original_text(spark):
    text = "© Übung — ALL  rihgts\nreserved. (CC-BY, cc by) but not acc by or cc bye"
    notices = scan_licenses(create_documents_df(spark, [(1, text)])).first().notices
    assert [
        (match.label, match.edits, match.first_word, text[match.start : match.end])
        for match in notices
    ] == [
        ("reserved", 2, 3, "ALL  rihgts\nreserved"),
        ("cc-by", 0, 6, "CC-BY"),
        ("cc-by", 0, 8, "cc by"),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    texts = [
        "all rights",
        "reserved",
        "cc",
        None,
        "by",
        "x cc",
        "by x",
        "general public",
        "",
        "license",
    ]
    rows = scan_licenses(
        create_documents_df(spark, [(None, text) for text in texts * 2], partitions=1)
    ).collect()
    assert [row.notices for row in rows] == [[]] * 20


def test_handles_long_text_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "ahoy " * 600_000 + "cc by " * 2000)])
    )
    row = scan_licenses(docs).first()
    assert (row.n_words, len(row.notices), row.fields) == (
        604_000,
        2000,
        {"kept": "fields"},
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_notice_too_short_for_seed_matching(spark):
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), [Notice("short", "cc by", 3)])
