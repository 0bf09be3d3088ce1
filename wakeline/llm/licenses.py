"""Detect short license notices with typo-tolerant fuzzy matching.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match exactly. A single
exact search over all seeds finds the candidates, and fuzzy matching verifies only the few bytes around each.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wakeline.llm.rows import batched_text_udf, with_fields
from wakeline.llm.words import ALPHANUMERIC, Words, join_and_pad, split_words


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum number of byte insertions, deletions or substitutions."""

    label: str
    phrase: str
    max_edits: int = 0


# Phrases that require an exact match, anywhere in the text.
KEY_PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
# Standard short notices for common licenses, allowing roughly one edit per 12 characters.
SHORT_NOTICES = (
    Notice("agpl", "gnu affero general public license", 2),
    Notice("apache-2.0", "apache license version 2.0", 1),
    Notice("apache", "licensed under the apache license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1.0 universal", 1),
    Notice("gfdl", "gnu free documentation license", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 2),
    Notice("reserved", "all rights reserved", 2),
)

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("phrase", pa.string()),
        ("max_edits", pa.int32()),
        ("edits", pa.int32()),
    ]
    + [
        ("score", pa.float64()),
        ("first_word", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("notices", pa.list_(_MATCH_TYPE))]
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = KEY_PHRASES + SHORT_NOTICES
) -> DataFrame:
    """Add ``n_words`` and the matched ``notices`` to each document, replacing any columns with these names.

    Case and ASCII punctuation are ignored. Each match has the fields of its ``Notice``, its number of ``edits``, a
    ``score`` (the fraction of the phrase that is unchanged), its ``first_word``, and its ``start`` and exclusive
    ``end`` in code points of the original text. Matches are sorted by position. All exact matches are returned;
    a fuzzy match is dropped if it overlaps a better or earlier match of the same notice.

    Null and empty texts have no words and no notices. Each row is scanned independently and in full, in linear
    time, regardless of its id. No shuffle is required. Empty input returns an empty DataFrame.
    """
    return with_fields(
        docs, batched_text_udf(_Scanner(notices), _SCAN_RESULT_TYPE)("text")
    )


class _Scanner:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = list(dict.fromkeys(notices))
        self._keys = [
            join_and_pad(split_words(notice.phrase, ALPHANUMERIC)).decode("latin-1")
            for notice in self._notices
        ]
        if not self._keys or any(
            len(key) < 3 * (n.max_edits + 1)
            for key, n in zip(self._keys, self._notices)
        ):
            raise ValueError(
                "give at least one notice, each with three bytes for every seed"
            )
        self._patterns = [
            regex.compile(f"(?b)(?:{regex.escape(key)}){{e<={notice.max_edits}}}")
            for key, notice in zip(self._keys, self._notices)
        ]
        positions_by_seed = defaultdict(list)
        for notice_idx, (key, notice) in enumerate(zip(self._keys, self._notices)):
            seed_bounds = [
                len(key) * part // (notice.max_edits + 1)
                for part in range(notice.max_edits + 2)
            ]
            for start, end in zip(seed_bounds, seed_bounds[1:]):
                positions_by_seed[key[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, positions in positions_by_seed.items():
            self._seeds.add_word(seed, positions)
        self._seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        matches_by_text = [[] for _ in words.counts]
        for first, stop, notice_idx, edits in sorted(
            _resolve_overlaps(set(self._matches(words)))
        ):
            text_idx = words.text_of(first)
            score = 1 - edits / len(self._keys[notice_idx].strip(" "))
            position = (
                first - words.bounds[text_idx],
                *words.source_spans(first, stop),
            )
            matches_by_text[text_idx].append(
                (*self._notices[notice_idx], edits, score, *position)
            )
        return pa.array(list(zip(words.counts, matches_by_text)), _SCAN_RESULT_TYPE)

    def _matches(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the edit count, start word, exclusive end word and notice index of each verified seed match."""
        # With the leading space, each offset in ``words.starts`` points to the space before its word.
        padded = " " + words.normal.tobytes().decode("latin-1")
        candidates = {
            (notice_idx, last + 1 - seed_end, words.text_of(words.word_at(last - 1)))
            for last, positions in self._seeds.iter(padded)
            for notice_idx, seed_end in positions
        }
        for notice_idx, start, text_idx in candidates:
            key = self._keys[notice_idx]
            max_edits = self._notices[notice_idx].max_edits
            low = max(start - max_edits, words.starts[words.bounds[text_idx]])
            high = min(
                start + len(key) + max_edits,
                words.starts[words.bounds[text_idx + 1]] + 1,
            )
            if start >= low and padded.startswith(key, start, high):
                edits, end = 0, start + len(key)
            elif match := self._patterns[notice_idx].search(padded[low:high]):
                edits = sum(match.fuzzy_counts)
                start = low + match.start()
                end = low + match.end()
            else:
                continue
            yield edits, words.word_at(start - (padded[start] != " ")), words.word_at(
                end - 2
            ) + 1, notice_idx


def _resolve_overlaps(
    matches: set[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int, int]]:
    covered_words = set()
    for edits, first, stop, notice_idx in sorted(matches):
        match_words = {(notice_idx, word) for word in range(first, stop)}
        if edits == 0 or covered_words.isdisjoint(match_words):
            covered_words |= match_words
            yield first, stop, notice_idx, edits
