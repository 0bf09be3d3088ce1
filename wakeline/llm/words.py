"""Tokenize a batch of texts into words, with offset mappings back to the source texts."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import as_binary, flatten_binary, hash_binary, split_binary

_SPACE = 0x20
_WHITESPACE = b" \t\n\v\f\r"
_ASCII_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Translation tables normalize each byte and map separators to a space. Non-ASCII bytes are left unchanged.
VERBATIM = _build_translation_table(_WHITESPACE)
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = _build_translation_table(_ASCII_NOT_ALPHANUMERIC).lower()


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch. Null texts have no words.

    ``normal`` holds the normalized UTF-8 bytes of all words, each followed by one space. Word ``i`` starts at offset
    ``starts[i]``, and text ``t`` contains the words from ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        self._source, self._text_starts = flatten_binary(
            pc.binary_join_element_wise(as_binary(texts), empty, space)
        )
        translated = np.frombuffer(
            self._source.tobytes().translate(translation_table), np.uint8
        )
        in_word = translated != _SPACE
        prev_in_word = np.roll(in_word, 1)
        self._source_starts = np.flatnonzero(in_word > prev_in_word)

        self.normal = translated[in_word | prev_in_word]
        self.starts = np.concatenate([[0], np.flatnonzero(self.normal == _SPACE) + 1])
        self.bounds = np.searchsorted(self._source_starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def word_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the word index at each byte offset in ``normal``. A space belongs to the preceding word."""
        return np.searchsorted(self.starts, offsets, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return hash_binary(split_binary(self.normal, self.starts))

    def source_spans(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the word ranges ``[start, stop)`` to half-open code point ranges within their source texts."""
        text_start = self._code_points(self._text_starts[self.text_of(start)])
        end = (
            self._source_starts[stop - 1]
            + self.starts[stop]
            - self.starts[stop - 1]
            - 1
        )
        return (
            self._code_points(self._source_starts[start]) - text_start,
            self._code_points(end) - text_start,
        )

    def _code_points(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - np.searchsorted(self._continuation_bytes, offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self._source & 0xC0) == 0x80)


def split_words(text: str, translation_table: bytes) -> list[bytes]:
    """Tokenize a single text using the same rules as ``Words``."""
    return text.encode().translate(translation_table).split()


def join_and_pad(words: Iterable[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that substring searches match only whole words."""
    return b" ".join([b"", *words, b""])
