"""Vectorized word tokenization for batches of texts."""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_SEED = 42
CHUNK_CHARACTERS = 2**17

_BLANK = re.compile(r"[\x20\x09-\x0D]")


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
# Digits, lowercase letters and all non-ASCII bytes.
LOWER_ALPHANUMERIC = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")


class Words:
    """Texts tokenized into maximal runs of bytes from a byte class. The class must exclude the newline byte.

    Words are indexed across all texts; text ``i`` covers the range ``bounds[i]:bounds[i + 1]``.
    If ``lower`` is set, ASCII letters are lowercased first.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes, lower: bool = False):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b"\n".join([b"", *encoded, b""])
        self._bytes = joined.lower() if lower else joined
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        is_word_byte = self._marks(word_bytes)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.bounds = np.searchsorted(self._edges[::2], self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @cached_property
    def spellings(self) -> pa.Array:
        """All words as a string array."""
        offsets = np.append(self._edges, len(self._bytes))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive words within a single text."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def count_words(self, selection: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by a boolean mask or a list of word indices."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a byte class, which must exclude the newline byte."""
        return np.add.reduceat(
            self._marks(byte_table), self._text_starts[:-1], dtype=np.int64
        )

    def character_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``[starts, ends)`` to code point offsets within their texts."""
        offsets = np.stack(
            [
                self._text_starts[self.owners[starts]],
                self._edges[2 * starts],
                self._edges[2 * ends - 1],
            ]
        )
        origins, char_starts, char_ends = offsets - np.searchsorted(
            np.flatnonzero(self._marks(_CONTINUATION)), offsets
        )
        return char_starts - origins, char_ends - origins

    def _marks(self, byte_table: bytes) -> np.ndarray:
        return np.frombuffer(self._bytes.translate(byte_table), np.bool_)


def iter_text_chunks(text: str) -> Iterator[str]:
    """Yield the text in chunks split at whitespace, to limit the memory used by per-word processing."""
    start = 0
    while whitespace := _BLANK.search(text, start + CHUNK_CHARACTERS):
        yield text[start : whitespace.start()]
        start = whitespace.start()
    yield text[start:]


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """Return the XXH64 hash of each ``length``-word shingle, ASCII-lowercased and joined with single spaces.

    Words are split on ASCII whitespace. A text with fewer words yields one shingle, or none if it has no words.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(length, len(words))))
        ),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
