"""A minimal perfect hash for 64-bit keys, implemented as a cascade of bit arrays (Limasset et al., 2017).

Each level sets a bit for every collision-free key and passes colliding keys to the next level. A key's slot
is its rank, the number of set bits before its own. A lookup visits 1.6 levels on average for any key count.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from codemill.llm.arrays import mix

NO_SLOT = -1

_BITS_PER_KEY = 2
_WORD = np.dtype("<u8")


@dataclass(frozen=True)
class PerfectHash:
    """Bit arrays packed into 64-bit ``words``, with each level's word offset and the set-bit count before each word."""

    level_starts: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash that maps ``n`` distinct keys to slots 0 through ``n - 1``."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = [np.zeros(0, _WORD)]
        while len(keys):
            n_bits = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _places(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view(_WORD))
            keys = keys[~has_single_key[positions]]
        return cls._ranked(
            np.cumsum([len(level) for level in levels]), np.concatenate(levels)
        )

    @classmethod
    def read(cls, file: BinaryIO) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``, leaving the file positioned immediately after it."""

        def read_words(count: int) -> np.ndarray:
            return np.frombuffer(file.read(int(count) * _WORD.itemsize), _WORD)

        level_starts = read_words(read_words(1)[0])
        return cls._ranked(level_starts, read_words(level_starts[-1]))

    def to_bytes(self) -> bytes:
        return (
            np.array([len(self.level_starts), *self.level_starts], _WORD).tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to either another key's slot or ``NO_SLOT``."""
        slots = np.full(len(keys), NO_SLOT)
        pending_indices = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_starts.tolist()), 1):
            if not len(pending_indices):
                break
            word_index, bit_index = np.divmod(
                _places(keys[pending_indices], level, (end - start) * 64) + start * 64,
                64,
            )
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = self.words[word_index] & mask != 0
            slots[pending_indices[is_set]] = (
                self.ranks[word_index]
                + np.bitwise_count(self.words[word_index] & (mask - 1))
            )[is_set]
            pending_indices = pending_indices[~is_set]
        return slots

    @classmethod
    def _ranked(cls, level_starts: np.ndarray, words: np.ndarray) -> "PerfectHash":
        popcounts = np.bitwise_count(words).astype(np.int64)
        return cls(level_starts, words, np.cumsum(popcounts) - popcounts)


def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix(keys, level) % np.uint64(n_bits)).astype(np.int64)
