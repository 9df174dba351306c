"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import struct
from collections.abc import Callable
from functools import cached_property
from itertools import product

from tokenizers import Tokenizer

from codemill.llm.words import iter_text_chunks

ID_BYTES = 4
WORD_BPE = "word_bpe_49k.json"

# The cache uses about 80 MB per worker. Longer words rarely repeat, so they are not cached.
CACHED_WORDS, LONGEST_CACHED_WORD = 600_000, 40
# Clear the cache after this many misses so that it adapts to changes in the corpus.
MISSES_BEFORE_RESTART = 10 * CACHED_WORDS

_PROBE_TEXT = " It's  A\tprobe,\r\n\nof 12 \x0b\x0cblanks: e \u0301 (déjà) . . "

# Cased Latin, Greek and Cyrillic letters that lowercase to a single character. None combines with another.
_CASED = (
    letter
    for letter in map(chr, range(0x500))
    if letter.isalpha() and letter != letter.swapcase()
)
_LETTERS = "".join(letter for letter in _CASED if len(letter.lower()) == 1)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+([{_PUNCTUATION}]*)")


def resolve_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file, resolving a bare filename against TOKENIZER_DIR."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"Give the path of {name}, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    If the tokenizer discards whitespace, a word's encoding does not depend on its context, so words are
    looked up in a cache, which is several times faster. Other tokenizers receive the full text. The
    vocabulary file is read when the encoder is constructed, so executors do not need access to it.
    """

    def __init__(self, vocabulary: str = WORD_BPE):
        tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.greatest_id = max(tokenizer.get_vocab().values())
        self._words = _WordCache(tokenizer)
        self.drops_blanks = self._by_words(_PROBE_TEXT) == self._words.encode(
            _PROBE_TEXT
        )

    def encode(self, text: str, end_id: int | None = None) -> bytes:
        """Return the token ids, followed by ``end_id`` if given, as little-endian unsigned 32-bit integers."""
        ids = self._by_words(text) if self.drops_blanks else self._words.encode(text)
        return ids if end_id is None else ids + end_id.to_bytes(ID_BYTES, "little")

    def count(self, text: str) -> int:
        return len(self.encode(text)) // ID_BYTES

    def _by_words(self, text: str) -> bytes:
        return b"".join(
            b"".join(map(self._words.__getitem__, chunk.encode().split()))
            for chunk in iter_text_chunks(text)
        )


class _WordCache(dict):
    """Cache of token ids, keyed by each word's UTF-8 bytes.

    Normalization and pre-tokenization would dominate the cost of a cache miss. For words made of plain
    letters, their result is precomputed per letter, so the tokenizer's model is called directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._spellings = _build_normalization_table(tokenizer)
        self._misses = 0

    @cached_property
    def _tokenize(self) -> Callable[[str], list]:
        return self._tokenizer.model.tokenize

    def encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain_match = self._spellings and _PLAIN_WORD.fullmatch(text)
        if not plain_match:
            ids = self.encode(text)
        elif punctuation_length := len(plain_match[1]):
            ids = self[word[:-punctuation_length]] + self[word[-punctuation_length:]]
        else:
            ids = _pack_ids(
                [token.id for token in self._tokenize(text.translate(self._spellings))]
            )
        self._misses += 1
        if self._misses % MISSES_BEFORE_RESTART == 0:
            self.clear()
        if len(self) < CACHED_WORDS and len(word) <= LONGEST_CACHED_WORD:
            self[word] = ids
        return ids


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each plain letter to its normalized form.

    Returns None unless the tokenizer normalizes plain words letter by letter and splits off trailing punctuation.
    """

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_token_chars = (
        set(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        chars <= set(_LETTERS + _PUNCTUATION) for chars in added_token_chars
    ):
        return None
    table = {ord(letter): "".join(preprocess(letter)) for letter in _LETTERS}
    probes = product([_LETTERS, _LETTERS[::-1]], ["", _PUNCTUATION, *_PUNCTUATION])
    is_consistent = all(
        preprocess(word + suffix) == [word.translate(table), *preprocess(suffix)]
        for word, suffix in probes
    )
    return table if is_consistent else None


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
