"""Find benchmark passages in training texts, and remove the passages or the documents that contain them.

The benchmark's word windows (n-grams) are broadcast as a hash set, so the documents are never shuffled.
Tasks hash every window of their texts and verify each hash match word by word to rule out false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codemill.llm.arrays import interval_mask, mix, concat_ranges, window_hashes
from codemill.llm.tasks import share, make_batch_udf, unique_column_name, sanitize_text
from codemill.llm.words import LOWER_ALPHANUMERIC, Words
from codemill.session import checkpoint

WINDOW_WORDS = 10
# Maximum size of the benchmark text per broadcast. The resulting hash set is about eight times as large.
BLOCK_BYTES = 2**24

_ITEM_BYTES = 32
_OVERLAP_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<start int, end int, first_word int, n_words int>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. A document word is a
    hit if it is part of a matching window. A benchmark larger than ``block_bytes`` is processed in blocks
    of that size, which takes one pass over the documents per block and does not change the result.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (as sorted strings) and ``spans``, the maximal
    runs of hits: ``start`` and ``end`` as zero-based code point offsets, ``first_word`` and ``n_words``.

    Null and empty texts in either input have no words. Items with the same id count as one, and a null id
    becomes the empty string. Duplicate documents each produce a row. Other columns are ignored. An empty
    benchmark matches nothing, and an empty ``documents`` input produces no rows.
    """
    overlap_df = _add_overlap_column(
        documents.select("doc_id", "text"),
        "overlap",
        benchmark,
        window_words,
        block_bytes,
    )
    return overlap_df.select("doc_id", "overlap.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents with no ``find_contamination`` hits, preserving all columns regardless of name."""
    overlap_col = unique_column_name(documents, "_overlap")
    return (
        _add_overlap_column(
            documents, overlap_col, benchmark, window_words, block_bytes
        )
        .where(f"{overlap_col}.n_hit = 0")
        .drop(overlap_col)
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the ``find_contamination`` spans from ``text``, preserving all rows and columns. Null text stays null."""
    overlap_col = unique_column_name(documents, "_overlap")
    is_contaminated = F.col(overlap_col).n_hit > 0
    cleaned_text = make_batch_udf(_remove_spans, "string")(
        F.when(is_contaminated, sanitize_text()).otherwise(""), F.col(overlap_col).spans
    )
    output_text = F.when(is_contaminated, cleaned_text).otherwise(F.col("text"))
    return (
        _add_overlap_column(
            documents, overlap_col, benchmark, window_words, block_bytes
        )
        .withColumn("text", output_text)
        .drop(overlap_col)
    )


def _add_overlap_column(
    documents: DataFrame,
    name: str,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Add each document's overlap as a column, checkpointing between passes so a task holds one block at a time."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    overlap_df = None
    for items in _split_into_blocks(benchmark, block_bytes):
        broadcast_block = share(documents.sparkSession, _Block.of(items, window_words))
        if overlap_df is None:
            overlap_df = documents.withColumn(name, _overlap(broadcast_block))
        else:
            overlap_df = checkpoint(overlap_df).withColumn(
                name, _overlap(broadcast_block, F.col(name))
            )
    return overlap_df


def _overlap(block: Broadcast, *previous_overlaps: Column) -> Column:
    return make_batch_udf(lambda *columns: block.value.scan(*columns), _OVERLAP_SCHEMA)(
        sanitize_text(), *previous_overlaps
    )


def _split_into_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield the benchmark items in one or more blocks. Only a single-item block can exceed ``block_bytes``."""
    items_df = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), sanitize_text()
    )
    block, block_size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_size = len(text.encode()) + len(item_id) + _ITEM_BYTES
        if block and block_size + item_size > block_bytes:
            yield block
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += item_size
    yield block


@dataclass(frozen=True)
class _WindowSet:
    """Index of the distinct windows of one length, with each window's hash, one position, and containing items.

    Window ``i`` occurs in the items ``items[item_bounds[i]:item_bounds[i + 1]]``.
    """

    length: int
    seed: int
    hashes: np.ndarray
    places: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls,
        word_ids: np.ndarray,
        word_to_item: np.ndarray,
        starts: np.ndarray,
        length: int,
    ) -> "_WindowSet":
        """Build the index, retrying with the next seed on a hash collision."""
        for seed in count():
            hashes = window_hashes(mix(word_ids, seed), length)[starts]
            hashes, first_indices, window_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            positions = starts[first_indices].astype(np.int32)
            if _windows_equal(
                word_ids, starts, word_ids, positions[window_indices], length
            ).all():
                break
        window_indices, item_indices = _distinct_pairs(
            window_indices, word_to_item[starts]
        )
        item_bounds = np.searchsorted(window_indices, np.arange(len(hashes) + 1))
        return cls(
            length,
            seed,
            hashes,
            positions,
            item_bounds.astype(np.int32),
            item_indices.astype(np.int32),
        )

    @cached_property
    def _table(self) -> pd.Index:
        return pd.Index(self.hashes)

    def find(
        self, words: Words, word_ids: np.ndarray, item_word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of each verified match."""
        starts = words.window_starts(self.length)
        window_indices = self._table.get_indexer(
            window_hashes(mix(word_ids, self.seed), self.length)[starts]
        )
        starts = starts[window_indices >= 0]
        window_indices = window_indices[window_indices >= 0]
        is_match = _windows_equal(
            word_ids, starts, item_word_ids, self.places[window_indices], self.length
        )
        return starts[is_match], window_indices[is_match]

    def items_of(
        self, texts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (text, window) index pairs to distinct (text, item) index pairs."""
        texts, windows = _distinct_pairs(texts, windows)
        counts = self.item_bounds[windows + 1] - self.item_bounds[windows]
        return _distinct_pairs(
            np.repeat(texts, counts),
            self.items[concat_ranges(self.item_bounds[windows], counts)],
        )


@dataclass(frozen=True)
class _Block:
    """A block of benchmark items, with dictionary-encoded words and one index per window length."""

    item_ids: list[str]
    vocabulary: pa.Array
    word_ids: np.ndarray
    window_sets: list[_WindowSet]

    @classmethod
    def of(cls, items: list[tuple[str, str]], window_words: int) -> "_Block":
        words = Words(
            pa.array([text for _, text in items], pa.large_string()),
            LOWER_ALPHANUMERIC,
            lower=True,
        )
        encoded = words.spellings.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        window_lengths = np.minimum(words.counts, window_words)
        window_sets = []
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            starts = words.window_starts(length)
            starts = starts[window_lengths[words.owners[starts]] == length]
            window_sets.append(_WindowSet.of(word_ids, words.owners, starts, length))
        return cls(
            [item_id for item_id, _ in items], encoded.dictionary, word_ids, window_sets
        )

    def scan(
        self, texts: pa.Array, previous_overlaps: pa.Array | None = None
    ) -> list[tuple]:
        """Compute each text's overlap with this block, merged with ``previous_overlaps`` from earlier blocks."""
        words = Words(texts, LOWER_ALPHANUMERIC, lower=True)
        word_ids = (
            pc.index_in(words.spellings, self.vocabulary).fill_null(-1).to_numpy()
        )
        hit_mask = np.zeros(len(words), bool)
        item_ids = [set() for _ in range(len(texts))]
        for window_set in self.window_sets:
            starts, window_indices = window_set.find(words, word_ids, self.word_ids)
            hit_mask |= interval_mask(len(words), starts, starts + window_set.length)
            for text_index, item_index in zip(
                *window_set.items_of(words.owners[starts], window_indices)
            ):
                item_ids[text_index].add(self.item_ids[item_index])
        for text_index, overlap in enumerate(
            [] if previous_overlaps is None else previous_overlaps.to_pylist()
        ):
            item_ids[text_index].update(overlap["item_ids"])
            for span in overlap["spans"]:
                start = words.bounds[text_index] + span["first_word"]
                hit_mask[start : start + span["n_words"]] = True
        return list(
            zip(
                words.counts,
                words.count_words(hit_mask),
                map(sorted, item_ids),
                _find_hit_spans(words, hit_mask),
            )
        )


def _find_hit_spans(words: Words, hit_mask: np.ndarray) -> list[list[tuple]]:
    """Return the maximal runs of matched words in each text."""
    labels = np.where(hit_mask, words.owners, -1)
    starts = np.flatnonzero(hit_mask & (np.diff(labels, prepend=-1) != 0))
    ends = np.flatnonzero(hit_mask & (np.diff(labels, append=-1) != 0)) + 1
    spans = list(
        zip(
            *words.character_spans(starts, ends),
            starts - words.bounds[words.owners[starts]],
            ends - starts,
        )
    )
    return [
        spans[start:end]
        for start, end in pairwise(np.searchsorted(starts, words.bounds))
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[str]:
    cleaned_texts = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(span[field] for span in text_spans for field in ("start", "end")),
            len(text),
        ]
        cleaned_texts.append(
            "".join(text[start:end] for start, end in batched(bounds, 2))
        )
    return cleaned_texts


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    return np.all(
        [
            left[left_starts + offset] == right[right_starts + offset]
            for offset in range(length)
        ],
        axis=0,
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 2**32)
