"""Count the tokens that a unigram tokenizer would produce, without materializing them.

A word's best (Viterbi) segmentation is computed from those of its prefixes. The distinct pre-tokens in a slice of
texts are inserted into a trie with a forward score per node, so words with a common prefix share computation,
and every occurrence of a word reuses the count stored at its terminal node.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codemill.llm.encoding import resolve_vocabulary_path
from codemill.llm.tasks import share, make_batch_udf, sanitize_text
from codemill.llm.words import NOT_BLANK, Words

PIECE_MODEL = "piece_bpe_32k.model"
WORD_START = "▁"
# Log-probability penalty for an out-of-vocabulary character relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_ROOT, _CODE_POINT_BITS = 0, 21
# The smallest code points that take one, two, three and four bytes in UTF-8.
_UTF8_LIMITS = (0, 0x80, 0x800, 0x10000)


def read_pieces(model: str = PIECE_MODEL) -> dict[str, float]:
    """Return the log probability of each normal piece in a SentencePiece model.

    BPE models store ranks instead of probabilities, so their probabilities are derived from Zipf's law.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=resolve_vocabulary_path(model))
    scores = {
        sp.id_to_piece(piece_id): sp.get_score(piece_id)
        for piece_id in range(len(sp))
        if not any(
            predicate(piece_id)
            for predicate in (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        )
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }


def count_tokens(
    documents: DataFrame,
    pieces: Mapping[str, float] | None = None,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` plus ``n_pretokens`` and ``n_tokens`` for each full ``text``, without a shuffle.

    Pre-tokens are split on ASCII whitespace and prefixed with the word-start marker. Each is segmented into the
    most likely sequence of ``pieces``, which defaults to ``read_pieces()``. Out-of-vocabulary characters fall back
    to one token per UTF-8 byte. Ties go to the segmentation with fewer tokens.

    Null, empty and blank texts have counts of 0. Duplicate rows are preserved. Other columns are ignored, and
    empty input produces empty output.
    """
    vocab_bc = share(
        documents.sparkSession,
        PieceSuffixTrie(read_pieces() if pieces is None else pieces),
    )

    def count_batch(texts: pa.Array) -> list[tuple[int, int]]:
        words = Words(texts, NOT_BLANK)
        encoded = words.spellings.dictionary_encode()
        n_tokens = (
            Trie(encoded.dictionary).token_counts(vocab_bc.value)[
                encoded.indices.to_numpy()
            ]
            if len(words)
            else []
        )
        return list(
            zip(
                words.counts,
                np.bincount(words.owners, n_tokens, len(texts)).astype(np.int64),
            )
        )

    counts = make_batch_udf(count_batch, "n_pretokens long, n_tokens long")(
        sanitize_text()
    )
    return documents.select(
        *keep_cols,
        counts.n_pretokens.alias("n_pretokens"),
        counts.n_tokens.alias("n_tokens")
    )


def total_tokens(
    documents: DataFrame,
    group_by: Sequence[str],
    pieces: Mapping[str, float] | None = None,
) -> DataFrame:
    """Aggregate ``n_documents``, ``n_pretokens`` and ``n_tokens`` per group, for planning a training mix."""
    sums = (F.sum(name).alias(name) for name in ("n_pretokens", "n_tokens"))
    return (
        count_tokens(documents, pieces, group_by)
        .groupBy(*group_by)
        .agg(F.count("*").alias("n_documents"), *sums)
    )


class PieceSuffixTrie:
    """A vocabulary trie matched right to left: states are piece suffixes, and each transition prepends a character."""

    def __init__(self, scores: Mapping[str, float]):
        suffixes = dict.fromkeys(
            ["", *(piece[start:] for piece in scores for start in range(len(piece)))]
        )
        states = {suffix: state for state, suffix in enumerate(suffixes)}
        transitions = (
            states[suffix[1:]] << _CODE_POINT_BITS | ord(suffix[0])
            for suffix in states
            if suffix
        )
        self._steps = np.array([-1, *transitions])
        self._scores = np.array([scores.get(suffix, -math.inf) for suffix in states])
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    @cached_property
    def _states(self) -> pd.Index:
        return pd.Index(self._steps)

    def ending_at(
        self, code_points: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find all pieces that end at a position in ``ends`` and fit within its ``max_lengths`` entry.

        Returns arrays of indices into ``ends``, piece lengths and weights. Each weight is a complex number holding
        the score and the negated token count. Weights add component-wise and compare lexicographically, so a
        single maximum also breaks ties.
        """
        active = np.arange(len(ends))
        states = np.zeros(len(ends), np.int64)
        length = 0
        matches = []
        while len(active):
            states = self._states.get_indexer(
                states << _CODE_POINT_BITS | code_points[ends[active] - length]
            )
            active = active[states >= 0]
            states = states[states >= 0]
            length = length + 1
            is_piece = self._scores[states] > -math.inf
            matches.append(
                (
                    active[is_piece],
                    np.full(is_piece.sum(), length),
                    self._scores[states[is_piece]] - 1j,
                )
            )
            active, states = (
                active[max_lengths[active] > length],
                states[max_lengths[active] > length],
            )
        unknown = np.delete(np.arange(len(ends)), matches[0][0])
        utf8_lengths = np.searchsorted(
            _UTF8_LIMITS, code_points[ends[unknown]], "right"
        )
        matches.append(
            (
                unknown,
                np.ones(len(unknown), np.int64),
                self._unknown - 1j * utf8_lengths,
            )
        )
        return tuple(map(np.concatenate, zip(*matches)))


class Trie:
    """A prefix trie of one or more distinct words, each preceded by the word-start marker.

    Words are inserted in sorted order, so each adds nodes only after its common prefix with the previous word.
    Nodes are numbered in level order, and each level is scored in one vectorized pass.
    """

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        joined = WORD_START + WORD_START.join(
            words.take(order).to_numpy(zero_copy_only=False)
        )
        self._characters = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        lengths = pc.utf8_length(words).to_numpy()[order] + 1
        starts = np.cumsum(lengths) - lengths
        positions = np.arange(len(joined))
        depths = positions - np.repeat(starts, lengths)

        prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
        is_mismatch = (depths >= prev_lengths) | (
            self._characters != self._characters[positions - prev_lengths]
        )
        common_prefix_lengths = np.minimum.reduceat(
            np.where(is_mismatch, depths, len(joined)), starts
        )
        level_order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        is_new = (depths >= np.repeat(common_prefix_lengths, lengths))[level_order]
        self._node_at = np.empty_like(positions)
        self._node_at[level_order] = np.cumsum(is_new)
        # For each non-root node: the position of the character that created it, and its depth.
        self._places = level_order[is_new]
        self._depths = depths[self._places] + 1
        self._terminals = self._node_at[starts + lengths - 1][np.argsort(order)]

    def __len__(self) -> int:
        return len(self._places) + 1

    def token_counts(self, pieces: PieceSuffixTrie) -> np.ndarray:
        """Return the number of tokens in each word's best segmentation."""
        targets, lengths, weights = pieces.ending_at(
            self._characters, self._places, self._depths
        )
        target_order = np.argsort(targets, kind="stable")
        targets = targets[target_order]
        lengths = lengths[target_order]
        weights = weights[target_order]
        sources = np.where(
            lengths < self._depths[targets],
            self._node_at[self._places[targets] - lengths],
            _ROOT,
        )
        edge_offsets = np.append(0, np.cumsum(np.bincount(targets)))

        forward_scores = np.zeros(len(self), complex)
        for start, end in pairwise(np.cumsum(np.bincount(self._depths)).tolist()):
            edges = slice(edge_offsets[start], edge_offsets[end])
            candidates = forward_scores[sources[edges]] + weights[edges]
            forward_scores[start + 1 : end + 1] = np.maximum.reduceat(
                candidates, edge_offsets[start:end] - edges.start
            )
        return -forward_scores[self._terminals].imag.astype(np.int64)
