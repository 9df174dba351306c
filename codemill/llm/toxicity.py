"""Detect toxic passages as maximal scoring segments of word log-odds, and use them to score documents.

Averaging over the whole text would dilute a short toxic passage in a long document, while taking the maximum
word score would flag any sufficiently long text. Instead, each passage is compared with the scores expected
by chance in clean text of the same length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codemill.llm.arrays import mix
from codemill.llm.segments import ExtremeValueLaw, maximal_segments
from codemill.llm.tasks import (
    draw,
    share,
    make_batch_udf,
    unique_column_name,
    make_text_udf,
    text_slices,
    sanitize_text,
)
from codemill.llm.words import LOWER_ALPHANUMERIC, Words, shingle_hashes
from codemill.session import checkpoint

# Maximum training sample size, which also bounds the model's vocabulary.
MAX_EXAMPLES = 50_000

THRESHOLD = 0.5
PASSAGE_SIGNIFICANCE = 0.05

# Words are also counted by their prefixes (stems) of these lengths, so the model generalizes to unseen variants.
STEM_LENGTHS = (4, 6)
# Dirichlet prior: the pseudocount for each form, applied at the same rate in both classes.
PRIOR_COUNT = 1.0
# Minimum toxic log-odds and minimum log-likelihood ratio against chance for a form to be scored.
MIN_LOG_ODDS, MIN_EVIDENCE = 2.5, 6.0
# Prevents a single text from making a stem toxic, however many of its words share that stem.
MIN_TOXIC_EXAMPLES = 2

_SIGNATURES, _SHINGLE_WORDS = 8, 5
# Prior on the logistic intercept and slope: text with no scoring segments defaults to clean.
_PRIOR_CURVE, _PRIOR_WEIGHT = (-4.0, 2.0), 0.1
_FORM_COUNTS_SCHEMA = (
    "form string, toxic long, clean long, toxic_examples long, most_in_one_clean long"
)
_PREDICTION_SCHEMA = "score double, passages array<struct<start int, end int, log_odds double, p_value double>>"


@dataclass(frozen=True)
class Lexicon:
    """Word forms (words and stems) with their counts in toxic and clean examples, and the totals over all forms.

    Each distinct word in an example counts once for itself and for each of its stems. Repetitions are ignored.
    """

    forms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_total: int
    clean_total: int

    def log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return the smoothed log-odds for the given form counts, or 0 where either threshold is not met."""
        toxic, clean = np.maximum(toxic, 0), np.maximum(clean, 0)
        prior = _toxic_share(self.toxic_total, self.clean_total)
        scores = np.log(
            (toxic / prior + PRIOR_COUNT) / (clean / (1 - prior) + PRIOR_COUNT)
        )
        total = np.maximum(toxic + clean, 1)
        evidence = sum(
            count * np.log(np.maximum(count, 1) / (total * p))
            for count, p in ((toxic, prior), (clean, 1 - prior))
        )
        return np.where(
            (scores >= MIN_LOG_ODDS) & (evidence >= MIN_EVIDENCE), scores, 0.0
        )

    def gap_score(self) -> float:
        """Return the pooled log-odds of all unscored words."""
        is_scored = self.log_odds(self.toxic, self.clean) > 0
        toxic_gap_rate = 1 - self.toxic[is_scored].sum() / (self.toxic_total + 1)
        return float(
            np.log(
                toxic_gap_rate
                / (1 - self.clean[is_scored].sum() / (self.clean_total + 1))
            )
        )

    def segments(
        self, words: Words, labels: np.ndarray | None = None
    ) -> list[list[tuple[int, int, float]]]:
        """Return each text's maximal segments. Pass ``labels`` for leave-one-out scoring of training examples."""
        encoded = words.spellings.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        form_ids = _reshape_form_ids(
            pc.index_in(_extract_word_forms(encoded.dictionary), self.forms),
            len(self.forms),
        )
        positions = np.flatnonzero((form_ids < len(self.forms)).any(axis=0)[word_ids])
        text_ids = words.owners[positions]
        forms = form_ids[:, word_ids[positions]]
        toxic = np.append(self.toxic, 0)[forms]
        clean = np.append(self.clean, 0)[forms]
        if labels is not None:
            pair_text_ids, pair_word_ids = _distinct_words(
                text_ids, word_ids[positions]
            )
            pairs, counts = np.unique(
                pair_text_ids << 32 | form_ids[:, pair_word_ids], return_counts=True
            )
            own_counts = counts[np.searchsorted(pairs, text_ids << 32 | forms)]
            toxic = toxic - own_counts * labels[text_ids]
            clean = clean - own_counts * (1 - labels[text_ids])

        scores = self.log_odds(toxic, clean).max(axis=0)
        gap_score = self.gap_score()
        positions = positions[scores > 0]
        scores = scores[scores > 0]
        hits = list(zip(positions.tolist(), scores.tolist()))
        text_bounds = pairwise(np.searchsorted(positions, words.bounds))
        return [
            maximal_segments(hits[start:end], gap_score) for start, end in text_bounds
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of passage scores, and a logistic calibration from surprisal to probability."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    curve: tuple[float, float]

    def assess(self, texts: pa.Array) -> list[tuple[float, list[tuple]]]:
        """Return the toxicity score and statistically significant passages for each text."""
        words = _words(texts)
        segments_by_text = self.lexicon.segments(words)
        starts, ends = (
            np.array([seg[i] for text in segments_by_text for seg in text], np.int64)
            for i in (0, 1)
        )
        spans = zip(*words.character_spans(starts, ends))
        predictions = []
        for segments, n_words in zip(segments_by_text, words.counts):
            scores = [score for _, _, score in segments]
            surprisals = self.law.surprise(scores, n_words)
            passages = [
                (*next(spans), score, p_value)
                for score, p_value in zip(scores, np.exp(-surprisals))
            ]
            probability = _sigmoid(
                self.curve[0] + self.curve[1] * np.log1p(surprisals.sum())
            )
            predictions.append(
                (
                    probability,
                    [
                        passage
                        for passage in passages
                        if passage[3] <= PASSAGE_SIGNIFICANCE
                    ],
                )
            )
        return predictions


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, conflicting labels resolve to
    toxic, and duplicate ids resolve to the minimum text. Exact and near duplicates are removed so that their
    rare words are not mistaken for toxic ones. With no toxic examples, the model classifies everything as clean.
    """
    examples = _deduplicate_examples(_sample_examples(documents, labels, max_examples))
    lexicon = _learn_lexicon(examples)
    broadcast_lexicon = share(documents.sparkSession, lexicon)

    def score_leave_one_out(texts: pa.Array, toxic: pa.Array) -> list[tuple]:
        words = _words(texts)
        segments_by_text = broadcast_lexicon.value.segments(words, toxic.to_numpy())
        return [
            (n_words, [score for _, _, score in text])
            for n_words, text in zip(words.counts, segments_by_text)
        ]

    result_col = make_batch_udf(
        score_leave_one_out, "n_words long, scores array<double>"
    )("text", "toxic")
    results = sorted(
        examples.select("toxic", result_col.alias("finding"))
        .select("toxic", "finding.*")
        .collect()
    )
    broadcast_lexicon.destroy()
    clean = [row for row in results if not row.toxic]
    null_dist = ExtremeValueLaw.fit(
        [score for row in clean for score in row.scores],
        sum(row.n_words for row in clean),
    )
    surprisals = np.array(
        [null_dist.surprise(row.scores, row.n_words).sum() for row in results]
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        _fit_logistic_regression(
            np.log1p(surprisals), np.array([row.toxic for row in results])
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full ``text`` of each document without a shuffle.

    Returns ``doc_id``, ``score`` (the probability of being toxic) and ``passages`` (all those significant
    at the 5% level against clean text). Each passage has ``start`` and ``end`` as zero-based code point
    offsets, ``log_odds`` and ``p_value``.

    Null and empty texts get no passages and the lowest score. Duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    return _with_prediction(
        documents.select("doc_id", "text"), "verdict", model
    ).select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that ``score_toxicity`` scores below the threshold, preserving all columns regardless of name."""
    temp_col = unique_column_name(documents, "_verdict")
    return (
        _with_prediction(documents, temp_col, model)
        .filter(F.col(temp_col).score < threshold)
        .drop(temp_col)
    )


def _with_prediction(
    documents: DataFrame, name: str, model: ToxicityModel
) -> DataFrame:
    broadcast_model = share(documents.sparkSession, model)
    return documents.withColumn(
        name,
        make_batch_udf(
            lambda texts: broadcast_model.value.assess(texts), _PREDICTION_SCHEMA
        )(sanitize_text()),
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents. The sampled labels are small enough to broadcast, so only their texts are shuffled."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    candidates = valid_labels.filter(
        draw("doc_id") * valid_labels.count() <= max_examples
    )
    doc_labels = candidates.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sampled_labels = checkpoint(
        doc_labels.orderBy(draw("doc_id"), "doc_id").limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(F.min(sanitize_text()).alias("text"))


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop examples that share at least half of their MinHash values with same-label examples of lower ``doc_id``."""

    def compute_minhashes(text: str) -> list[int]:
        hashes = shingle_hashes(text, _SHINGLE_WORDS)
        return [
            int(mix(hashes, seed).min(initial=2**64 - 1)) >> 1
            for seed in range(_SIGNATURES)
        ]

    hashed = checkpoint(
        sample.withColumn(
            "signatures", make_text_udf(compute_minhashes, "array<long>")("text")
        )
    )
    is_first = F.col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("toxic", "signature")
    )
    retained_ids = (
        hashed.select("doc_id", "toxic", F.explode("signatures").alias("signature"))
        .withColumn("is_first", is_first)
        .groupBy("doc_id")
        .agg(F.count_if("is_first").alias("own"))
        .filter(F.col("own") > _SIGNATURES // 2)
    )
    return hashed.join(
        F.broadcast(checkpoint(retained_ids)), "doc_id", "left_semi"
    ).select("text", "toxic")


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    """Count all forms and collect those that could be scored, including when any one clean example is left out."""
    sums = [
        F.coalesce(F.sum(label), F.lit(0)).alias(label) for label in ("toxic", "clean")
    ]
    doc_stats = F.sum("toxic_examples").alias("toxic_examples"), F.max(
        "most_in_one_clean"
    ).alias("most_in_one_clean")
    counts = checkpoint(
        examples.mapInArrow(_count_forms, _FORM_COUNTS_SCHEMA)
        .groupBy("form")
        .agg(*sums, *doc_stats)
    )
    toxic_total, clean_total = counts.agg(*sums).first()
    prior = _toxic_share(toxic_total, clean_total)
    toxic = F.col("toxic")
    clean = F.col("clean") - F.col("most_in_one_clean")
    log_odds = F.log(
        (toxic / prior + PRIOR_COUNT) / (clean / (1 - prior) + PRIOR_COUNT)
    )
    frequent = counts.filter(F.col("toxic_examples") >= MIN_TOXIC_EXAMPLES)
    candidates = frequent.filter(
        (log_odds >= MIN_LOG_ODDS) & (toxic * -float(np.log(prior)) >= MIN_EVIDENCE)
    )
    vocab = candidates.orderBy(F.desc("toxic"), "form").toArrow()
    vocab = vocab.filter(
        _non_redundant_form_mask(vocab["form"].to_pylist(), vocab["toxic"].to_pylist())
    )
    forms = vocab["form"].cast(pa.large_string()).combine_chunks()
    return Lexicon(
        forms,
        vocab["toxic"].to_numpy(),
        vocab["clean"].to_numpy(),
        toxic_total,
        clean_total,
    )


def _non_redundant_form_mask(forms: list[str], toxic_counts: list[int]) -> np.ndarray:
    """Mask out stems that get at least 90% of their toxic count from one longer form, e.g. "lose" from "loser"."""
    counts = dict(zip(forms, toxic_counts))
    redundant_stems = {
        form[:length]
        for form, count in counts.items()
        for length in STEM_LENGTHS
        if len(form) > length and count >= 0.9 * counts.get(form[:length], 0)
    }
    return np.array([form not in redundant_stems for form in forms], bool)


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of examples, yield form counts by label along with their document-level statistics."""
    for batch in batches:
        for rows in text_slices(batch["text"]):
            words = _words(batch["text"][rows])
            encoded = words.spellings.dictionary_encode()
            forms = _extract_word_forms(encoded.dictionary).dictionary_encode()
            form_ids = _reshape_form_ids(forms.indices, len(forms.dictionary))
            pair_text_ids, pair_word_ids = _distinct_words(
                words.owners, encoded.indices.to_numpy()
            )
            pairs, counts = np.unique(
                pair_text_ids << 32 | form_ids[:, pair_word_ids], return_counts=True
            )
            text_ids, observed_form_ids = np.divmod(pairs, 2**32)
            labels = batch["toxic"][rows].to_numpy().astype(np.int64)[text_ids]

            toxic, clean, toxic_examples, max_per_clean_example = np.zeros(
                (4, len(forms.dictionary) + 1), np.int64
            )
            np.add.at(toxic, observed_form_ids, counts * labels)
            np.add.at(clean, observed_form_ids, counts * (1 - labels))
            np.add.at(toxic_examples, observed_form_ids, labels)
            np.maximum.at(
                max_per_clean_example, observed_form_ids, counts * (1 - labels)
            )
            yield pa.record_batch(
                {
                    "form": forms.dictionary.cast(pa.string()),
                    "toxic": toxic[:-1],
                    "clean": clean[:-1],
                    "toxic_examples": toxic_examples[:-1],
                    "most_in_one_clean": max_per_clean_example[:-1],
                }
            )


def _fit_logistic_regression(
    surprisals: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with a weak prior, using Newton's method with a capped step size."""
    features = np.column_stack([np.ones(len(labels)), surprisals])
    coefficients = np.array(_PRIOR_CURVE)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + _PRIOR_WEIGHT * (
            coefficients - _PRIOR_CURVE
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _words(texts: pa.Array) -> Words:
    return Words(texts, LOWER_ALPHANUMERIC, lower=True)


def _extract_word_forms(words: pa.Array) -> pa.Array:
    """Return the lowercased words followed by their stems of each length, with null where a stem is the whole word."""
    lowered = pc.utf8_lower(words)
    stems = (pc.utf8_slice_codeunits(lowered, 0, length) for length in STEM_LENGTHS)
    return pa.concat_arrays(
        [lowered, *(pc.if_else(pc.equal(stem, lowered), None, stem) for stem in stems)]
    )


def _reshape_form_ids(form_ids: pa.Array, missing_id: int) -> np.ndarray:
    """Reshape the ids of ``_extract_word_forms`` output to one column per word, filling nulls with ``missing_id``."""
    return form_ids.fill_null(missing_id).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)


def _distinct_words(
    text_ids: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids << 32 | word_ids)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)


def _toxic_share(toxic_total: int, clean_total: int) -> float:
    return (toxic_total + 1) / (toxic_total + clean_total + 2)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
