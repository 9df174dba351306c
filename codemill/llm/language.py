"""Identify languages from averaged, hashed subword embeddings and a linear softmax (Joulin et al., 2017).

Executors train model replicas on shards of a bounded sample using stochastic gradient descent, and the
replicas are averaged after each epoch. A holdout set calibrates the scores and the rejection thresholds.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codemill.llm.tasks import draw, map_rows, share, make_text_udf, sanitize_text
from codemill.llm.words import iter_text_chunks
from codemill.session import checkpoint

UNDETERMINED = "und"

# Maximum training sample size, split equally across languages.
MAX_EXAMPLES = 12_000
# Fraction of texts in a known language that may be rejected.
REJECTION_RATE = 0.01

BUCKET_BITS = 16
DIMENSIONS = 16
LONGEST_SUBWORD = 4

_SHARDS, _PASSES, _HELD_BACK_ONE_IN = 4, 3, 8
_STEPS_PER_EXAMPLE = 2
_LEAST_STEPS = 3000
_LEARNING_RATE = 0.5
# Scales down the learning rate of the softmax weights, which are updated on every step, unlike each embedding.
_SOFTMAX_RATE = 0.02
# Each step randomly samples this many subwords from its example, so the model also learns short texts.
_SUBWORDS_PER_STEP = (8, 16, 32, 64, 128)
# Subwords stored per example. They are a proportional sample of the full text and cap each example at 2 KB.
_SUBWORDS_PER_EXAMPLE = 1024

_BUCKET_TYPE = np.min_scalar_type(2**BUCKET_BITS - 1)
_BLANK = ord(" ")
_ONLY_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _BLANK for byte in range(256)
)
# The 32-bit Fibonacci hashing multiplier.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with per-bucket embeddings, per-language softmax weights and calibration parameters."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    least_margins: np.ndarray
    temperature: float = 1.0

    def logits(self, bucket_chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Compute logits from a text's mean embedding, given its subword buckets in one or more chunks."""
        total, count = np.zeros(DIMENSIONS), 0
        for buckets in bucket_chunks:
            unique_buckets, counts = np.unique(buckets, return_counts=True)
            total += counts.astype(np.float32) @ self.embeddings.take(
                unique_buckets, axis=0
            )
            count += len(buckets)
        return total / count @ self.weights

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether the prediction is rejected."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        logits = self.logits(map(subwords, iter_text_chunks(text)))
        best_index = logits.argmax()
        score = _softmax(logits / self.temperature).max()
        return (
            self.languages[best_index],
            float(score),
            bool(_margin(logits) < self.least_margins[best_index]),
        )


def train_language_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageModel:
    """Train on the full ``text`` and ``lang`` label of at most ``max_examples`` rows, sampled by text hash.

    Each language gets an equal quota. Rows with a null language or no letters are skipped, and texts are
    deduplicated. The model does not depend on row order. If there are no usable rows, the model has no
    languages.
    """
    labeled_df = examples.select("lang", "text").filter("lang IS NOT NULL")
    sample_df = checkpoint(_sample_examples(labeled_df, max_examples))
    languages = tuple(
        sorted(lang for (lang,) in sample_df.select("lang").distinct().collect())
    )
    weights = np.random.default_rng(0).normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))
    )
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    model = LanguageModel(
        languages, embeddings, weights.astype(np.float32), np.zeros(len(languages))
    )
    if not languages:
        return model
    is_holdout = F.col("place") % _HELD_BACK_ONE_IN == 0
    for epoch in range(_PASSES):
        model = _train_epoch(model, sample_df.filter(~is_holdout), epoch)
    return _calibrate(model, sample_df.filter(is_holdout), rejection_rate)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full ``text``, without a shuffle.

    Returns ``doc_id``; ``lang_pred``, the most likely known language, and its probability ``score``;
    ``rejected``, true if the margin is below that of nearly all holdout texts in that language, as with
    mixed or unknown languages; and ``language``, which is ``und`` if rejected and the prediction otherwise.

    The result is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    Ties are broken alphabetically. Duplicate rows each produce a row. Other columns are ignored, and empty
    input produces no rows.
    """
    broadcast_model = share(documents.sparkSession, model)
    predict_udf = make_text_udf(
        lambda text: broadcast_model.value.predict(text),
        "lang_pred string, score double, rejected boolean",
    )
    predictions_df = documents.select(
        "doc_id", predict_udf(sanitize_text()).alias("prediction")
    ).select("doc_id", "prediction.*")
    return predictions_df.withColumn(
        "language",
        F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("lang_pred")),
    )


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subwords(text: str) -> np.ndarray:
    """Return the hash bucket of every character n-gram within a word. Spaces mark word boundaries."""
    words = text.lower().encode().translate(_ONLY_LETTERS).decode().split()
    code_points = np.frombuffer(
        " ".join(["", *words, ""]).encode("utf-32-le"), np.uint32
    )
    in_word = code_points != _BLANK
    hashes = code_points * _MULTIPLIER
    valid_mask = np.ones(len(code_points) - 1, bool)
    ngram_hashes = [hashes[in_word]]
    for offset in range(1, LONGEST_SUBWORD):
        hashes = (hashes[:-1] + code_points[offset:]) * _MULTIPLIER
        ngram_hashes.append(hashes[valid_mask])
        valid_mask = valid_mask[:-1] & in_word[offset:-1]
    return np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)


def _extract_features(text: str) -> bytes:
    buckets = np.sort(subwords(text))
    sample_indices = (
        (2 * np.arange(_SUBWORDS_PER_EXAMPLE) + 1)
        * len(buckets)
        // (2 * _SUBWORDS_PER_EXAMPLE)
    )
    return buckets[sample_indices].astype(_BUCKET_TYPE).tobytes()


def _sample_examples(labeled_df: DataFrame, max_examples: int) -> DataFrame:
    """Return a stratified sample with ``lang``, ``place`` (one-based row number per language) and ``buckets``."""
    language_counts_df = checkpoint(labeled_df.groupBy("lang").count())
    quota = max_examples // max(1, language_counts_df.count())
    if not quota:
        raise ValueError(
            f"There are more languages than the {max_examples} examples allowed"
        )
    # Downsample each language to roughly its quota on the map side, so only the sample is shuffled.
    sample_df = (
        labeled_df.join(F.broadcast(language_counts_df), "lang")
        .withColumn("draw", draw("text"))
        .filter(
            (F.col("draw") * F.col("count") <= quota) & F.col("text").rlike(r"\p{L}")
        )
        .select(
            "lang",
            "draw",
            make_text_udf(_extract_features, "binary")(sanitize_text()).alias(
                "buckets"
            ),
        )
    )
    deduplicated_df = sample_df.groupBy("lang", "draw").agg(
        F.min("buckets").alias("buckets")
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return deduplicated_df.select("lang", row_number.alias("place"), "buckets").filter(
        F.col("place") <= quota
    )


def _train_epoch(
    model: LanguageModel, train_df: DataFrame, epoch: int
) -> LanguageModel:
    """Train one model replica per shard for one epoch, then average the replicas."""
    broadcast_model = share(train_df.sparkSession, model)

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("lang", "ascending"), ("place", "ascending")])
        embeddings, weights = _run_sgd(broadcast_model.value, sorted_shard, epoch)
        return pa.table(
            {"embeddings": [embeddings.tobytes()], "weights": [weights.tobytes()]}
        )

    sharded_df = train_df.withColumn(
        "shard", F.pmod(F.hash("place"), F.lit(_SHARDS))
    ).repartitionById(_SHARDS, "shard")
    replicas = sorted(
        sharded_df.groupBy("shard")
        .applyInArrow(train_shard, "embeddings binary, weights binary")
        .collect()
    )
    broadcast_model.destroy()
    embeddings, weights = (
        np.mean([np.frombuffer(buffer, np.float32) for buffer in buffers], axis=0)
        for buffers in zip(*replicas)
    )
    return replace(
        model,
        embeddings=embeddings.reshape(-1, DIMENSIONS),
        weights=weights.reshape(DIMENSIONS, -1),
    )


def _run_sgd(
    model: LanguageModel, shard: pa.Table, epoch: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy loss with SGD, decaying the learning rate linearly to zero across all epochs."""
    embeddings = model.embeddings.copy()
    weights = model.weights.copy()
    labels = [model.languages.index(lang) for lang in shard["lang"].to_pylist()]
    examples = [
        np.frombuffer(buckets, _BUCKET_TYPE) for buckets in shard["buckets"].to_pylist()
    ]
    rng = np.random.default_rng([epoch, shard["shard"][0].as_py()])
    n_steps = max(_LEAST_STEPS, _STEPS_PER_EXAMPLE * len(examples))
    learning_rates = _LEARNING_RATE * (
        1 - (epoch + np.arange(n_steps) / n_steps) / _PASSES
    )
    example_indices = rng.permutation(n_steps) % len(examples)
    for index, n_subwords, learning_rate in zip(
        example_indices,
        rng.choice(_SUBWORDS_PER_STEP, n_steps),
        learning_rates.tolist(),
    ):
        sampled_buckets = examples[index][
            rng.integers(_SUBWORDS_PER_EXAMPLE, size=n_subwords)
        ]
        mean_embedding = embeddings[sampled_buckets].mean(axis=0)
        error = _softmax(mean_embedding @ weights)
        error[labels[index]] -= 1
        embeddings[sampled_buckets] -= learning_rate * (weights @ error)
        weights -= learning_rate * _SOFTMAX_RATE * np.outer(mean_embedding, error)
    return embeddings, weights


def _calibrate(
    model: LanguageModel, holdout_df: DataFrame, rejection_rate: float
) -> LanguageModel:
    """Fit the temperature, and set each language's threshold to the ``rejection_rate`` quantile of its margins."""
    broadcast_model = share(holdout_df.sparkSession, model)

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lang, buckets in rows:
            yield broadcast_model.value.languages.index(
                lang
            ), broadcast_model.value.logits([np.frombuffer(buckets, _BUCKET_TYPE)])

    scored_rows = sorted(
        map_rows(
            holdout_df.select("lang", "buckets"),
            score_rows,
            "label int, logits array<double>",
        ).collect()
    )
    broadcast_model.destroy()
    if not scored_rows:
        return model
    labels, logits = map(np.array, zip(*scored_rows))
    # Smooth the labels as if one extra text were misclassified, so perfect accuracy does not cause overconfidence.
    smoothing = 1 / (len(labels) + 1)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def compute_loss(temperature: float) -> float:
        return -np.sum(
            targets * np.log(_softmax(logits / temperature) + np.finfo(float).tiny)
        )

    # The extra zero keeps the threshold low for languages with few texts.
    thresholds = [
        np.quantile([0, *_margin(logits[labels == label])], rejection_rate)
        for label in range(logits.shape[1])
    ]
    return replace(
        model,
        least_margins=np.array(thresholds),
        temperature=float(min(np.geomspace(0.1, 10, 81), key=compute_loss)),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _margin(logits: np.ndarray) -> np.ndarray:
    """Return the difference between the top two logits, or 0 if there is only one language."""
    top_two = np.sort(logits, axis=-1)[..., -2:]
    return top_two[..., -1] - top_two[..., 0]
