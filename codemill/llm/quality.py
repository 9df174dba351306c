"""Quality rules whose cutoffs follow the language and source of each document.

What is normal differs: German words are long, and code is full of symbols. Each group's signals go into
quantile sketches, its quartiles give fences around what is usual there, and documents are joined to these.
Unlike cutting at a percentile, fences take nothing from a group that has no outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codemill.llm import quantiles
from codemill.llm.arrays import (
    interval_mask,
    mix,
    find_duplicate_indices,
    window_hashes,
    gather_windows,
)
from codemill.llm.tasks import make_batch_udf, unique_column_name, sanitize_text
from codemill.llm.words import NOT_BLANK, Words, byte_class
from codemill.operators.joins import lookup
from codemill.session import checkpoint

GROUP_COLUMNS = ("lang", "source")
IQR_MULTIPLIER = 3.0
MIN_DOCUMENTS = 30

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. ``least_spread`` stands in for the range between the quartiles where that is less."""

    name: str
    part: str
    whole: str
    least_spread: float
    may_be_low: bool = True


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", least_spread=0.75, may_be_low=False),
    Signal("symbols", "n_symbols", "word_chars", least_spread=0.01),
    Signal("capitals", "n_capitals", "word_chars", least_spread=0.08),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    Signal("repeated_words", "n_repeat_words", "n_words", least_spread=0.06),
)

_CHARACTER_IN_WORD = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_CAPITAL = byte_class(rb"[A-Z]")


def assess_quality(
    documents: DataFrame,
    group: Sequence[str] = GROUP_COLUMNS,
    spreads: float = IQR_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Assess every document by the thresholds of its group, reading the texts once.

    Words are separated by ASCII white space. Returns ``doc_id``, the group and:

    - ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of ``#*$%&|<>``;
      ``n_capitals``, those of A-Z
    - ``n_lines`` that have a word, and ``n_dup_lines``, those of them that equal an earlier line
    - ``n_repeat_words``, the words in five-word windows that the text has twice or more
    - ``base_failed``: fewer than ten words, or over a fifth of them repeated, which no group makes normal
    - ``outliers``, the signals beyond their thresholds, and ``kept``, if there are none and the base holds

    Null and empty texts have no words and fail. Null is a language or source like any other. A value on a
    threshold passes. Repeated rows each count and get a row. Other columns are ignored, and no documents
    give no rows.
    """
    counted = checkpoint(documents.select("doc_id", *group, _counts().alias("counts")))
    limits = compute_thresholds(
        _build_signal_sketches(counted, group), group, spreads, min_documents
    )
    counts = F.col("counts")
    return lookup(counted, limits, group, nulls_match=True).select(
        "doc_id",
        *group,
        "counts.*",
        _fails_base_checks(counts).alias("base_failed"),
        _outlier_signals(counts, F.col("limits")).alias("outliers"),
        _passes_quality_checks(counts, F.col("limits")).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame, limits: DataFrame | None = None
) -> DataFrame:
    """The documents that ``assess_quality`` keeps, with all their columns whatever their names.

    ``limits`` may give the ``thresholds`` of another corpus. A group that they lack has only the base rules.
    """
    if limits is None:
        limits = compute_thresholds(sketch_signals(documents))
    group = [column for column in limits.columns if column != "limits"]
    facts = unique_column_name(documents, "_thresholds")
    same_group = [F.col(column).eqNullSafe(F.col(facts)[column]) for column in group]
    joined = documents.join(
        limits.select(F.struct("*").alias(facts)), same_group, "left"
    )
    counts = unique_column_name(documents, "_counts")
    counted = joined.withColumn(counts, _counts())
    return counted.filter(
        _passes_quality_checks(F.col(counts), F.col(facts)["limits"])
    ).drop(facts, counts)


def sketch_signals(
    documents: DataFrame, group: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """A quantile sketch per group and ``signal``. Those of several batches can be stacked for ``thresholds``."""
    return _build_signal_sketches(
        documents.select(*group, _counts().alias("counts")), group
    )


def compute_thresholds(
    sketches: DataFrame,
    group: Sequence[str] = GROUP_COLUMNS,
    spreads: float = IQR_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """A row per group with ``limits``: each signal's ``low`` and ``high``, ``spreads`` ranges beyond its quartiles.

    A group of fewer than ``min_documents`` uses the merged sketches of the next wider one: its language,
    and failing that the whole corpus. The result is stored, so that a join knows its size.
    """
    sketches = checkpoint(sketches)
    # At depth d, sketches are merged by the first d columns of the group.
    scopes = F.array(*(_scope(group, depth) for depth in range(len(group) + 1)))
    merged = quantiles.merge_sketches(
        sketches.withColumn("scope", F.explode(scopes)), ["scope", "signal"]
    )
    quartiles = quantiles.estimate_quantiles(
        merged, ["scope", "signal"], {"first": 0.25, "third": 0.75}
    )
    fences = (
        quartiles.groupBy("scope")
        .agg(
            F.max("count").alias("documents"),
            F.struct(*(_signal_bounds(each, spreads) for each in SIGNALS)).alias(
                "limits"
            ),
        )
        .filter((F.col("documents") >= min_documents) | (F.col("scope.depth") == 0))
    )
    groups = sketches.select(*group).distinct()
    choices = lookup(
        groups.withColumn("scope", F.explode(scopes)), fences, ["scope"], "inner"
    )
    return checkpoint(
        choices.groupBy(*group).agg(F.max_by("limits", "scope.depth").alias("limits"))
    )


def count_signals(texts: pa.Array) -> list[tuple]:
    """The ``COUNTS`` of each text."""
    words = Words(texts, NOT_BLANK)
    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    columns = (
        words.counts,
        words.count_bytes(_CHARACTER_IN_WORD),
        words.count_bytes(_SYMBOL),
        [len(worded) - len(set(worded)) for worded in lines],
        words.count_words(_repeated_window_mask(words)),
        map(len, lines),
        words.count_bytes(_CAPITAL),
    )
    return list(zip(*columns))


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Hashes find the few windows that may repeat within their text, and their words decide."""
    word_ids = (
        words.owners << 32 | words.spellings.dictionary_encode().indices.to_numpy()
    )
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    starts = starts[
        find_duplicate_indices(
            window_hashes(mix(word_ids), REPEAT_WINDOW_WORDS)[starts]
        )
    ]
    suspects = (
        gather_windows(word_ids, starts, REPEAT_WINDOW_WORDS)
        .view(f"V{8 * REPEAT_WINDOW_WORDS}")
        .ravel()
    )
    _, kinds, occurrences = np.unique(suspects, return_inverse=True, return_counts=True)
    starts = starts[occurrences[kinds] > 1]
    return interval_mask(len(words), starts, starts + REPEAT_WINDOW_WORDS)


def _counts() -> Column:
    return make_batch_udf(
        count_signals, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )(sanitize_text())


def _value(counts: Column, signal: Signal) -> Column:
    return F.try_divide(counts[signal.part], counts[signal.whole])


def _build_signal_sketches(counted: DataFrame, group: Sequence[str]) -> DataFrame:
    values = counted.select(
        *group,
        *(_value(F.col("counts"), signal).alias(signal.name) for signal in SIGNALS),
    )
    return quantiles.build_sketches(
        values.unpivot(list(group), None, "signal", "value"),
        [*group, "signal"],
        "value",
    )


def _scope(group: Sequence[str], depth: int) -> Column:
    columns = (
        F.when(F.lit(place < depth), F.col(column)).alias(column)
        for place, column in enumerate(group)
    )
    return F.struct(F.lit(depth).alias("depth"), *columns)


def _signal_bounds(signal: Signal, spreads: float) -> Column:
    reach = spreads * F.greatest(
        F.col("third") - F.col("first"), F.lit(signal.least_spread)
    )
    low = F.lit(0.0) if signal.may_be_low else F.col("first") - reach
    fence = F.struct(low.alias("low"), (F.col("third") + reach).alias("high"))
    return F.max(F.when(F.col("signal") == signal.name, fence)).alias(signal.name)


def _fails_base_checks(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    )


def _outlier_signals(counts: Column, limits: Column) -> Column:
    def name_if_beyond(signal: Signal) -> Column:
        return F.when(
            ~_value(counts, signal).between(
                limits[signal.name].low, limits[signal.name].high
            ),
            signal.name,
        )

    return F.array_compact(F.array(*map(name_if_beyond, SIGNALS)))


def _passes_quality_checks(counts: Column, limits: Column) -> Column:
    # One condition, not a conjunction: a filter would move half of that below the join and count twice.
    return (
        _fails_base_checks(counts).cast("int")
        + F.array_size(_outlier_signals(counts, limits))
        == 0
    )
