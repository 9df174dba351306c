"""Naive Bayes over word sets. The model is a DataFrame, so vocabulary size and class count are unbounded.

Each word is smoothed with pseudocounts split among the classes by their priors, which down-weights rare
words. A word also contributes equally to all classes it never occurred in, so a text only needs to be
joined to the classes with which it shares a word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codemill.operators.joins import lookup
from codemill.operators.reshape import count_duplicates
from codemill.session import checkpoint

SMOOTHING_COUNT = 10

# Appended to every text, so its count is the number of examples and the majority class is always a candidate.
_BIAS_TOKEN = ""

# Decimal sums are order-independent, so predictions do not depend on the partitioning.
_DECIMAL_TYPE = "decimal(8, 6)"


def learn_word_weights(examples: DataFrame) -> DataFrame:
    """Train on ``label`` and ``words``, returning a ``weight`` and class ``prior`` per observed word-label pair."""
    word_counts = checkpoint(
        count_duplicates(examples.select("label", _explode_words()), "uses")
    )
    is_word = F.col("word") != _BIAS_TOKEN
    class_counts = word_counts.filter(~is_word)
    total, majority_label = class_counts.selectExpr(
        "sum(uses)", "max(struct(uses, label)).label"
    ).first()
    priors = class_counts.select("label", (F.col("uses") / F.lit(total)).alias("prior"))
    weight = F.when(
        is_word, F.expr(f"log1p(uses / prior / {SMOOTHING_COUNT})")
    ).otherwise(0)
    return (
        lookup(word_counts, priors, ["label"])
        .filter(is_word | (F.col("label") == majority_label))
        .select("word", "label", "prior", weight.cast(_DECIMAL_TYPE).alias("weight"))
    )


def predict_labels(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace each row's ``words`` with the most likely ``label`` and its ``probability``.

    The other columns must uniquely identify the row. Both outputs are null if the training set was empty.
    """
    keys = [column for column in texts.columns if column != "words"]
    scores = (
        lookup(texts.select(*keys, _explode_words()), weights, ["word"])
        .groupBy(*keys, "label", "prior")
        .agg((F.log("prior") + F.sum("weight")).alias("score"))
    )
    candidates = F.expr(
        "sort_array(collect_list(struct(score, label, prior)) FILTER (WHERE label IS NOT NULL), false)"
    )
    # Unmatched classes keep their priors, which sum to 1 minus the priors of the matched classes.
    normalizer = """aggregate(
        met, exp(-best.score), (total, class) -> total + exp(class.score - best.score) - class.prior * exp(-best.score)
    )"""
    return (
        scores.groupBy(*keys)
        .agg(candidates.alias("met"))
        .withColumn("best", F.get("met", 0))
        .select(
            *keys, "best.label", F.round(1 / F.expr(normalizer), 6).alias("probability")
        )
    )


def _explode_words() -> Column:
    return F.explode(F.array_append("words", _BIAS_TOKEN)).alias("word")
