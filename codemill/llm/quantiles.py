"""Mergeable quantile sketches stored as rows of counts in logarithmic buckets (DDSketch).

Sketches merge by summing counts, so they do not depend on partitioning, and sketches from earlier batches
can be stored and merged with new ones. Values from 1e-9 to 1e9 need about 2,000 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of values per key and ``bucket``. Nulls are skipped; values <= 0 go in the null bucket."""
    bucket = F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).cast("int")
    return (
        df.filter(F.isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and one quantile column per name in ``probabilities``.

    A quantile is the smallest value whose cumulative fraction reaches the given probability. Estimates are
    accurate to within ``RELATIVE_ERROR``.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(
        key_window.orderBy(F.asc_nulls_first("bucket"))
    ) / F.sum("count").over(key_window)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    estimates = (
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
