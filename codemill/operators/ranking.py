"""Ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codemill.operators.joins import lookup
from codemill.operators.reshape import count_duplicates
from codemill.session import SHUFFLE_PARTITIONS, checkpoint, checkpoint_with_metric

# Maximum group size as a fraction of the mean partition: a window buffers its group on top of the sorted partition.
LARGEST_WINDOW_SHARE = 1 / 4
# High enough that a bucket without hot keys stays well below that fraction.
BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort last when ascending and first when descending."""

    column: str
    descending: bool = False

    def order(self) -> Column:
        return (
            F.desc_nulls_first(self.column)
            if self.descending
            else F.asc_nulls_last(self.column)
        )


def rank_by_steps(
    rows: DataFrame, group: Sequence[str], order: Sequence[SortKey], name: str
) -> DataFrame:
    """Compute SQL RANK for low-cardinality sort keys, such as years and dates.

    Ties are pre-aggregated into counts, so the window holds only one row per distinct sort key in a group.
    """
    keys = [*group, *(key.column for key in order)]
    tie_counts = count_duplicates(rows.select(*keys), "_ties")
    ranks = tie_counts.select(
        *keys, (preceding_sum("_ties", group, order) + 1).alias(name)
    )
    return lookup(rows, ranks, keys, nulls_match=True)


def sort_and_rank(
    rows: DataFrame, order: Sequence[SortKey], tie_breakers: Sequence[str], name: str
) -> DataFrame:
    """Sort the table globally and compute SQL RANK, using a single range partitioning.

    ``tie_breakers`` do not affect the rank. They allow tied rows to be spread across several partitions.
    """
    sort_cols = [key.order() for key in order]
    id_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    ordered = (
        rows.repartitionByRange(*sort_cols, *tie_breakers)
        .sortWithinPartitions(*sort_cols)
        .withColumns(id_cols)
    )
    partitioned, max_partition_id = checkpoint_with_metric(ordered, F.max("_range"))
    partitioned = partitioned.withColumn(
        "_key", F.struct(*(key.column for key in order))
    )

    # Both broadcasts have at most one row per partition. A key spanning partitions is the last key of its first one.
    stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max_by("_key", "_place").alias("_last")
    )
    stats = stats.withColumn(
        "_carried", preceding_sum("_size", [], [SortKey("_range")])
    )
    with_stats = partitioned.join(F.broadcast(stats), "_range")
    boundary_ranks = (
        with_stats.filter("_key = _last")
        .groupBy("_range", "_key")
        .agg(F.expr("max(_carried + _size) - count(*) + 1 AS _rank"))
        .groupBy("_key")
        .agg(F.min("_rank").alias("_rank"))
    )
    local_rank = F.rank().over(Window.partitionBy("_range").orderBy(*sort_cols))
    return (
        with_stats.drop("_last")
        .join(F.broadcast(boundary_ranks), "_key", "left")
        .repartitionById((max_partition_id or 0) + 1, "_range")
        .select(
            *rows.columns,
            F.coalesce("_rank", F.col("_carried") + local_rank).alias(name)
        )
        .sortWithinPartitions(name, *tie_breakers)
    )


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[SortKey], name: str
) -> DataFrame:
    """Compute SQL ROW_NUMBER for groups of any size. Sort keys must be unique within a group."""
    partitioned = rows.repartitionByRange(*group, *(key.order() for key in order))
    # Range boundaries are sampled, so checkpoint to ensure both consumers below see the same partitioning.
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    offsets = F.broadcast(_compute_range_offsets(partitioned, group))
    local_row_num = F.row_number().over(
        Window.partitionBy("_range", *group).orderBy(*(key.order() for key in order))
    )
    return (
        lookup(partitioned, offsets, ["_range", *group], nulls_match=True)
        .withColumn(name, F.coalesce("_carried", F.lit(0)) + local_row_num)
        .drop("_range", "_carried")
    )


def preceding_sum(
    column: str, group: Sequence[str], order: Sequence[SortKey]
) -> Column:
    """Return a window expression that sums ``column`` over the group's preceding rows, excluding the current row."""
    window = Window.partitionBy(*group).orderBy(*(key.order() for key in order))
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching keys with too many rows for a single-task window. Scans the key column once.

    Rows are counted per hash bucket, so the collected result scales with partition count, not key cardinality.
    Null is treated as a regular key, and the few keys that share a bucket with a hot key are flagged too.
    """
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS_PER_PARTITION * num_partitions))
    bucket_sizes = dict(count_duplicates(rows.select(bucket.alias("bucket"))).collect())
    threshold = LARGEST_WINDOW_SHARE * sum(bucket_sizes.values()) / num_partitions
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def _compute_range_offsets(partitioned: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count each group's rows in earlier range partitions, omitting zeros. Returns at most one row per partition."""
    sizes = partitioned.groupBy(*group, "_range").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        *group,
        "_range",
        preceding_sum("_size", group, [SortKey("_range")]).alias("_carried")
    )
    return offsets.filter("_carried > 0")
