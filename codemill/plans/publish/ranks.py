"""Rank each code's revisions, newest first."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codemill.functions.codes import group_flag
from codemill.functions.dates import is_year, pair_sort_key, real_date, year_number
from codemill.operators.joins import lookup
from codemill.operators.ranking import (
    SortKey,
    has_hot_key,
    rank_by_steps,
    preceding_sum,
)
from codemill.operators.reshape import count_duplicates, union_by_name
from codemill.session import checkpoint
from codemill.sources.tables import RAW_ANWEB_CODES, YEAR_STAMP

# Both columns compare as strings, so a missing effective date (null or 'nan--') sorts before all valid dates.
NEWEST_FIRST = (
    SortKey(YEAR_STAMP, descending=True),
    SortKey("act_eff_dt", descending=True),
)
# Revisions with equal values in these columns share a rank.
REVISION_RANK_KEY = ("hcpcs_code", *(key.column for key in NEWEST_FIRST))
# Must be a power of two. One value per bucket caps the broadcast at about 10 MB, regardless of code cardinality.
CUTOFF_BUCKETS = 2**18


def get_distinct_revisions(raw_anweb: DataFrame) -> DataFrame:
    """Select the published columns from rows with a well-formed year and deduplicate the result."""
    return (
        raw_anweb.filter(is_year(YEAR_STAMP))
        .select(
            "hcpcs_code",
            YEAR_STAMP,
            F.col("short_description").alias("hcpcs_description"),
            group_flag("asc_grp").alias("hcpcs_group"),
            "asc_dt",
            "term_dt",
            "add_dt",
            "act_eff_dt",
        )
        .distinct()
    )


def rank_revisions(raw_anweb: DataFrame) -> DataFrame:
    """Rank the distinct revisions within each code as ``rnk``. Ties share a rank and leave a gap."""
    return rank_by_steps(
        get_distinct_revisions(raw_anweb), ["hcpcs_code"], NEWEST_FIRST, "rnk"
    )


def rerank_descriptions(raw_anweb: DataFrame) -> DataFrame:
    """Deduplicate each code's descriptions per revision rank ``rnk1``, then rerank them as ``rnk``.

    One shuffle by code computes both ranks. Only hot keys too large for one task use the costlier pre-aggregation path.
    """
    revisions = get_distinct_revisions(raw_anweb).select(
        *REVISION_RANK_KEY, "hcpcs_description"
    )
    is_hot = has_hot_key(raw_anweb, "hcpcs_code")
    return union_by_name(
        [
            _rerank_by_windows(revisions.filter(~is_hot)),
            _rerank_by_distinct_keys(revisions.filter(is_hot)),
        ]
    )


def keep_latest_revisions(raw_anweb: DataFrame) -> DataFrame:
    """Return each code's distinct rows with the latest valid effective date within its latest load year.

    The maximum sort key is computed from three columns; the other 44 are read only when filtering by that key.
    """
    year = year_number(YEAR_STAMP)
    day = F.unix_date(real_date("act_eff_dt"))
    is_complete = F.isnotnull("hcpcs_code") & year.isNotNull() & day.isNotNull()
    revisions = raw_anweb.filter(is_complete).withColumn(
        "moment", pair_sort_key(year, day)
    )
    latest = revisions.groupBy("hcpcs_code").agg(F.max("moment").alias("moment"))
    return (
        lookup(
            _prefilter_superseded_rows(revisions, latest),
            latest,
            ["hcpcs_code", "moment"],
            "inner",
        )
        .drop("moment")
        .distinct()
    )


def revision_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revisions of each code, ranked by load year and effective date."""
    return rank_revisions(RAW_ANWEB_CODES.load(spark, data_dir))


def description_reranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's descriptions with their revision rank and description rank."""
    return rerank_descriptions(RAW_ANWEB_CODES.load(spark, data_dir))


def latest_code_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each code, with all columns."""
    return keep_latest_revisions(RAW_ANWEB_CODES.load(spark, data_dir))


def _rerank_by_windows(revisions: DataFrame) -> DataFrame:
    """Rank the revisions, deduplicate by rank and description, and rerank. All windows reuse the first sort."""
    newest_first = [key.order() for key in NEWEST_FIRST]
    revision_window = Window.partitionBy("hcpcs_code").orderBy(*newest_first)
    dedup_window = Window.partitionBy("hcpcs_code").orderBy(
        *newest_first, "hcpcs_description"
    )
    rank = F.rank().over(revision_window).cast("bigint")
    return (
        revisions.withColumn(
            "_first", F.row_number().over(dedup_window) == F.rank().over(dedup_window)
        )
        .withColumn("rnk1", rank)
        .filter("_first")
        .select("hcpcs_code", "hcpcs_description", "rnk1", rank.alias("rnk"))
    )


def _rerank_by_distinct_keys(revisions: DataFrame) -> DataFrame:
    """Compute both ranks from counts per code, year and date. They share a sort order, so one window suffices."""
    descriptions = checkpoint(count_duplicates(revisions, "revisions"))
    counts = descriptions.groupBy(*REVISION_RANK_KEY).agg(
        F.sum("revisions").alias("revisions"), F.count("*").alias("descriptions")
    )
    ranks = counts.select(
        *REVISION_RANK_KEY,
        (preceding_sum("revisions", ["hcpcs_code"], NEWEST_FIRST) + 1).alias("rnk1"),
        (preceding_sum("descriptions", ["hcpcs_code"], NEWEST_FIRST) + 1).alias("rnk"),
    )
    return lookup(descriptions, ranks, REVISION_RANK_KEY, nulls_match=True).select(
        "hcpcs_code", "hcpcs_description", "rnk1", "rnk"
    )


def _prefilter_superseded_rows(revisions: DataFrame, latest: DataFrame) -> DataFrame:
    """Filter out superseded rows map-side to avoid shuffling them with all their columns.

    ``latest`` grows with the number of codes, so only its minimum sort key per hash bucket is broadcast. No row below
    that cutoff can be its code's latest. The more codes share a bucket, the more superseded rows pass the filter.
    """
    # Unlike modulo, a bitmask needs no null check, so both uses of ``latest`` share one scan.
    bucket = F.xxhash64("hcpcs_code").bitwiseAND(CUTOFF_BUCKETS - 1)
    cutoffs = latest.groupBy(bucket.alias("_bucket")).agg(
        F.min("moment").alias("_cutoff")
    )
    join_condition = (bucket == F.col("_bucket")) & (
        F.col("moment") >= F.col("_cutoff")
    )
    return revisions.join(F.broadcast(cutoffs), join_condition, "left_semi")
