"""Exact top-1 Jaccard similarity join on word sets, without comparing all pairs.

Short sets are joined on whole subsets: two sufficiently similar sets share a subset that covers a large part
of each. Only the best candidate per subset is kept, so common words cannot cause a join explosion.

Long sets have too many subsets, so they are joined on their rarest words (prefix filtering: Chaudhuri, Ganti
and Kaushik, ICDE 2006). The overlap of two sets lies in their suffixes, starting at the rarest shared word,
so sets with the same suffix, such as a boilerplate phrase, are compared only once. When even the rarest
words are frequent, the join key is a signature of the two, three or more rarest shared words instead.

Both strategies underestimate the overlap of some pairs, but are exact for each query's best match.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codemill.functions.text import fingerprint
from codemill.operators.joins import lookup, anti_join
from codemill.operators.reshape import union_by_name
from codemill.session import checkpoint, checkpoint_with_metric

MAX_SHORT_SET_SIZE = 8

# Log base for grouping words into frequency bands. Suffixes start only at band boundaries.
_BAND_WIDTH = 4


def find_best_matches(
    queries: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``candidate`` with the highest ``similarity`` for each distinct ``words`` value in the queries.

    ``words`` is a sorted array of distinct words on both sides. Ties go to the smallest ``candidate``, which
    must not be null. Queries whose best similarity is below the threshold are omitted.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    inputs = [
        queries.select("words").distinct(),
        candidates.select("words", "candidate"),
    ]
    sets = (
        checkpoint(union_by_name(inputs))
        .withColumn("size", F.size("words"))
        .filter("size > 0")
    )
    pairs = union_by_name(
        join_fn(sets, threshold) for join_fn in (_join_on_subsets, _join_on_rare_words)
    )
    return _select_best_pairs(pairs, ["words"], threshold).select(
        "words", "candidate", "similarity"
    )


def _select_best_pairs(
    pairs: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return the most similar pair per key among those that meet the threshold."""
    union_size = "(size + candidate_size - shared)"
    best_pair_sql = f"min(struct(-shared / {union_size} AS negated, candidate, size, candidate_size, shared)) AS best"
    matches = pairs.filter(
        F.col("shared") >= _ceil_fraction(F.expr(union_size), threshold)
    )
    return (
        matches.groupBy(*keys)
        .agg(F.expr(best_pair_sql))
        .selectExpr(*keys, "best.*", "-best.negated AS similarity")
    )


def _join_on_subsets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Join short sets on shared subsets, keeping only the smallest candidate per subset since it scores highest."""
    subsets = (
        sets.filter(F.col("size") <= MAX_SHORT_SET_SIZE)
        .withColumn("mask", F.expr("explode(sequence(1, shiftleft(1, size) - 1))"))
        .filter(F.bit_count("mask") >= _ceil_fraction(F.col("size"), threshold))
        .withColumn("subset", F.expr("filter(words, (word, i) -> getbit(mask, i) = 1)"))
    )
    smallest_candidates = (
        subsets.filter("candidate IS NOT NULL")
        .groupBy("subset")
        .agg(F.expr("min(struct(size AS candidate_size, candidate)) AS smallest"))
    )
    pairs = lookup(
        subsets.filter("candidate IS NULL"), smallest_candidates, ["subset"], "inner"
    )
    return pairs.selectExpr("words", "size", "smallest.*", "size(subset) AS shared")


def _join_on_rare_words(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the best candidate for each query suffix, among pairs in which at least one set is long."""
    can_match_long = F.col("size") >= _min_overlap(threshold)
    suffixes = checkpoint(_build_suffixes(sets.filter(can_match_long), threshold))
    queries = suffixes.filter("candidate IS NULL").drop("candidate")
    query_suffixes = queries.drop("words").distinct()
    candidate_suffixes = (
        suffixes.filter("candidate IS NOT NULL")
        .groupBy(*query_suffixes.columns)
        .agg(F.min("candidate").alias("candidate"))
    )

    pairs = lookup(
        _find_candidate_pairs(query_suffixes, candidate_suffixes, threshold),
        query_suffixes,
        ["tail_id"],
        "inner",
    )
    candidate_suffixes = candidate_suffixes.selectExpr(
        "tail_id AS offer_id", "tail AS offer", "size AS candidate_size", "candidate"
    )
    pairs = lookup(pairs, candidate_suffixes, ["offer_id"], "inner")
    best_pairs = _select_best_pairs(
        pairs.withColumn("shared", F.size(F.array_intersect("tail", "offer"))),
        ["tail_id"],
        threshold,
    )
    return lookup(queries.select("words", "tail_id"), best_pairs, ["tail_id"], "inner")


def _build_suffixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each frequency band in a set's prefix, build the suffix from that band (``tail``) and the ``probes`` to join on.

    The prefix holds enough of a set's rarest words to guarantee that any two similar sets share one.
    """
    sets = sets.groupBy("words", "size", F.isnotnull("candidate").alias("offered")).agg(
        F.min("candidate").alias("candidate"), fingerprint("words").alias("id")
    )
    words = sets.select("id", "offered", F.explode("words").alias("word"))
    word_counts = words.groupBy("word").agg(F.count_if("offered").alias("uses"))
    sorted_words_sql = f"sort_array(collect_list(struct(uses, word, floor(log({_BAND_WIDTH}, uses)) AS band))) AS by_rarity"
    prefix_length = (F.col("size") - _ceil_fraction(F.col("size"), threshold) + 1).cast(
        "int"
    )
    return (
        sets.join(
            lookup(words, word_counts, ["word"])
            .groupBy("id", "offered")
            .agg(F.expr(sorted_words_sql)),
            ["id", "offered"],
        )
        .withColumn("prefix", F.slice("by_rarity", 1, prefix_length))
        .withColumn("band", F.explode(F.array_distinct(F.array_compact("prefix.band"))))
        .selectExpr(
            "words",
            "size",
            "candidate",
            "filter(by_rarity, entry -> entry.band >= band).word AS tail",
            "filter(prefix, entry -> entry.band = band).word AS probes",
        )
        .withColumn("tail_id", F.struct("size", fingerprint("tail").alias("words")))
    )


def _find_candidate_pairs(
    asking: DataFrame, offered: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the suffix pairs that share a signature and could overlap enough to meet the threshold.

    Overlap is bounded by the signature length plus the shorter remainder after it. Also, each differing bit in
    the word bitmaps implies a word that only one suffix has (Sandes, Teodoro and Melo, Information Systems 2020).
    """
    max_overlap = """least(
        a.words + a.length - a.place - 1, b.words + b.length - b.place - 1,
        (a.length + b.length - bit_count(a.bits ^ b.bits)) / 2)"""
    return (
        _meetings(asking, offered, threshold)
        .filter(
            F.expr(max_overlap)
            >= _ceil_fraction(F.expr("a.size + b.size"), threshold / (1 + threshold))
        )
        .selectExpr("a.tail_id", "b.tail_id AS offer_id")
        .distinct()
    )


def _meetings(asking: DataFrame, offered: DataFrame, threshold: Fraction) -> DataFrame:
    """Join query suffixes (``asking``, as ``a``) to candidate suffixes (``offered``, as ``b``) on their signature.

    A signature hashes a size band and the first words that two suffixes would share. A skewed signature is
    replaced by all of its one-word extensions, as long as that reduces the join cost and every similar pair
    is guaranteed to share that many words.
    """
    suffixes = union_by_name(
        [
            asking.withColumn("asks", F.lit(True)),
            offered.withColumn("asks", F.lit(False)),
        ]
    )
    signatures = _build_initial_signatures(suffixes, threshold)
    finalized = []
    for _ in range(1, _min_overlap(threshold)):
        costs = _count_pairs(signatures, ["signature"]).filter("pairs > extensions")
        hot_keys, hot_key_count = checkpoint_with_metric(
            costs.selectExpr("signature", "pairs AS pairs_before"), F.count("*")
        )
        if not hot_key_count:
            break
        extended = checkpoint(
            _extend_signatures(
                lookup(signatures, hot_keys, ["signature"], "inner"), suffixes
            )
        )
        extended_costs = _count_pairs(
            extended, ["shorter", "pairs_before", "signature"]
        ).groupBy("shorter", "pairs_before")
        keys_to_split = checkpoint(
            extended_costs.sum("pairs")
            .filter("2 * `sum(pairs)` < pairs_before")
            .select("shorter")
        )
        finalized.append(
            anti_join(signatures, keys_to_split.toDF("signature"), ["signature"])
        )
        signatures = lookup(extended, keys_to_split, ["shorter"], "inner").drop(
            "shorter", "pairs_before"
        )
    signatures = union_by_name([*finalized, signatures])
    suffix_struct = "struct(tail_id, size, length, bits, words, place)"
    queries = signatures.filter("asks")
    candidates = signatures.filter("NOT asks").selectExpr(
        "signature", f"{suffix_struct} AS b"
    )
    return lookup(
        queries.selectExpr("signature", f"{suffix_struct} AS a"),
        candidates,
        ["signature"],
        "inner",
    )


def _build_initial_signatures(suffixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one signature per suffix, probe and size band. ``spare`` is how many later words can still be skipped.

    A candidate is assigned to its own size band, and a query to every band it can match. Long sets fall in
    the bands above 0, and short queries probe only those.
    """

    def size_band(size: Column) -> Column:
        return F.ceil(F.log2(size / MAX_SHORT_SET_SIZE))

    size = F.col("size")
    min_size = F.when(
        size > MAX_SHORT_SET_SIZE, _ceil_fraction(size, threshold)
    ).otherwise(MAX_SHORT_SET_SIZE + 1)
    query_bands = F.sequence(
        size_band(min_size),
        size_band(size.cast("bigint") * threshold.denominator / threshold.numerator),
    )
    required_overlap = F.greatest(
        _ceil_fraction(size, threshold), F.lit(_min_overlap(threshold))
    )
    bitmap_sql = "aggregate(tail, 0L, (bits, word) -> bits ^ shiftleft(1L, hash(word) & 63)) AS bits"
    return (
        suffixes.selectExpr(
            "asks",
            "tail_id",
            "size",
            "probes",
            "size(tail) AS length",
            bitmap_sql,
            "1 AS words",
        )
        .withColumn(
            "band",
            F.explode(
                F.when(F.col("asks"), query_bands).otherwise(F.array(size_band(size)))
            ),
        )
        .selectExpr("*", "posexplode(probes) AS (place, word)")
        .withColumn("signature", F.xxhash64("band", "word"))
        .withColumn("spare", (F.expr("length - place") - required_overlap).cast("int"))
        .filter("spare >= 0")
        .drop("probes", "band", "word")
    )


def _extend_signatures(signed: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each signature by every possible next shared word, keeping the previous signature as ``shorter``."""
    return (
        lookup(
            signed,
            suffixes.select("asks", "tail_id", "tail"),
            ["asks", "tail_id"],
            "inner",
        )
        .selectExpr(
            "*",
            "signature AS shorter",
            "posexplode(slice(tail, place + 2, spare + 1)) AS (passed, word)",
        )
        .withColumns(
            {
                "signature": F.xxhash64("signature", "word"),
                "words": F.expr("words + 1"),
                "place": F.expr("place + passed + 1"),
                "spare": F.expr("spare - passed"),
            }
        )
        .drop("tail", "passed", "word")
    )


def _count_pairs(signed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the join ``pairs`` for each signature and the rows that extending it would produce (``extensions``)."""
    pair_count = F.expr("double(count_if(asks)) * count_if(NOT asks) AS pairs")
    return signed.groupBy(*keys).agg(pair_count, F.expr("sum(spare + 1) AS extensions"))


def _min_overlap(threshold: Fraction) -> int:
    """Return the minimum number of words a similar pair must share when one of its sets is long."""
    return math.ceil((MAX_SHORT_SET_SIZE + 1) * threshold)


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded up to an integer."""
    return F.ceil(count.cast("bigint") * fraction.numerator / fraction.denominator)
