"""Tests for the shared operators against brute-force reference results and under data skew."""

import math
import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from codemill.operators import similarity
from codemill.operators.classify import (
    SMOOTHING_COUNT,
    learn_word_weights,
    predict_labels,
)
from codemill.operators.graph import (
    symmetrize_edges,
    connected_components,
    find_terminal_nodes,
)
from codemill.operators.joins import salted_join, lookup
from codemill.operators.ranking import (
    SortKey,
    number_rows,
    rank_by_steps,
    sort_and_rank,
)
from codemill.operators.similarity import find_best_matches
from codemill.session import CHECKPOINT_DIR, run_concurrently
from tests.support.sessions import LARGE_JOB_SPARK_CONF, get_explain_output, settings
from tests.support.tables import to_multiset

MERGE_SCHEMA = "key string, set int, kept int"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_JOB_SPARK_CONF):
        yield


def measure_max_partition_share(rows) -> float:
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in rows.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_uses_skew_join_when_lookup_table_is_grouped_by_join_key(spark):
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "IF(id % 2 = 0, 0, id % 500) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, small_partition_conf):
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_explain_output(joined_df)


def test_connected_components_retains_label_checkpoints_but_not_edges(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_dirs = set(checkpoint_dir.iterdir())
    two_chains_df = spark.range(60).selectExpr("id AS node", "id + 2 AS neighbour")
    labels = dict(connected_components(symmetrize_edges(two_chains_df)).collect())
    assert (
        labels == {node: labels[node % 2] for node in range(62)}
        and labels[0] != labels[1]
    )
    checkpoint_columns = [
        pq.read_schema(next(folder.rglob("*.parquet"))).names
        for folder in set(checkpoint_dir.iterdir()) - existing_dirs
    ]
    assert len(checkpoint_columns) > 1 and all(
        columns == ["node", "component"] for columns in checkpoint_columns
    )


def test_salted_join_matches_left_join_and_distributes_hot_key(spark):
    left_df = spark.range(300).selectExpr(
        "CASE WHEN id < 280 THEN 0 WHEN id < 295 THEN id END AS key", "id AS own"
    )
    right_df = spark.range(40).selectExpr(
        "CASE WHEN id < 30 THEN 0 WHEN id < 38 THEN 250 + id END AS key", "id AS other"
    )
    joined_df = salted_join(left_df, right_df, "key")
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))
    assert measure_max_partition_share(joined_df) < 0.25


def rank_whole_table(rows, group, order, name):
    return sort_and_rank(rows, order, ["id"], name)


@pytest.mark.parametrize(
    ("rank", "group"), [(rank_by_steps, ["code"]), (rank_whole_table, [])]
)
def test_ranks_match_window_rank(spark, rank, group):
    df = spark.range(2000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, nullif(id % 7, 1)) AS code",
        "nullif(id % 13, 2) AS a",
        "nullif(string(id % 11), '3') AS b",
    )
    window = Window.partitionBy(*group).orderBy(
        F.desc_nulls_first("a"), F.asc_nulls_last("b")
    )
    ranked_df = rank(df, group, [SortKey("a", descending=True), SortKey("b")], "rank")
    assert to_multiset(ranked_df.select(*df.columns, "rank")) == to_multiset(
        df.withColumn("rank", F.rank().over(window))
    )
    assert measure_max_partition_share(ranked_df.filter("rank > 0")) < 0.4


def test_tied_rows_are_spread_across_range_partitions_and_stay_sorted(spark):
    df = spark.range(2000).selectExpr(
        "id", "IF(id BETWEEN 100 AND 1799, 100, id) AS key"
    )
    ranked_df = sort_and_rank(df, [SortKey("key")], ["id"], "rank")
    assert [tuple(row) for row in ranked_df.collect()] == [
        (*row, row.key + 1) for row in df.collect()
    ]
    assert measure_max_partition_share(ranked_df) < 0.25


def test_rows_are_numbered_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id < 480 AS hot", "id")
    expected = [(n < 480, n, 480 - n if n < 480 else 500 - n) for n in range(500)]
    assert to_multiset(
        number_rows(df, ["hot"], [SortKey("id", descending=True)], "n")
    ) == to_multiset(expected)


def test_terminal_nodes_are_found_for_any_chain_length_and_null_for_cycles(spark):
    cycle_edges = {f"o{n}": f"o{(n + 1) % 5}" for n in range(5)} | {
        "self": "self",
        "into": "o0",
    }

    def check_chain(length: int) -> None:
        expected = [
            (f"c{n}", f"c{n + 1}", f"c{length}", length - n) for n in range(length)
        ]
        expected += [
            (node, successor, None, None) for node, successor in cycle_edges.items()
        ]
        edges_df = spark.createDataFrame(
            [row[:2] for row in expected], "node string, successor string"
        )
        assert to_multiset(find_terminal_nodes(edges_df)) == to_multiset(
            expected
        ), f"a chain of {length}"

    run_concurrently(
        spark, *(partial(check_chain, length) for length in (1, 3, 4, 15, 16, 70))
    )


def test_best_matches_equal_brute_force_results(spark):
    rng = random.Random(5)

    def sample_words(size: int) -> tuple[str, ...]:
        common_words = (f"w{n}" for n in rng.sample(range(size + size // 2 + 2), size))
        rare_words = (
            f"r{rng.randrange(rng.choice([8, 60, 900]))}"
            for _ in range(rng.randrange(3))
        )
        return tuple(sorted({*common_words, *rare_words}))

    candidates = [
        (candidate_id, sample_words(rng.randrange(18))) for candidate_id in range(150)
    ]
    queries = {sample_words(rng.randrange(18)) for _ in range(150)} | {
        words for _, words in candidates[:10]
    }
    best_matches = []
    for query in queries - {()}:
        scores = (
            (Fraction(len({*query} & {*words}), len({*query, *words})), -candidate_id)
            for candidate_id, words in candidates
        )
        jaccard, negated_id = max(scores)
        best_matches.append((query, -negated_id, jaccard))

    def check_threshold(threshold: Fraction) -> None:
        matches_df = find_best_matches(
            spark.createDataFrame(
                [(query,) for query in queries], "words array<string>"
            ),
            spark.createDataFrame(candidates, "candidate int, words array<string>"),
            threshold,
        )
        expected = (
            (query, candidate_id, float(jaccard))
            for query, candidate_id, jaccard in best_matches
            if jaccard >= threshold
        )
        assert to_multiset(matches_df) == to_multiset(
            expected
        ), f"a threshold of {threshold}"

    run_concurrently(
        spark,
        *(
            partial(check_threshold, threshold)
            for threshold in (Fraction(3, 5), Fraction(1, 3), Fraction(1))
        ),
    )


def test_sets_sharing_a_common_phrase_avoid_all_pairs_comparison(spark):
    """All 400 million pairs in this input meet the similarity threshold."""
    phrase_expr = "split('not otherwise classified item or service per unit', ' ')"
    sets_df = spark.range(30_000).selectExpr(
        "id AS candidate",
        f"sort_array(array_append({phrase_expr}, string(id))) AS words",
    )
    matches_df = find_best_matches(
        sets_df.filter("candidate < 20000"),
        sets_df.filter("candidate >= 10000"),
        Fraction(3, 5),
    )
    expected = [
        *((candidate_id, 1.0) for candidate_id in range(10_000, 20_000)),
        *[(10_000, 0.8)] * 10_000,
    ]
    assert to_multiset(matches_df.drop("words")) == to_multiset(expected)


def make_random_sets(
    spark, seed: int, num_sets: int, vocabulary_size: int, set_sizes: range
):
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(vocabulary_size)]
    word_sets = [
        (candidate_id, sorted(rng.sample(vocabulary, rng.choice(set_sizes))))
        for candidate_id in range(num_sets)
    ]
    return word_sets, spark.createDataFrame(
        word_sets, "candidate int, words array<string>"
    )


def test_longer_signatures_produce_no_false_negatives(spark):
    (queries, queries_df), (candidates, candidates_df) = (
        make_random_sets(spark, seed, 700, 36, range(7, 18)) for seed in (1, 2)
    )
    expected = {}
    for _, query in queries:
        scores = (
            (len({*query} & {*words}) / len({*query, *words}), -candidate_id)
            for candidate_id, words in candidates
        )
        if (best := max(scores))[0] >= 0.6:
            expected[tuple(query)] = (query, -best[1], best[0])
    assert (
        to_multiset(find_best_matches(queries_df, candidates_df, Fraction(3, 5)))
        == to_multiset(expected.values())
        and len(expected) > 50
    )


def test_candidate_pairs_grow_subquadratically_for_large_sets_over_small_vocabulary(
    spark, monkeypatch
):
    generate_pairs = similarity._meetings
    pair_counts = []

    def count_pairs_and_interrupt(*args):
        pair_counts.append(generate_pairs(*args).count())
        raise InterruptedError

    monkeypatch.setattr(similarity, "_meetings", count_pairs_and_interrupt)
    for num_sets in (2000, 8000):
        with pytest.raises(InterruptedError):
            find_best_matches(
                *(
                    make_random_sets(spark, seed, num_sets, 300, range(10, 11))[1]
                    for seed in (1, 2)
                ),
                Fraction(3, 5),
            )
    assert pair_counts[1] < 2.5**2 * pair_counts[0], pair_counts


def test_very_large_sets_are_compared_without_truncation(spark):
    sets_df = spark.range(2).selectExpr(
        "id AS candidate",
        "sort_array(transform(sequence(1, 30000), n -> string(n + id * 7500))) AS words",
    )
    matches_df = find_best_matches(
        sets_df.filter("candidate = 0"), sets_df.filter("candidate = 1"), Fraction(3, 5)
    )
    assert to_multiset(matches_df.drop("words")) == to_multiset([(1, 0.6)])


def test_predictions_match_dense_naive_bayes(spark):
    rng, labels = random.Random(3), "aabbbcde"
    examples = [
        (label, list({f"w{ord(label) * 3 + rng.randrange(5)}" for _ in range(3)}))
        for label in rng.choices(labels, k=90)
    ]
    vocabulary = sorted({word for _, words in examples for word in words})
    texts = [
        [],
        ["unseen"],
        vocabulary,
        *(rng.sample(vocabulary, 2) for _ in range(30)),
    ]
    word_counts = Counter(word for _, words in examples for word in words)

    def compute_joint_score(label: str, text: list[str]) -> float:
        label_examples = [
            words for example_label, words in examples if example_label == label
        ]
        label_word_counts = Counter(word for words in label_examples for word in words)
        prior = len(label_examples) / len(examples)
        word_posteriors = (
            (label_word_counts[word] + SMOOTHING_COUNT * prior)
            / (word_counts[word] + SMOOTHING_COUNT)
            for word in text
        )
        return prior * math.prod(probability / prior for probability in word_posteriors)

    weights = learn_word_weights(
        spark.createDataFrame(examples, "label string, words array<string>")
    )
    predictions_df = predict_labels(
        spark.createDataFrame(list(enumerate(texts)), "n int, words array<string>"),
        weights,
    )
    for text, (_, label, probability) in zip(
        texts, sorted(predictions_df.collect()), strict=True
    ):
        joint_scores = {
            candidate: compute_joint_score(candidate, text) for candidate in labels
        }
        assert label == max(joint_scores, key=joint_scores.get)
        assert probability == pytest.approx(
            joint_scores[label] / sum(joint_scores.values()), abs=1e-4
        )
