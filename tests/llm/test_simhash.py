"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from codemill.llm.queries import near_duplicate_groups
from codemill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
    simhash,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    documents,
    odd_texts,
    reference_connected_components,
    reference_near_duplicates,
    reference_simhash,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support.sessions import LARGE_JOB_SPARK_CONF, settings
from tests.support.tables import to_multiset

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "257"}


def signed(fingerprint: int) -> int:
    return (fingerprint + 2**63) % 2**64 - 2**63


def make_fingerprint_chains() -> list[int]:
    """Generate chains that flip 1-7 bits per step, so many pairs fall just either side of a Hamming distance threshold."""
    rng = random.Random(5)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(10):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 7))
            )
            fingerprints.add(fingerprint)
    return sorted(map(signed, fingerprints))


def test_fingerprints_match_reference():
    texts = [*odd_texts()[1:], "one two three four five"]
    assert [simhash(text) for text in texts] == [
        signed(reference_simhash(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "per_fold"),
    [(4, 1024), (4, 1), (4, 0), (3, 1024), (1, 1024), (0, 1024)],
)
def test_edges_connect_exactly_the_near_duplicates_at_any_fold_width(
    spark, max_distance, per_fold
):
    fingerprints = make_fingerprint_chains()
    with settings(spark, SMALL_BATCHES):
        edges = build_fingerprint_edges(
            table(spark, zip(fingerprints), "fingerprint long"), max_distance, per_fold
        ).collect()
    expected = reference_near_duplicates(
        dict(zip(fingerprints, fingerprints)), max_distance
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert all(
        ((left ^ right) % 2**64).bit_count() <= max_distance for left, right in edges
    )


@pytest.mark.parametrize(
    ("max_distance", "fingerprints"),
    [(1, [6, 13, 14, 15, 28]), (3, [10, 21, 23, 26, 29])],
)
def test_variant_collision_does_not_split_pair_at_odd_distance(
    spark, max_distance, fingerprints
):
    edges = build_fingerprint_edges(
        table(spark, zip(fingerprints), "fingerprint long"), max_distance
    ).collect()
    expected = reference_near_duplicates(
        dict(zip(fingerprints, fingerprints)), max_distance
    )
    assert reference_connected_components(fingerprints, edges) == expected


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_dense_cluster_groups_match_brute_force(spark, max_distance):
    rng, expected = random.Random(max_distance), {}
    for _ in range(400):
        center = rng.getrandbits(64)
        cluster = [
            signed(center ^ mask)
            for mask in rng.sample(range(2 ** (3 + 2 * max_distance)), 7)
        ]
        expected |= reference_near_duplicates(dict(zip(cluster, cluster)), max_distance)
    edges = build_fingerprint_edges(
        table(spark, zip(expected), "fingerprint long"), max_distance
    ).collect()
    assert reference_connected_components(expected, edges) == expected


def test_edge_count_is_linear_in_dense_group_size(spark):
    fingerprints = [
        signed(1 << low | 1 << high) for low, high in combinations(range(0, 64, 2), 2)
    ]
    edges = build_fingerprint_edges(
        table(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    assert len(
        set(reference_connected_components(fingerprints, edges).values())
    ) == 1 and len(edges) <= 8 * len(fingerprints)


def test_keeps_exactly_one_row_per_group(spark):
    long_text = make_text(1, 3000)
    retained = [
        (1, long_text),
        (3, None),
        (5, "x"),
        (5, "another text"),
        (None, "alone"),
        (8, "named"),
    ]
    duplicates = [
        (2, long_text + " more"),
        (9, long_text.upper()),
        (4, " "),
        (5, "x"),
        (None, "alone"),
        (None, "named"),
    ]
    df = with_conflicting_columns(
        table(
            spark,
            [*duplicates, *retained, *((100 + i, "x") for i in range(300))],
            DOCUMENT_SCHEMA,
        )
    )
    with settings(spark, LARGE_JOB_SPARK_CONF):
        assert to_multiset(drop_near_duplicates(df)) == to_multiset(
            (*row, None, None, *CONFLICTING_COLUMNS) for row in retained
        )
    groups_df = find_near_duplicates(df.filter("doc_id < 100 OR doc_id IS NULL")).drop(
        "fingerprint"
    )
    group_ids = [1, 3, 5, 5, None, 8, 1, 1, 3, 5, None, 8]
    assert to_multiset(groups_df) == to_multiset(
        (doc_id, group_id)
        for (doc_id, _), group_id in zip([*retained, *duplicates], group_ids)
    )


@pytest.mark.parametrize("setting", [{"shingle_words": 0}, {"max_distance": -1}])
def test_rejects_out_of_range_settings(spark, setting):
    with pytest.raises(ValueError, match="at least"):
        drop_near_duplicates(documents(spark, ["one", "two"]), **setting)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )


def test_sample_groups_match_brute_force(spark, sample_dir, sample_documents):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"]) for row in sample_documents
    }
    group_ids = reference_near_duplicates(fingerprints)
    expected = (
        (doc_id, f"{fingerprint:016x}", group_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert to_multiset(near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )
    assert len(set(group_ids.values())) < len(set(fingerprints.values()))
