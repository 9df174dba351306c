"""Test catalog queries that have no SQL equivalent against brute-force implementations and held-out examples."""

import random
import re
import string
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from codemill.functions.text import WHITE_SPACE
from codemill.plans.catalog.cross_references import (
    XREF_COLUMNS,
    cross_reference_families,
)
from codemill.plans.catalog.service_classes import (
    build_training_examples,
    predict_service_classes,
    score_predictions,
    service_class_prediction,
)
from codemill.plans.catalog.wording import descriptor_mismatches
from codemill.plans.defaults import TRAIN_BEFORE
from codemill.sources.tables import RAW_ANWEB_CODES
from tests.support.sessions import LARGE_JOB_SPARK_CONF, settings
from tests.support.tables import (
    to_multiset,
    make_dataframe,
    collect_records,
    run_sql,
    write_tables,
)


def reference_code_families(raw_rows: list[dict]) -> list[tuple]:
    neighbours = defaultdict(set)
    for code, target in (
        (row.get("hcpcs_code"), row.get(column))
        for row in raw_rows
        for column in XREF_COLUMNS
    ):
        if code and target and code != target:
            neighbours[code].add(target)
            neighbours[target].add(code)
    members, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {min(unvisited)}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for code in frontier for neighbour in neighbours[code]
            } - component
        members += [
            (code, min(component), len(component), len(neighbours[code]))
            for code in component
        ]
        unvisited -= component
    return members


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target):
            curr_row.append(
                min(
                    curr_row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def test_families_match_reference_on_sample_tables(spark, sample_dir):
    raw_rows = collect_records(RAW_ANWEB_CODES.load(spark, sample_dir))
    assert to_multiset(cross_reference_families(spark, sample_dir)) == to_multiset(
        reference_code_families(raw_rows)
    )


def test_families_match_reference_with_long_chain_hub_and_edge_cases(
    spark, tmp_path, odd_rows
):
    rng = random.Random(2)
    raw_rows = [
        *odd_rows["raw_anweb_codes"],
        *({"hcpcs_code": f"L{n:04d}", "xref1": f"L{n + 1:04d}"} for n in range(600)),
        *({"hcpcs_code": f"S{n:04d}", "xref5": "S9999"} for n in range(500)),
        *(
            {"hcpcs_code": f"R{rng.randrange(400)}", "xref2": f"R{rng.randrange(400)}"}
            for _ in range(220)
        ),
    ]
    data_dir = write_tables(tmp_path, {"raw_anweb_codes": raw_rows})
    with settings(spark, LARGE_JOB_SPARK_CONF):
        assert to_multiset(cross_reference_families(spark, data_dir)) == to_multiset(
            reference_code_families(raw_rows)
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_descriptor_mismatches_measure_edit_distance_in_code_points(
    request, spark, tables
):
    def normalize_text(text: str) -> str:
        lowercased = text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        return re.sub(f"[{WHITE_SPACE}]+", " ", lowercased).strip(" ")

    data_dir = request.getfixturevalue(tables)
    pairs_sql = r"""
        SELECT
            hcpc, descriptor,
            last(short_description ORDER BY clndr_hcpcs_yr_num, act_eff_dt, short_description) AS newest
        FROM raw_descriptors JOIN raw_anweb_codes ON hcpc = hcpcs_code
        WHERE descriptor || short_description IS NOT NULL AND clndr_hcpcs_yr_num SIMILAR TO '\d{4}'
            AND act_eff_dt SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(act_eff_dt AS DATE) >= '0001-01-01'
        GROUP BY ALL"""
    distances = [
        (
            *pair.values(),
            edit_distance(
                normalize_text(pair["descriptor"]), normalize_text(pair["newest"])
            ),
        )
        for pair in run_sql(pairs_sql, data_dir).to_pylist()
    ]
    assert to_multiset(descriptor_mismatches(spark, data_dir)) == to_multiset(
        pair for pair in distances if pair[-1] > 0
    )


def test_predictions_outperform_majority_class_baseline_on_held_out_codes(
    spark, sample_dir
):
    examples = collect_records(
        build_training_examples(RAW_ANWEB_CODES.load(spark, sample_dir))
    )
    train_counts = Counter(
        row["betos"]
        for row in examples
        if row["add_dt"] < TRAIN_BEFORE and row["betos"] is not None
    )
    predictions = service_class_prediction(spark, sample_dir).collect()
    assert (
        len({row.hcpcs_code for row in predictions})
        == len(predictions)
        == len(examples) - train_counts.total()
    )
    assert all(
        row.predicted_betos in train_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    labeled = [row for row in predictions if row.known_betos is not None]
    accuracy = sum(row.predicted_betos == row.known_betos for row in labeled) / len(
        labeled
    )
    baseline_accuracy = sum(
        train_counts.most_common(1)[0][0] == row.known_betos for row in labeled
    ) / len(labeled)
    assert accuracy >= baseline_accuracy + 0.2


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir
):
    raw_df = RAW_ANWEB_CODES.load(spark, sample_dir)
    relabeled_df = raw_df.withColumn(
        "betos", F.expr("IF(add_dt >= '2016', 'other', betos)")
    ).repartition(5)
    expected = to_multiset(
        predict_service_classes(raw_df, TRAIN_BEFORE).drop("known_betos")
    )
    with settings(spark, LARGE_JOB_SPARK_CONF):
        assert (
            to_multiset(
                predict_service_classes(relabeled_df, TRAIN_BEFORE).drop("known_betos")
            )
            == expected
        )


def test_predictions_are_null_without_training_examples(spark):
    raw_df = make_dataframe(
        spark,
        RAW_ANWEB_CODES,
        [{"hcpcs_code": "A0001", "long_description": "", "add_dt": "2019-01-01"}],
    )
    assert to_multiset(
        predict_service_classes(raw_df, date(2016, 1, 1))
    ) == to_multiset([("A0001", None, None, None)])


def test_precision_and_recall(spark):
    pairs = [("a", "a"), ("a", "b"), ("c", "a"), ("c", "a"), (None, "a")]
    scores_df = score_predictions(
        spark.createDataFrame(pairs, "known_betos string, predicted_betos string")
    )
    assert to_multiset(scores_df) == to_multiset(
        [
            ("a", 2, 3, 1, 1 / 3, 0.5),
            ("b", 0, 1, 0, 0.0, None),
            ("c", 2, 0, 0, None, 0.0),
        ]
    )
