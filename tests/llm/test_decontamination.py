"""Test benchmark decontamination against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest

from codemill.llm import decontamination
from codemill.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from codemill.llm.queries import benchmark_overlap
from codemill.plain_sql import plain_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    ascii_lower,
    documents,
    odd_texts,
    table,
    with_conflicting_columns,
)
from tests.support.sessions import get_explain_output
from tests.support.tables import assert_matches_sql, to_multiset

ITEM_SCHEMA = "item_id long, text string"


def reference_overlap(
    text: str | None, items: list[tuple], window_words: int
) -> tuple[int, int, list[str]]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        length = min(window_words, len(item_words))
        ngrams = {
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("block_bytes", [2**24, 400])
def test_edge_cases_match_reference_across_item_lengths_and_block_sizes(
    spark, block_bytes
):
    rng = random.Random(3)

    def make_random_text(n_words: int) -> str:
        words = rng.choices(["p", "Q", "q", "é", "É", "7", "r"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, make_random_text(item_id % 9 + 3)) for item_id in range(5, 20)]
    items += [
        (None, "two words"),
        (5, "X"),
        (30, None),
        (31, "?!"),
        (32, odd_texts()[-1][500:600]),
    ]
    rows = [
        *enumerate(
            [*odd_texts(), *(make_random_text(n_words) for n_words in range(150))]
        ),
        (4, "x"),
        (None, "x"),
    ]
    rows += [(200, "two"), (201, "words")]
    corpus_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    overlap_df = find_contamination(
        corpus_df, table(spark, items, ITEM_SCHEMA), 5, block_bytes
    )
    assert to_multiset(overlap_df.drop("spans")) == to_multiset(
        (doc_id, *reference_overlap(text, items, 5)) for doc_id, text in rows
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = table(
        spark, [(1, "the quick brown fox"), (2, "Déjà vu")], ITEM_SCHEMA
    )
    expected_by_text = {
        "😀 é THE quick, brown fox! ü déjà-vu": "😀 é ! ü ",
        "quick brown": "quick brown",
        None: None,
    }
    corpus_df = with_conflicting_columns(
        table(spark, zip(expected_by_text), "text string")
    )
    assert to_multiset(
        remove_contaminated_spans(corpus_df, benchmark_df, 3)
    ) == to_multiset((text, *CONFLICTING_COLUMNS) for text in expected_by_text.values())
    assert to_multiset(drop_contaminated(corpus_df, benchmark_df, 3)) == to_multiset(
        [("quick brown", *CONFLICTING_COLUMNS), (None, *CONFLICTING_COLUMNS)]
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "window_hashes", np.floor_divide)
    monkeypatch.setattr(decontamination, "mix", np.multiply)
    overlap_df = find_contamination(
        documents(spark, ["b a c", "c a b"]), table(spark, [(1, "a b")], ITEM_SCHEMA)
    )
    assert to_multiset(overlap_df.select("doc_id", "n_hit")) == to_multiset(
        [(0, 0), (1, 2)]
    )


def test_rejects_zero_window_size(spark):
    with pytest.raises(ValueError, match="window_words"):
        drop_contaminated(
            documents(spark, ["a b"]),
            table(spark, [(1, "a b")], ITEM_SCHEMA),
            window_words=0,
        )


def test_handles_empty_corpus_or_benchmark(spark):
    assert to_multiset(
        find_contamination(documents(spark, ["a b"]), table(spark, [], ITEM_SCHEMA))
    ) == to_multiset([(0, 2, 0, [], [])])
    assert (
        drop_contaminated(
            documents(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_sample_overlap_matches_sql_with_one_scan_and_no_shuffle(spark, sample_dir):
    overlap_df = benchmark_overlap(spark, sample_dir)
    plan = get_explain_output(overlap_df, "simple")
    assert plan.count("in_slices(") == 1 and "Exchange" not in plan
    assert_matches_sql(overlap_df, plain_sql(benchmark_overlap), sample_dir)
