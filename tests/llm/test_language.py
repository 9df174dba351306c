"""Test language identification accuracy on held-out texts. The languages are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from codemill.llm.language import identify_languages, subwords, train_language_model
from codemill.llm.queries import read_corpus_table, document_languages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    odd_texts,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support.tables import to_multiset

LANGUAGES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("ka", "lo", "sch", "ü"),
    "cc": ("да", "но", "ри", "ст"),
}


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    class_sizes = {"aa": 3000, "bb": 300, "cc": 40}
    rows = [
        (seed, make_text(seed, 40, LANGUAGES[lang]), lang)
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    return [
        *rows,
        *[rows[0]] * 500,
        (None, None, "xx"),
        (None, "12 34", "yy"),
        (None, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_language_model(
        with_conflicting_columns(table(spark, examples, DOCUMENT_SCHEMA)),
        1500,
        rejection_rate=0.05,
    )


def test_subwords_respect_word_boundaries_and_ignore_case_and_punctuation():
    assert len(subwords("ab")) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )
    assert sorted(subwords("Éa, 12 b!")) == sorted([*subwords("éa"), *subwords("b")])


def test_classifies_held_out_texts_with_bounded_rejection_rate(model):
    held_out = [
        (lang, make_text(seed, 40, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(5000, 5100)
    ]
    predicted, scores, rejected = zip(*(model.predict(text) for _, text in held_out))
    assert model.languages == ("aa", "bb", "cc") and list(predicted) == [
        lang for lang, _ in held_out
    ]
    assert np.mean(scores) > 0.9 and np.mean(rejected) < 0.15


def test_rejects_unknown_script_and_predicts_from_full_text(model):
    assert model.predict(make_text(1, 40, ("αβ", "γο", "πε")))[2]
    assert (
        model.predict(
            f"{make_text(1, 3000, LANGUAGES['aa'])} {make_text(2, 30_000, LANGUAGES['cc'])}"
        )[0]
        == "cc"
    )


def test_training_is_independent_of_row_order(spark, examples, model):
    retrained_model = train_language_model(
        table(spark, examples[::-1], DOCUMENT_SCHEMA), 1500, rejection_rate=0.05
    )
    assert (
        np.array_equal(retrained_model.embeddings, model.embeddings)
        and retrained_model.temperature == model.temperature
    )


def test_only_texts_without_letters_have_no_prediction(spark, model):
    rows = [*enumerate(odd_texts()), (4, "x"), (None, "x")]
    predictions = identify_languages(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)), model
    ).collect()
    assert to_multiset([row.doc_id] for row in predictions) == to_multiset(
        [doc_id] for doc_id, _ in rows
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys([0, 1, 2, 3, 6], 0)
    assert all(
        0 <= row.score <= 1 and (row.language == "und") == row.rejected
        for row in predictions
    )


def test_handles_empty_input_and_single_training_example(spark, model):
    assert train_language_model(documents(spark, [])).predict("word") == (
        "und",
        0.0,
        True,
    )
    assert train_language_model(
        table(spark, [(1, "a", "aa")], DOCUMENT_SCHEMA)
    ).predict("word") == ("aa", 1.0, False)
    assert identify_languages(documents(spark, []), model).count() == 0


def test_classifies_held_out_sample_documents_without_label_leakage(
    spark, tmp_path, sample_dir, sample_documents
):
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in sample_documents
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    masked_lang = F.when(F.col("doc_id").isin(*held_out_labels), "leaked").otherwise(
        F.col("lang")
    )
    read_corpus_table(spark, sample_dir).withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predicted = dict(
        document_languages(spark, str(tmp_path))
        .filter("held_out")
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert predicted.keys() == held_out_labels.keys() and len(
        predicted.items() & held_out_labels.items()
    ) >= 0.99 * len(held_out_labels)
