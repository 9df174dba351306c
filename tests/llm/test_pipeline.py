"""Test each corpus pipeline stage on synthetic documents with injected defects."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from codemill.session import checkpoint
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_toxic_text,
    odd_texts,
    reference_token_ids,
    make_text,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support.tables import to_multiset

QUESTION = "Which of these eleven made-up words would a careful reader choose first?"


def write_corpus(
    spark, data_dir: Path, corpus_df, labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    corpus_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    clean = {doc_id: make_text(doc_id, 60) for doc_id in range(1, 300)} | {
        300: odd_texts()[-1],
        301: None,
    }
    toxic = {doc_id: make_toxic_text(doc_id, 60) for doc_id in range(400, 430)}
    duplicates = {500: clean[1].upper(), 501: clean[300] + " more", 502: ""}
    contaminated = {600: f"{make_text(600, 60)} {QUESTION}"}
    rows = [
        *(
            (doc_id, f"{text}\nAll rights reserved" if doc_id < 50 else text)
            for doc_id, text in clean.items()
        ),
        *(toxic | duplicates | contaminated).items(),
        (60, clean[60]),
        (None, "without an id"),
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    corpus_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    data_dir = write_corpus(spark, tmp_path, corpus_df, labels, [(1, QUESTION)])

    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = checkpoint(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in to_multiset(docs_df.select("doc_id"))
                - to_multiset(filtered_df.select("doc_id"))
            }
        )
        docs_df = filtered_df
    assert removed_ids == [set(toxic), set(), {60, *duplicates}, set(contaminated)]
    retained = clean | {None: "without an id"}
    expected = ((doc_id, text, text and len(text)) for doc_id, text in retained.items())
    assert to_multiset(docs_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )

    packed_ids = {doc_id: [] for doc_id in retained}
    for piece in sorted(
        pack_stage(spark, docs_df, data_dir).collect(), key=lambda row: row.piece
    ):
        packed_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    assert packed_ids == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in retained.items()
    }


@pytest.mark.parametrize("texts", [[], [None, None]])
def test_pipeline_handles_empty_or_all_null_corpus(spark, tmp_path, texts):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, texts), [], [])
    )
    assert to_multiset(pieces_df.select("doc_id", "length")) == to_multiset(
        [(0, 1)] if texts else []
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    dump_script = """if True:
        import sys
        from pyspark import cloudpickle
        from codemill.llm import chat, decontamination, encoding, language, quality, simhash, token_files, toxicity
        sys.stdout.buffer.write(cloudpickle.dumps([
            chat.choose_spans, decontamination._Block, encoding.Encoder, language.LanguageModel, quality.count_signals,
            simhash.simhash, token_files.TokenReader, toxicity.ToxicityModel]))"""
    load_script = "import pickle, sys; sys.modules['codemill'] = None; pickle.load(sys.stdin.buffer)"
    repo_root = os.path.dirname(corpus_pipeline.__file__)
    pickled = subprocess.run(
        [sys.executable, "-c", dump_script],
        cwd=repo_root,
        capture_output=True,
        check=True,
    ).stdout
    subprocess.run(
        [sys.executable, "-c", load_script], cwd=tmp_path, input=pickled, check=True
    )
