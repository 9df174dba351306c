"""Queries that run each operator with its production settings on the full corpus tables in a directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text), each as ``NAME.parquet``.
For operators with large outputs, the query returns checksums that can be used to audit the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.llm.boilerplate import drop_boilerplate
from codemill.llm.chat import format_conversations
from codemill.llm.chat_audit import digest_windows
from codemill.llm.decontamination import find_contamination
from codemill.llm.language import identify_languages, train_language_model
from codemill.llm.packing import explode_pieces, pack_documents
from codemill.llm.quality import assess_quality
from codemill.llm.simhash import find_near_duplicates
from codemill.llm.token_counts import count_tokens
from codemill.llm.token_store import read_token_store, write_token_store
from codemill.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from codemill.session import create_scratch_dir


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return explode_pieces(pack_documents(read_corpus_table(spark, data_dir))).drop(
        "ids"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary token store, read them back and return their offsets and checksums."""
    location = create_scratch_dir(spark, "tokens")
    write_token_store(read_corpus_table(spark, data_dir), location)
    return read_token_store(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations and return a digest of each, computed from its windows."""
    return digest_windows(format_conversations(turns))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    return count_tokens(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter for its language and source."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    outliers = F.array_join("outliers", ",").alias("outliers")
    return assess_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *metrics, "base_failed", "kept", outliers
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with per-source boilerplate removed, and the number of dropped lines."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    return drop_boilerplate(documents, "source", count_as="n_dropped_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are ``held_out`` from training for evaluation."""
    documents = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    n_passages = F.array_size("passages").alias("n_passages")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, n_passages
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a count and checksum of the matched items."""
    overlap = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ``doc_id`` of its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
