"""Convert raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All but the last preserve their input columns. See the underlying operators for how each stage
handles nulls, duplicate rows and empty input.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.llm.boilerplate import drop_boilerplate
from codemill.llm.decontamination import drop_contaminated
from codemill.llm.packing import explode_pieces, pack_documents
from codemill.llm.queries import read_corpus_table
from codemill.llm.simhash import drop_near_duplicates
from codemill.llm.tasks import unique_column_name
from codemill.llm.toxicity import drop_toxic, train_toxicity_model
from codemill.session import build_session, checkpoint, temporary_copy


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents in ``sf_dir`` and drop documents classified as toxic. Keep null and empty texts."""
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    dropped_count_col = unique_column_name(docs, "_dropped")
    cleaned_df = drop_boilerplate(docs, "source", count_as=dropped_count_col)
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.expr(f"IF({dropped_count_col} > 0, length(text), n_chars)")
        )
    return cleaned_df.drop(dropped_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Keep null and empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its position and token ``ids``."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is materialized as Parquet in shared storage and deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as cleanup_stack:
        for stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    temporary_copy(spark, stage(spark, docs, sf_dir))
                )
        return checkpoint(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
