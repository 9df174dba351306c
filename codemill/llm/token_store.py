"""Write a corpus as raw token ids with a minimal perfect hash index, and fetch documents from it by key."""

import json
from collections.abc import Iterator
from dataclasses import asdict
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codemill.llm.encoding import WORD_BPE, Encoder
from codemill.llm.tasks import map_rows, share, sanitize_text
from codemill.llm.token_files import (
    MANIFEST,
    Manifest,
    TokenReader,
    attempt_file_name,
    create_file,
    write_index_part,
)
from codemill.storage import StoragePath

END_ID = 2
# An index partition with this many keys takes 24 MB.
KEYS_PER_PART = 2**20

# Enough Arrow batches to hold all keys of an index partition, so that it is read only once.
_BATCHES_PER_LOOKUP = 128
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"


def write_token_store(
    documents: DataFrame,
    location: str,
    vocabulary: str = WORD_BPE,
    end_id: int = END_ID,
) -> None:
    """Write the token ids of each ``text``, terminated by ``end_id``, in ascending order of the integer ``doc_id``.

    Texts are shuffled once, producing one shard per shuffle partition. Token ids take two bytes if they all fit,
    otherwise four. Executors must be able to access the location through Arrow: a shared mount, HDFS, S3 or GCS.
    Writing the manifest commits the store. An interrupted run can be retried, but writing to a committed store
    raises FileExistsError.

    A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the text that sorts first. Other columns are ignored, and empty input
    produces an empty store.
    """
    spark = documents.sparkSession
    root = StoragePath(spark, location)
    if (root / MANIFEST).exists():
        raise FileExistsError(f"{root} holds a token store already")
    encoder = Encoder(vocabulary)
    id_type = "<u2" if max(encoder.greatest_id, end_id) < 2**16 else "<u4"
    keys_path = attempt_file_name("keys", 0, "parquet")
    _write_shards(documents, str(root), encoder, end_id, id_type).write.parquet(
        f"{root}/{keys_path}"
    )

    doc_offsets = spark.read.parquet(f"{root}/{keys_path}")
    totals = doc_offsets.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("ids"), F.count("*").alias("documents")
    )
    shards = {row.shard: row for row in totals.collect()}
    shard_ids = range(max(shards, default=-1) + 1)
    n_parts = max(
        len(shards),
        sum(shard.documents for shard in shards.values()) // KEYS_PER_PART + 1,
    )
    manifest = Manifest(
        id_type,
        keys_path,
        shards=[shards[i].file if i in shards else None for i in shard_ids],
        shard_starts=list(
            accumulate(
                (shards[i].ids if i in shards else 0 for i in shard_ids), initial=0
            )
        ),
        index_parts=_write_index(doc_offsets.drop("file"), str(root), n_parts),
    )
    (root / MANIFEST).publish_text(json.dumps(asdict(manifest)))


def read_token_store(
    spark: SparkSession, location: str, keys: DataFrame | None = None
) -> DataFrame:
    """Use the index to fetch the documents whose ``doc_id`` is in ``keys``, or all documents by default.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). Null and unknown keys are skipped, and duplicate keys return one row
    per occurrence. Only keys and document offsets are shuffled.
    """
    reader = TokenReader(str(StoragePath(spark, location)))
    reader_bc = share(spark, reader)
    if keys is None:
        keys = spark.read.parquet(f"{reader.location}/{reader.manifest.keys}")

    def look_up_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_LOOKUP)):
            part_ids, starts = np.unique(table["part"].to_numpy(), return_index=True)
            for part_id, part_keys in zip(
                part_ids, np.split(table["doc_id"].to_numpy(), starts[1:])
            ):
                matched_keys, entries = reader_bc.value.locate(part_id, part_keys)
                reader_bc.value.forget_hashes()
                fields = {
                    name: entries[name].astype(np.int64)
                    for name in ("shard", "offset", "n_tokens")
                }
                yield pa.record_batch({"doc_id": matched_keys, **fields})

    def fetch_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        store = reader_bc.value
        for shard, shard_rows in groupby(rows, itemgetter(1)):
            with store.open_shard(shard) as file:
                for doc_id, _, offset, n_tokens in shard_rows:
                    ids = store.read_ids(file, offset, n_tokens).astype("<u4")
                    yield doc_id, store.manifest.shard_starts[
                        shard
                    ] + offset, n_tokens, ids.tobytes()

    lookup_keys = _select_with_valid_id(keys).withColumn(
        "part", _index_part_id(len(reader.manifest.index_parts))
    )
    offsets = (
        lookup_keys.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(look_up_offsets, _LOCATION_SCHEMA)
    )
    # Offset rows are tiny compared with the data they point to, so their partitions must not be coalesced by size.
    by_shard = offsets.repartition(
        len(reader.manifest.shard_starts), "shard"
    ).sortWithinPartitions("shard", "offset")
    return map_rows(
        by_shard, fetch_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shards(
    documents: DataFrame, location: str, encoder: Encoder, end_id: int, id_type: str
) -> DataFrame:
    """Return each document's shard and offset. Evaluating the result writes the shard files as a side effect."""
    encoder_bc = share(documents.sparkSession, encoder)

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        shard, offset = TaskContext.get().partitionId(), 0
        file_name = attempt_file_name("shards", shard, "bin")
        with create_file(location, file_name) as file:
            for doc_id, doc_rows in groupby(chain([first_row], rows), itemgetter(0)):
                ids = np.frombuffer(
                    encoder_bc.value.encode(next(doc_rows)[1], end_id), "<u4"
                )
                file.write(ids.astype(id_type).tobytes())
                yield doc_id, shard, offset, len(ids), file_name
                offset += len(ids)

    partitioned = _select_with_valid_id(
        documents, sanitize_text().alias("text")
    ).repartitionByRange("doc_id")
    return map_rows(
        partitioned.sortWithinPartitions("doc_id", "text"),
        write_shard,
        f"{_LOCATION_SCHEMA}, file string",
    )


def _write_index(
    doc_offsets: DataFrame, location: str, n_parts: int
) -> list[str | None]:
    """Write the index partitions in parallel and return their file names."""

    def write_part(table: pa.Table) -> pa.Table:
        part_id = table["part"][0].as_py()
        return pa.table(
            {"part": [part_id], "file": [write_index_part(location, part_id, table)]}
        )

    files_df = (
        doc_offsets.withColumn("part", _index_part_id(n_parts))
        .groupBy("part")
        .applyInArrow(write_part, "part long, file string")
    )
    files_by_part = dict(files_df.collect())
    return [files_by_part.get(part_id) for part_id in range(n_parts)]


def _select_with_valid_id(df: DataFrame, *extra_cols: Column) -> DataFrame:
    return df.select(F.col("doc_id").cast("long"), *extra_cols).filter(
        "doc_id IS NOT NULL"
    )


def _index_part_id(n_parts: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % n_parts
