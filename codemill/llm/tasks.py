"""Helpers for running Python in Spark tasks, with size-bounded batches and models broadcast once per worker."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are about 10x the size of a slice's text and should stay small relative to the executor heap.
SLICE_BYTES = 2**21
_ROW_BYTES = 64
_ROW_BATCH_SIZE = 256


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def draw(column: str) -> Column:
    """Hash a column to a pseudorandom number between 0 and 1 that is deterministic across runs."""
    return F.shiftrightunsigned(F.xxhash64(column), 1) / 2.0**63


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each worker deserializes it once, so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all positions into contiguous slices, each weighing at most ``limit`` plus its first element."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return starmap(slice, pairwise([0, *boundaries.tolist(), len(weights)]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split rows into slices of about ``SLICE_BYTES`` of text. An individual text is never split."""
    return slice_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, SLICE_BYTES)


def make_batch_udf(
    func: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *args)``, which takes Arrow arrays and returns one value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array, *args: pa.Array) -> pa.Array:
        results = (
            func(texts[rows], *(arg[rows] for arg in args))
            for rows in text_slices(texts)
        )
        return pa.concat_arrays([pa.array(values, arrow_type) for values in results])

    return F.arrow_udf(apply_in_slices, spark_type)


def make_text_udf(
    func: Callable[[str], object], result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from ``func(text)``. Texts are transferred to Python in Arrow batches."""
    return make_batch_udf(lambda texts: list(map(func, texts.to_pylist())), result_type)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, keeping one Arrow batch in memory at a time."""
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROW_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        input_rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        for output_rows in batched(func(input_rows), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return df.mapInArrow(map_partition, spark_type)


class _PickleByValue:
    """Serializes a value with cloudpickle and unpickles as the value itself.

    Broadcasts use plain pickle, which would serialize this package's classes by reference only.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)
