"""Utilities for running NumPy code on large Arrow batches inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import DataType

# Large enough to amortise Python call overhead, small enough for a column to fit in the CPU cache.
BATCH_ROWS = 60_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes to handle wide rows, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return its output as a DataFrame with the given schema."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _merged(
            pa.RecordBatch.from_struct_array(batch["row"]) for batch in batches
        ):
            yield from func(batch)

    # ``mapInArrow`` cannot take a column with a dot in its name, unless it is inside a struct.
    return df.selectExpr("struct(*) AS row").mapInArrow(process_partition, schema)


def batch_column(
    name: str,
    func: Callable[[pa.RecordBatch], pa.Array],
    result_type: DataType,
    inputs: Mapping[str, Column],
) -> Column:
    """Compute a column with an Arrow UDF over batches of ``inputs``. Only those columns are sent to Python."""
    inputs = inputs or {"constant": lit(0)}
    input_names = list(inputs)

    def evaluate(chunks: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch(
                list(chunk) if len(input_names) > 1 else [chunk], input_names
            )
            for chunk in chunks
        )
        return map(func, _merged(batches))

    evaluate.__name__ = name
    return arrow_udf(evaluate, result_type)(*inputs.values())


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, so they do not need to be installed on the executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)
