"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, struct, xxhash64
from pyspark.sql.types import StructType

from rankcast.functions.columns import quote_identifiers
from rankcast.operators.batches import limit_arrow_batches

CHUNK_SIZE = 2 << 20


def pack_row_struct(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that ``working_cols`` can be added without name collisions."""
    row = struct(*quote_identifiers(df.columns)).alias("row")
    return df.select(row, *(value.alias(name) for name, value in working_cols.items()))


def unpack_row_struct(df: DataFrame, new_cols: Sequence[str]) -> DataFrame:
    """Reverse ``pack_row_struct`` and append ``new_cols``, which replace input columns of the same name."""
    replaced_cols = {name.lower() for name in new_cols}
    retained_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_cols), *new_cols
    )


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def chunk_bounds(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of whole strings or lists, each with about ``chunk_size`` bytes or items, to bound task memory."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    # Add a fixed overhead per value, since even empty values use memory.
    chunk_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1024)
        // chunk_size
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    for start, end in pairwise(boundaries if len(values) else ()):
        yield slice(start, end)
        # Workers are reused, and Arrow's pool would otherwise withhold freed memory from NumPy and later tasks.
        pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence[pa.Array]]],
    schema_ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to chunks of ``input_col``. No other column leaves the JVM.

    Spark's default batches hold tens of megabytes of text and use several times that off-heap, so this also limits
    the session's Arrow batch size unless a limit is already configured.
    """
    limit_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[bounds]
            for batch in batches
            for bounds in chunk_bounds(batch, chunk_size)
        )
        return (pa.StructArray.from_arrays(arrays, names) for arrays in compute(chunks))

    # Mark the UDF nondeterministic to prevent pushdown of filters on its result, which would evaluate it twice.
    result = arrow_udf(evaluate, schema).asNondeterministic()(input_col)
    return unpack_row_struct(
        pack_row_struct(df, result=result).select("row", "result.*"), names
    )


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
