"""Shuffle large numbers of small items as array columns, since a Spark row costs ten times as much as one item.

A shuffle batch is a row holding one task's items for one ``bucket``. With millions of buckets, batches would shrink to
single items, so the shuffle then runs in several hops, routing items to progressively narrower ranges of buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from rankcast.llm.frames import list_array

MAX_FAN_OUT = 2048


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle plan for a given number of ``buckets``. ``widths`` holds each hop's bucket range width."""

    buckets: int
    widths: tuple[int, ...]

    @classmethod
    def to(cls, buckets: int) -> ShuffleRoute:
        widths = [1]
        while widths[0] * MAX_FAN_OUT < buckets:
            widths.insert(0, widths[0] * MAX_FAN_OUT)
        return cls(buckets, tuple(widths))

    def pack(
        self, target_buckets: np.ndarray, **item_columns: np.ndarray
    ) -> pa.RecordBatch:
        """Pack columnar items into batches for the first hop towards their target buckets. Runs inside a task."""
        return _pack(target_buckets, self.widths[0], item_columns)

    def deliver(self, batches: DataFrame) -> GroupedData:
        """Shuffle the batches through any intermediate hops and group them by their final bucket."""
        for width, next_width in zip(self.widths, self.widths[1:]):
            batches = _repack_for_next_hop(batches, width, next_width)
        return batches.groupBy("bucket")


def shuffle_batch_schema(**item_types: str) -> str:
    array_fields = [
        f"{name} array<{item_type}>" for name, item_type in item_types.items()
    ]
    return ", ".join(["bucket long", "onward array<int>", *array_fields])


def flatten_list_column(batches: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(batches[name]).to_numpy()


def _repack_for_next_hop(batches: DataFrame, wide: int, next_width: int) -> DataFrame:
    """Repack batches from ranges of ``wide`` buckets into ranges of ``next_width`` buckets.

    Each range is salted into as many groups as it has buckets, so each group gets about one bucket's worth of data.
    """
    column_names = batches.columns[2:]

    def repack(group: pa.Table) -> pa.Table:
        target_buckets = group["bucket"][0].as_py() + flatten_list_column(
            group, "onward"
        ).astype(np.int64)
        return pa.table(
            _pack(
                target_buckets,
                next_width,
                {name: flatten_list_column(group, name) for name in column_names},
            )
        )

    salted = batches.withColumn("lane", pmod(xxhash64(*column_names), lit(wide)))
    return salted.groupBy("bucket", "lane").applyInArrow(repack, batches.schema)


def _pack(
    target_buckets: np.ndarray, width: int, item_columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack one row per bucket range. ``bucket`` is the range start, and ``onward`` holds each item's offset from it."""
    range_ids = target_buckets // width
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(range_ids[order], prepend=-1))
    lengths = np.diff(starts, append=len(order))
    bucket_offsets = list_array(
        (target_buckets[order] % width if width > 1 else target_buckets[:0]).astype(
            np.int32
        ),
        lengths * (width > 1),
    )
    list_columns = {
        name: list_array(values[order], lengths)
        for name, values in item_columns.items()
    }
    return pa.record_batch(
        {
            "bucket": range_ids[order[starts]] * width,
            "onward": bucket_offsets,
            **list_columns,
        }
    )
