"""Cutting a table into shards of bounded size by extendible hashing, with built-in functions only.

A bucket holds the rows whose hash starts with its bits. One that is too large splits on the next bit, and all others
stay as they are (Fagin, Nievergelt, Pippenger and Strong 1979). So when a table grows, a row either keeps its shard or
moves to one of that shard's descendants. A shard's number is its bits behind a leading 1: shard 5 holds hashes 01...
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from rankcast.functions.columns import quote_identifiers, to_expr_columns
from rankcast.llm.frames import pack_row_struct, unpack_row_struct
from rankcast.sources.storage import reliable_checkpoint

HASH_BITS = 62
# A pass settles this many bits more than evenly sized rows would need. Each later pass settles as many again.
SPARE_BITS = 3
# Enough for 100 TB in shards of 256 MB. A larger directory is joined by key.
BROADCAST_SLOTS = 1 << 21
SHARD_COLUMNS = ["row_bytes", "shard", "depth", "shard_bytes"]


class _DirectoryLevel(NamedTuple):
    """A level of the directory. It leads from the first ``bits`` of a hash to its bucket, or on to the next level."""

    bits: int
    slots: DataFrame
    overflows: bool


def assign_shards(
    rows: DataFrame,
    limit: int,
    *,
    key: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add ``row_bytes``, the row's ``shard``, that shard's number of hash bits ``depth``, and its ``shard_bytes``.

    Only hashes and sizes are aggregated; the rows find their shard by a lookup. No shard exceeds ``limit`` bytes,
    except that a single longer row is a shard of its own. Rows with equal keys, null ones included, stay together if
    they fit. If not, no bit can part them, so they are dealt out to overflow shards, which have negative numbers.
    Every row is kept, an empty table stays empty, and input columns with the new names are replaced.

    Args:
        size: A row's bytes, by default those of its ``text`` in UTF-8. Null and negative sizes count as 0.
    """
    if limit < 1:
        raise ValueError("The byte limit must be positive")
    row_bytes = greatest(
        (octet_length("text") if size is None else size).cast("long"), lit(0)
    )
    placed, overflows = _place(
        pack_row_struct(rows, hash=_hash(*quote_identifiers(key)), row_bytes=row_bytes),
        limit,
    )
    if overflows:
        # Serial numbers are not reproducible, so they are stored before anything depends on them.
        serial = _hash(monotonically_increasing_id()).alias("hash")
        dealt, _ = _place(
            reliable_checkpoint(
                placed.filter("overflows").select("row", serial, "row_bytes")
            ),
            limit,
        )
        placed = placed.filter("NOT overflows").unionByName(
            dealt.withColumn("shard", -col("shard"))
        )
    return unpack_row_struct(placed, SHARD_COLUMNS)


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per shard into the new folder ``path``, and return the rows as they are read back."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return (
        assigned.sparkSession.read.schema(assigned.schema)
        .parquet(path)
        .select(*quote_identifiers(assigned.columns))
    )


def _place(rows: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    levels = _build_directory(
        reliable_checkpoint(rows.select("hash", "row_bytes")), limit
    )
    rows = rows.withColumn("found", lit(None))
    for level in levels:
        rows = rows.join(
            level.slots, expr(f"slot = {_bucket_id_sql('hash', level.bits)}"), "left"
        )
        rows = rows.selectExpr(
            "row", "hash", "row_bytes", "coalesce(found, bucket) AS found"
        )
    return rows.select("row", "row_bytes", "found.*"), any(
        level.overflows for level in levels
    )


def _build_directory(sized: DataFrame, limit: int) -> list[_DirectoryLevel]:
    """Each further level covers only the buckets that are still too large, so a few deep ones cost few slots."""
    total, count = sized.agg(F.sum("row_bytes"), F.count("*")).first()
    levels = []
    top = 0
    bits = math.floor(math.log2(max(min((total or 0) / limit, count), 1)))
    while True:
        bits = min(bits + SPARE_BITS, HASH_BITS)
        buckets = reliable_checkpoint(_split_buckets(sized, top, bits, limit))
        unsettled = f"splits AND depth = {bits}"
        width = f"shiftleft(1L, {bits} - depth)"
        slot_count, overflowing, remaining = buckets.selectExpr(
            f"coalesce(sum(IF(splits, 0, {width})), 0)",
            "count_if(overflows)",
            f"count_if({unsettled})",
        ).first()
        slots = buckets.filter("NOT splits").selectExpr(
            f"explode(sequence(shard * {width}, shard * {width} + ({width} - 1))) AS slot",
            "struct(shard, depth, shard_bytes, overflows) AS bucket",
        )
        levels.append(
            _DirectoryLevel(
                bits,
                broadcast(slots) if slot_count <= BROADCAST_SLOTS else slots,
                overflowing > 0,
            )
        )
        if not remaining:
            return levels
        large = buckets.filter(unsettled).select("shard")
        large = broadcast(large) if remaining <= BROADCAST_SLOTS else large
        sized = reliable_checkpoint(
            sized.join(large, expr(f"shard = {_bucket_id_sql('hash', bits)}"), "semi")
        )
        top = bits


def _split_buckets(sized: DataFrame, top: int, bottom: int, limit: int) -> DataFrame:
    """The buckets of ``top`` to ``bottom`` bits that splitting reaches, and whether each splits in turn."""
    finest = sized.groupBy(expr(_bucket_id_sql("hash", bottom))).agg(
        *to_expr_columns(
            "sum(row_bytes) AS bytes",
            "count(*) AS members",
            "min(hash) AS low",
            "max(hash) AS high",
        )
    )
    buckets = (
        finest.withColumn("depth", expr(f"explode(sequence({top}, {bottom}))"))
        .groupBy("depth", expr(_bucket_id_sql("low", "depth")).alias("shard"))
        .agg(
            *to_expr_columns(
                "sum(bytes) AS bytes",
                "sum(members) AS members",
                "min(low) AS low",
                "max(high) AS high",
            )
        )
    )
    parent = "OVER (PARTITION BY shiftright(shard, 1))"
    return buckets.selectExpr(
        "shard",
        "depth",
        "bytes AS shard_bytes",
        f"bytes > {limit} AND low < high AS splits",
        f"bytes > {limit} AND low = high AND members > 1 AS overflows",
        f"depth = {top} OR sum(bytes) {parent} > {limit} AND min(low) {parent} < max(high) {parent} AS reached",
    ).filter("reached")


def _hash(*values: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*values), 64 - HASH_BITS)


def _bucket_id_sql(hash_value: str, bits: int | str) -> str:
    return f"(shiftleft(1L, {bits}) | shiftright({hash_value}, {HASH_BITS} - {bits}))"
