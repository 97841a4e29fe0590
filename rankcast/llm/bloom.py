"""A blocked Bloom filter made of built-in functions, and a join that it makes cheap.

A key's hash picks one block of eight 64-bit words, and sets one bit in each (Putze, Sanders and Singler 2007).
The filter is a table of blocks, so a probe is one broadcast lookup and eight bit tests.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, pmod, xxhash64

from rankcast.operators.joins import join_skewed
from rankcast.sources.storage import reliable_checkpoint

WORD_COLUMNS = [f"_bloom_word{index}" for index in range(8)]
BITS_PER_KEY = 16
# 64 MiB of bits, whatever the number of keys. A fuller filter passes more false hits, but never loses a true one.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    key: str
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(
        cls, table: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> BlockedBloomFilter:
        """The filter of a table's column ``key``. The table is read twice."""
        count = min(
            max(math.ceil(table.count() * BITS_PER_KEY / (64 * len(WORD_COLUMNS))), 1),
            max_blocks,
        )
        bits = [
            expr(f"bit_or({_bit_mask_sql(index)})").alias(word)
            for index, word in enumerate(WORD_COLUMNS)
        ]
        return cls(
            key,
            count,
            reliable_checkpoint(
                _with_bloom_hash(table, key, count).groupBy("_bloom_block").agg(*bits)
            ),
        )

    def possible_hits(self, rows: DataFrame) -> DataFrame:
        """Every row whose key is in the filter, and a few others."""
        return self._probe(rows, hit=True)

    def sure_misses(self, rows: DataFrame) -> DataFrame:
        """All rows that are not possible hits."""
        return self._probe(rows, hit=False)

    def _probe(self, rows: DataFrame, hit: bool) -> DataFrame:
        all_set = expr(
            " AND ".join(
                f"({word} & {_bit_mask_sql(index)}) != 0"
                for index, word in enumerate(WORD_COLUMNS)
            )
        )
        probed = _with_bloom_hash(rows, self.key, self.block_count).join(
            broadcast(self.blocks), "_bloom_block", "left"
        )
        return probed.filter(coalesce(all_set, lit(False)) == hit).select(rows.columns)


def bloom_filter_join(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """``join_skewed`` for wide rows of which few have a summary: the others are not shuffled at all.

    The rows are read twice and the summary more often, so the summary should be materialised.
    """
    bloom = BlockedBloomFilter.of(summary, key)
    joined = join_skewed(bloom.possible_hits(rows), summary, [key])
    return joined.unionByName(bloom.sure_misses(rows), allowMissingColumns=True)


def _with_bloom_hash(rows: DataFrame, key: str, block_count: int) -> DataFrame:
    hashed = rows.withColumn("_bloom_hash", xxhash64(key))
    return hashed.withColumn(
        "_bloom_block", pmod(xxhash64("_bloom_hash"), lit(block_count))
    )


def _bit_mask_sql(index: int) -> str:
    return (
        f"shiftleft(1L, CAST(shiftrightunsigned(_bloom_hash, {6 * index}) & 63 AS INT))"
    )
