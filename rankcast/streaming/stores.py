"""Parquet tables with exactly-once micro-batch writes, without a transactional table format.

Each batch writes its own directory followed by a commit marker. Readers see only committed batches, and
a batch replayed after a restart is skipped if its marker already exists.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from rankcast.functions.columns import quote_identifiers
from rankcast.operators.ordering import top_n_per_group
from rankcast.sources.storage import (
    cached,
    claim_output,
    exists,
    max_name_in_folder,
    read_text,
    write_text,
)
from rankcast.sources.tables import create_small_dataframe

MAX_RANGES = 4096
MAX_VERSIONS = 16


class _BatchFolders:
    def __init__(self, spark: SparkSession, folder: str, name: str, columns: str):
        self.spark = spark
        self.path = claim_output(spark, folder, name)
        self._empty = create_small_dataframe(spark, [], columns)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return int(max_name_in_folder(self.spark, f"{self.path}/_committed") or -1)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_committed/{batch_id:020d}"

    def _read(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories, including the ``batch`` partition column."""
        if not paths:
            return self._empty.withColumn("batch", lit(0))
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(
            *quote_identifiers(self._empty.columns), "batch"
        )


class AppendTable(_BatchFolders):
    """An append-only table written in micro-batches."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if not exists(self.spark, self._marker(batch_id)):
            # Overwrite any partial output from a failed attempt at this batch.
            rows.to(self._empty.schema).write.mode("overwrite").parquet(
                self._folder(batch_id)
            )
            write_text(self.spark, self._marker(batch_id), "")

    def read(self) -> DataFrame:
        return self._read(
            [self._folder(batch_id) for batch_id in range(self.last_batch() + 1)]
        ).drop("batch")


class KeyedTable(_BatchFolders):
    """A merge-on-read table with one row per key that supports micro-batch upserts and deletes.

    Rows are partitioned by range, and a batch reads and writes only the affected ranges. It writes only its changes
    until a range has ``MAX_VERSIONS`` directories and is compacted into one. It also writes a manifest of the batches
    in each range. Directories not referenced by the latest two manifests can be removed by a retention policy.

    Args:
        ranged_by: Integer SQL expression to partition by, constant per key and shared by rows that arrive together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        columns: str,
        key: Sequence[str],
        ranged_by: str = "0",
    ):
        super().__init__(spark, folder, name, f"{columns}, deleted boolean")
        self.key = list(key)
        self._range = expr(f"string(pmod(coalesce({ranged_by}, 0), {MAX_RANGES}))")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one row per changed key. A key is deleted if its optional ``deleted`` column is true."""
        if exists(self.spark, self._marker(batch_id)):
            return
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", lit(False))
        manifest = self._batches(batch_id - 1)
        with cached(
            changes.to(self._empty.schema).withColumn("batch", lit(batch_id))
        ) as rows:
            affected = self._ranges(rows)
            if to_compact := [
                name for name in affected if len(manifest.get(name, ())) >= MAX_VERSIONS
            ]:
                compacted = self._current(
                    self._versions(manifest, to_compact).union(
                        rows.filter(self._range.isin(to_compact))
                    )
                )
                rows = rows.filter(~self._range.isin(to_compact)).union(compacted)
            partitioned = (
                rows.drop("batch")
                .withColumn("range", self._range)
                .hint("rebalance", "range")
            )
            writer = partitioned.write.partitionBy("range").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(self._folder(batch_id), mode="overwrite")
        manifest |= {
            name: [*([] if name in to_compact else manifest.get(name, [])), batch_id]
            for name in affected
        }
        write_text(
            self.spark, f"{self._folder(batch_id)}/_ranges.json", json.dumps(manifest)
        )
        write_text(self.spark, self._marker(batch_id), "")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read a snapshot of the table as of the given batch, defaulting to the latest."""
        manifest = self._batches(self.last_batch() if as_of is None else as_of)
        return self._merged(manifest, list(manifest), lambda df: df)

    def lookup(
        self,
        keys_df: DataFrame,
        as_of: int,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the rows matching ``keys_df`` as of the given batch, scanning only their range partitions.

        Args:
            row_filter: Replaces the key filter within those ranges. It must keep all versions of a key or none.
        """
        manifest = self._batches(as_of)
        ranges = self._ranges(keys_df) if manifest else []
        return self._merged(
            manifest,
            ranges,
            row_filter or (lambda df: df.join(keys_df, self.key, "left_semi")),
        )

    def _batches(self, as_of: int) -> dict[str, list[int]]:
        return (
            json.loads(read_text(self.spark, f"{self._folder(as_of)}/_ranges.json"))
            if as_of >= 0
            else {}
        )

    def _ranges(self, rows: DataFrame) -> list[str]:
        return [row[0] for row in rows.select(self._range).distinct().collect()]

    def _versions(
        self, manifest: dict[str, list[int]], ranges: Iterable[str]
    ) -> DataFrame:
        return self._read(
            [
                f"{self._folder(batch_id)}/range={name}"
                for name in ranges
                for batch_id in manifest.get(name, ())
            ]
        )

    def _merged(
        self,
        manifest: dict[str, list[int]],
        ranges: Sequence[str],
        row_filter: Callable,
    ) -> DataFrame:
        df = self._versions(manifest, ranges)
        num_versions = max((len(manifest.get(name, ())) for name in ranges), default=0)
        if num_versions:
            df = row_filter(df).select(*quote_identifiers(df.columns))
        return (
            self._current(df) if num_versions > 1 else df.filter("NOT deleted")
        ).drop("batch", "deleted")

    def _current(self, versions: DataFrame) -> DataFrame:
        return (
            top_n_per_group(versions, self.key, [desc("batch")], 1)
            .filter("NOT deleted")
            .drop("place")
        )
