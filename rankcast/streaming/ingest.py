"""Streaming ingestion of CSV exports into the training table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankcast.functions.columns import to_expr_columns
from rankcast.session import run_concurrently
from rankcast.sources.exports import (
    CSV_GLOB,
    FIELDS,
    BINARY_FILE_SCHEMA,
    read_archive_lines,
    read_folder_lines,
    parse_lines,
    quarantined_lines,
    select_valid_rows,
)
from rankcast.sources.storage import cached
from rankcast.sources.tables import file_stream_reader
from rankcast.streaming.running import start_foreach_batch
from rankcast.streaming.stores import AppendTable, KeyedTable


class ExportLoader:
    """Appends valid lines to ``runs`` and invalid lines to ``quarantine``, and records deliveries in a ledger.

    Files are deduplicated by name and content, so each delivery is loaded once even if it is resent.
    """

    _DELIVERY = ("file_name", "digest")
    _COUNTS = {
        "loaded_lines": "status = 'ok'",
        "non_winners": "finish_pos > 1",
        "quarantined_lines": "status <> 'ok'",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        fields_ddl = ", ".join(f"{field.name} {field.sql_type}" for field in FIELDS)
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("files_received", *self._COUNTS)
        )
        quarantine_ddl = "file_id bigint, file_name string, line_no bigint, status string, reason string, text string"
        self.runs = AppendTable(
            spark, folder, "runs", f"file_id bigint, line_no bigint, {fields_ddl}"
        )
        self.quarantine = AppendTable(spark, folder, "quarantine", quarantine_ddl)
        ledger_ddl = f"file_name string, digest string, {counts_ddl}"
        self._ledger = KeyedTable(
            spark, folder, "deliveries", ledger_ddl, self._DELIVERY
        )

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest a stream with the columns ``file_id``, ``file_name`` and ``file_bytes``."""
        hashed_files = files.selectExpr(
            "file_id", "file_name", "file_bytes", "sha2(file_bytes, 256) AS digest"
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self._store(
                batch,
                lambda ids: read_archive_lines(batch.join(ids, "file_id", "left_semi")),
                batch_id,
            )

        return start_foreach_batch(hashed_files, write_batch, self.folder, interval)

    def watch(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Ingest ``*.csv`` files as they arrive in a landing directory or its subdirectories.

        The stream contains only file paths, so files of any size are read in splits. Files are deduplicated by
        base name and a hash of their lines.
        """
        reader = file_stream_reader(self.spark).options(
            pathGlobFilter=CSV_GLOB, recursiveFileLookup=True
        )
        paths = reader.load(landing_dir, "binaryFile", BINARY_FILE_SCHEMA).select(
            "_metadata.file_path"
        )
        hash_exprs = [
            f"hex(bit_xor(xxhash64({salt}, line_no, text)))" for salt in (0, 1)
        ]

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(
                read_folder_lines(
                    self.spark, landing_dir, only=[path for (path,) in batch.collect()]
                )
            ) as lines:
                by_file = lines.groupBy(
                    "file_id",
                    *to_expr_columns(
                        "substring_index(file_name, '/', -1) AS file_name"
                    ),
                )
                files = by_file.agg(
                    *to_expr_columns(
                        f"concat_ws('-', {', '.join(hash_exprs)}) AS digest"
                    )
                )
                self._store(
                    files, lambda ids: lines.join(ids, "file_id", "left_semi"), batch_id
                )

        return start_foreach_batch(paths, write_batch, self.folder, interval)

    def _store(
        self,
        files: DataFrame,
        read_lines: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        key = list(self._DELIVERY)
        incoming = files.groupBy(key).agg(
            *to_expr_columns("min(file_id) AS file_id", "count(*) AS files_received")
        )
        existing = self._ledger.lookup(incoming, batch_id - 1)
        new_files = incoming.join(existing, key, "left_anti")
        parsed = parse_lines(read_lines(new_files.select("file_id")))
        aggs = to_expr_columns(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in self._COUNTS.items()
            )
        )
        file_counts = incoming.join(
            parsed.groupBy("file_id").agg(*aggs), "file_id", "left"
        ).drop("file_id")
        with cached(parsed):
            run_concurrently(
                self.spark,
                [
                    lambda: self.runs.append(select_valid_rows(parsed), batch_id),
                    lambda: self.quarantine.append(quarantined_lines(parsed), batch_id),
                    lambda: self._ledger.upsert(
                        self._totals(file_counts.unionByName(existing), key), batch_id
                    ),
                ],
            )

    def summary(self) -> DataFrame:
        """Return the number of files received, lines loaded and lines quarantined per file name."""
        return self._totals(self._ledger.read(), ["file_name"])

    def _totals(self, deliveries: DataFrame, group_cols: list[str]) -> DataFrame:
        sum_exprs = [
            f"nvl(sum({name}), 0) AS {name}"
            for name in ("files_received", *self._COUNTS)
        ]
        return deliveries.groupBy(group_cols).agg(*to_expr_columns(*sum_exprs))
