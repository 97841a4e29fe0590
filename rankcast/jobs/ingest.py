"""Ingest CSV exports into a single typed table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rankcast.functions.columns import quote_identifiers
from rankcast.functions.csv_fields import LENIENT, STRICT, ParseOptions, split_fields
from rankcast.session import run_concurrently
from rankcast.sources.exports import (
    FIELDS,
    HEADER_COLUMNS,
    LINE_KEY,
    Field,
    parse_lines,
    quarantined_lines,
    read_lines,
    select_valid_rows,
)
from rankcast.sources.storage import cached
from rankcast.sources.tables import write_table


class IngestResult(NamedTuple):
    runs: DataFrame
    quarantine: DataFrame
    status: str = "ok"

    @property
    def lines(self) -> DataFrame:
        """All data lines with their ``status``. Parsed fields are null for quarantined lines."""
        loaded = self.runs.withColumn("status", lit(self.status))
        return self.quarantine.select(*LINE_KEY, "status").unionByName(
            loaded, allowMissingColumns=True
        )


def ingest_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    fields: Sequence[Field] = FIELDS,
    spellings: ParseOptions = STRICT,
) -> IngestResult:
    """Write valid lines to ``<output_dir>/runs`` and all others to ``<output_dir>/quarantine``.

    Both tables are rebuilt from the input, so reruns are idempotent.
    """
    with cached(
        parse_lines(
            read_lines(spark, input_dir, fields), fields=fields, spellings=spellings
        )
    ) as parsed:
        return write_parsed(parsed, output_dir, fields)


def write_parsed(
    parsed: DataFrame, output_dir: str, fields: Sequence[Field] = FIELDS
) -> IngestResult:
    """Write the ``runs`` and ``quarantine`` tables from one cached DataFrame of parsed lines."""
    writes = [
        lambda: write_table(select_valid_rows(parsed, fields), output_dir, "runs"),
        lambda: write_table(quarantined_lines(parsed), output_dir, "quarantine"),
    ]
    return IngestResult(*run_concurrently(parsed.sparkSession, writes))


def recover_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    fields: Sequence[Field] = FIELDS,
    spellings: ParseOptions = LENIENT,
) -> IngestResult:
    """Recover malformed lines that strict ingestion quarantines, from files that contain all the fields.

    Recovered lines go to ``<output_dir>/recovered``. Values that cannot be parsed with ``spellings`` are set to null,
    never imputed, and their fields are listed in ``lost_fields``. Repeated headers, lines with too many fields and
    undecodable lines go to ``<output_dir>/unrecovered`` with their raw text. Both tables are rebuilt from the input,
    so reruns are idempotent.
    """
    strict_parsed = parse_lines(
        read_lines(spark, input_dir, fields), fields=fields, with_source=True
    )
    malformed = strict_parsed.filter("status = 'bad_line'").select(
        *LINE_KEY, "file_name", "text", *HEADER_COLUMNS
    )
    is_header = f"{split_fields('text')} = {split_fields('header')}"
    status = f"""CASE WHEN {is_header} THEN 'header' WHEN size({split_fields('text')}) > header_fields THEN 'overlong'
                      WHEN status = 'ok' THEN 'recovered' ELSE 'undecodable' END"""
    reparsed = parse_lines(
        malformed, fields=fields, spellings=spellings, with_source=True, forgiving=True
    ).withColumns(
        {
            "status": expr(status),
            "reason": expr(f"IF({is_header}, 'the header once more', reason)"),
        }
    )
    columns = quote_identifiers(
        [*LINE_KEY, *(field.name for field in fields), "lost_fields"]
    )
    with cached(reparsed):
        writes = [
            lambda: write_table(
                reparsed.filter("status = 'recovered'").select(*columns),
                output_dir,
                "recovered",
            ),
            lambda: write_table(
                quarantined_lines(reparsed.filter("status <> 'recovered'")),
                output_dir,
                "unrecovered",
            ),
        ]
        return IngestResult(*run_concurrently(spark, writes), status="recovered")
