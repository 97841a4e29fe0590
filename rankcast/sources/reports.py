"""Spreadsheet-ready CSV reports.

A report is a folder of part files under a fixed name inside the output folder. Each file is UTF-8 and
starts with a byte-order mark (BOM) and a header row. Without the BOM, spreadsheets garble Japanese text.
Rewriting a report overwrites only that report. With ``by``, the output is partitioned by those
columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    log10,
    posexplode,
    printf,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from rankcast.functions.columns import quote_identifiers, column, number
from rankcast.functions.csv_fields import split_fields
from rankcast.sources.exports import FIELDS
from rankcast.sources.storage import claim_output, mounted_path, write_text
from rankcast.spec import RACE_SPEC, ColumnSpec

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Report names.
PREDICTIONS_FILE = "predictions.csv"
IMPORTANCE_FILE = "feature_importance.csv"
PROBABILITY_BINS_FILE = "probability_bin_analysis.csv"
ANNOTATED_FILE = "annotated.csv"

# Longer exports are split into multiple files to stay within spreadsheet row limits.
ANNOTATED_LINES = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_HEADERS = {field.name: field.header for field in FIELDS}


def write_report(df: DataFrame, folder: str, name: str, by: Sequence[str] = ()) -> str:
    """Write a DataFrame as a CSV report, with null and NaN as empty fields, and return its path."""
    value_cols = [
        (number if field.dataType == DoubleType() else column)(field.name).alias(
            field.name
        )
        for field in df.schema
        if field.name not in by
    ]
    first_col = next(name for name in df.columns if name not in by)
    with_bom = df.select(*value_cols, *quote_identifiers(by)).withColumnRenamed(
        first_col, BYTE_ORDER_MARK + first_col
    )
    path = claim_output(df.sparkSession, folder, name)
    writer = with_bom.write.partitionBy(*by).options(
        partitionOverwriteMode="static", **_CSV_OPTIONS
    )
    writer.csv(path, mode="overwrite")
    return path


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report. The schema must list the columns in file order, plus any ``by`` partition columns."""
    return spark.read.schema(schema).options(mode="FAILFAST", **_CSV_OPTIONS).csv(path)


def prediction_columns(scored: DataFrame, spec: ColumnSpec = RACE_SPEC) -> list[str]:
    """Return the prediction report columns present in ``scored``, in file order."""
    report_cols = (
        spec.group,
        spec.position,
        spec.margin,
        "true_label",
        "pred_prob",
        "pred_label",
    )
    return [name for name in report_cols if name in scored.columns]


def write_predictions(
    scored: DataFrame,
    folder: str,
    spec: ColumnSpec = RACE_SPEC,
    by: Sequence[str] = (),
    key: Sequence[str] = (),
) -> str:
    """Write predictions in parallel, using the export header names, with any ``key`` columns first."""
    predictions = scored.select(
        *quote_identifiers([*key, *prediction_columns(scored, spec), *by])
    )
    return write_report(
        predictions.withColumnsRenamed(_EXPORT_HEADERS), folder, PREDICTIONS_FILE, by
    )


def write_annotated(scored: DataFrame, folder: str) -> str:
    """Write the original ``header`` and line ``text`` with prediction columns appended, partitioned by ``file_id``."""
    partition_cols = ["file_id", "part"]
    padding = expr(f"repeat(',', header_fields - size({split_fields('text')}))")
    line = concat_ws(",", concat("text", padding), "pred_prob", "pred_label")
    header = concat(lit(BYTE_ORDER_MARK), "header", lit(",pred_prob,pred_label"))
    is_first = (
        row_number().over(Window.partitionBy(partition_cols).orderBy("line_no")) == 1
    )
    lines = (
        scored.withColumn("part", expr(f"line_no DIV {ANNOTATED_LINES}"))
        .withColumn(
            "texts", when(is_first, F.array(header, line)).otherwise(F.array(line))
        )
        # The window already produces this ordering, so Spark does not add a second sort.
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_no", posexplode("texts"))
    )
    # The lines are already CSV. Valid ones never contain U+FFFD, so using it for every special character avoids quoting.
    verbatim_options = dict.fromkeys(
        ("sep", "quote", "escape", "comment"), "\N{REPLACEMENT CHARACTER}"
    ) | {"header": False}
    path = claim_output(scored.sparkSession, folder, ANNOTATED_FILE)

    def overwrite_report(df: DataFrame, options: dict[str, object]) -> None:
        writer = df.write.partitionBy(*partition_cols).options(
            partitionOverwriteMode="static", **options
        )
        writer.csv(path, mode="overwrite")

    if root := mounted_path(scored.sparkSession, path):
        overwrite_report(
            lines.limit(0), {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        )
        _write_to_mounted_fs(lines, root)
        write_text(scored.sparkSession, f"{path}/_SUCCESS", "")
    else:
        # Spark's writer would sort only by the partition columns, which may reorder the lines within a file.
        overwrite_report(
            lines.sortWithinPartitions(*partition_cols, "line_no", "pos").select(
                *partition_cols, "col"
            ),
            _CSV_OPTIONS | verbatim_options,
        )
    return path


def _write_to_mounted_fs(lines: DataFrame, root: str) -> None:
    """Write sorted ``file_id, part, col`` rows directly from each task, one file per partition folder.

    Without its native library, Hadoop spawns a ``chmod`` process for every folder and file on a mounted file system,
    and it always commits folders sequentially. With one folder per export, that takes far longer than the write.
    Completed files are atomically renamed to a fixed name, so task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(array.to_numpy(False).tolist() for array in batch.columns))
        )
        file_count = 0
        for file_count, (partition_path, partition_rows) in enumerate(
            groupby(rows, itemgetter(0)), 1
        ):
            temp_path = Path(root, partition_path, f".{uuid.uuid4().hex}")
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("w", encoding="utf-8", newline="") as file:
                file.writelines(f"{text}\n" for _, text in partition_rows)
            temp_path.replace(temp_path.with_name("part-00000.csv"))
        yield pa.record_batch({"files": [file_count]})

    partition_path_expr = "concat('file_id=', coalesce(string(file_id), '__HIVE_DEFAULT_PARTITION__'), '/part=', part) AS place"
    lines.selectExpr(partition_path_expr, "col").mapInArrow(
        write_partition, "files bigint"
    ).collect()


def write_importance(ranking: DataFrame, folder: str, by: Sequence[str] = ()) -> str:
    """Write feature importances as one file per group, most important first."""
    ordered = _repartition_per_group(ranking, by, "place")
    return write_report(
        ordered.select("feature", "importance", *quote_identifiers(by)),
        folder,
        IMPORTANCE_FILE,
        by,
    )


def write_probability_bins(bins: DataFrame, folder: str, by: Sequence[str] = ()) -> str:
    """Write calibration bins as one file per group. The ``accuracy`` column holds the bin's positive rate."""
    report = _repartition_per_group(bins, by, "bin_no").select(
        _range_label(col("bin_left"), col("bin_right")).alias("prob_bin"),
        col("row_count").alias("count"),
        "positive_count",
        col("positive_rate").alias("accuracy"),
        "bin_center",
        *quote_identifiers(by),
    )
    return write_report(report, folder, PROBABILITY_BINS_FILE, by)


def _range_label(left: Column, right: Column) -> Column:
    """Format a right-closed interval such as ``(0.512, 0.538]``, with extra decimals for narrow intervals."""
    decimals = greatest(lit(3), 1 - floor(log10(right - left)))
    return printf(format_string("(%%.%df, %%.%df]", decimals, decimals), left, right)


def _repartition_per_group(
    df: DataFrame, by: Sequence[str], sort_col: str
) -> DataFrame:
    """Repartition by group and sort within partitions. Intended for tables with a fixed number of rows per group."""
    keys = quote_identifiers(by)
    return (df.repartition(*keys) if keys else df.repartition(1)).sortWithinPartitions(
        *keys, sort_col
    )
