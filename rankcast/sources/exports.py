"""Read and parse Japanese CSV exports: CP932 files with varying headers, column orders and malformed data.

Exports come as files in a folder, or as an archive: a table of ``file_id``, ``file_name`` and
``file_bytes``. Both are converted to numbered lines that include their file's header. A small file is
read and numbered by one task. A large file in a folder is read in input splits, and only per-split metadata is
exchanged to compute line offsets, so reading a folder never shuffles its lines.

Predicate pushdown inlines upstream expressions into the filter, which here would repeat the decoding
and parsing many times. To prevent this, arrays are exploded with the ``_outer`` generators, from which Spark infers
no filter, and parsed values are emitted through a generator, which acts as a pushdown barrier.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    decode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from rankcast.functions.columns import (
    quote_identifiers,
    to_expr_columns,
    literal,
    quote_identifier,
)
from rankcast.functions.csv_fields import (
    STRICT,
    ParseOptions,
    split_fields,
    try_cast_value,
    replace_null_tokens,
)
from rankcast.operators.partitioning import ensure_parallelism
from rankcast.sources.storage import reliable_checkpoint, uri_path
from rankcast.sources.tables import create_small_dataframe
from rankcast.spec import RACE_SPEC, ColumnSpec, Features


class Field(NamedTuple):
    header: str
    name: str
    sql_type: str


# Export schema: the exact header name, target column name and SQL type of each field.
FIELDS = (
    Field("前走レースID(新/馬番無)", "race_id", "bigint"),
    Field("前走日付", "race_date", "date"),
    Field("前走確定着順", "finish_pos", "int"),
    Field("前走着差タイム", "margin", "double"),
    Field("馬体重", "body_weight", "double"),
    Field("馬体重増減", "weight_change", "double"),
    Field("斤量", "carried_weight", "double"),
    Field("斤量体重比", "carried_ratio", "double"),
    Field("キャリア", "career_starts", "double"),
    Field("間隔", "rest_interval", "double"),
    Field("休み明け～戦目", "starts_since_break", "double"),
    Field("性別", "sex", "string"),
    Field("next_top3", "next_top3", "int"),
)

# Java's name for CP932. Its "shift_jis" charset would decode the U+FF5E in one of the headers as U+301C.
CHARSET = "windows-31j"
WHOLE_FILE_BYTES = 8 << 20
LINES_PER_CHUNK = 1000
BROADCAST_SPLIT_BYTES = 256 << 20
LINE_KEY = ("file_id", "line_no")
CSV_GLOB = "*.[cC][sS][vV]"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
HEADER_COLUMNS = ("header", "header_fields", "positions")

_LINE_COLUMNS = ("file_id", "file_name", "line_no", "text", *HEADER_COLUMNS)
_DECODER_SETTINGS = (
    "spark.sql.legacy.javaCharsets",
    "spark.sql.legacy.codingErrorAction",
)
_DECODER_LOCK = threading.Lock()


def fields_for(features: Features) -> tuple[Field, ...]:
    """Return the standard fields plus one per additional feature, using the feature name as its header."""
    standard_names = {field.name for field in FIELDS}
    extra_names = [name for name in features.names if name not in standard_names]
    return (
        *FIELDS,
        *(
            Field(name, name, "string" if name in features.categorical else "double")
            for name in extra_names
        ),
    )


def read_lines(
    spark: SparkSession, path: str, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Read CSV lines recursively from a folder, or from a Parquet archive if the path ends in ``.parquet``.

    Columns: ``file_id``, ``file_name``, ``line_no`` (1 is the header; blank lines count), ``text``, ``header``,
    ``header_fields`` (the header's field count) and ``positions`` (each field's 1-based header index, or 0 if missing).
    A zero-byte file yields one empty line.
    """
    if not path.rstrip("/").endswith(".parquet"):
        return read_folder_lines(spark, path, fields)
    archive = spark.read.schema(
        "file_id bigint, file_name string, file_bytes binary"
    ).parquet(path)
    return read_archive_lines(ensure_parallelism(archive, ["file_id"]), fields)


def read_archive_lines(files: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Read a table of whole files as in :func:`read_lines`, repartitioning large files' lines for parallel parsing."""
    is_large = coalesce(length("file_bytes"), lit(0)) > WHOLE_FILE_BYTES
    large_file_lines = _read_whole_file_lines(files.filter(is_large), fields)
    large_file_lines = large_file_lines.repartition(
        "file_id", expr(f"line_no DIV {LINES_PER_CHUNK}")
    )
    return _read_whole_file_lines(files.filter(~is_large), fields).union(
        large_file_lines
    )


def read_folder_lines(
    spark: SparkSession,
    folder: str,
    fields: Sequence[Field] = FIELDS,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Recursively read a folder's ``*.csv`` files, of any size, as in :func:`read_lines`.

    ``file_name`` is the path relative to the folder. A top-level file with a numeric name, such as ``42.csv``, uses
    that number as its ``file_id``; other files use a hash of their relative path.

    Args:
        only: The URIs of the files to read. Defaults to all files.
    """
    paths = (
        [folder]
        if only is None
        else [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in only]
    )
    root = uri_path(spark, folder)
    read_options = {"pathGlobFilter": CSV_GLOB, "recursiveFileLookup": True}
    files = spark.read.load(paths, "binaryFile", BINARY_FILE_SCHEMA, **read_options)
    file_sizes = files.select(_relative_path(root, "_metadata.file_path"), "length")
    small_files = files.filter(f"length <= {WHOLE_FILE_BYTES}").select(
        _relative_path(root, "_metadata.file_path"), "content"
    )
    # Spark includes empty files in the file listing but skips them when scanning.
    file_names = create_small_dataframe(
        spark, zip(files.inputFiles()), "uri string"
    ).select(_relative_path(root, "uri"))
    empty_files = file_names.join(file_sizes, "file_name", "anti").withColumn(
        "content", lit(b"")
    )
    lines = _read_whole_file_lines(
        _with_file_id(small_files.union(empty_files)).withColumnRenamed(
            "content", "file_bytes"
        ),
        fields,
    )
    if file_sizes.filter(f"length > {WHOLE_FILE_BYTES}").count() == 0:
        return lines
    # The text source preserves the raw bytes, and multibyte CP932 characters never contain a newline byte.
    large_file_lines = spark.read.text(paths, lineSep="\n", **read_options).filter(
        f"_metadata.file_size > {WHOLE_FILE_BYTES}"
    )
    return lines.union(_read_split_file_lines(large_file_lines, root, fields))


def _read_whole_file_lines(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    decoded = _with_decoded_text(files, "file_bytes").selectExpr(
        "file_id",
        "file_name",
        r"split(regexp_replace(text, r'(\r?\n|\r)\z', ''), '\r?\n', -1) AS lines",
    )
    return (
        _with_header_positions(decoded.selectExpr("*", "lines[0] AS header"), fields)
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (at, text)")
        .withColumn("line_no", expr("at + 1L"))
        .select(*_LINE_COLUMNS)
    )


def _read_split_file_lines(
    text_df: DataFrame, root: str, fields: Sequence[Field]
) -> DataFrame:
    """Number lines in two scans: count each input split's lines without decoding, then apply the split offsets."""
    split_key = ["file_path", "file_block_start", "file_block_length"]
    raw_lines = text_df.selectExpr(
        *(f"_metadata.{name}" for name in split_key),
        "monotonically_increasing_id() AS serial",
        "binary(value) AS bytes",
    )
    file_window = "OVER (PARTITION BY file_path ORDER BY file_block_start)"
    agg_exprs = (
        "count(*) AS line_count",
        "min(serial) AS first_serial",
        "min_by(bytes, serial) AS opening",
    )
    splits = (
        raw_lines.groupBy(split_key)
        .agg(*to_expr_columns(*agg_exprs))
        .selectExpr(
            "* EXCEPT (opening)",
            f"sum(line_count) {file_window} - line_count AS before",
            f"first(opening) {file_window} AS top",
        )
    )
    text = regexp_replace("text", r"\r\z", "")
    splits = (
        _with_decoded_text(splits, "top")
        .select("*", text.alias("header"), _relative_path(root, "file_path"))
        .drop("text")
    )
    splits = reliable_checkpoint(_with_header_positions(_with_file_id(splits), fields))
    if (
        splits.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
        <= BROADCAST_SPLIT_BYTES
    ):
        splits = broadcast(splits)
    line_no_expr = """IF(serial - first_serial BETWEEN 0 AND line_count - 1, before + serial - first_serial + 1,
                    raise_error('The files were split differently when they were read again'))"""
    return (
        _with_decoded_text(raw_lines.join(splits, split_key, "left"), "bytes")
        .withColumns({"line_no": expr(line_no_expr), "text": text})
        .select(*_LINE_COLUMNS)
    )


def _relative_path(root: str, uri_col: str) -> Column:
    """Convert a file URI to ``file_name``: the path relative to ``root``, or the base name if it is ``root``."""
    path = regexp_replace(uri_col, "^[^/]*:(//[^/]*)?", "")
    prefix = root.rstrip("/") + "/"
    relative = when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))
    relative = relative.when(path == root, substring_index(path, "/", -1)).otherwise(
        path
    )
    return url_decode(replace(relative, lit("+"), lit("%2B"))).alias("file_name")


def _with_file_id(files: DataFrame) -> DataFrame:
    numeric_id_expr = r"try_cast(regexp_extract(file_name, r'\A(0|-?[1-9][0-9]*)\.csv\z', 1) AS BIGINT)"
    return files.withColumn(
        "file_id", expr(f"coalesce({numeric_id_expr}, xxhash64(file_name))")
    )


def _with_decoded_text(df: DataFrame, source: str) -> DataFrame:
    """Decode a binary column into ``text``, replacing invalid CP932 bytes with U+FFFD.

    This requires two legacy Spark configs. Spark reads them when the expression is resolved, so they
    are restored immediately afterwards.
    """
    conf = df.sparkSession.conf
    with _DECODER_LOCK:
        original_conf = {name: conf.get(name) for name in _DECODER_SETTINGS}
        try:
            for name in original_conf:
                conf.set(name, "true")
            return df.withColumn("text", decode(source, CHARSET)).drop(source)
        finally:
            for name, value in original_conf.items():
                conf.set(name, value)


def _with_header_positions(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the ``header_fields`` and ``positions`` columns, derived from ``header``."""
    header_names_expr = f"IF(header = '', array(), {split_fields('header')})"
    expected_headers = lit([field.header for field in fields])
    return files.withColumns(
        {"_names": expr(header_names_expr), "_wanted": expected_headers}
    ).selectExpr(
        "* EXCEPT (_names, _wanted)",
        "size(_names) AS header_fields",
        "transform(_wanted, name -> int(array_position(_names, name))) AS positions",
    )


def parse_lines(
    lines: DataFrame,
    required: Iterable[str] | None = None,
    fields: Sequence[Field] = FIELDS,
    *,
    spellings: ParseOptions = STRICT,
    with_source: bool = False,
    forgiving: bool = False,
) -> DataFrame:
    """Parse each non-empty data line into typed columns and add a validation status.

    ``status`` is 'missing_columns' if the file lacks a required field (by default all are required), 'bad_line'
    if the line has invalid CP932, more fields than its header or a value that fails to cast, and otherwise
    'ok'. Only 'ok' lines have values; the others have a ``reason`` and their raw ``text``. ``absent`` lists
    every field missing from the file.

    Args:
        with_source: Also keep every line's ``text``, the ``HEADER_COLUMNS``, and the header lines, whose status is
            null. The result can then be used in place of ``lines``, which avoids a second scan.
        forgiving: Set uncastable values to null instead of rejecting the line; list their fields in ``lost_fields``.
    """
    names = [field.name for field in fields]
    required = names if required is None else list(required)
    unknown_names = [name for name in required if name not in names]
    if unknown_names:
        raise ValueError(f"No export field is declared for: {', '.join(unknown_names)}")

    text_exprs = [
        f"{replace_null_tokens(f'get(parts, positions[{i}] - 1)')} AS _text{i}"
        for i in range(len(fields))
    ]
    cast_exprs = [
        f"{try_cast_value(f'_text{i}', field.sql_type, spellings)} AS _value{i}"
        for i, field in enumerate(fields)
    ]
    is_missing = {name: f"positions[{i}] = 0" for i, name in enumerate(names)}
    cast_failed = {
        name: f"_text{i} IS NOT NULL AND _value{i} IS NULL"
        for i, name in enumerate(names)
    }

    def matching_names_sql(
        conditions: dict[str, str], field_names: Iterable[str]
    ) -> str:
        return ", ".join(
            [
                *(
                    f"IF({conditions[name]}, {literal(name)}, NULL)"
                    for name in field_names
                ),
                "string(NULL)",
            ]
        )

    def missing_fields_sql(field_names: Iterable[str]) -> str:
        return f"IF(array_contains(positions, 0), array_compact(array({matching_names_sql(is_missing, field_names)})), array())"

    output_exprs = [
        "IF(line_no = 1, NULL, IF(reason IS NULL, 'ok', IF(lacking = '', 'bad_line', 'missing_columns'))) AS status",
        "reason",
        *(
            ["text", *HEADER_COLUMNS]
            if with_source
            else ["IF(reason IS NULL, NULL, text) AS text"]
        ),
        "_absent AS absent",
        *(
            f"IF(reason IS NULL, _value{i}, NULL) AS {quote_identifier(name)}"
            for i, name in enumerate(names)
        ),
        *(
            [
                f"array_compact(array({matching_names_sql(cast_failed, names)})) AS lost_fields"
            ]
            if forgiving
            else []
        ),
    ]
    # Lambdas are interpreted without codegen, so the fields use plain expressions. Whole-stage codegen would fuse them
    # into a method too large for the JVM to compile; a projection with ``array_compact`` gets its own small methods.
    return (
        lines.filter(
            "line_no = 1 OR text <> ''" if with_source else "line_no > 1 AND text <> ''"
        )
        .selectExpr("*", f"{split_fields('text')} AS parts")
        .selectExpr(
            "* EXCEPT (parts)",
            "size(parts) AS line_fields",
            *text_exprs,
            f"{missing_fields_sql(names)} AS _absent",
        )
        .selectExpr(
            "*",
            *cast_exprs,
            f"concat_ws(', ', {missing_fields_sql(required)}) AS lacking",
        )
        .selectExpr(
            "*",
            f"concat_ws(', ', {matching_names_sql(cast_failed, [] if forgiving else names)}) AS misfits",
        )
        .selectExpr(
            "*",
            """CASE WHEN lacking <> '' THEN concat('the file lacks ', lacking)
                    WHEN contains(text, '\N{REPLACEMENT CHARACTER}') THEN 'not valid CP932'
                    WHEN line_fields > header_fields THEN 'more fields than the header'
                    WHEN misfits <> '' THEN concat('no valid value for ', misfits) END AS reason""",
        )
        .selectExpr(
            "file_id",
            "file_name",
            "line_no",
            f"inline_outer(array(struct({', '.join(output_exprs)})))",
        )
    )


def select_valid_rows(parsed: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Return the valid typed rows, keyed by ``file_id`` and ``line_no``."""
    field_cols = quote_identifiers(field.name for field in fields)
    return parsed.filter("status = 'ok'").select(*LINE_KEY, *field_cols)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their location, status, reason and raw text."""
    return parsed.filter("status <> 'ok'").select(
        "file_id", "file_name", "line_no", "status", "reason", "text"
    )


def with_extra_fields(parsed: DataFrame) -> DataFrame:
    """Add ``extra_names`` and ``extra_values`` for header columns that match no declared field."""
    with_positions = parsed.selectExpr(
        "*", "array_except(sequence(1, header_fields), positions) AS _places"
    )
    names_expr, values_expr = (
        f"IF(size(_places) > 0, {split_fields(col_name)}, NULL)"
        for col_name in ("header", "text")
    )
    return with_positions.selectExpr(
        "*",
        f"inline_outer(array(struct({names_expr} AS _names, {values_expr} AS _parts)))",
    ).selectExpr(
        "* EXCEPT (_places, _names, _parts)",
        "transform(_places, at -> _names[at - 1]) AS extra_names",
        f"transform(_places, at -> {replace_null_tokens('get(_parts, at - 1)')}) AS extra_values",
    )


def absent_columns(parsed: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return ``file_id, column_name`` for each missing required column. Expects lines parsed ``with_source``."""
    missing = parsed.filter("line_no = 1").selectExpr(
        "file_id", "explode(absent) AS column_name"
    )
    return missing.filter(col("column_name").isin(*required_cols))


def check_columns(
    lines: DataFrame, spec: ColumnSpec = RACE_SPEC, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Report each field's role, presence and header position per file, with the file's field and line counts."""
    names = lit([field.name for field in fields])
    roles = lit([spec.roles.get(field.name, "unused") for field in fields])
    return (
        lines.groupBy("file_id", "header_fields", "positions")
        .agg(expr("count_if(line_no > 1 AND text <> '') AS data_lines"))
        .selectExpr("*", "posexplode_outer(positions) AS (at, position)")
        .withColumns({"column_name": names[col("at")], "column_role": roles[col("at")]})
        .selectExpr(
            "file_id",
            "column_name",
            "column_role",
            "position > 0 AS present",
            "nullif(position, 0) AS header_position",
            "header_fields",
            "data_lines",
        )
    )
