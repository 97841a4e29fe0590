"""Batch and streaming I/O for the racing tables, using explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rankcast.sources.storage import claim_output
from rankcast.spec import CATEGORIES, NUMERIC_FEATURES

BATCH_BYTES_PER_CORE = 128 << 20

_PREVIOUS_RACE_SCHEMA = "race_id bigint, race_date date, finish_pos int, margin double"
_FEATURE_SCHEMA = ", ".join(
    [
        *(f"{name} double" for name in NUMERIC_FEATURES),
        *(f"{name} string" for name in CATEGORIES),
    ]
)
PARAMETER_SCHEMA = (
    "alpha double, gamma double, learning_rate double, num_leaves int, min_data_in_leaf int, "
    "feature_fraction double, bagging_fraction double, bagging_freq int, lambda_l1 double, "
    "lambda_l2 double, max_depth int, max_bin int"
)
NODE_SCHEMA = (
    "tree_no bigint, node_no bigint, node_kind string, feature string, threshold double, "
    "left_categories array<string>, default_left boolean, left_child bigint, right_child bigint, "
    "leaf_value double, cover bigint, gain double"
)

SCHEMAS = {
    "race_runs": f"row_id bigint, loaded_at timestamp, {_PREVIOUS_RACE_SCHEMA}, {_FEATURE_SCHEMA}, remark string, "
    "next_top3 int",
    "run_exports": "file_id bigint, file_name string, received_at timestamp, file_bytes binary",
    "race_cards": "entry_id bigint, revision bigint, sent_at timestamp, card_race_id bigint, card_date date, "
    f"{_PREVIOUS_RACE_SCHEMA}, {_FEATURE_SCHEMA}",
    "card_results": "entry_id bigint, next_top3 int, posted_at timestamp",
    "score_log": f"score_id bigint, model_tag string, scored_at timestamp, fold int, {_PREVIOUS_RACE_SCHEMA}, "
    "true_label int, pred_prob double",
    "search_trials": "trial_id bigint, study_id bigint, trial_no bigint, started_at timestamp, "
    f"trial_state string, {PARAMETER_SCHEMA}",
    "trial_curves": "trial_id bigint, fold bigint, aucs array<double>",
    "model_packages": "package_name string, manifest string",
    "tree_nodes": f"package_name string, {NODE_SCHEMA}",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes any backlog in micro-batches sized to the cluster's parallelism."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each file once, including files added later."""
    # The streaming file source rejects a direct path to a single file, but accepts a glob that matches it.
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(table_path(data_dir, "{" + name + "}"))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame (settings, metrics or tree nodes) via Arrow to avoid running Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame as Parquet to ``<folder>/<name>`` and return the saved table.

    A rerun overwrites only that table; the rest of the folder is unaffected.
    """
    path = claim_output(df.sparkSession, folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
