"""Shared storage: output folders, checkpoints and small metadata files.

All I/O uses the session's Hadoop file systems, so any path that Spark can read is supported.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

OUTPUT_DIR_CONF_KEY = "spark.rankcast.output.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _default_local_folder(spark, "checkpoints")
    )
    if not folder:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder, for tables that can be cleaned up with the checkpoints."""
    return f"{get_checkpoint_folder(spark)}/rankcast/{prefix}-{uuid.uuid4().hex}"


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Log and return a unique default output path, under the root configured by ``OUTPUT_DIR_CONF_KEY`` if set."""
    if root := spark.conf.get(OUTPUT_DIR_CONF_KEY, None) or _default_local_folder(
        spark, "output"
    ):
        folder = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        log.info("Writing to %s", folder)
    else:
        folder = new_temp_folder(spark, prefix)
        log.warning(
            "Writing to %s. Set %s to keep results apart from checkpoints",
            folder,
            OUTPUT_DIR_CONF_KEY,
        )
    return folder


def _default_local_folder(spark: SparkSession, name: str) -> str | None:
    """Return a default folder under ``RANKCAST_LOCAL_DIR`` or the Spark warehouse; None outside local mode."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        return None
    return f"{os.environ.get('RANKCAST_LOCAL_DIR') or spark.conf.get('spark.sql.warehouse.dir') + '/rankcast'}/{name}"


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an expensive DataFrame to reliable storage so that it survives executor loss."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of the ``with`` block and unpersist it on exit."""
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def partition_folder(parent: str, name: str, value: object) -> str:
    """Return the ``name=value`` partition path, with the value URL-encoded to prevent path traversal."""
    return f"{parent}/{name}={quote(str(value), safe='')}"


def claim_output(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return ``<folder>/<name>`` as an output path that reruns may overwrite.

    A sibling marker file records that this library owns the path. An existing path without a marker raises
    ``FileExistsError``, so a misconfigured output folder cannot overwrite unrelated data.
    """
    path = f"{folder}/{name}"
    marker_path = f"{folder}/_{name}.rankcast"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by rankcast; choose another output folder"
            )
        write_text(spark, marker_path, "")
    return path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass Hadoop's local checksum files, which would make a manually edited manifest fail to load.
    if is_instance_of(
        spark.sparkContext._gateway, file_system, "org.apache.hadoop.fs.LocalFileSystem"
    ):
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the path component of the qualified URI: absolute, URL-encoded, and without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the POSIX path if ``path`` is on a local or mounted file system, otherwise None."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def max_name_in_folder(spark: SparkSession, folder: str) -> str | None:
    """Return the lexicographically last name in a folder, or None if the folder is empty or missing."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{folder}/*")
    matches = file_system.globStatus(pattern)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a single small UTF-8 file at exactly ``path``, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content.encode("utf-8"))
    finally:
        stream.close()
