"""Shared storage utilities: scratch directories, reliable checkpoints and metadata for resumable jobs.

Paths are accessed through the Hadoop FileSystem API, so they can be on HDFS or an object store.
"""

import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
DONE_MARKER = "_DONE"
_SETTINGS_FILE = "_settings.json"


def child(folder: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return posixpath.join(str(folder), *parts)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Return a file or directory name that is unique across runs and attempts."""
    return f"{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return child(shared_folder(spark), unique_name(label))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage for intermediate tables, and delete it on exit."""
    folder = new_scratch_path(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return table.checkpoint()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def copy_into(spark: SparkSession, path: str, folder: str) -> str:
    """Copy a file into ``folder`` under a unique name and return the destination path."""
    label = re.sub(r"[^A-Za-z0-9.]+", "-", posixpath.basename(path))
    dest = child(folder, unique_name(label))
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, path),
        *_get_fs_and_path(spark, dest),
        delete_source,
        spark._jsc.hadoopConfiguration(),
    )
    return dest


def distribute_file(spark: SparkSession, path: str) -> str:
    """Make a shared file available to the driver and executors, and return the name to pass to ``SparkFiles.get``.

    Files on a mounted file system are read in place. Files on any other store are downloaded to each node's local
    disk and identified only by their base name, so that name must be unique.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return uri.getPath()
    spark.sparkContext.addFile(uri.toString())
    return hadoop_path.getName()


def safe_overwrite_writer(table: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` contains anything other than previous Spark output."""
    fs, hadoop_path = _get_fs_and_path(table.sparkSession, path)

    def count_paths(pattern: str) -> int:
        return len(fs.globStatus(hadoop_path.suffix(f"/{pattern}")) or ())

    if fs.exists(hadoop_path) and (
        fs.getFileStatus(hadoop_path).isFile()
        or count_paths("[^._]*") > count_paths("part-*")
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output, so it is not replaced"
        )
    return table.write.mode("overwrite")


def save_parquet(table: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any previous output, and read it back."""
    safe_overwrite_writer(table, path).options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_json_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a metadata dictionary to a JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata, sort_keys=True, default=str).encode())
    finally:
        stream.close()


def read_json_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by :func:`write_json_metadata`. Return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def mark_done(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``, since clusters may disable Spark's own ``_SUCCESS`` marker."""
    write_json_metadata(spark, child(folder, DONE_MARKER), {})


def is_done(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the completion marker written by :func:`mark_done`."""
    return exists(spark, child(folder, DONE_MARKER))


def read_run_settings(spark: SparkSession, folder: str) -> dict | None:
    """Return the settings saved in ``folder`` by :func:`bind_run_settings`, or None if there are none."""
    return read_json_metadata(spark, child(folder, _SETTINGS_FILE))


def bind_run_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Save a resumable job's settings, or check they match those saved, so different runs never share ``folder``."""
    saved_settings = read_run_settings(spark, folder)
    if saved_settings is None:
        write_json_metadata(spark, child(folder, _SETTINGS_FILE), settings)
    elif saved_settings != json.loads(json.dumps(settings, default=str)):
        raise ValueError(
            f"{folder} holds a run with other settings: {saved_settings}, not {settings}"
        )
