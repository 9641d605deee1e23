"""Shared storage for versioned outputs, scratch tables and small JSON documents.

All I/O uses the Hadoop FileSystem API, so paths may be local, on HDFS or in an object store, and
no data that a job needs later depends on a single executor. An output is replaced by adding a
version to its *store*, a folder of versions. Readers switch atomically and nothing is deleted.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_COMPLETE = "_COMPLETE"

# Maps each DataFrame returned by :func:`materialize` to its scratch folder.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Scratch folders created by the current thread in its innermost :func:`scratch_scope`.
_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scoped_folders")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str, hidden: bool = False) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist.

    Names starting with "_" or "." are included only if ``hidden`` is true.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if hidden or not name.startswith(("_", ".")))


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total bytes under a path and the modification time of the path itself."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return size, fs.getFileStatus(hadoop_path).getModificationTime()


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON document atomically, so that readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document, indent=1).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has been written by another run")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`publish_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


@contextmanager
def new_version(spark: SparkSession, store: str) -> Iterator[str]:
    """Yield a new folder in ``store`` and commit it as the latest version if the block succeeds."""
    folder = (
        f"{store}/version-{len(list_names(spark, store)):06d}-{uuid.uuid4().hex[:8]}"
    )
    yield folder
    publish_json(spark, f"{folder}/{_COMPLETE}", {})


def get_latest_version(spark: SparkSession, store: str) -> str | None:
    """Return the latest folder committed by :func:`new_version`, or None if there is none."""
    folders = (f"{store}/{name}" for name in reversed(list_names(spark, store)))
    return next(
        (folder for folder in folders if exists(spark, f"{folder}/{_COMPLETE}")), None
    )


def require_version(spark: SparkSession, store: str) -> str:
    """Return the latest version in ``store``, raising ``FileNotFoundError`` if there is none."""
    folder = get_latest_version(spark, store)
    if folder is None:
        raise FileNotFoundError(f"nothing complete has been saved in {store}")
    return folder


def get_or_create_version(
    spark: SparkSession, store: str, write: Callable[[str], object]
) -> str:
    """Return the latest version in ``store``, calling ``write`` to create one if there is none."""
    folder = get_latest_version(spark, store)
    if folder is None:
        with new_version(spark, store) as folder:
            write(folder)
    return folder


def get_shared_root(spark: SparkSession) -> str:
    """This library's folder under ``spark.checkpoint.dir``, with RDD checkpoints switched on.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starcast-"))
    return f"{(configured_dir or sc.getCheckpointDir()).rstrip('/')}/starcast"


def resolve_output_folder(spark: SparkSession, job: str, requested: str | None) -> str:
    """Return the ``requested`` folder, defaulting to a new path in shared storage."""
    return requested or f"{get_shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_root(spark)}/scratch/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Data that must outlive the block has to be written to a folder chosen before entering it.
    """
    folders = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            _remove_scratch(spark, folder)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a new path and return a DataFrame that reads it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, store: str) -> DataFrame:
    """Write a table as a new version in ``store`` and return a DataFrame that reads it."""
    with new_version(df.sparkSession, store) as folder:
        return write_table(df, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the table is
    columnar and has accurate size statistics, which enables scan pruning and better join planning.
    """
    folder = create_scratch_folder(df.sparkSession)
    materialized_df = write_table(df, f"{folder}/table")
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables created by :func:`materialize` early. They must not be read afterwards."""
    for table in tables:
        _remove_scratch(table.sparkSession, _SCRATCH_FOLDERS.pop(table))
