"""Reading the data set's tables and locating the session's shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROJECT_TABLES = (
    "sales_transactions", "sales_feed", "catalog_columns", "profile_baselines",
    "eval_questions", "sql_attempts", "result_rows", "eval_run_log",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A named table of a data-set folder (one Parquet file or folder per table).

    Times stored without a zone are read as UTC, so every time column is a ``timestamp``.
    """
    table = spark.read.parquet(table_path(base_dir, name))
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in table.schema):
        return table
    fields = [T.StructField(f.name, T.TimestampType()) if isinstance(f.dataType, T.TimestampNTZType) else f for f in table.schema]
    return spark.read.schema(T.StructType(fields)).parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names=PROJECT_TABLES) -> None:
    """Temp views named after the tables, for SQL texts that name them."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


_LOCAL_WORK: dict[str, str] = {}


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so that they
    survive the loss of an executor. A session in local mode without the
    setting (one machine, nothing to share) gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_WORK:
            _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="tablelens-")
        path = _LOCAL_WORK[key]
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables below the shared work folder."""
    return os.path.join(shared_work_dir(spark), "tablelens", *parts)


def data_set_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder below the shared work folder for what jobs keep about one data set."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return job_dir(spark, f"data-{name}", *parts)


def new_run_token() -> str:
    return uuid.uuid4().hex


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of a path, and the path for it, so that any store works."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, path = _file_system(spark, path)
    return bool(files.exists(path))


def is_folder(spark: SparkSession, path: str) -> bool:
    files, path = _file_system(spark, path)
    return bool(files.exists(path)) and bool(files.getFileStatus(path).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    files, path = _file_system(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(path) if entry.isDirectory()] if files.exists(path) else []


def write_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, made and written now unless an earlier run finished it."""
    if not path_exists(spark, path + "/_SUCCESS"):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared work folder, so that its rows and their order stay as they are."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_work_dir(df.sparkSession))
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Materialize ``df`` as Parquet at ``path`` and return a scan of it, cutting lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
