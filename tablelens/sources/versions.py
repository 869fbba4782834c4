"""Tables that are replaced as a whole while others read them.

A table is a folder of versions, ``version=<number>-<token>``. A version counts
once Spark has put its ``_SUCCESS`` mark there, which is the last thing that a
write does. Readers take the newest version that counts, so a table is replaced
in one step, and a write that stops midway leaves the old version current.
Older versions stay for readers that have begun; deleting them is up to whoever
owns the storage.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tablelens.sources.tables import folder_names, new_run_token, path_exists

PREFIX = "version="


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions, whole or not, in order of their numbers."""
    return sorted(name for name in folder_names(spark, path) if name.startswith(PREFIX))


def whole_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """The folders of the versions of the table at ``path`` that count, newest first."""
    folders = (f"{path}/{name}" for name in reversed(_versions(spark, path)))
    return (folder for folder in folders if path_exists(spark, folder + "/_SUCCESS"))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest whole version of the table at ``path``, or None."""
    return next(whole_versions(spark, path), None)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"{path} has no whole version")
    return spark.read.parquet(folder)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return that version. ``df`` may read the table itself."""
    spark = df.sparkSession
    numbers = [int(name[len(PREFIX):].split("-")[0]) for name in _versions(spark, path)]
    folder = f"{path}/{PREFIX}{max(numbers, default=0) + 1:010d}-{new_run_token()}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)
