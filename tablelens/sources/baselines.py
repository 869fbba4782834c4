"""The baseline store: saved table profiles, one JSON text per save.

A save is a row ``(baseline_id, table_name, saved_at, profile_json)`` whose text
holds ``{"row_count": n, "columns": {name: {"dtype", "null_count", "null_rate",
"distinct_count", "min", "max", "avg", "stddev"}}}``. Saves are only ever
appended, so the store keeps each table's history and a save of one table never
touches another's. Pruned saves are named in a second table beside the store,
which :func:`read_store` leaves out; so others may append and read meanwhile. Parsing runs on the executors with ``from_json``; the latest
save per table is a ``max_by`` aggregate, never a collect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.sources.tables import checkpointed, path_exists

PROFILE_JSON_SCHEMA = T.StructType([
    T.StructField("row_count", T.LongType()),
    T.StructField("columns", T.MapType(T.StringType(), T.StructType([
        T.StructField("dtype", T.StringType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_rate", T.DoubleType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("avg", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
    ]))),
])

SAVE_KEY = ["table_name", "baseline_id", "saved_at"]
STORE_SCHEMA = "baseline_id bigint, table_name string, saved_at timestamp, profile_json string"

# Older saves spell types by their class name; these are the simple-form equivalents.
CLASS_FORM_TYPES = {
    "LongType()": "bigint",
    "IntegerType()": "int",
    "ShortType()": "smallint",
    "StringType()": "string",
    "DoubleType()": "double",
    "FloatType()": "float",
    "BooleanType()": "boolean",
    "DateType()": "date",
    "TimestampType()": "timestamp",
}


def _removed_path(store_path: str) -> str:
    return store_path + "-removed"


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The saves in the store at ``store_path`` that were not pruned."""
    saves = spark.read.parquet(store_path)
    if not path_exists(spark, _removed_path(store_path) + "/_SUCCESS"):
        return saves
    return saves.join(spark.read.parquet(_removed_path(store_path)), SAVE_KEY, "left_anti").select(saves.columns)


def outdated_saves(store: DataFrame, keep: int = 1) -> DataFrame:
    """Saves older than the ``keep``-th newest valid save of their table, with the number of newer valid saves.

    A table with fewer valid saves loses none. Invalid saves count for nothing, but go once they are old enough.
    """
    if keep < 1:
        raise ValueError("keep at least one save")
    saves = store.dropDuplicates().select(*SAVE_KEY, F.from_json("profile_json", PROFILE_JSON_SCHEMA)["columns"].isNotNull().cast("long").alias("valid"))
    newer = Window.partitionBy("table_name").orderBy(F.col("saved_at").desc(), F.col("baseline_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counted = saves.withColumn("newer_valid_saves", F.coalesce(F.sum("valid").over(newer), F.lit(0)))
    return counted.where(F.col("newer_valid_saves") >= keep).select("table_name", "baseline_id", "saved_at", "newer_valid_saves")


def prune_store(spark: SparkSession, store_path: str, keep: int = 1) -> DataFrame:
    """Take :func:`outdated_saves` out of the store at ``store_path`` and return them.

    Their keys are appended to the table of removed saves. A stop midway leaves some of them in place, which the next
    run removes; no other save is touched.
    """
    outdated = checkpointed(outdated_saves(read_store(spark, store_path), keep))
    outdated.select(*SAVE_KEY).write.mode("append").parquet(_removed_path(store_path))
    return outdated


def normalize_dtype(col: Column) -> Column:
    """A stored type name in simple form (``LongType()`` becomes ``bigint``)."""
    lookup = F.create_map(*[F.lit(x) for kv in CLASS_FORM_TYPES.items() for x in kv])
    return F.coalesce(F.element_at(lookup, col), col)


def parse_saves(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid saves with a parsed ``profile`` struct, rejected saves with a reason).

    Exact repeat rows count once. A save is valid when its text is non-NULL and
    parses as a JSON object whose ``columns`` is an object.
    """
    saves = store.dropDuplicates().withColumn(
        "profile", F.from_json("profile_json", PROFILE_JSON_SCHEMA))
    valid = saves.where(F.col("profile.columns").isNotNull())
    reason = (F.when(F.col("profile_json").isNull(), F.lit("null_profile_json"))
              .otherwise(F.lit("unparsable_profile_json")))
    rejected = (saves.where(F.col("profile.columns").isNull())
                .select("baseline_id", "table_name", "saved_at", "profile_json", reason.alias("reason")))
    return valid, rejected


def latest_saves(valid: DataFrame) -> DataFrame:
    """The latest valid save of each table: by ``saved_at``, then the larger id.

    ``max_by`` is a partial aggregate, so a table with a long history still
    reduces map-side before the shuffle.
    """
    order = F.struct("saved_at", "baseline_id")
    return (valid.groupBy("table_name")
            .agg(F.max_by(F.struct("baseline_id", "saved_at", "profile"), order).alias("s"))
            .select("table_name", "s.baseline_id", "s.saved_at", "s.profile"))


def save_columns(saves: DataFrame) -> DataFrame:
    """One row per column entry of each parsed save (``profile`` struct column)."""
    return (saves.select("table_name", "baseline_id", "saved_at",
                         F.col("profile.row_count").alias("row_count"),
                         F.explode("profile.columns").alias("column_name", "c"))
            .select("table_name", "baseline_id", "saved_at", "row_count", "column_name",
                    normalize_dtype(F.col("c.dtype")).alias("dtype"),
                    F.col("c.null_count").alias("null_count"),
                    F.col("c.null_rate").alias("null_rate"),
                    F.col("c.distinct_count").alias("distinct_count"),
                    F.col("c.min").alias("min_value"),
                    F.col("c.max").alias("max_value"),
                    F.col("c.avg").alias("avg_value"),
                    F.col("c.stddev").alias("stddev_value")))


def load_baselines(store: DataFrame) -> DataFrame:
    """The latest valid baseline of every table, one row per profiled column."""
    valid, _ = parse_saves(store)
    return save_columns(latest_saves(valid))


def quarantined_saves(store: DataFrame) -> DataFrame:
    return parse_saves(store)[1]


def baseline_as_profile(baseline: DataFrame) -> DataFrame:
    """A loaded baseline in the column layout of a profile, for drift and checks."""
    return baseline.select("table_name", "column_name", "dtype", "null_rate", "distinct_count",
                           "avg_value", "stddev_value")


def profile_to_json(profile: DataFrame) -> DataFrame:
    """One row per table with its profile as the stored JSON text.

    Column entries are gathered per table with ``map_from_entries``; a profile
    has one row per column, so a table's entries are bounded by its width.
    """
    entry = F.struct(
        F.col("dtype").alias("dtype"),
        F.col("null_count").alias("null_count"),
        F.col("null_rate").alias("null_rate"),
        F.col("distinct_count").alias("distinct_count"),
        F.col("min_value").alias("min"),
        F.col("max_value").alias("max"),
        F.col("avg_value").alias("avg"),
        F.col("stddev_value").alias("stddev"),
    )
    per_table = profile.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.array_sort(F.collect_list(F.struct("ordinal", "column_name", entry.alias("e")))).alias("cols"),
    )
    body = F.struct(
        F.col("row_count").alias("row_count"),
        F.map_from_entries(F.transform("cols", lambda x: F.struct(x["column_name"], x["e"]))).alias("columns"),
    )
    return per_table.select("table_name", "row_count", "column_count",
                            F.to_json(body, {"ignoreNullFields": "false"}).alias("profile_json"))


def next_baseline_ids(store: DataFrame | None, saves: DataFrame) -> DataFrame:
    """Give each new save an id above every id in the store (one small scalar aggregate)."""
    base = F.lit(0).cast("long") if store is None else F.coalesce(
        store.select(F.max("baseline_id")).scalar(), F.lit(0).cast("long"))
    rank = F.row_number().over(Window.orderBy("table_name"))
    return saves.withColumn("baseline_id", (base + rank).cast("long"))


def save_baselines(profile: DataFrame, store_path: str, saved_at: dt.datetime,
                   store: DataFrame | None = None) -> DataFrame:
    """Append one save per profiled table to the store at ``store_path``.

    ``store`` is the current content of the store when it lives elsewhere (a
    read-only seed); otherwise the store at ``store_path`` is read. Returns
    ``table_name, baseline_id, saved_at, row_count, column_count`` of the saves.
    The new saves are written before they are returned, so a lost executor
    re-runs the write task, not the profile.
    """
    spark = profile.sparkSession
    if store is None and path_exists(spark, store_path):
        store = spark.read.parquet(store_path)
    saves = next_baseline_ids(store, profile_to_json(profile)).withColumn(
        "saved_at", F.lit(saved_at).cast("timestamp"))
    saves.select("baseline_id", "table_name", "saved_at", "profile_json").write.mode("append").parquet(store_path)
    written = spark.read.parquet(store_path).where(
        F.col("saved_at") == F.lit(saved_at).cast("timestamp"))
    return (written.withColumn("p", F.from_json("profile_json", PROFILE_JSON_SCHEMA))
            .select("table_name", "baseline_id", "saved_at",
                    F.col("p.row_count").alias("row_count"),
                    F.size("p.columns").cast("int").alias("column_count")))
