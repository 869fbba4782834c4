"""The sales table read as a stream of loads, for live quality and revenue views.

Both views are streaming aggregations in ``update`` mode: Spark keeps the
running state (per load day, or per transaction id) in its state store, and
each micro-batch hands the changed rows to ``foreachBatch``, which writes them
to a folder named by the batch id. Replaying a batch after a failure rewrites
the same folder, and the checkpoint records which batches are done, so a
restart counts no row twice. The current answer is the latest update of each
key, read back with one ``max_by`` aggregate.

For large state (one entry per transaction id) configure the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.numeric import money_sum, round_half_up, safe_rate
from tablelens.operators.profiling import quoted
from tablelens.sources.tables import data_set_dir, is_folder, read_table, table_path


def read_stream(spark: SparkSession, data_dir: str, name: str, options: dict | None = None) -> DataFrame:
    """A table of a data-set folder as a file stream (a folder, or one file in it)."""
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).options(**options or {})
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def utc_date(col: Column, dtype: T.DataType) -> Column:
    """Calendar date in UTC of a timestamp, with or without a time zone."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(col)
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def run_updates(stream: DataFrame, name: str, spark: SparkSession, data_dir: str) -> str:
    """Run a streaming aggregate over all available input; returns its updates folder."""
    base = data_set_dir(spark, data_dir, "streams", name)
    updates = os.path.join(base, "updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(updates, f"batch={batch_id}"))

    query = (stream.writeStream.outputMode("update")
             .option("checkpointLocation", os.path.join(base, "checkpoint"))
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return updates


def latest_updates(spark: SparkSession, updates: str, keys: list[str]) -> DataFrame:
    """The last written update of every key."""
    rows = spark.read.parquet(updates)
    others = [c for c in rows.columns if c not in keys and c not in ("batch_id", "batch")]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in others]))


def stream_null_rates(spark: SparkSession, data_dir: str, table: str = "sales_transactions",
                      loaded_column: str = "ingested_at") -> DataFrame:
    """Per load day and column: rows, NULL count and NULL rate, kept up to date by a stream."""
    stream = read_stream(spark, data_dir, table)
    columns = [f.name for f in stream.schema.fields if f.name != loaded_column]
    day = utc_date(quoted(loaded_column), stream.schema[loaded_column].dataType)
    agg = stream.groupBy(day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(quoted(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    current = latest_updates(spark, run_updates(agg, f"null_rates_{table}", spark, data_dir), ["load_day"])
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"))
                           for i, c in enumerate(columns)])
    return (current.select("load_day", "rows", F.inline(per_column))
            .select("load_day", "column_name", "rows", "null_count",
                    safe_rate(F.col("null_count"), F.col("rows"), 4).alias("null_rate")))


def stream_daily_revenue(spark: SparkSession, data_dir: str, table: str = "sales_transactions") -> DataFrame:
    """Revenue and units per order day over the current version of each sale.

    The stream keeps the latest version of each transaction id (by load time)
    in its state; a late or corrected row replaces the id's earlier version,
    also when it moves the sale to another day. Day totals are then a grouping
    of the current versions.
    """
    stream = read_stream(spark, data_dir, table)
    version = F.struct("ingested_at", "order_date", "revenue", "quantity")
    agg = stream.groupBy("transaction_id").agg(F.max_by(version, F.col("ingested_at")).alias("v")).select(
        "transaction_id", "v.ingested_at", "v.order_date", "v.revenue", "v.quantity")
    updates = run_updates(agg, f"current_versions_{table}", spark, data_dir)
    rows = spark.read.parquet(updates)
    current = (rows.groupBy("transaction_id")
               .agg(F.max_by(F.struct("order_date", "revenue", "quantity"),
                             F.struct("ingested_at", "batch_id")).alias("v"))
               .select("v.*"))
    return (current.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("sales"),
                 round_half_up(money_sum("revenue"), 2).alias("total_revenue"),
                 F.sum("quantity").alias("total_quantity")))
