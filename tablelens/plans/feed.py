"""Loading the incoming sales feed: validate, stage, quarantine, merge.

All feed rows are kept in one staged table with the reason of their rejection.
Each staging adds one load with the batches that are new or have changed, and a
batch is read from the newest load that has it. So a rerun adds nothing, earlier
batches stay, a corrected batch leaves none of its old rows behind, and a stop
midway changes nothing for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import checks, sales
from tablelens.operators import feed as feed_ops
from tablelens.sources.tables import checkpointed, data_set_dir, read_table
from tablelens.sources.versions import replace_table, whole_versions


def _staged_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All loads of the staged table at ``path``, reduced to the newest of each batch; None before the first load."""
    folders = list(whole_versions(spark, path))
    if not folders:
        return None
    loads = spark.read.option("basePath", path).parquet(*folders).withColumnRenamed("version", "load")
    if len(folders) == 1:
        return loads
    newest = loads.groupBy("batch_date").agg(F.max("load").alias("load"))
    return loads.join(newest, ["batch_date", "load"], "left_semi")


def stage_batches(feed: DataFrame, path: str) -> DataFrame:
    """Check the rows of ``feed`` and replace its batches in the staged table at ``path``; returns that table.

    Batches that are staged already with the same rows are passed over.
    """
    spark = feed.sparkSession
    given, staged = feed_ops.batch_digests(feed), _staged_batches(spark, path)
    if staged is not None:
        given = checkpointed(given.join(staged.select("batch_date", "digest").distinct(), ["batch_date", "digest"], "left_anti"))
    if staged is None or not given.isEmpty():
        replace_table(feed_ops.check_feed(feed).join(given, "batch_date"), path)
        staged = _staged_batches(spark, path)
    return staged.drop("load", "digest")


def stage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged table of a data set after staging its feed."""
    return stage_batches(read_table(spark, data_dir, "sales_feed"), data_set_dir(spark, data_dir, "feed", "loads"))


def ingest_sales_feed(spark, data_dir):
    return feed_ops.accepted(stage_feed(spark, data_dir))


def quarantine_sales_feed(spark, data_dir):
    return feed_ops.rejected(stage_feed(spark, data_dir))


def merge_sales_feed(spark, data_dir, gate_column: str | None = None):
    """Upsert all staged batches into the current sales; conflicting ids are set aside.

    The merged table follows from the sales table and the staged batches alone, so merging again, or after a
    stop, gives the same table. It replaces the one before in one step, see :mod:`tablelens.sources.versions`.
    With ``gate_column`` the job stops before it writes if the merged column breaks a rule of the quality gate.
    """
    valid = feed_ops.accepted(stage_feed(spark, data_dir))
    current = sales.current_sales(read_table(spark, data_dir, "sales_transactions"))
    merged, conflicts = feed_ops.merge_feed(current, valid)
    if gate_column is not None:
        checks.enforce_gate(checks.quality_gate(merged, gate_column))
    replace_table(conflicts, data_set_dir(spark, data_dir, "feed", "conflicts"))
    return replace_table(merged, data_set_dir(spark, data_dir, "feed", "merged"))


def _merge_unstaged(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """Current sales, and what they would be with the feed merged; nothing is written."""
    current = sales.current_sales(read_table(spark, data_dir, "sales_transactions"))
    return current, feed_ops.merge_feed(current, feed_ops.accepted(feed_ops.check_feed(read_table(spark, data_dir, "sales_feed"))))[0]


def preview_feed_merge(spark, data_dir):
    """Sales that merging the feed would add or change."""
    return feed_ops.preview_merge(*_merge_unstaged(spark, data_dir))


def publish_sales(spark, data_dir):
    """Replace the published sales table by the merged sales in clean form, in one step for its readers."""
    published = feed_ops.published_sales(checkpointed(_merge_unstaged(spark, data_dir)[1]))
    return replace_table(published, data_set_dir(spark, data_dir, "published", "sales"))


def feed_batch_freshness(spark, data_dir, late_after_hours: int = 48):
    """Per batch date: rows staged, rejected and merged, and when its files arrived."""
    return feed_ops.batch_freshness(
        stage_feed(spark, data_dir), read_table(spark, data_dir, "feed_deliveries"), late_after_hours)
