"""Incoming sales feed: validation, quarantine and upsert into current sales.

Validation is a projection (one pass, no shuffle beyond the repeat removal).
The upsert keeps, per transaction id, the feed rows of the id's latest batch:
two partial aggregations on ``(id, batch)`` then ``id`` pick the winner or
detect a conflict without a window that would hold an id's history in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import canonical_key, tidy_text
from tablelens.sources.tables import checkpointed

FEED_COLUMNS = ["transaction_id", "batch_date", "order_date", "product", "region",
                "revenue", "quantity", "channel"]

# Validation rules in the order they are tested; the first broken one is the reason.
RULES = ["null_transaction_id", "null_order_date", "fractional_quantity", "negative_quantity"]


def _rule_broken() -> Column:
    q = F.col("quantity")
    return (F.when(F.col("transaction_id").isNull(), F.lit("null_transaction_id"))
            .when(F.col("order_date").isNull(), F.lit("null_order_date"))
            .when(q.isNotNull() & ~F.coalesce((q % 1) == 0, F.lit(False)), F.lit("fractional_quantity"))
            .when(q.isNotNull() & (q < 0), F.lit("negative_quantity")))


def check_feed(feed: DataFrame) -> DataFrame:
    """Every distinct feed row once, with its ``copies`` and the ``reason`` of its rejection (NULL if accepted)."""
    return feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumn("reason", _rule_broken())


def batch_digests(feed: DataFrame) -> DataFrame:
    """``batch_date`` and a ``digest`` of each batch that changes with its rows and their number, not with their order."""
    row = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in FEED_COLUMNS]).cast("decimal(20,0)")
    return feed.groupBy("batch_date").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("digest"))


def accepted(checked: DataFrame) -> DataFrame:
    """The accepted rows, with the types of the sales table."""
    return checked.where(F.col("reason").isNull()).select(
        *[F.col(c).try_cast("long").alias(c) if c == "quantity" else F.col(c) for c in FEED_COLUMNS])


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason", "copies")


def latest_batches(valid: DataFrame) -> DataFrame:
    """Per transaction id, ``b``: its latest batch date, the rows ``n`` it has there, and one of them."""
    values = F.struct("order_date", "product", "region", "revenue", "quantity", "channel")
    per_batch = valid.groupBy("transaction_id", "batch_date").agg(
        F.count(F.lit(1)).alias("n"), F.any_value(values).alias("row"))
    return per_batch.groupBy("transaction_id").agg(
        F.max_by(F.struct("batch_date", "n", "row"), F.col("batch_date")).alias("b"))


def batch_freshness(checked: DataFrame, deliveries: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Rows staged, rejected and merged and files received, for every day from the first batch to the last.

    ``checked`` comes from :func:`check_feed`. A file is late when it arrives more than ``late_after_hours``
    after its batch date begins (UTC). A day on which nothing came has a row of zeros.
    """
    rows = checked.groupBy("batch_date").agg(
        F.count_if(F.col("reason").isNull()).alias("staged_rows"), F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"))
    merged = latest_batches(accepted(checked)).where(F.col("b.n") == 1).groupBy(F.col("b.batch_date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("merged_rows"))
    delay = F.unix_micros("received_at") - F.unix_date("batch_date").cast("long") * 86_400_000_000
    files = deliveries.dropDuplicates().groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(delay > late_after_hours * 3_600_000_000).alias("late_files"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    found = rows.join(merged, "batch_date", "left").join(files, "batch_date", "full_outer")
    ends = rows.select("batch_date").union(files.select("batch_date")).agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    days = ends.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("batch_date"))
    counts = ["staged_rows", "rejected_rows", "merged_rows", "files", "late_files"]
    return days.join(found, "batch_date", "left").fillna(0, counts).select(
        "batch_date", *counts, "first_received_at", "last_received_at")


def preview_merge(current: DataFrame, merged: DataFrame) -> DataFrame:
    """Sales that a merge adds or changes, with the columns that differ and the revenue before and after.

    Products and regions differ only if their canonical keys do. The keys are made for the few sales with some
    difference in the stored values.
    """
    compared = ["order_date", "product", "region", "revenue", "quantity"]
    old = current.select(F.col("transaction_id").alias("old_id"), *[F.col(name).alias(f"old_{name}") for name in compared])
    both = merged.join(old, F.col("transaction_id") == F.col("old_id"), "left")
    new = F.col("old_id").isNull()
    differs = lambda name: ~F.col(name).eqNullSafe(F.col(f"old_{name}"))
    touched = both.where(new | reduce(Column.__or__, map(differs, compared)))
    for name in ("product", "region"):
        touched = touched.withColumn(name, canonical_key(F.col(name))).withColumn(f"old_{name}", canonical_key(F.col(f"old_{name}")))
    changed = F.when(new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*[F.when(differs(name), name) for name in compared])))
    return touched.select(
        "transaction_id", F.when(new, "new").otherwise("changed").alias("change"), changed.alias("changed_columns"), "old_revenue",
        F.col("revenue").alias("new_revenue")).where((F.col("change") == "new") | (F.size("changed_columns") > 0))


def one_spelling(sales: DataFrame, column: str) -> DataFrame:
    """``sales`` with one tidy spelling for all values of ``column`` that share a canonical key: the most frequent one."""
    spelled = sales.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("n")).select(
        "raw", canonical_key(F.col("raw")).alias("key"), tidy_text(F.col("raw")).alias("tidy"), "n")
    spelled = checkpointed(spelled.where(F.col("key").isNotNull()))
    rank = F.struct((-F.sum("n")).alias("order"), F.col("tidy"))
    best = spelled.groupBy("key", "tidy").agg(rank.alias("rank")).groupBy("key").agg(F.min("rank").alias("best"))
    spellings = spelled.join(best, "key").select(F.col("raw").alias(column), F.col("best.tidy").alias("spelling"))
    return sales.join(spellings, column, "left").withColumn(column, F.col("spelling")).drop("spelling")


def published_sales(merged: DataFrame) -> DataFrame:
    """The merged sales as reports read them: one spelling per product, region, channel and customer, and revenue marked."""
    for column in ("product", "region", "channel"):
        merged = one_spelling(merged, column)
    ok = F.coalesce((F.col("revenue") > 0) & ~F.isnan("revenue"), F.lit(False))
    return merged.select("transaction_id", "order_date", "product", "region", "revenue", "quantity",
                         canonical_key(F.col("customer_email")).alias("customer_email"), "channel", ok.alias("revenue_ok"))


def merge_feed(current: DataFrame, valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged current sales, ids whose latest batch holds conflicting rows).

    Per id, the valid feed rows of its latest batch win when they agree; an id
    whose latest batch disagrees keeps its current row (or stays absent).
    """
    value_cols = ["order_date", "product", "region", "revenue", "quantity", "channel"]
    latest = latest_batches(valid)
    winners = latest.where(F.col("b.n") == 1).select(
        "transaction_id", *[F.col(f"b.row.{c}").alias(c) for c in value_cols])
    conflicts = latest.where(F.col("b.n") > 1).select(
        "transaction_id", F.col("b.batch_date").alias("batch_date"), F.col("b.n").alias("rows"))
    cur = current.select("transaction_id", *[F.col(c).alias(f"cur_{c}") for c in
                                             ["order_date", "product", "region", "revenue", "quantity",
                                              "customer_email"]])
    cur = cur.withColumn("cur_present", F.lit(True))
    j = cur.join(winners.withColumn("feed_present", F.lit(True)), "transaction_id", "full_outer")
    from_feed = F.col("feed_present").isNotNull()
    out = j.select(
        "transaction_id",
        *[F.when(from_feed, F.col(c)).otherwise(F.col(f"cur_{c}")).alias(c)
          for c in ["order_date", "product", "region", "revenue", "quantity"]],
        F.col("cur_customer_email").alias("customer_email"),
        F.when(from_feed, F.col("channel")).alias("channel"),
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("sales")).alias("source"),
    )
    return out, conflicts
